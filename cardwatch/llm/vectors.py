"""Whole-number vectors from columns of floating-point lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Scaled components must stay below this size, so that sums of squares fit in 64 bits.
LARGEST = 1 << 27


def finite_rows(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector of finite numbers, and those vectors as a matrix of doubles."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    usable = lengths > 0
    sizes = np.unique(lengths[usable])
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sizes.tolist()}")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = values.reshape(-1, sizes[0] if len(sizes) else 1)
    finite = np.isfinite(x).all(axis=1)
    usable[usable] = finite
    return usable, x[finite]


def as_binary(x: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    width = x.itemsize * x.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())


def as_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """The matrix whose rows as_binary wrote; the column holds no nulls."""
    if not len(column):
        return np.empty((0, 0), dtype)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(dtype).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, columns: list[str], vector: str, scale: int) -> DataFrame:
    """`row`, a struct of the given columns, and `x`, the vector as 32-bit whole numbers floor(scale * component).

    Rows are left out if the vector is null or empty or holds null or non-finite components. Vectors must have one
    length and scaled components below LARGEST; others raise an error, as their sums would not be exact.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = finite_rows(batch.column(1))
            x = np.floor(x * scale)
            if len(x):
                if np.abs(x).max() >= LARGEST:
                    raise ValueError(f"a component is too large: {np.abs(x).max() / scale}")
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(usable)), as_binary(x.astype(np.int32))], names=["row", "x"])

    rows = vectors.select(F.struct(*columns).alias("row"), F.col(vector).cast("array<double>").alias("x"))
    return rows.mapInArrow(convert, T.StructType([rows.schema["row"], T.StructField("x", T.BinaryType())]))
