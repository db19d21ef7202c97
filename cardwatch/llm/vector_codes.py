"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of its codebook.

Codebooks are learnt by rounds of assignment and averaging over all vectors, in whole numbers, so that results do not
depend on how the rows are spread. Between rounds every part keeps its entry, a lower bound of its distance to all
other entries, and the round in which that bound was measured. All earlier codebooks are kept too, so a bound is
lowered by how far an entry has truly moved since then (the norm of the summed moves), which is never more than the
sum of the single moves. Only parts whose bound no longer proves their entry the nearest are compared with all entries.

The vectors and their bounds are rewritten in every round, in two folders in turn. What reaches Spark's driver are the
codebooks and their sums, whose size does not depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.vectors import as_binary, as_matrix, whole_vectors
from cardwatch.session import work_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Room for the rounding of roots; a bound that is too low only costs a comparison.
ROUNDING = 1e-6
#: More distinct labels than this are joined by a shuffle.
BROADCAST_LABELS = 1_000_000


class Assignment:
    """The entry of every part in one block of vectors, with the bounds that spare comparisons.

    codes, stamps (round of the bound) and lower (the bound) have one column per part.
    """

    def __init__(self, codes: np.ndarray, stamps: np.ndarray, lower: np.ndarray) -> None:
        self.codes, self.stamps, self.lower = codes, stamps, lower
        self.compared = 0

    @classmethod
    def new(cls, n: int, parts: int) -> Assignment:
        """Bounds that prove nothing."""
        return cls(np.zeros((n, parts), np.uint8), np.zeros((n, parts), np.uint8), np.full((n, parts), -np.inf, np.float32))

    def update(self, x: np.ndarray, history: np.ndarray) -> np.ndarray:
        """Assign all parts to the newest codebook; returns their squared distances.

        x is (vectors, parts, width); history is (rounds so far, parts, entries, width).
        """
        now = len(history) - 1
        errors = np.empty(self.codes.shape, np.int64)
        moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=-1))
        for p in range(x.shape[1]):
            part, book = x[:, p], history[-1, p]
            code = self.codes[:, p]
            errors[:, p] = ((part - book[code]) ** 2).sum(axis=1)
            bound = self.lower[:, p] - _largest_other(moved[:, p])[self.stamps[:, p], code] * (1 + ROUNDING)
            open_ = np.flatnonzero(~(np.sqrt(errors[:, p]) * (1 + ROUNDING) < bound))
            if not len(open_):
                continue
            self.compared += len(open_)
            squares = np.stack([((part[open_] - entry) ** 2).sum(axis=1) for entry in book], axis=1)
            best = squares.argmin(axis=1)
            at = np.arange(len(open_))
            errors[open_, p] = squares[at, best]
            rest = squares.astype(np.float64)
            rest[at, best] = np.inf
            self.codes[open_, p], self.stamps[open_, p] = best, now
            self.lower[open_, p] = np.sqrt(rest.min(axis=1)) * (1 - ROUNDING)
        return errors


def _largest_other(moved: np.ndarray) -> np.ndarray:
    """For each round and entry, how far any other entry has moved since."""
    other = np.repeat(moved[:, None, :], moved.shape[1], axis=1)
    other[:, np.arange(moved.shape[1]), np.arange(moved.shape[1])] = 0
    return other.max(axis=2)


def _sums(x: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per part and entry the sum of its parts, and their number in the last place."""
    n, parts, width = x.shape
    out = np.zeros((parts, entries, width + 1), np.int64)
    for p in range(parts):
        np.add.at(out[p, :, :-1], codes[:, p], x[:, p])
        out[p, :, -1] = np.bincount(codes[:, p], minlength=entries)
    return out


def _round(table: DataFrame, history: np.ndarray) -> DataFrame:
    """All vectors with their entries of the newest codebook, and one row per task with the sums in `totals`."""
    parts, entries, width = history.shape[1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, row_type = np.zeros((parts, entries, width + 1), np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            row_type = batch.column(0).type
            x = as_matrix(batch.column(1), np.int32).astype(np.int64).reshape(-1, parts, width)
            state = Assignment.new(len(x), parts) if batch.column(2).null_count else Assignment(
                as_matrix(batch.column(2), np.uint8).copy(), as_matrix(batch.column(3), np.uint8).copy(), as_matrix(batch.column(4), np.float32).copy())
            errors = state.update(x, history).sum(axis=1)
            totals += _sums(x, state.codes, entries)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), as_binary(state.codes), as_binary(state.stamps), as_binary(state.lower),
                                              pa.array(errors), pa.nulls(len(x), pa.list_(pa.int64()))], names=schema.names)
        if row_type is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, row_type), *(pa.nulls(1, pa.binary()) for _ in range(4)), pa.nulls(1, pa.int64()),
                                              pa.array([totals.ravel().tolist()], pa.list_(pa.int64()))], names=schema.names)

    schema = table.schema
    return table.where("totals is null").mapInArrow(assign, schema)


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", carry: tuple[str, ...] = (), parts: int = PARTS,
                 entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The coded vectors and the final codebooks, as an array of (part, entry, position within the part).

    The table has the key, the columns to carry, `codes` (one byte per part, so at most 256 entries) and `error`, the squared distance of the
    scaled vector from its entries. Vectors that are null or empty or hold null or non-finite components are left out;
    the length of the others must be a multiple of parts. Codebooks start as the vectors with the smallest keys; with
    fewer vectors than entries, codebooks have one entry each per vector. Repeated rows count as often as they occur.
    Without any usable vector the table is empty, and so are the codebooks.
    """
    spark = vectors.sparkSession
    folders = [work_dir(spark, "vector-codes") for _ in range(2)]
    columns = list(dict.fromkeys([key, *carry]))
    start = whole_vectors(vectors, columns, vector, scale).selectExpr(
        "row", "x", "cast(null as binary) as codes", "cast(null as binary) as stamps", "cast(null as binary) as lower",
        "cast(null as long) as error", "cast(null as array<long>) as totals")

    def written(table: DataFrame, turn: int) -> DataFrame:
        table.write.mode("overwrite").parquet(folders[turn % 2])
        return spark.read.schema(start.schema).parquet(folders[turn % 2])

    table = written(start, 0)
    first = [np.frombuffer(r.x, np.int32) for r in table.orderBy(F.col("row")[key].asc_nulls_last(), "x").select("x").limit(entries).collect()]
    if not first:
        history = np.zeros((1, parts, 0, 0), np.int64)
    else:
        if len(first[0]) % parts:
            raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
        history = np.stack(first).astype(np.int64).reshape(1, len(first), parts, -1).transpose(0, 2, 1, 3)
        for turn in range(1, rounds + 1):
            table = written(_round(table, history), turn)
            sums = np.zeros(history[0].size + history[0][..., 0].size, np.int64)
            for r in table.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
                sums[r.pos] = r.n
            sums = sums.reshape(*history.shape[1:3], -1)
            count = sums[..., -1:]
            history = np.concatenate([history, np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), history[-1])[None]])
        table = written(_round(table, history), rounds + 1)
    return table.where("totals is null").select("row.*", "codes", "error"), history[-1]


def coded_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    coded, books = vector_codes(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), carry=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
