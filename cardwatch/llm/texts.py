"""Arrow-batch passes over tables with a text column, and the hash folds that separate training rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.words import Words


def fold(key: str | Column, folds: int) -> Column:
    """crc32 of the key as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")), F.lit(folds))


def map_texts(df: DataFrame, key: str, text: str, fields: list[T.StructField],
              work: Callable[[pa.Array], list]) -> DataFrame:
    """The key and the given fields for each row, from a function of a batch of texts.

    Other columns are left out before the pass, so their names never clash with the fields.
    """
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, work(batch.column(1)))],
                                             names=schema.names)

    return df.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def keep_texts(df: DataFrame, text: str, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text passes a test on a batch of texts, with all of their columns."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(at))))

    return df.mapInArrow(run, df.schema)


class WordMemo:
    """Numbers that depend on a word alone, worked out once for each distinct word of a task.

    The memory is bounded: beyond max_words the memo starts afresh.
    """

    def __init__(self, compute: Callable[[Words, np.ndarray], np.ndarray], max_words: int = 1_000_000) -> None:
        self.compute, self.max_words = compute, max_words
        self.keys, self.values = np.empty(0, np.uint64), None

    def __call__(self, words: Words) -> np.ndarray:
        """The number of every word; compute gets the places of words not seen before."""
        distinct, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        fresh = self.compute(words, first[~known])
        found = np.empty(len(distinct), fresh.dtype)
        if self.values is not None:
            found[known] = self.values[at[known]]
        found[~known] = fresh
        if len(self.keys) + len(fresh) > self.max_words:
            self.keys, self.values = distinct, found
        elif len(fresh):
            self.keys = np.insert(self.keys, at[~known], distinct[~known])
            self.values = fresh if self.values is None else np.insert(self.values, at[~known], fresh)
        return found[back]
