"""Packing of token sequences into training windows, planned by non-negative least squares.

Every document is tokenised whole and cut at the window's length; the last pieces are what has to be
packed. Only the number of pieces of each length, at most one number per length, reaches Spark's driver.
There, combinations of few lengths that fill a window exactly are enumerated, and non-negative least
squares finds how often to repeat each one to use up the histogram. Rounded down, these are full windows;
the greedy rest takes the longest pieces first. Pieces then find their window by their rank among the
pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.components import settle
from cardwatch.llm.words import WHITE_SPACE, words

WINDOW = 4096
END_ID = 2
#: Random drafts of combinations, most pieces in one, and steps of the least-squares solver.
DRAFTS, PIECES, STEPS = 200_000, 8, 300
_MAX_POOL = 1 << 23


class WordTokens:
    """Token ids of texts. Each distinct word between white space is tokenised once and remembered.

    The tokenizer must drop white space and never join what it separates, as one that marks word ends does.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null one."""
        for w in words(texts, WHITE_SPACE):
            if len(self.pool) > _MAX_POOL:
                self.forget()
            distinct, at, back = np.unique(w.hashes, return_index=True, return_inverse=True)
            spot = np.searchsorted(self.keys, distinct)
            new = np.append(self.keys, np.uint64(0))[spot] != distinct if len(self.keys) else np.ones(len(distinct), bool)
            new |= spot == len(self.keys)
            if new.any():
                found = [x.ids for x in self.tokenizer.encode_batch([w.word(i).decode() for i in at[new].tolist()], add_special_tokens=False)]
                size = np.array([len(x) for x in found], np.int64)
                first = len(self.pool) + np.cumsum(size) - size
                self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])
                self.keys, self.first, self.size = (np.insert(old, spot[new], more) for old, more in (
                    (self.keys, distinct[new]), (self.first, first), (self.size, size)))
            place = np.searchsorted(self.keys, distinct)[back]
            size = self.size[place]
            ends = np.concatenate(([0], np.cumsum(size)))
            ids = self.pool[np.repeat(self.first[place] - ends[:-1], size) + np.arange(ends[-1])]
            for first, last in zip(ends[w.bounds[:-1]].tolist(), ends[w.bounds[1:]].tolist(), strict=True):
                yield ids[first:last]


@lru_cache(maxsize=1)
def worker_tokens(path: str) -> WordTokens:
    """One memory of words for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def tokenised_pieces(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, start, length, ids_crc32 and doc_tokens of each piece, with its place among its task's pieces of that length."""
    kind = documents.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = worker_tokens(tokenizer), TaskContext.get().partitionId(), np.zeros(WINDOW + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for i, ids in enumerate(tokens.texts(batch.column(1))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), WINDOW):
                    piece = ids[start : start + WINDOW]
                    rows.append((i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, int(seen[len(piece)])))
                    seen[len(piece)] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                                             names=[key, "start", "length", "ids_crc32", "doc_tokens", "task", "place"])

    fields = ", ".join(f"{x} long" for x in ("start", "length", "ids_crc32", "doc_tokens", "task", "place"))
    return documents.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, f"`{key}` {kind.simpleString()}, {fields}")


def combinations(histogram: np.ndarray) -> np.ndarray:
    """Rows of up to PIECES lengths that sum to the window, drawn by how common the lengths are; 0 fills up."""
    present = np.flatnonzero(histogram[:WINDOW])
    if not len(present):
        return np.zeros((0, PIECES), np.int64)
    random = np.random.default_rng(0)
    share = np.cumsum(histogram[present]) / histogram[present].sum()
    drawn = present[np.minimum(np.searchsorted(share, random.random((DRAFTS, PIECES - 1))), len(present) - 1)]
    used = np.arange(PIECES - 1) < random.integers(1, PIECES, DRAFTS)[:, None]
    drawn = np.concatenate([np.where(used, drawn, 0), np.zeros((DRAFTS, 1), np.int64)], axis=1)
    rest = WINDOW - drawn.sum(axis=1)
    good = (rest > 0) & (histogram[np.clip(rest, 0, WINDOW)] > 0)
    drawn, rest = drawn[good], rest[good]
    drawn[:, -1] = rest
    return np.unique(np.sort(drawn, axis=1)[:, ::-1], axis=0)


def repeat_counts(lengths: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: repeats whose pieces match the histogram."""
    target, used = histogram.astype(float), lengths > 0
    reach = np.bincount(lengths[used], np.repeat(used.sum(axis=1), used.sum(axis=1)).astype(float), len(target))
    step = 1 / max((reach[lengths] * used).max(initial=1.0), 1.0)
    x = y = np.zeros(len(lengths))
    t = 1.0
    for _ in range(STEPS):
        gap = np.bincount(lengths.ravel(), (y[:, None] * used).ravel(), len(target)) - target
        new = np.maximum(y - step * (gap[lengths] * used).sum(axis=1), 0)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / after * (new - x), after
    return x


def plan(histogram: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns of lengths with their repeats; together they use every piece exactly once."""
    left, out = histogram.copy(), []
    out.append((np.array([WINDOW]), int(left[WINDOW])))
    left[WINDOW] = 0
    fills = combinations(left)
    for row, n in sorted(zip(fills, np.floor(repeat_counts(fills, left)).astype(int), strict=True), key=lambda r: -r[1]) if len(fills) else []:
        sizes, times = np.unique(row[row > 0], return_counts=True)
        n = int(min(n, (left[sizes] // times).min()))
        if n > 0:
            left[sizes] -= n * times
            out.append((row[row > 0], n))
    while left.any():  # longest first, each time the longest that still fits
        free, row, own = WINDOW, [], left.copy()
        while free and len(fit := np.flatnonzero(own[1 : free + 1])):
            size = int(fit[-1]) + 1
            times = int(min(own[size], free // size))
            row += [size] * times
            own[size] -= times
            free -= size * times
        sizes, times = np.unique(row, return_counts=True)
        n = int((left[sizes] // times).min())
        left[sizes] -= n * times
        out.append((np.array(row), n))
    return [(row, n) for row, n in out if n]


def _slots(patterns: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Columns length, first rank, first sequence, offset: one run of ranks for each piece of a pattern."""
    taken, sequence, rows = np.zeros(WINDOW + 1, np.int64), 0, []
    for lengths, n in patterns:
        offset = 0
        for size in lengths.tolist():
            rows.append((size, taken[size], sequence, offset))
            taken[size] += n
            offset += size
        sequence += n
    rows.sort()
    return np.array(rows, np.int64).reshape(-1, 4)


def pack_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's pieces with their sequence_id and offset in it.

    A document's tokens end with END_ID, so an empty or null text is one piece of one token. Rows with equal
    keys are packed one by one.
    """
    pieces = settle(tokenised_pieces(documents, tokenizer, key, text), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = settle(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    histogram = np.zeros(WINDOW + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    slots = documents.sparkSession.sparkContext.broadcast(_slots(plan(histogram)))
    columns = [key, "start", "length", "ids_crc32", "doc_tokens"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        order = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(order, length << 48 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])],
                                             names=[*columns, "sequence_id", "offset"])

    ranked = pieces.join(counts, ["task", "length"]).select(*columns, (F.col("before") + F.col("place")).alias("rank"))
    schema = pieces.select(*columns, F.col("start").alias("sequence_id"), F.col("start").alias("offset")).schema
    return ranked.mapInArrow(assign, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_tokenizer())


def word_tokenizer() -> str:
    """The tokenizer file that marks word ends, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
