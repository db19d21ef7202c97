"""Exact search for the vectors with the highest inner products, by vector-approximation files.

Every vector is kept twice: as quantised cells of one byte per component, with the distance from the cells' centre to
the vector, and in full. A scan of the cells bounds each candidate's score for a whole block of queries. Full vectors
are then read in the order of these bounds, the most promising first, until no bound left can reach the k-th best
score. The result is exact, ties included.

Queries and candidates meet in a grid: queries are dealt to blocks, candidates to slices, and each pair of a block and
a slice is one group of one shuffle, in which the queries come first and the candidates stream by. A task holds one
block of queries and their best candidates so far. Of equal vectors only those with the smallest keys can be among a
query's best, so the others are left out before; a vector that fills a third of the table costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.components import settle
from cardwatch.llm.vectors import as_binary, as_matrix, whole_vectors

TOP, SCALE = 5, 256
#: Cells on each side of zero; they are sized for each vector by its largest component.
CELLS = 16
#: Queries in a block, candidates in a slice, and candidates compared at once.
QUERY_BLOCK, SLICE, STRIP = 2048, 1 << 14, 2048
_NONE = -np.iinfo(np.int64).max


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells, their width for each vector, and each vector's distance from the centre of its cells."""
    width = np.maximum(np.ceil((np.abs(x).max(axis=1) + 1) / CELLS), 1).astype(np.float32)
    cells = np.floor(x / width[:, None]).astype(np.int8)
    centre = (cells + 0.5) * width[:, None].astype(np.float64)
    return cells, width, np.linalg.norm(x - centre, axis=1)


class Best:
    """The best candidates so far of one block of queries."""

    def __init__(self, keys: np.ndarray, x: np.ndarray, k: int) -> None:
        self.keys, self.x = keys, x.astype(np.int64)
        self.near, self.norm = x.astype(np.float32), np.linalg.norm(x.astype(np.float64), axis=1)
        self.scores, self.found = np.full((len(x), k), _NONE), np.zeros((len(x), k), np.int64)
        self.read = 0

    def scan(self, keys: np.ndarray, cells: np.ndarray, width: np.ndarray, slack: np.ndarray, full: np.ndarray) -> None:
        """Take in a strip of candidates; `full` is read only where the cells leave a doubt."""
        centre = (cells + np.float32(0.5)) * width[:, None]
        # single precision is off by at most this share of the norms
        slack = slack + centre.shape[1] * 2e-7 * np.linalg.norm(centre, axis=1)
        bound = self.near @ centre.T
        bound += (self.norm[:, None] * slack * (1 + 1e-6) + 1).astype(np.float32)
        bound[self.keys[:, None] == keys] = -np.inf
        doubtful, step = np.flatnonzero(bound.max(axis=1) >= self.scores[:, -1]), 2 * self.scores.shape[1]
        while len(doubtful):
            open_ = bound[doubtful]
            step = min(step, open_.shape[1])
            pick = np.argpartition(open_, open_.shape[1] - step, axis=1)[:, -step:]
            promising = np.take_along_axis(open_, pick, axis=1) >= self.scores[doubtful, -1:]
            row, column = np.nonzero(promising)
            scores = np.full(pick.shape, _NONE)
            for at in range(0, len(row), 1 << 15):
                r, c = row[at : at + (1 << 15)], column[at : at + (1 << 15)]
                scores[r, c] = np.einsum("ij,ij->i", self.x[doubtful[r]], full[pick[r, c]].astype(np.int64))
            self.read += len(row)
            self.keep(doubtful, scores, keys[pick])
            bound[doubtful[:, None], pick] = -np.inf
            doubtful = doubtful[bound[doubtful].max(axis=1) >= self.scores[doubtful, -1]]
            step *= 2

    def keep(self, rows: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        """Merge new scores; equal scores go by the smaller key."""
        scores, keys = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], keys])
        order = np.lexsort((keys, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(keys, order, 1)


def _with_cells(rows: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, width, slack = quantise(as_matrix(batch.column(1), np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, as_binary(cells), pa.array(width), pa.array(slack)], names=["id", "x", "cells", "width", "slack"])

    return rows.mapInArrow(add, "id long, x binary, cells binary, width float, slack double")


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Best candidates of each (block, slice) group; its queries, which have no cells, come before its candidates."""
    group, waiting, best = None, [], None
    for batch in batches:
        grid = np.stack([batch.column(i).to_numpy() for i in range(2)], axis=1)
        query = batch.column("cells").is_null().to_numpy(zero_copy_only=False)
        change = np.flatnonzero((grid[1:] != grid[:-1]).any(axis=1) | (query[1:] != query[:-1])) + 1
        for start, end in zip([0, *change], [*change, len(query)], strict=True):
            if start == end:
                continue
            if group != tuple(grid[start]):
                if best:
                    yield _results(best)
                group, waiting, best = tuple(grid[start]), [], None
            part = batch.slice(start, end - start)
            keys, x = part.column("id").to_numpy(), as_matrix(part.column("x"), np.int32)
            if query[start]:
                waiting.append((keys, x))
                continue
            if best is None and waiting:
                best = Best(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]), k)
            if best:
                cells, width, slack = as_matrix(part.column("cells"), np.int8), part.column("width").to_numpy(), part.column("slack").to_numpy()
                for at in range(0, len(keys), STRIP):
                    s = slice(at, at + STRIP)
                    best.scan(keys[s], cells[s], width[s], slack[s], x[s])
    if best:
        yield _results(best)


def _results(best: Best) -> pa.RecordBatch:
    row, column = np.nonzero(best.scores != _NONE)
    return pa.RecordBatch.from_arrays([pa.array(best.keys[row]), as_binary(best.x[row].astype(np.int32)) if len(row) else pa.array([], pa.binary()),
                                       pa.array(best.found[row, column]), pa.array(best.scores[row, column])], names=["query_id", "x", "id", "score"])


def top_products(queries: DataFrame, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = TOP, scale: int = SCALE) -> DataFrame:
    """For each query the k vectors with the highest inner products: query_id, rank (from 1), the key, and score.

    Components are scaled and rounded down to whole numbers first, so scores are exact. Equal scores go by the smaller
    key. Rows with the query's own key are no candidates. Both tables have the same columns; keys are whole numbers.
    Vectors that are null or empty or hold null or non-finite components, and rows without a key, take no part. Repeated
    rows count once; queries with one key and different vectors each get their own k rows. A query with fewer than k
    candidates gets them all, and none gives no row. All vectors must have one length.
    """
    def rows(df: DataFrame) -> DataFrame:
        return whole_vectors(df.where(F.col(key).isNotNull()), [key], vector, scale).select(F.col("row")[key].cast("long").alias("id"), "x")

    smallest = F.dense_rank().over(Window.partitionBy("x").orderBy("id"))
    candidates = settle(_with_cells(rows(vectors).withColumn("_n", smallest).where(F.col("_n") <= k + 1).select("id", "x").dropDuplicates(["x", "id"])), "candidates")
    asked = settle(rows(queries).distinct(), "queries")
    blocks, slices = max(ceil(asked.count() / QUERY_BLOCK), 1), max(ceil(candidates.count() / SLICE), 1)
    deal = lambda n: F.pmod(F.xxhash64("id", "x"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    grid = asked.select(deal(blocks).alias("block"), every(slices).alias("slice"), "id", "x").unionByName(
        candidates.select(every(blocks).alias("block"), deal(slices).alias("slice"), "id", "x", "cells", "width", "slack"), allowMissingColumns=True)
    met = grid.repartition("block", "slice").sortWithinPartitions("block", "slice", F.col("cells").isNotNull())
    found = met.mapInArrow(lambda batches: _search(batches, k), "query_id long, x binary, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "x").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_products(vectors.where(F.col("vec_id") % 50 == 0), vectors)
