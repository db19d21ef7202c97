"""Near-duplicate embeddings by an epsilon grid order join.

Each unit vector has an outline: its projection on a few leading principal directions, and the length of what
the projection leaves out. Outlines are unit vectors too, and never further apart than the vectors themselves.
They are sorted by the cells of a grid whose side is the largest distance of a link, and the sorted sequence is
cut into blocks. Two blocks are compared only if their boxes come close enough, and within a pair of blocks the
sequence intervals are halved again and again, leaving out intervals that are provably distant. Only vectors
whose outlines come near another one are then fetched whole and compared exactly, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.components import connected_components, settle

MIN_COSINE = 0.95
#: Principal directions of outlines and, of these, of the grid; vectors they are fitted on. They affect speed alone.
DIRECTIONS, GRID, FIT_VECTORS = 24, 6, 2_000
#: Outlines in a block, whole vectors of one side that a task compares at a time, and the shortest interval.
BLOCK, PART, LEAF = 65_536, 8_192, 512
#: Room for rounding in outlines, which are kept in single precision.
SLACK = 1e-5


def _matrix(vectors) -> np.ndarray:
    """Unit rows in double precision."""
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def outlines(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Projections of unit rows on orthonormal axes, followed by the length of the rest."""
    p = x @ axes.T
    return np.column_stack([p, np.sqrt(np.maximum(1 - (p * p).sum(axis=1), 0))]).astype(np.float32)


def _reach(min_cosine: float) -> float:
    """The largest distance between the outlines of two linked vectors."""
    return sqrt(max(2 - 2 * (min_cosine - SLACK), 0)) + SLACK


def near_intervals(p: np.ndarray, q: np.ndarray, reach: float, a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
    """Pairs of short intervals of two sorted sequences that may hold links; of a sequence with itself, each pair once."""
    one, two = p[a], q[b]
    gap = np.maximum(np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)), 0)
    if float((gap * gap).sum()) > reach * reach:
        return
    n, m = len(one), len(two)
    if max(n, m) <= LEAF:
        yield a, b
        return
    halves = lambda s: [slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)]
    if p is q and a == b:
        first, second = halves(a)
        pairs = [(first, first), (first, second), (second, second)]
    else:
        pairs = [(part, b) for part in halves(a)] if n >= m else [(a, part) for part in halves(b)]
    for pair in pairs:
        yield from near_intervals(p, q, reach, *pair)


def candidates(p: np.ndarray, q: np.ndarray, min_cosine: float) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each two parts of two sorted sequences of outlines, where they start and which rows may have links."""
    for i in range(0, len(p), PART):
        for j in range(i if p is q else 0, len(q), PART):
            one, two = np.zeros(len(p), bool), np.zeros(len(q), bool)
            for a, b in near_intervals(p, q, _reach(min_cosine), slice(i, min(i + PART, len(p))), slice(j, min(j + PART, len(q)))):
                near = p[a] @ q[b].T >= min_cosine - SLACK
                if p is q and a == b:
                    np.fill_diagonal(near, False)
                if near.any():
                    one[a] |= near.any(axis=1)
                    two[b] |= near.any(axis=0)
            if p is q and i == j:
                one |= two
                two[:] = False
            yield i, j, np.flatnonzero(one), np.flatnonzero(two)


class PairJoin:
    """Links between two sequences of unit vectors: their numbers per vector, and edges that connect the same vectors."""

    def __init__(self, ids: list[np.ndarray], copies: list[np.ndarray], x: list[np.ndarray], min_cosine: float) -> None:
        self.ids, self.copies, self.x, self.min_cosine = ids, copies, x, min_cosine
        self.counts = [np.zeros(len(i), np.int64) for i in ids]
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(self, a: slice, b: slice) -> None:
        near = self.x[0][a] @ self.x[1][b].T >= self.min_cosine
        same = self.x[0] is self.x[1] and a == b
        if same:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.counts[0][a] += near @ self.copies[1][b]
        if not same:
            self.counts[1][b] += self.copies[0][a] @ near
        # the smallest column reachable within this leaf stands for its linked vectors
        none = near.shape[1]
        column = np.arange(none)
        while True:
            row = np.where(near, column, none).min(axis=1)
            new = np.minimum(column, np.where(near, row[:, None], none).min(axis=0))
            if (new == column).all():
                break
            column = new
        rows, columns = np.flatnonzero(row < none), np.flatnonzero(near.any(axis=0))
        one, two = self.ids[0][a], self.ids[1][b]
        self.edges += [(one[rows], two[row[rows]]), (two[columns], two[column[columns]])]


def _blocks(vectors: DataFrame, axes: np.ndarray, reach: float, parts: int) -> DataFrame:
    """The vectors' outlines in grid order, cut into blocks with their boxes."""
    width = len(axes) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lines = outlines(_matrix(batch.column(1).to_numpy(zero_copy_only=False)), axes)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(lines), pa.list_(pa.float32())), pa.array(
                    list(np.floor(lines[:, :GRID] / reach).astype(np.int32)), pa.list_(pa.int32()))], names=["id", "line", "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lines = np.empty(0, np.int64), np.empty((0, width), np.float32)
        for batch in batches:
            ids = np.append(ids, batch.column(0).to_numpy())
            lines = np.append(lines, batch.column(1).flatten().to_numpy().reshape(-1, width), axis=0)
            while len(ids) >= BLOCK:
                yield pack(ids[:BLOCK], lines[:BLOCK])
                ids, lines = ids[BLOCK:], lines[BLOCK:]
        if len(ids):
            yield pack(ids, lines)

    def pack(ids: np.ndarray, lines: np.ndarray) -> pa.RecordBatch:
        box = [pa.array([side.astype(np.float64)], pa.list_(pa.float64())) for side in (lines.min(axis=0), lines.max(axis=0))]
        return pa.RecordBatch.from_arrays([pa.array([int(ids[0])]), *box, pa.array([ids.tobytes()]), pa.array([lines.tobytes()])],
                                          names=["block", "low", "high", "ids", "lines"])

    placed = vectors.select("id", "v").mapInArrow(place, "id long, line array<float>, cell array<int>")
    order = [F.col("cell")[i] for i in range(min(GRID, width))]
    return settle(placed.repartitionByRange(parts, *order, "id").sortWithinPartitions(*order, "id").select("id", "line").mapInArrow(
        cut, "block long, low array<double>, high array<double>, ids binary, lines binary"), "blocks")


def _block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs a <= b of blocks whose boxes are within reach; they meet on cells of the first direction."""
    box = blocks.select("block", "low", "high")
    cell = lambda c: F.floor(c / reach)
    one = box.select(F.struct("*").alias("p"), F.explode(F.sequence(cell(F.col("low")[0]), cell(F.col("high")[0]))).alias("cell"))
    two = box.select(F.struct("*").alias("q"), F.explode(F.sequence(cell(F.col("low")[0]) - 1, cell(F.col("high")[0]) + 1)).alias("cell"))
    gaps = F.zip_with(F.zip_with("p.low", "q.high", lambda x, y: x - y), F.zip_with("q.low", "p.high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    square = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g)
    near = one.join(two, "cell").where((F.col("p.block") <= F.col("q.block")) & (square <= reach * reach))
    return near.select(F.col("p.block").alias("a"), F.col("q.block").alias("b")).distinct()


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """For each row n_links (other rows with a cosine of at least min_cosine) and component_id.

    component_id is the smallest key reachable over links. Keys are whole numbers and unique, and vectors
    have one length. Vectors that are null, empty, zero or not finite link with nothing. Equal vectors are
    compared once and counted as often as they occur.
    """
    single = isinstance(vectors.schema[vector].dataType.elementType, T.FloatType)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>" if single else "array<double>").alias("v"))
    good = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    distinct = settle(rows.where(F.coalesce(good, F.lit(False))).groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sample = distinct.orderBy(F.xxhash64("id")).limit(FIT_VECTORS).toPandas()
    if not len(sample):
        return vectors.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    x = _matrix(sample["v"])
    axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][:DIRECTIONS]
    reach = _reach(min_cosine)
    parts = max(ceil(distinct.count() / BLOCK), ceil(2 * sqrt(vectors.sparkSession.sparkContext.defaultParallelism)))
    blocks = _blocks(distinct, axes, reach, parts)

    def screen(pair: pd.DataFrame) -> pd.DataFrame:
        """The vectors of two blocks that may have links, for each two parts of the blocks."""
        ids = [np.frombuffer(i, np.int64) for i in pair["ids"]]
        lines = [np.frombuffer(i, np.float32).reshape(len(n), -1) for i, n in zip(pair["lines"], ids, strict=True)]
        found = [pd.DataFrame({"a": ids[0][i], "b": ids[-1][j], "side": side, "place": at, "id": ids[-side][at]})
                 for i, j, one, two in candidates(lines[0], lines[-1], min_cosine) for side, at in enumerate((one, two))]
        return pd.concat(found)

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["side", "place"])
        sides = [rows for _, rows in pair.groupby("side")]
        ids, copies = ([s[c].to_numpy(np.int64) for s in sides] for c in ("id", "copies"))
        x = [_matrix(s["v"]) for s in sides]
        lines = [outlines(v, axes) for v in x]
        work = PairJoin([ids[0], ids[-1]], [copies[0], copies[-1]], [x[0], x[-1]], min_cosine)
        for a, b in near_intervals(lines[0], lines[-1], reach, slice(0, len(ids[0])), slice(0, len(ids[-1]))):
            work.compare(a, b)
        parts = [pd.DataFrame({"a": i, "b": i, "n": n})[n > 0] for i, n in zip(work.ids, work.counts, strict=True)]
        parts += [pd.DataFrame({"a": a, "b": b, "n": 0}) for a, b in work.edges]
        return pd.concat(parts).groupby(["a", "b"], as_index=False)["n"].sum()

    pairs = _block_pairs(blocks, reach)
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    near = settle(sides.join(blocks.drop("low", "high"), "block").groupBy("a", "b").applyInPandas(
        lambda pair: screen(pair), "a long, b long, side int, place int, id long"), "candidates")
    found = settle(near.join(distinct, "id").groupBy("a", "b").applyInPandas(lambda pair: compare(pair), "a long, b long, n long"), "links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = distinct.join(links, "id", "left").join(connected_components(found.select("a", "b")), "id", "left").select(
        "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(groups, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's links to others, its group, and whether it is the one to keep."""
    found = similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
