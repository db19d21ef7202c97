"""Benchmark passages in training texts, found by a broadcast set of word windows.

Each benchmark item is cut into windows of ten words; an item with fewer is one window. The windows'
fingerprints are broadcast in shards of bounded size, one at a time, and every document is scanned once per shard.
A fingerprint that matches is confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import settle
from cardwatch.llm.texts import keep_texts
from cardwatch.llm.words import NOT_ALPHANUMERIC, Words, run_hashes, words

WINDOW = 10
#: Windows in one broadcast shard; a larger benchmark takes several scans.
SHARD_WINDOWS = 1_000_000
_FILTER_BITS = 22


class WindowSet:
    """Fingerprints of benchmark windows by length, with their words and items."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, set[str]] = {}
        by_size: dict[int, set[int]] = {}
        for r in rows:
            self.items.setdefault(bytes(r["window"]), set()).update([r["item"]] if r["item"] is not None else [])
            by_size.setdefault(r["size"], set()).add(r["hash"] % 2**64)
        self.sizes = {n: np.array(sorted(x), np.uint64) for n, x in by_size.items()}
        self.masks = {}
        for n, x in self.sizes.items():
            self.masks[n] = np.zeros(1 << _FILTER_BITS, bool)
            self.masks[n][x >> np.uint64(64 - _FILTER_BITS)] = True

    def scan(self, w: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in an occurrence of a window, and the items found in each text."""
        change, found = np.zeros(len(w.hashes) + 1, np.int64), {}
        for size, wanted in self.sizes.items():
            hashes = run_hashes(w.hashes, size)
            at = np.flatnonzero(self.masks[size][hashes >> np.uint64(64 - _FILTER_BITS)])
            at = at[wanted[np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)] == hashes[at]]
            text = np.searchsorted(w.bounds, at, "right") - 1
            whole = at + size <= w.bounds[text + 1]
            for i, t in zip(at[whole].tolist(), text[whole].tolist(), strict=True):
                items = self.items.get(b" ".join(w.word(j) for j in range(i, i + size)))
                if items is not None:
                    change[i] += 1
                    change[i + size] -= 1
                    found.setdefault(t, set()).update(items)
        return np.cumsum(change[:-1]) > 0, found


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Columns hash, size, window (its words) and item for each distinct window of the benchmark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                rows = []
                for t, (first, last) in enumerate(zip(w.bounds[:-1], w.bounds[1:], strict=True)):
                    size = int(min(WINDOW, last - first))
                    if size:
                        own = run_hashes(w.hashes[first:last], size).view(np.int64).tolist()
                        name = batch.column(0)[w.first_text + t].as_py()
                        rows += [(h, size, b" ".join(w.word(j) for j in range(first + i, first + i + size)), name)
                                 for i, h in enumerate(own)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.binary(), pa.string()))],
                    names=["hash", "size", "window", "item"])

    return (benchmark.select(F.col(item).cast("string"), F.col(text).cast("string"))
            .mapInArrow(run, "hash long, size int, window binary, item string").distinct())


def _shards(benchmark: DataFrame, item: str, text: str, shard_windows: int) -> Iterator[tuple[Broadcast, bool]]:
    """Each shard of the benchmark's windows, broadcast, and whether it is the last. A shard goes when the next one comes."""
    windows = settle(benchmark_windows(benchmark, item, text), "windows")
    n = windows.count() // shard_windows + 1
    for k in range(n):
        shard = benchmark.sparkSession.sparkContext.broadcast(
            WindowSet((windows if n == 1 else windows.where(F.pmod("hash", F.lit(n)) == k)).collect()))
        yield shard, k == n - 1
        shard.unpersist()


def _scan(documents: DataFrame, shard: Broadcast) -> DataFrame:
    """Adds a shard's hits to documents with the columns key, text, hits (a bit for each word), items, n_words and n_hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, items = batch.column(2), [set(x) for x in batch.column(3).to_pylist()]
            hits, n_words, n_hit = [], [], []
            for w in words(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                hit, found = shard.value.scan(w)
                for t, names in found.items():
                    items[w.first_text + t] |= names
                for t, (first, last) in enumerate(zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True)):
                    own, old = np.packbits(hit[first:last]), before[w.first_text + t]
                    if old.is_valid:
                        own |= np.frombuffer(old.as_py(), np.uint8)
                    hits.append(own.tobytes())
                    n_words.append(last - first)
                    n_hit.append(int(np.bitwise_count(own).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hits, pa.binary()), pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                 pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())], names=batch.schema.names)

    return documents.mapInArrow(run, documents.schema)


def find_contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", shard_windows: int = SHARD_WINDOWS) -> DataFrame:
    """For each document: n_words, n_hit (words inside a benchmark window) and items (sorted ids found).

    A null or empty text has no words. Items with equal texts are all reported; an item without an id
    marks words but is not listed. An empty benchmark hits nothing.
    """
    count = F.lit(0).cast("long")
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.lit(None).cast("binary").alias("hits"),
                            F.array().cast("array<string>").alias("items"), count.alias("n_words"), count.alias("n_hit"))
    for shard, last in _shards(benchmark, item, item_text, shard_windows):
        rows = _scan(rows, shard)
        if not last:
            rows = settle(rows, "scanned")
    return rows.select(F.col("key").alias(key), "n_words", "n_hit", "items")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", shard_windows: int = SHARD_WINDOWS) -> DataFrame:
    """The documents in which no benchmark window occurs, with all of their columns."""

    def keep(shard: Broadcast, texts: pa.Array) -> np.ndarray:
        clean = np.ones(len(texts), bool)
        for w in words(texts, NOT_ALPHANUMERIC, lower=True):
            hit = np.flatnonzero(shard.value.scan(w)[0])
            clean[w.first_text + np.searchsorted(w.bounds, hit, "right") - 1] = False
        return clean

    for shard, last in _shards(benchmark, item, item_text, shard_windows):
        documents = keep_texts(documents, text, partial(keep, shard))
        if not last:
            documents = settle(documents, "scanned")
    return documents


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found in it."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
