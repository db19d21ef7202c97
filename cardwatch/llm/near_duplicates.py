"""Near-duplicate documents by one-permutation MinHash with optimal densification.

A document is the set of its five-word shingles. One hash splits the set into bins, whose smallest
values are the signature; an empty bin borrows from a bin that a fixed random walk finds first. Bands of
the signature are buckets. A first pass links each bucket's members to two hubs, so a bucket of n
documents gives 2n pairs at most. One hub is the member that shares most buckets overall, which in a
group of copies is the text they were made from; the other is drawn anew for each bucket. A second pass
compares all members of a bucket that the first one has left in different components. Both compare the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.components import connected_components, settle
from cardwatch.llm.texts import map_texts
from cardwatch.llm.words import WHITE_SPACE, mix, run_hashes, words

SHINGLE = 5
#: Similar sets share at least 3 of 4 shingles.
NUMERATOR, DENOMINATOR = 3, 4
BINS, ROWS = 128, 4
#: Larger buckets are compared in blocks of about so many shingles.
BLOCK = 1 << 17
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 7)
_WALK = np.random.default_rng(7).integers(0, BINS, (BINS, 1024))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted fingerprints of each text's shingles; a text of one to four words is one shingle."""
    for w in words(texts, WHITE_SPACE, lower=True):
        shingles = run_hashes(w.hashes, SHINGLE)
        for first, last in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True):
            n = last - first
            yield np.unique(shingles[first : last - SHINGLE + 1] if n >= SHINGLE else run_hashes(w.hashes[first:last], n) if n else shingles[:0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest fingerprint of each bin of a sorted, non-empty set."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.append(at[1:], len(shingles)) > at
    values = shingles[np.minimum(at, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        steps = filled[_WALK[empty]]
        donor = _WALK[empty, steps.argmax(axis=1)]
        lost = ~steps.any(axis=1)  # a walk that finds nothing takes the first filled bin
        donor[lost] = filled.argmax()
        values[empty] = values[donor]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    key = np.arange(BINS // ROWS, dtype=np.uint64)
    for column in values.reshape(-1, ROWS).T:
        key = mix(key * np.uint64(0x9FB21C651E98DF25) + column)
    return key.view(np.int64)


def sketch(documents: DataFrame, key: str, text: str) -> DataFrame:
    """key, n_shingles, content (fingerprint of the set, null if empty) and bands."""

    def work(texts: pa.Array) -> list:
        n, content, bands = [], [], []
        for s in shingle_sets(texts):
            n.append(len(s))
            content.append(mix(s).sum().tobytes() + np.bitwise_xor.reduce(mix(s ^ np.uint64(0x5851F42D4C957F2D))).tobytes() if len(s) else None)
            bands.append(band_keys(signature(s)) if len(s) else np.empty(0, np.int64))
        return [pa.array(n, pa.int64()), pa.array(content, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    return map_texts(documents, key, text, [T.StructField("n_shingles", T.LongType()), T.StructField("content", T.BinaryType()),
                                            T.StructField("bands", T.ArrayType(T.LongType()))], work)


def shared_buckets(sets: DataFrame) -> DataFrame:
    """band, id, n and size for each member of a bucket of two or more, from distinct sets with id, n and bands."""
    member = sets.select("id", "n", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return member.join(shared, "band")


def candidate_links(member: DataFrame) -> DataFrame:
    """Pairs a, b to confirm: each bucket's members and its two hubs."""
    weight = member.groupBy("id").agg(F.sum("size").alias("weight"))
    member = member.join(weight, "id")
    hubs = member.groupBy("band").agg(F.max(F.struct("weight", -F.col("id"), "n")).alias("centre"),
                                      F.min(F.struct(F.xxhash64("id", "band").alias("draw"), "id", "n")).alias("drawn"))
    hubs = hubs.select("band", F.explode(F.array(F.struct((-F.col("centre.col2")).alias("id"), "centre.n"), F.struct("drawn.id", "drawn.n"))).alias("hub"))
    pairs = member.join(hubs, "band").where(
        (F.col("id") != F.col("hub.id")) & (F.least("n", "hub.n") * DENOMINATOR >= F.greatest("n", "hub.n") * NUMERATOR))
    return pairs.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def full_sets(ids: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """id and shingles (the whole set) of the documents with these ids."""
    wanted = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(ids.select("id").distinct(), "id")
    return map_texts(wanted, "id", "text", [T.StructField("shingles", T.BinaryType())],
                     lambda texts: [pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())])


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(one) + len(two) - len(np.union1d(one, two))
                keep.append(common * DENOMINATOR >= (len(one) + len(two) - common) * NUMERATOR)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("two")), "b"))
    return both.select("a", "b", "one", "two").mapInArrow(similar, both.select("a", "b").schema)


def component_links(block: pa.Table) -> pa.Table:
    """Links a, b between components with similar members in a block, as few as connect them.

    Members that an earlier link has connected are not compared again. If the block holds two parts, only
    members of different parts are compared.
    """
    component = block["component_id"].to_numpy()
    values, times = np.unique(component, return_counts=True)
    largest = component == values[times.argmax()]
    order = np.argsort(largest, kind="stable")  # members of the largest component need no turn of their own
    component, part = component[order], block["part"].to_numpy()[order]
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
    sets = [sets[i] for i in order]
    n = np.array([len(s) for s in sets])
    ends = np.cumsum(n)
    distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    mark, label, two_parts = np.zeros(len(distinct), np.int32), component.copy(), part.min() < part.max()
    a, b = [], []
    for i in range(len(n) - int(largest.sum())):
        later = slice(i + 1, None)
        wanted = (label[later] != label[i]) & (np.minimum(n[i], n[later]) * DENOMINATOR >= np.maximum(n[i], n[later]) * NUMERATOR)
        if two_parts:
            wanted &= part[later] != part[i]
        if not wanted.any():
            continue
        own = shingle[ends[i] - n[i] : ends[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[shingle[ends[i] :]], ends[i:-1] - ends[i])
        mark[own] = 0
        similar = i + 1 + np.flatnonzero(wanted & (common * DENOMINATOR >= (n[i] + n[later] - common) * NUMERATOR))
        joined, first = np.unique(label[similar], return_index=True)
        a += [component[i]] * len(joined)
        b += component[similar[first]].tolist()
        label[np.isin(label, joined)] = label[i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def remaining_links(member: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """Links a, b between components that still have similar members in a common bucket."""
    member = member.join(found, "id", "left").select("band", "id", "n", F.coalesce("component_id", "id").cast("long").alias("component_id"))
    mixed = member.groupBy("band").agg(
        F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")).where("low < high")
    # buckets with the same members are one
    mixed = mixed.groupBy("low", "high", "size", "shingles", "members").agg(F.min("band").alias("band"))
    mixed = mixed.select("band", F.ceil(F.col("shingles") / BLOCK).cast("int").alias("parts"))
    part = member.join(mixed, "band").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = part.select("id", "band", "component_id", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("id", "band", "component_id", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    return dealt.join(sets, "id").groupBy("band", "one", "two").applyInArrow(component_links, "a long, b long")


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document n_shingles and component_id, the smallest key reachable over similar documents.

    Keys are whole numbers and unique. Documents with equal sets are one set from the start. A document
    without words is alone.
    """
    sketched = settle(sketch(documents, key, text), "sketches")
    sets = sketched.where("content is not null").groupBy("content").agg(
        F.min(key).alias("id"), F.min("n_shingles").alias("n"), F.min("bands").alias("bands"))
    sets = settle(sets, "sets")
    member = settle(shared_buckets(sets), "buckets")
    full = settle(full_sets(member, documents, key, text), "shingles")
    found = settle(connected_components(settle(confirm(candidate_links(member), full), "similar")), "components")
    joined = connected_components(settle(remaining_links(member, found, full), "similar"))
    groups = (sets.select("content", "id").join(found, "id", "left").select("content", F.coalesce("component_id", "id").alias("first"))
              .join(joined.select(F.col("id").alias("first"), "component_id"), "first", "left")
              .select("content", F.coalesce("component_id", "first").alias("component_id")))
    return sketched.join(groups, "content", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates of smaller key, with all of their columns.

    Keys may be null, which counts as the largest, or repeated. Of documents without words, one stays for each
    key, and all that have no key.
    """
    numbered = settle(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = near_duplicate_groups(numbered, "_row", text).join(numbered.select("_row", F.col(key).alias("_key")), "_row")
    by_key = (F.col("n_shingles") == 0) & F.col("_key").isNotNull()
    kept = found.groupBy(F.when(~by_key, F.col("component_id")).alias("group"), F.when(by_key, F.col("_key")).alias("same")).agg(
        F.min(F.struct(F.col("_key").isNull().alias("no_key"), "_key", "_row")).alias("first"))
    return numbered.join(kept.select("first._row"), "_row", "left_semi").select(*documents.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    found = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
