"""Intermediate tables in the shared folder, and connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import work_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that a lost executor costs no recomputation."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """id and component_id (the smallest id reachable) for every id in links, whose columns are a and b.

    Large-star and small-star steps alternate until the links are stars around each component's smallest
    id. Each step takes a minimum per id, which is pre-aggregated, and joins it back; a chain of n links
    takes about log n rounds. Links from an id to itself are allowed.
    """
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    edges = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = settle(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(small.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return ids.join(edges.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left").select(
                "id", F.coalesce("root", "id").alias("component_id"))
        state = now
    raise RuntimeError(f"the links have not settled after {max_rounds} rounds")
