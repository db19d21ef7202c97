"""Positions in a global order without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import shared_root


def _ranged(df: DataFrame, group: str, order: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    shared_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(partitions, F.col(group), *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))


def running_sums(df: DataFrame, group: str, order: Sequence[Column], columns: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """Replaces each column by its sum over all rows of the ``group`` up to and including this one.

    Spread over tasks in the same way as :func:`ordered_index`.
    """
    ranged = _ranged(df, group, order, partitions)
    totals = ranged.groupBy("_part", group).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", group, *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    local = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.sum(c).over(local) for c in columns}
    out = ranged.withColumns(sums).join(F.broadcast(offsets), ["_part", group])
    return out.withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).select(*df.columns)


def ordered_index(df: DataFrame, group: str, order: Sequence[Column], partitions: int | None = None,
                  name: str = "idx") -> DataFrame:
    """Adds a 0-based, gap-free position of each row within its ``group`` under ``order``.

    ``order`` must be total within a group. Rows are range-partitioned on
    (group, order), so a large group spreads over many tasks; each task
    numbers its own rows, and a table with one row per (task, group) gives
    the offset of each task's first row. That table is bounded by the
    number of partitions times the groups a partition spans, so it is
    broadcast. The ranged rows are checkpointed to the shared checkpoint
    folder, so both uses see one split even if an executor is lost.
    """
    ranged = _ranged(df, group, order, partitions)
    counts = ranged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part", group).orderBy(*order)
    out = (ranged.withColumn("_local", F.row_number().over(local))
                 .join(F.broadcast(offsets), ["_part", group])
                 .withColumn(name, (F.col("_offset") + F.col("_local") - 1).cast("int"))
                 .drop("_part", "_local", "_offset"))
    return out
