"""Comparison of a labelled export with the messages of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is compared, and the name of each finding.
COMPARED = {"cc_num": "card_differs", "event_time": "time_differs", "category": "category_differs",
            "merchant": "merchant_differs", "amt": "amt_differs"}


def reconcile(exported: DataFrame, published: DataFrame, corrected: DataFrame) -> DataFrame:
    """One row per payment that only one side has, or whose values differ.

    ``exported`` has one row per ``trans_num``; ``published`` may have several
    messages, of which one with the exported value is enough. Both carry the
    columns of COMPARED. Exported payments listed in ``corrected`` correct
    older history, were never meant for the topic, and give no row.
    """
    values = F.struct(*COMPARED)
    both = (published.filter(F.col("trans_num").isNotNull()).select("trans_num", values.alias("_sent"))
            .join(exported.select("trans_num", values.alias("_exported")), "trans_num", "full"))
    same = [F.col("_sent")[c].eqNullSafe(F.col("_exported")[c]).alias(c) for c in COMPARED]
    rows = both.select("trans_num", F.col("_sent").isNotNull().alias("_on_topic"), F.col("_exported").isNotNull().alias("_in_export"), *same)
    # the corrected payments join the same grouping instead of a join of their own; those that neither side has get no finding
    known = corrected.filter(F.col("trans_num").isNotNull()).select("trans_num", F.lit(True).alias("_corrected"))
    rows = rows.unionByName(known, allowMissingColumns=True)
    sides = rows.groupBy("trans_num").agg(*[F.bool_or(c).alias(c) for c in rows.columns if c != "trans_num"])
    all_same = F.lit(True)
    for c in COMPARED:
        all_same = all_same & F.col(c)
    not_published = F.when(F.col("_corrected").isNull(), "not_published")
    finding = F.when(~F.col("_in_export"), "not_exported").when(~F.col("_on_topic"), not_published).when(~all_same, "differs")
    found = sides.withColumn("finding", finding).filter(F.col("finding").isNotNull())
    return found.select("trans_num", "finding", *[F.when(F.col("finding") == "differs", ~F.col(c)).alias(name) for c, name in COMPARED.items()])
