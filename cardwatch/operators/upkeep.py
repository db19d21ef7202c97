"""Changes to stored payments: true labels in place of predictions, and one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.enrich import store_name
from cardwatch.operators.keyed import STORE_KEY, last_in_file_order, latest_per_key, store_order


def arrived_labels(history: DataFrame) -> DataFrame:
    """``trans_num, label``: the last row of each payment, in file order, that is labelled 0 or 1.

    ``history`` comes from ``read_history(..., with_order=True)``.
    """
    labelled = history.filter(F.col("trans_num").isNotNull() & F.col("is_fraud").isin(0.0, 1.0))
    return last_in_file_order(labelled.select("trans_num", "is_fraud", "_file", "_row"), ["trans_num"]).select(
        "trans_num", F.col("is_fraud").alias("label"))


def refuted_or_confirmed(stored: DataFrame, labels: DataFrame) -> DataFrame:
    """The stored predictions whose label has arrived."""
    return stored.filter(F.col("origin") == "model").join(labels, "trans_num", "left_semi")


def with_labels(stored: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored rows in which every prediction with an arrived label takes that label, its store and origin ``label``."""
    known = (F.col("origin") == "model") & F.col("label").isNotNull()
    rows = stored.join(labels, "trans_num", "left")
    return (rows.withColumn("store", F.when(known, store_name("label")).otherwise(F.col("store")))
                .withColumn("is_fraud", F.when(known, F.col("label")).otherwise(F.col("is_fraud")))
                .withColumn("origin", F.when(known, F.lit("label")).otherwise(F.col("origin")))
                .select(*stored.columns))


def without_superseded(stored: DataFrame) -> DataFrame:
    """The last-written row per store, key and origin; rows without a key drop out.

    One row is kept for each origin, so that a newer prediction does not
    remove the label that training reads.
    """
    return latest_per_key(stored, ["store", *STORE_KEY, "origin"], store_order())


def without_key(stored: DataFrame) -> DataFrame:
    """Rows that have no card or no payment time, which no keyed read returns."""
    return stored.filter(F.col("cc_num").isNull() | F.col("trans_time").isNull())
