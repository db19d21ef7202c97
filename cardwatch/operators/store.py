"""Keyed views over the append-only payment stores.

The stores are never compacted: every load or stream run appends rows
tagged with ``write_id`` and ``batch_id``. Reading them as keyed tables
means keeping, per ``(cc_num, trans_time)``, the row of the newest write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import compose_trans_time
from cardwatch.operators.keyed import STORE_KEY, latest_per_key, store_order
from cardwatch.schemas import STORED_PAYMENT_SCHEMA

STORED_COLUMNS = STORED_PAYMENT_SCHEMA.fieldNames()


def keyed_store(stored: DataFrame) -> DataFrame:
    """One stored table as a keyed table: the last-written row per key.

    Rows with a NULL card or time are rejects and are not returned. Rows
    equal in key, write, batch and payment id are repeats of one write, so
    any of them may be kept; no other column is read to choose.
    """
    return latest_per_key(stored.select(*STORED_COLUMNS), STORE_KEY, store_order())


def upsert_by_key(fraud: DataFrame, non_fraud: DataFrame) -> DataFrame:
    """Both stored tables read as keyed tables, with ``source`` naming each.

    Each table is keyed on its own; a key present in both is returned once
    from each.
    """
    return (keyed_store(fraud).withColumn("source", F.lit("fraud"))
            .unionByName(keyed_store(non_fraud).withColumn("source", F.lit("non_fraud")))
            .select("source", *STORED_COLUMNS))


def label_only_training_set(fraud: DataFrame, non_fraud: DataFrame,
                            origins: tuple[str, ...] | None = ("label",)) -> DataFrame:
    """Training input: labelled rows only, latest per key in each table.

    ``origins=None`` keeps model predictions too, which is how retraining
    on the model's own output works.
    """
    def prep(df: DataFrame) -> DataFrame:
        df = df.select(*STORED_COLUMNS)
        if origins is not None:
            df = df.filter(F.col("origin").isin(*origins))
        return keyed_store(df)

    return (prep(fraud).withColumn("source", F.lit("fraud"))
            .unionByName(prep(non_fraud).withColumn("source", F.lit("non_fraud"))))


def union_labelled(fraud: DataFrame, non_fraud: DataFrame) -> DataFrame:
    """UNION ALL by name of the two stored tables, as stored."""
    cols = ["cc_num", "category", "merchant", "distance", "amt", "age", "is_fraud"]
    return (fraud.select(F.lit("fraud").alias("source"), *cols)
            .unionByName(non_fraud.select(F.lit("non_fraud").alias("source"), *cols)))


def card_history(keyed: DataFrame) -> DataFrame:
    """Each card's stored payments newest first, with a gap-free ``recency_rank``.

    Ordered by ``trans_time`` descending, then ``trans_num``, then ``source``.
    A single busy card can hold a large share of all payments, so the rank
    is not computed in one window over the whole card. Keys are unique per
    table, so one (card, day) holds at most two rows per second of the day:
    the rank inside a day is a bounded window, and the rows of later days
    come from a per-(card, day) count table whose window per card is
    bounded by the number of days.
    """
    rows = (keyed.select("cc_num", "trans_time", "trans_num", "source")
                 .withColumn("_day", F.to_date("trans_time")))
    day = Window.partitionBy("cc_num", "_day")
    in_day = day.orderBy(F.col("trans_time").desc(), F.col("trans_num").asc(), F.col("source").asc())
    # The rank and the day's row count come from one window, and the per-day
    # table is taken from the first row of each day, so both uses share the
    # same shuffle of the keyed rows.
    ranked = (rows.withColumn("_rank_in_day", F.row_number().over(in_day))
                  .withColumn("_n_day", F.count(F.lit(1)).over(day)))
    later_days = Window.partitionBy("cc_num").orderBy(F.col("_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (ranked.filter(F.col("_rank_in_day") == 1)
                     .select("cc_num", "_day",
                             F.coalesce(F.sum("_n_day").over(later_days), F.lit(0)).alias("_before")))
    return (ranked.join(offsets, ["cc_num", "_day"])
            .select("cc_num", (F.col("_before") + F.col("_rank_in_day")).cast("int").alias("recency_rank"),
                    "trans_time", "trans_num", "source"))


def label_conflicts(fraud: DataFrame, non_fraud: DataFrame) -> DataFrame:
    """Keys stored in both tables, and which table holds the newer write."""
    f = keyed_store(fraud).select(*STORE_KEY, F.col("trans_num").alias("fraud_trans_num"),
                                  F.col("write_id").alias("fraud_write_id"),
                                  F.col("batch_id").alias("_fb"))
    n = keyed_store(non_fraud).select(*STORE_KEY, F.col("trans_num").alias("non_fraud_trans_num"),
                                      F.col("write_id").alias("non_fraud_write_id"),
                                      F.col("batch_id").alias("_nb"))
    fw = F.struct(F.col("fraud_write_id"), F.col("_fb"))
    nw = F.struct(F.col("non_fraud_write_id"), F.col("_nb"))
    newer = (F.when(fw > nw, F.lit("fraud")).when(fw < nw, F.lit("non_fraud")).otherwise(F.lit("tie")))
    return (f.join(n, STORE_KEY)
            .select(*STORE_KEY, "fraud_trans_num", "non_fraud_trans_num",
                    "fraud_write_id", "non_fraud_write_id", newer.alias("newer")))


def same_second_collisions(history: DataFrame) -> DataFrame:
    """Distinct payments on one card in the same second.

    The store key (card, time) would collapse them into the one with the
    greatest ``trans_num``.
    """
    rows = (history.select("cc_num", "trans_num",
                           compose_trans_time("trans_date", "trans_time").alias("trans_time"))
                   .filter(F.col("cc_num").isNotNull() & F.col("trans_time").isNotNull()))
    return (rows.groupBy("cc_num", "trans_time")
                .agg(F.count_distinct("trans_num").alias("n_payments"),
                     F.max("trans_num").alias("kept_trans_num"))
                .filter(F.col("n_payments") >= 2))
