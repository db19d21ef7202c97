"""Bursts: runs of payments on one card with short gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_GAP_MINUTES = 60


def card_bursts(payments: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """``cc_num, started_at, ended_at, n_payments, n_merchants`` of each run of two or more different payments.

    ``payments`` holds ``cc_num, trans_time, trans_num, merchant``; its order
    and repeated rows change nothing. Payments in one slot as long as the
    greatest gap always belong together, so only one row per card and slot
    is put in order. A busy card's payments are never gathered in one task.
    """
    gap = max_gap_minutes * 60_000_000
    rows = payments.withColumn("_slot", F.floor(F.unix_micros("trans_time") / gap))
    slots = rows.groupBy("cc_num", "_slot").agg(F.min("trans_time").alias("first"), F.max("trans_time").alias("last"))
    card = Window.partitionBy("cc_num").orderBy("_slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(card))
    slots = slots.withColumn("_start", F.when(F.coalesce(apart > gap, F.lit(True)), F.col("first")))
    slots = slots.select("cc_num", "_slot", F.max("_start").over(card).alias("started_at"))
    return rows.join(slots, ["cc_num", "_slot"]).groupBy("cc_num", "started_at").agg(
        F.max("trans_time").alias("ended_at"), F.count_distinct("trans_num").alias("n_payments"),
        F.count_distinct("merchant").alias("n_merchants")).filter("n_payments > 1")
