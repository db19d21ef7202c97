"""What a payment's card did before it, and where card data may have been taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import compose_trans_time, haversine_km
from cardwatch.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension
from cardwatch.operators.keyed import last_in_file_order

DAY = 86_400


def current_payments(history: DataFrame) -> DataFrame:
    """Each payment of the history once, as last exported, with its time; those without a card or a time drop out.

    ``history`` comes from ``read_history(..., with_order=True)``.
    """
    rows = last_in_file_order(history, ["trans_num"]).withColumn("trans_time", compose_trans_time("trans_date", "trans_time"))
    return rows.filter(F.col("cc_num").isNotNull() & F.col("trans_time").isNotNull()).drop("_file", "_row")


def card_behaviour(payments: DataFrame) -> DataFrame:
    """Recent payments and spending, time and distance since the last payment, and whether the merchant is new.

    Only strictly earlier payments of the same card count. ``n_day`` and
    ``amt_day`` cover the 24 hours before; a missing amount adds nothing.

    A busy card may hold a large share of all payments, so no window spans a
    whole card: payments are looked at by card and day, next to those of the
    day before. What lies further back is looked up among each day's first and
    last payments, and among those that no earlier one at their merchant has
    ruled out yet.
    """
    at = F.unix_timestamp("trans_time")
    rows = payments.select("trans_num", "cc_num", "trans_time", "merchant", "amt", "merch_lat", "merch_long",
                           at.alias("_at"), F.floor(at / DAY).alias("_day"))
    # the next day's windows also see each payment's time and amount, in a row that is no payment of its own
    own = F.col("_later") == 0
    shown = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_later")).select(
        "cc_num", (F.col("_day") + F.col("_later")).alias("_day"), "_at", "amt", "_later",
        *[F.when(own, F.col(c)).alias(c) for c in ("trans_num", "trans_time", "merchant", "merch_lat", "merch_long")])
    same_day = Window.partitionBy("cc_num", "_day").orderBy("_at")
    last_day = same_day.rangeBetween(-DAY, -1)
    recent = shown.withColumns({
        "n_day": F.count(F.lit(1)).over(last_day),
        "amt_day": F.coalesce(F.sum(F.nanvl("amt", F.lit(0.0))).over(last_day), F.lit(0.0)),
        "_ends_day": F.col("_at") == F.max("_at").over(same_day.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    # in a step of its own: what a window aggregates is computed before the shuffle, and would travel beside its columns
    place = F.struct("_at", "trans_num", "merch_lat", "merch_long")
    recent = recent.withColumn("_last", F.max(F.when(own, place)).over(same_day.rangeBetween(Window.unboundedPreceding, -1))).filter(own)

    # a card's first and last payments of all days meet; the others stay with their day, which spreads busy cards out
    inner = F.col("_last").isNotNull() & ~F.col("_ends_day")
    earlier = Window.partitionBy("cc_num", "_inner_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = (recent.withColumn("_inner_day", F.when(inner, F.col("_day")))
             .withColumn("_last", F.coalesce("_last", F.max(place).over(earlier)))
             .select("trans_num", "cc_num", "trans_time", "merchant", "n_day", "amt_day", "_at", "_day", "_inner_day",
                     (F.col("_at") - F.col("_last")["_at"]).alias("secs_since_last"),
                     haversine_km(F.col("_last")["merch_lat"], F.col("_last")["merch_long"], "merch_lat", "merch_long").alias("km_from_last"))
             .withColumn("_maybe_new", F.col("_at") == F.min("_at").over(Window.partitionBy("cc_num", "_inner_day", "merchant"))))
    visits = Window.partitionBy("cc_num", "merchant", F.when(~F.col("_maybe_new"), F.col("_day")))
    return found.select("trans_num", "cc_num", "trans_time", "n_day", "amt_day", "secs_since_last", "km_from_last",
                        (F.col("_maybe_new") & (F.col("_at") == F.min("_at").over(visits))).alias("new_merchant"))


def common_purchase_points(payments: DataFrame, days: int = 30, max_frauds: int | None = None) -> DataFrame:
    """For each merchant, how many cards paid there, and how many of those had their first fraud within ``days`` after.

    Payments at or after a card's first fraud say nothing about where its
    data was taken and are left out, as are fraudulent ones. ``max_frauds``,
    if known, is at least the number of fraudulent payments; while it is
    small, the defrauded cards need not be counted before they are joined.
    """
    # by merchant first, so that both sides of the join need the same columns and Spark prepares the payments once
    first_fraud = (payments.filter("is_fraud = 1").groupBy("cc_num", "merchant").agg(F.min("trans_time").alias("_fraud"))
                   .groupBy("cc_num").agg(F.min("_fraud").alias("_fraud")))
    few = max_frauds is not None and max_frauds <= DEFAULT_BROADCAST_ROWS
    visits = join_dimension(payments.filter("is_fraud = 0").select("cc_num", "merchant", "trans_time"), first_fraud, "cc_num", "left",
                            dim_rows=max_frauds if few else None)
    visits = visits.filter(F.col("_fraud").isNull() | (F.col("trans_time") < F.col("_fraud")))
    soon = F.coalesce(F.unix_timestamp("_fraud") - F.unix_timestamp("trans_time") <= days * DAY, F.lit(False))
    cards = visits.groupBy("merchant", "cc_num").agg(F.max(soon).alias("_soon"))
    return (cards.groupBy("merchant").agg(F.count(F.lit(1)).alias("n_cards"), F.count_if("_soon").alias("n_defrauded"))
            .withColumn("rate", F.col("n_defrauded") / F.col("n_cards")))
