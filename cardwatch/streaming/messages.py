"""Stateless transformations of the message stream.

Each works on a streaming or a batch DataFrame alike, so the scoring job
and the batch reports share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import haversine_km, is_nan_or_null, parse_event_time
from cardwatch.functions.json import decode_payments
from cardwatch.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension

ENRICHED_COLUMNS = ["partition", "offset", "cc_num", "trans_num", "trans_time", "category", "merchant",
                    "amt", "merch_lat", "merch_long", "distance", "age"]


def decoded(messages: DataFrame) -> DataFrame:
    """Payment fields of each message plus ``valid_json`` and the parsed ``event_time``.

    Any label the message carries is not decoded, so it can never reach
    the model. The broker's time is kept as ``broker_time``.
    """
    keep = ["partition", "offset"]
    if "timestamp" in messages.columns:
        messages, keep = messages.withColumnRenamed("timestamp", "broker_time"), [*keep, "broker_time"]
    return decode_payments(messages, keep=tuple(keep)).withColumn("event_time", parse_event_time("trans_date", "trans_time"))


def joined(decoded_messages: DataFrame, dimension: DataFrame, how: str = "inner",
           max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS, dim_rows: int | None = None) -> DataFrame:
    """Messages joined to the ``cc_num, age, lat, long`` dimension.

    A stream-static join keeps no state across micro-batches.
    """
    keep = ["cc_num", "age", "lat", "long", "_known"]
    dim = dimension.select(*[c for c in keep if c in dimension.columns])
    return join_dimension(decoded_messages, dim, "cc_num", how=how,
                          max_broadcast_rows=max_broadcast_rows, dim_rows=dim_rows)


def enriched(decoded_messages: DataFrame, dimension: DataFrame, **kw) -> DataFrame:
    """Messages of known cards with payment time, age and home distance."""
    rows = joined(decoded_messages, dimension, **kw)
    return (rows.withColumn("distance", haversine_km("lat", "long", "merch_lat", "merch_long"))
                .withColumn("trans_time", F.col("event_time")))


def scorable(enriched_messages: DataFrame) -> DataFrame:
    """Enriched messages the model can score: a time and valid numbers."""
    ok = (F.col("trans_time").isNotNull() & ~is_nan_or_null("amt") & ~is_nan_or_null("distance")
          & F.col("age").isNotNull())
    return enriched_messages.filter(ok)


def rejects(decoded_messages: DataFrame, dimension: DataFrame, **kw) -> DataFrame:
    """Messages that cannot be scored, with the first reason that rules each out."""
    rows = joined(decoded_messages, dimension.withColumn("_known", F.lit(True)), how="left", **kw)
    reason = (F.when(~F.col("valid_json"), F.lit("bad_json"))
               .when(F.col("cc_num").isNull() | F.col("_known").isNull(), F.lit("unknown_card"))
               .when(F.col("event_time").isNull(), F.lit("bad_time"))
               .when(is_nan_or_null("amt") | is_nan_or_null("merch_lat") | is_nan_or_null("merch_long")
                     | F.col("lat").isNull() | F.col("long").isNull() | F.col("age").isNull(),
                     F.lit("bad_number")))
    return rows.select("partition", "offset", reason.alias("reason")).filter(F.col("reason").isNotNull())
