"""Watching the payment stream for cards used in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.bursts import MAX_GAP_MINUTES, card_bursts
from cardwatch.streaming import messages as msg
from cardwatch.streaming import runner

#: A card number written as a JSON string or integer.
CARD_FIELD = r'"cc_num"\s*:\s*(?:"|-?\d+\s*[,}])'


def payment_times(messages: DataFrame) -> DataFrame:
    """``cc_num, trans_time, trans_num, merchant`` of the messages that name a card, a payment and its time."""
    rows = msg.decoded(messages.filter(F.col("value").cast("string").rlike(CARD_FIELD)))
    return rows.select("cc_num", F.col("event_time").alias("trans_time"), "trans_num", "merchant").dropna(
        subset=["cc_num", "trans_time", "trans_num"])


def watch_bursts(messages: DataFrame, seen: str, checkpoint: str, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Reads what the topic holds and returns all bursts so far.

    The payments' times are kept in the folder ``seen`` and not in the
    stream's memory, so a message may be late by any time, and a restart on
    the same checkpoint continues unfinished bursts.
    """
    runner.to_parquet(payment_times(messages), seen, checkpoint)
    return card_bursts(messages.sparkSession.read.parquet(seen), max_gap_minutes)
