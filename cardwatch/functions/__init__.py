"""Column expressions shared by the batch and streaming jobs."""

from cardwatch.functions.columns import (
    TIMESTAMP_PATTERN,
    compose_trans_time,
    customer_age,
    haversine_km,
    parse_dob,
    parse_event_time,
    strict_timestamp,
    trans_day,
)
from cardwatch.functions.json import decode_payments, encode_json

__all__ = [
    "TIMESTAMP_PATTERN",
    "compose_trans_time",
    "customer_age",
    "haversine_km",
    "parse_dob",
    "strict_timestamp",
    "trans_day",
    "decode_payments",
    "encode_json",
]
