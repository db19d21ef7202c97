"""Date, age and distance expressions.

All are built from native Spark functions so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one payment timestamp layout: two-digit fields, no fraction, no zone.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"

# The exported birth date layout, an ISO instant with an offset such as
# 1958-10-12T00:00:00.000+05:30.
DOB_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
DOB_FORM = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d:\d\d\z"

# Mean earth radius in kilometres used by the distance feature.
EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: str | Column) -> Column:
    """Read text strictly as ``yyyy-MM-dd HH:mm:ss``; NULL when it does not fit."""
    return F.try_to_timestamp(_col(text), F.lit(TIMESTAMP_PATTERN))


def trans_day(trans_date: str | Column = "trans_date") -> Column:
    """The text before the first 'T' (the whole text if there is none).

    The offset that follows is dropped, not applied, and the date is not
    validated here.
    """
    return F.substring_index(_col(trans_date), "T", 1)


def compose_trans_time(trans_date: str | Column = "trans_date",
                       trans_time: str | Column = "trans_time") -> Column:
    """Payment instant from the exported date text and a time of day."""
    return strict_timestamp(F.concat(trans_day(trans_date), F.lit(" "), _col(trans_time)))


def parse_event_time(trans_date: str | Column = "trans_date",
                     trans_time: str | Column = "trans_time") -> Column:
    """Payment instant of a message: a full timestamp, else date plus time of day."""
    return F.coalesce(strict_timestamp(trans_time), compose_trans_time(trans_date, trans_time))


def parse_dob(dob: str | Column = "dob") -> Column:
    """The instant named by an exported birth date; NULL for any other form."""
    return F.when(_col(dob).rlike(DOB_FORM), F.try_to_timestamp(_col(dob), F.lit(DOB_PATTERN)))


def as_of_date(as_of: str | dt.date | None) -> Column:
    """A literal date, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(dt.date.fromisoformat(str(as_of)))


def customer_age(dob_ts: str | Column = "dob", as_of: str | dt.date | None = None) -> Column:
    """Whole 365-day years from the UTC date of birth to ``as_of``.

    Truncated toward zero, so a birth date after ``as_of`` gives zero or a
    negative number. This is not calendar age.
    """
    days = F.datediff(as_of_date(as_of), F.to_date(_col(dob_ts)))
    return (days / F.lit(365)).cast("int")


def haversine_km(lat1: str | Column, long1: str | Column,
                 lat2: str | Column, long2: str | Column, scale: int | None = 2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``h`` is clamped at 1 so rounding can never take ``asin`` out of its
    domain; NULL coordinates give NULL. Rounded half-up to ``scale`` places.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    lam1, lam2 = F.radians(_col(long1)), F.radians(_col(long2))
    h = (F.pow(F.sin((phi2 - phi1) / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin((lam2 - lam1) / 2), 2))
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    km = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))
    return km if scale is None else F.round(km, scale)


def is_nan_or_null(c: str | Column) -> Column:
    """True when a double is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)
