"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US
DAY_US = 24 * HOUR_US


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware datetime."""
    return F.lit(timestamp.isoformat()).cast("timestamp")


def time_bucket(timestamp: Column | str, interval_us: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(interval_us)), F.lit(interval_us)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_US).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def utc_period(timestamp: Column | str) -> Column:
    """Return the UTC month as `yyyyMM`, used to partition the call tables."""
    day = utc_date(timestamp)
    return F.lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")
