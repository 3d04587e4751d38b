"""Event-time helpers on epoch seconds. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Event times at or above this are millisecond values sent by mistake.
MILLIS_THRESHOLD = 100_000_000_000


def window_start(ts: Column, size_s: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_s`` seconds."""
    return ts - F.pmod(ts, F.lit(size_s))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(ts / F.lit(86400)).cast("int"))


def epoch_seconds(t: Column) -> Column:
    """Whole epoch seconds of a timestamp, fraction dropped."""
    return F.unix_seconds(t)
