"""Time arithmetic for candles and month partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start_millis(millis: Column, width_seconds: int | Column) -> Column:
    """Start of the epoch-aligned tumbling window holding ``millis``.

    ``millis - pmod(millis, width*1000)``: a floor, so times before the epoch
    also fall into the window that contains them.
    """
    width_ms = (F.lit(width_seconds) if isinstance(width_seconds, int)
                else width_seconds).cast("bigint") * F.lit(1000)
    return millis - F.pmod(millis, width_ms)


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    return F.timestamp_millis(millis)


def timestamp_to_millis(ts: Column) -> Column:
    """A timestamp to whole epoch milliseconds, truncating microseconds."""
    return F.unix_millis(ts)


def yyyymm(ts: Column) -> Column:
    """Month partition value ``year*100 + month`` (session time zone UTC)."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")
