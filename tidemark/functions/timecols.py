"""Conversions between timestamps and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(col) -> Column:
    """Epoch milliseconds of a timestamp column (NULL stays NULL)."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def from_epoch_ms(col) -> Column:
    """Timestamp from epoch milliseconds."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def floor_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def truncate_ts(ts, unit_ms: int) -> Column:
    """Timestamp rounded down to a whole epoch-aligned unit, independent of the session time zone."""
    return from_epoch_ms(floor_ms(epoch_ms(ts), unit_ms))


def tick_of(ts, period_ms: int) -> Column:
    """Arrival tick: ``floor(epoch ms / period)``."""
    return F.floor(epoch_ms(ts) / F.lit(period_ms)).cast("bigint")
