"""Event-time window assignment: tumbling, hopping and cumulating windows.

Windows are ``[start, end)``, aligned to the Unix epoch in UTC, and work on millisecond
instants. Each function adds ``window_start``, ``window_end`` and ``window_time``
(``window_end - 1 ms``, the time attribute of the window) and drops rows whose time is
NULL. Assignment is a projection (tumble) or a bounded explode (hop, cumulate) inside one
code-generated stage; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms, floor_ms, from_epoch_ms

_UNITS_MS = {
    "millisecond": 1, "milliseconds": 1, "ms": 1,
    "second": 1000, "seconds": 1000, "s": 1000,
    "minute": 60_000, "minutes": 60_000, "min": 60_000,
    "hour": 3_600_000, "hours": 3_600_000, "h": 3_600_000,
    "day": 86_400_000, "days": 86_400_000,
}


def duration_ms(duration) -> int:
    """Milliseconds of ``duration``: an int (ms) or text such as '5 seconds' or '1 minute'."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.strip().split()
    return int(float(amount) * _UNITS_MS[unit.lower()])


def _bounds(df: DataFrame, start_ms: Column, size_ms: int) -> DataFrame:
    return (
        df.withColumn("window_start", from_epoch_ms(start_ms))
        .withColumn("window_end", from_epoch_ms(start_ms + F.lit(size_ms)))
        .withColumn("window_time", from_epoch_ms(start_ms + F.lit(size_ms - 1)))
    )


def tumble(df: DataFrame, time_col: str, size) -> DataFrame:
    """One row per input row: the tumbling window of ``size`` holding its time."""
    size_ms = duration_ms(size)
    t = epoch_ms(time_col)
    return _bounds(df.where(F.col(time_col).isNotNull()), floor_ms(t, size_ms), size_ms)


def hop(df: DataFrame, time_col: str, size, slide) -> DataFrame:
    """``size / slide`` rows per input row: every hopping window holding its time."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if size_ms % slide_ms:
        raise ValueError("hop size must be a multiple of the slide")
    t = epoch_ms(time_col)
    last_start = floor_ms(t, slide_ms)
    starts = F.sequence(last_start - F.lit(size_ms - slide_ms), last_start, F.lit(slide_ms))
    exploded = df.where(F.col(time_col).isNotNull()).withColumn("_start_ms", F.explode(starts))
    return _bounds(exploded, F.col("_start_ms"), size_ms).drop("_start_ms")


def cumulate(df: DataFrame, time_col: str, size, step) -> DataFrame:
    """Cumulating windows: start fixed at the ``size`` boundary, ends growing by ``step``.

    An event gets one row per end from the first ``step`` boundary after it up to
    ``start + size``: ``size / step`` rows at the start of the period, down to one.
    """
    size_ms, step_ms = duration_ms(size), duration_ms(step)
    if size_ms % step_ms:
        raise ValueError("cumulate size must be a multiple of the step")
    t = epoch_ms(time_col)
    start = floor_ms(t, size_ms)
    ends = F.sequence(floor_ms(t, step_ms) + F.lit(step_ms), start + F.lit(size_ms), F.lit(step_ms))
    exploded = (
        df.where(F.col(time_col).isNotNull())
        .withColumn("_start_ms", start)
        .withColumn("_end_ms", F.explode(ends))
    )
    return (
        exploded.withColumn("window_start", from_epoch_ms(F.col("_start_ms")))
        .withColumn("window_end", from_epoch_ms(F.col("_end_ms")))
        .withColumn("window_time", from_epoch_ms(F.col("_end_ms") - F.lit(1)))
        .drop("_start_ms", "_end_ms")
    )
