"""Shared inputs of the jobs: typed tables, arrival order and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms

# Arrival order of stored records: broker time, then partition and offset.
ARRIVAL = ["append_ts", "log_partition", "log_offset"]
# Event-time order with ties broken by arrival.
EVENT_THEN_ARRIVAL = ["event_time", *ARRIVAL]

# Arrival tick: a streaming reader emits a watermark every 200 ms, here measured in broker time.
TICK_MS = 200
# Width of the time buckets used to parallelise ordered scans within a key. One second keeps
# even a key holding a tenth of all rows to a sortable slice per task at large scale.
SEQUENCE_BUCKET_MS = 1_000


def time_bucket(col: str, width_ms: int = SEQUENCE_BUCKET_MS) -> Column:
    """Integer bucket of a timestamp column, monotone in time."""
    return F.floor(epoch_ms(col) / F.lit(width_ms)).cast("bigint")


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; other characters are kept as they are."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
