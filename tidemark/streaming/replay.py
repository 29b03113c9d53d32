"""Replaying an archived topic as a file stream in arrival order.

The archive is cut into consecutive arrival segments (whole 200 ms ticks never straddle two
segments) and each segment is written by as many tasks as hold its records. The stream runs once
per segment and takes all its files as one micro-batch, so segments are read in the order a
consumer of the topic would see them.

Every micro-batch costs some seconds for its jobs and state, however little it reads. Segments
therefore hold a number of records, not a span of time: a quiet topic archived over months takes
no more of them than a busy one of the same size.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms

#: About how many records a segment holds at most; its state and shuffles fit a small cluster.
SEGMENT_RECORDS = 5_000_000


def arrival_segments(records: DataFrame, time_col: str, seconds: int | None = None, tick_ms: int = 200) -> Iterator[DataFrame]:
    """``records`` in arrival order, cut into segments of about equally many records, at least two.

    With ``seconds`` they are cut every so many seconds (rounded up to whole ticks) from the first
    record instead. Each segment is a plain time range, which a Parquet scan prunes by row group.
    Segments without records are left out.
    """
    starts = _even_starts(records, time_col, tick_ms) if seconds is None else _timed_starts(records, time_col, seconds, tick_ms)
    for start, end in zip(starts, [*starts, None][1:], strict=True):
        segment = records.where(F.col(time_col) >= F.timestamp_millis(F.lit(start)))
        yield segment if end is None else segment.where(F.col(time_col) < F.timestamp_millis(F.lit(end)))


def _even_starts(records: DataFrame, time_col: str, tick_ms: int) -> list[int]:
    count = max(2, -(-records.count() // SEGMENT_RECORDS))
    cuts = F.percentile_approx(epoch_ms(time_col), [i / count for i in range(count)], 100 * count)
    return sorted({ms - ms % tick_ms for ms in records.agg(cuts).first()[0] or []})


def _timed_starts(records: DataFrame, time_col: str, seconds: int, tick_ms: int) -> list[int]:
    span = -(-seconds * 1000 // tick_ms) * tick_ms
    first = records.agg(epoch_ms(F.min(time_col))).first()[0]
    if first is None:
        return []
    first -= first % tick_ms
    found = records.select(F.floor((epoch_ms(time_col) - first) / span).alias("n")).distinct()
    return sorted(first + n * span for (n,) in found.collect() if n is not None)


def read_segments(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Stream the segments staged so far; those already in the checkpoint are not read again."""
    return (
        spark.readStream.schema(f"{schema}, segment int")
        .parquet(out_dir)
        .drop("segment")
    )

