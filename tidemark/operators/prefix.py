"""Running aggregates over an ordered key, computed in parallel chunks.

A running aggregate over a whole table ordered by one key would run in a single task. These
helpers split the key range into chunks: each chunk is scanned in its own task, and only
the per-chunk totals (one row per chunk) pass through a single ordered window. The result
equals an unpartitioned running aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame, order_col: str, value_col: str, out_col: str, keys=(), chunk: int = 1 << 14, inclusive: bool = True
) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows up to this one in ``order_col`` order, per ``keys``.

    With ``inclusive`` false only strictly earlier rows count (``order_col`` must then be
    unique per key). NULL values are ignored; the result is NULL until a non-NULL value has
    been seen. ``order_col`` must be an integer column (ticks, offsets, seconds).
    """
    keys = list(keys)
    with_chunk = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)).cast("bigint"))
    totals = with_chunk.groupBy(*keys, "_chunk").agg(F.max(value_col).alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", F.max("_chunk_max").over(before)).drop("_chunk_max")
    upto = 0 if inclusive else -1
    within = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upto)
    return (
        with_chunk.join(carry, on=[*keys, "_chunk"], how="left")
        .withColumn(out_col, F.greatest(F.max(value_col).over(within), F.col("_carry")))
        .drop("_chunk", "_carry")
    )


def running_count_before(df: DataFrame, order_col: str, count_col: str, out_col: str, keys=(), chunk: int = 1 << 14) -> DataFrame:
    """Add ``out_col``: sum of ``count_col`` over rows with a smaller ``order_col`` (exclusive prefix sum)."""
    keys = list(keys)
    with_chunk = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)).cast("bigint"))
    totals = with_chunk.groupBy(*keys, "_chunk").agg(F.sum(count_col).alias("_chunk_sum"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0))).drop("_chunk_sum")
    within = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_chunk.join(carry, on=[*keys, "_chunk"], how="left")
        .withColumn(out_col, F.coalesce(F.sum(count_col).over(within), F.lit(0)) + F.col("_carry"))
        .drop("_chunk", "_carry")
    )
