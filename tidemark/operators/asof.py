"""As-of join: for every row, the latest fact of its key up to the row's time.

Rows and facts of a key are ordered together within time buckets, each in its own task, and the
last fact of every bucket is carried on to the buckets after it. A key that holds a large share of
all rows is thus split by time, and only one narrow row per key and bucket is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms

BUCKET_MS = 60_000


def _all_known(columns: list[str]) -> Column:
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull()
    return condition


def latest_as_of(rows: DataFrame, facts: DataFrame, keys: list[str], time: str, ties: list[str], values: dict[str, str], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``rows`` with the ``values`` of the newest fact whose time is not after their own.

    Both sides have the ``keys`` and the ``time`` column; ``ties`` order facts of one time, the
    greatest counting. ``values`` maps columns of ``facts`` to their names in the result, which
    are NULL where no fact is early enough. Rows and facts without a time or key match nothing.
    """
    columns = rows.columns
    known = F.struct(*[F.col(c).alias(name) for c, name in values.items()])
    order = F.struct(F.col(time).alias("t"), F.lit(0).alias("side"), *[F.col(c).alias(f"tie{i}") for i, c in enumerate(ties)])
    bucket = F.floor(epoch_ms(time) / bucket_ms).cast("bigint").alias("_b")
    right = facts.where(_all_known([*keys, time])).select(*keys, bucket, order.alias("_at"), known.alias("_fact"))
    after = F.struct(F.col(time).alias("t"), F.lit(1).alias("side"))
    left = rows.select(*keys, bucket, after.alias("_after"), F.struct(*columns).alias("_row"))
    at = F.coalesce("_at", F.struct("_after.t", "_after.side", *[F.lit(None).cast(facts.schema[c].dataType).alias(f"tie{i}") for i, c in enumerate(ties)]))
    both = right.unionByName(left, allowMissingColumns=True).withColumn("_at", at).drop("_after")

    last = both.groupBy(*keys, "_b").agg(F.max_by("_fact", F.when(F.col("_fact").isNotNull(), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_kb"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy(*keys, "_b").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_fact", F.last("_fact", ignorenulls=True).over(within)).where("_row IS NOT NULL")
    same = F.col("_b").eqNullSafe(F.col("_kb"))
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_k{i}"))
    joined = found.join(carried, same, "left").withColumn("_fact", F.when(_all_known([*keys, "_at.t"]), F.coalesce("_fact", "_carried")))
    return joined.select("_row.*", *[F.col("_fact").getField(name).alias(name) for name in values.values()])
