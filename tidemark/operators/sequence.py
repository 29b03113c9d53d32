"""Per-key sequences in event-time order: previous values, deltas, first and last rows.

Hot keys are the risk here (one user or product may hold a large share of all rows), so no
operator sends all rows of a key to one task:

* ``lag_by_key`` orders rows within (key, time bucket) groups in parallel and stitches the
  buckets together through a small per-bucket table of last values.
* ``first_by_key`` / ``last_by_key`` are ``min_by`` / ``max_by`` aggregates, which combine
  partially on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lag_by_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, str],
    bucket: Column,
) -> DataFrame:
    """Add, for each ``value -> previous`` pair in ``values``, the value of the preceding row of the key.

    Rows of a key are ordered by ``order`` (a total order; break ties explicitly). The first
    row of a key gets NULL. ``bucket`` is an integer function of the leading order column
    that never decreases along the order, e.g. the event-time minute.
    """
    src = list(values)
    with_bucket = df.withColumn("_b", bucket)
    inner = Window.partitionBy(*keys, "_b").orderBy(*order)
    staged = with_bucket.withColumn("_rn", F.row_number().over(inner))
    for v, prev in values.items():
        staged = staged.withColumn(prev, F.lag(v, 1).over(inner))

    last_in_bucket = with_bucket.groupBy(*keys, "_b").agg(
        F.max_by(F.struct(*[F.col(v) for v in src]), F.struct(*[F.col(o) for o in order])).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    carry = last_in_bucket.select(*keys, "_b", F.lag("_last", 1).over(across).alias("_carry"))

    # Only each bucket's first row needs the carried value.
    firsts = staged.where(F.col("_rn") == 1).join(carry, on=[*keys, "_b"], how="left")
    for v, prev in values.items():
        firsts = firsts.withColumn(prev, F.col("_carry").getField(v))
    firsts = firsts.drop("_carry")
    rest = staged.where(F.col("_rn") > 1)
    return rest.unionByName(firsts).drop("_b", "_rn")


def _pick(df: DataFrame, keys: list[str], order: list, columns: list[str], how) -> DataFrame:
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[o if isinstance(o, Column) else F.col(o) for o in order])
    picked = df.groupBy(*keys).agg(how(row, rank).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in columns if c not in keys])


def first_by_key(df: DataFrame, keys: list[str], order: list, columns: list[str]) -> DataFrame:
    """One row per key: the row with the least ``order``, with ``columns``."""
    return _pick(df, keys, order, columns, F.min_by)


def last_by_key(df: DataFrame, keys: list[str], order: list, columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order``, with ``columns``."""
    return _pick(df, keys, order, columns, F.max_by)
