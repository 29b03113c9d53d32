"""Global positions (0-based ranks) without funnelling a table through one task.

A ``row_number()`` over a window with no partition runs in a single task. Here Spark samples
ranges of the full sort order, so each task gets about as many rows as any other, whatever the
sort keys hold: thousands of rows that share one second are split by the keys after it. Tasks
number their rows, and one small row per task tells where each of them starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

# monotonically_increasing_id() holds the row's number within its task in the lower 33 bits.
_ROW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: list[str], out_col: str = "position", keys=()) -> DataFrame:
    """Add ``out_col``: 0-based rank by ``order`` (per ``keys``), with no gaps.

    ``order`` must be total for the ranks to be repeatable. The numbered rows are written once,
    since other ranges could be sampled if they were computed again.
    """
    keys = list(keys)
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    numbered = materialize(
        ranged.withColumns({"_part": F.spark_partition_id(), "_nth": F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))}), "positions"
    )
    parts = numbered.groupBy(*keys, "_part").agg(F.count("*").alias("_n"), F.min("_nth").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*keys, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return numbered.join(starts, [*keys, "_part"]).withColumn(out_col, F.col("_nth") + F.col("_start")).drop("_part", "_nth", "_start")
