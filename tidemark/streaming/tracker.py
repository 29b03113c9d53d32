"""The log watermark carried across micro-batches.

A streaming reader's watermark here follows the archive's arrival ticks rather than Spark's
own per-batch watermark, so a stream run gives exactly the lateness of the batch jobs. Each
micro-batch holds whole ticks. The state carried between batches is small: each declared
partition's last cell (its last tick and running maximum event time), the stream's first
input tick, the last tick evaluated and the watermark reached so far. A batch is evaluated from the
tick after that one, so partitions that fall idle between two batches let the watermark go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.watermarks import is_late, tick_watermarks
from tidemark.session import materialize
from tidemark.streaming.state import VersionedTable


SCALARS = "first_tick bigint, last_tick bigint, watermark_ms bigint"


class TickWatermarkTracker:
    """Per-batch watermark and lateness for rows with ``part_col``, ``tick`` and ``event_ms``."""

    def __init__(self, spark: SparkSession, root: str, partitions: DataFrame, *, delay_ms: int, idle_ticks: int,
                 part_col: str = "log_partition"):
        self.spark = spark
        self.partitions = partitions
        self.delay_ms = delay_ms
        self.idle_ticks = idle_ticks
        self.part_col = part_col
        self.reached: int | None = None
        self.cells = VersionedTable(spark, f"{root}/cells", f"{part_col} bigint, tick bigint, max_ms bigint")
        self.scalars = VersionedTable(spark, f"{root}/scalars", SCALARS)

    def step(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Rows with ``watermark_ms`` and ``is_late``, and the batch's ``tick, watermark_ms`` table."""
        p = self.part_col
        batch = materialize(
            rows.groupBy(F.col(p).cast("bigint").alias(p), F.col("tick").cast("bigint").alias("tick")).agg(
                F.max("event_ms").alias("max_ms")
            )
        )
        prev = self.scalars.before(batch_id).first()
        span = batch.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi"), F.min(F.when(F.col("max_ms").isNotNull(), F.col("tick"))).alias("f")).first()
        first = prev["first_tick"] if prev is not None and prev["first_tick"] is not None else span["f"]
        carry = prev["watermark_ms"] if prev is not None else None
        last = prev["last_tick"] if prev is not None else None
        start = span["lo"] if last is None or span["lo"] is None else min(span["lo"], last + 1)
        combined = batch.unionByName(self.cells.before(batch_id))
        if first is None:
            wm = batch.select("tick").distinct().withColumn("watermark_ms", F.lit(carry).cast("bigint"))
        else:
            wm = tick_watermarks(
                combined, self.partitions, delay_ms=self.delay_ms, idle_ticks=self.idle_ticks,
                query_ticks=batch.select("tick"), first_tick=first, from_tick=start, carry_ms=carry, part_col=p,
            ).select("tick", "watermark_ms")
        wm = materialize(wm)
        reached = wm.agg(F.max("watermark_ms")).first()[0]
        self.cells.write(
            combined.where(F.col("max_ms").isNotNull()).groupBy(p).agg(F.max("tick").alias("tick"), F.max("max_ms").alias("max_ms")),
            batch_id,
        )
        self.reached = reached if reached is not None else carry
        self.scalars.write(
            self.spark.createDataFrame([(first, span["hi"] if span["hi"] is not None else last, self.reached)], SCALARS), batch_id
        )
        marked = rows.join(wm, "tick", "left").withColumn("is_late", is_late(F.col("event_ms"), F.col("watermark_ms")))
        return marked, wm

    def final_watermark(self) -> int | None:
        """The watermark reached by the latest batch (kept in memory after a step, else read back)."""
        if self.reached is not None:
            return self.reached
        row = self.scalars.latest().first()
        return None if row is None else row["watermark_ms"]
