"""Result tables that a stream updates by key, storing only what changed in each batch.

A batch adds its changed rows under ``changes/batch=n``; a reader takes the newest row per key.
Once the changes hold as many rows as the table they are merged into a new base. What is written
over the life of a stream thus grows with its changes, and a batch never rewrites a table much
larger than what changed since the last merge. A batch that runs again after a failure replaces
its own folder, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.streaming.state import list_versions


class ChangeTable:
    """A table with one row per key, kept up to date by the batches of one stream."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str]):
        self.spark, self.schema, self.keys = spark, schema, keys
        self.changes, self.bases = f"{root}/changes", f"{root}/base"

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Store a batch's changed rows, whole and at most one per key.

        Earlier batches are complete when a new one runs, so only they are merged.
        """
        self._merge_before(batch_id)
        rows = changed.select(*self.spark.createDataFrame([], self.schema).columns)
        rows.write.mode("overwrite").parquet(f"{self.changes}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest row of every key, as of the start of batch ``before`` if given."""
        base, batches = self._parts(before)
        rows = self._read(f"{self.bases}/batch={base}", -1) if base is not None else self.spark.createDataFrame([], f"{self.schema}, _batch bigint")
        for batch in batches:
            rows = rows.unionByName(self._read(f"{self.changes}/batch={batch}", batch))
        newest = Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        return rows.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").drop("_nth", "_batch")

    def _read(self, path: str, batch: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).withColumn("_batch", F.lit(batch).cast("bigint"))

    def _parts(self, before: int | None) -> tuple[int | None, list[int]]:
        """The newest base that may be read, and the batches to apply to it."""
        known = lambda root: [v for v in list_versions(self.spark, root) if before is None or v < before]
        base = max(known(self.bases), default=None)
        return base, [v for v in known(self.changes) if base is None or v > base]

    def _merge_before(self, batch_id: int) -> None:
        base, batches = self._parts(batch_id)
        if len(batches) < 2:
            return
        stored = self.spark.read.schema(self.schema).parquet(f"{self.bases}/batch={base}").count() if base is not None else 0
        changed = self.spark.read.schema(self.schema).parquet(*(f"{self.changes}/batch={b}" for b in batches)).count()
        if changed >= stored:
            self.read(batch_id).write.mode("overwrite").parquet(f"{self.bases}/batch={batches[-1]}")
