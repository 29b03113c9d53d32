"""Tables rewritten once per micro-batch, versioned by batch id.

A stream job that keeps its own state in ``foreachBatch`` writes the new state of batch
``b`` to ``root/batch=b`` and reads the newest version below ``b``. A retried batch (after a
failure or a restart from the checkpoint) reads the same input version and overwrites the
same output version, so re-applying a batch leaves the state unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a completed version under ``root`` (a ``_SUCCESS`` marker present)."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to a path that does not exist yet."""
    fs, from_path = _fs(spark, source)
    to_path = _fs(spark, target)[1]
    fs.mkdirs(to_path.getParent())
    if not fs.rename(from_path, to_path):
        raise OSError(f"could not move {source} to {target}")


class VersionedTable:
    """State or output table of a stream job, one version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keep_history: bool = False):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keep_history = keep_history

    def _path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def before(self, batch_id: int) -> DataFrame:
        """The newest version written by a batch before ``batch_id`` (empty if none)."""
        older = [v for v in list_versions(self.spark, self.root) if v < batch_id]
        if not older:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(self._path(older[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the version of ``batch_id``; state tables then drop versions two batches old.

        The previous version stays, because a retried ``batch_id`` reads it again. Output
        tables (``keep_history``) keep every version.
        """
        df.write.mode("overwrite").parquet(self._path(batch_id))
        if not self.keep_history:
            fs, _ = _fs(self.spark, self.root)
            for old in list_versions(self.spark, self.root):
                if old < batch_id - 1:
                    fs.delete(_fs(self.spark, self._path(old))[1], True)

    def latest(self) -> DataFrame:
        versions = list_versions(self.spark, self.root)
        if not versions:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(self._path(versions[-1]))

    def all_versions(self) -> DataFrame:
        """Union of every version (for append-style outputs written once per batch)."""
        versions = list_versions(self.spark, self.root)
        if not versions:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(*[self._path(v) for v in versions])
