"""Topic archives: one row per stored record, as a broker keeps them.

An archive table has ``log_partition, log_offset, record_key, payload, create_ts, append_ts,
headers``. The same stored record may appear more than once as identical rows (a re-copied
segment); ``(log_partition, log_offset)`` identifies a stored record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLICK_TOPIC = "web-clicks"
ORDER_TOPIC = "shop-orders"

# Archive table name per topic.
TOPIC_TABLES = {CLICK_TOPIC: "click_log", ORDER_TOPIC: "order_log"}

RECORD_ID = ["log_partition", "log_offset"]
# Arrival order of stored records: broker time, then partition and offset.
ARRIVAL_ORDER = ["append_ts", "log_partition", "log_offset"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stored_records(log: DataFrame) -> DataFrame:
    """One row per stored record: identical repeated rows of the same offset collapse.

    Rows sharing ``(log_partition, log_offset)`` are copies, so which one survives does
    not matter. The aggregation is partial on the map side, so repeated segments shrink
    before the shuffle.
    """
    return log.dropDuplicates(RECORD_ID)


def read_log(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """The archive of ``topic`` with one row per stored record."""
    return stored_records(read_table(spark, base_dir, TOPIC_TABLES[topic]))


def declared_partitions(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Declared partitions of a topic (including those that never received a record)."""
    parts = read_table(spark, base_dir, "log_partitions")
    return (
        parts.where(F.col("topic") == F.lit(topic))
        .select("log_partition", "start_offset", "created_ts")
        .dropDuplicates(["log_partition"])
    )


def both_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored records of both topics with a ``topic`` column."""
    clicks = read_log(spark, base_dir, CLICK_TOPIC).withColumn("topic", F.lit(CLICK_TOPIC))
    orders = read_log(spark, base_dir, ORDER_TOPIC).withColumn("topic", F.lit(ORDER_TOPIC))
    return clicks.unionByName(orders)
