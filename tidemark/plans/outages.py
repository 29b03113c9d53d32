"""Bursts of held-up records after a partition was silent.

Records are reduced to short intervals of arrival before anything is ordered, so the ordered
steps grow with time and partitions, not with the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms, from_epoch_ms
from tidemark.sources.logs import TOPIC_TABLES, read_table, stored_records

SILENCE_MS = 10_000
BEHIND_MS = 5_000
STEP_MS = 1_000
_MINUTE_MS = 60_000
_PARTITION = ["topic", "log_partition"]


def _bucket(ms: str, width: int):
    return F.floor(F.col(ms) / width)


def _silences(records: DataFrame) -> DataFrame:
    """Pauses of at least ``SILENCE_MS`` between two records stored one after the other."""
    busy = records.groupBy(*_PARTITION, _bucket("stored", SILENCE_MS).alias("_b")).agg(F.min("stored").alias("resumed"), F.max("stored").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*_PARTITION).orderBy("_b"))
    return busy.select(*_PARTITION, before.alias("silent"), "resumed").where(F.col("resumed") - F.col("silent") >= SILENCE_MS)


def outage_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and silence, the burst of records from that time that arrived right after it.

    A burst holds the records created during the silence and stored more than 5 s later, up to the
    first step of more than 1 s between arrivals. Ordinary lulls hold nothing up and give no row.
    """
    topics = [read_table(spark, tables_dir, table).select(
        F.lit(topic).alias("topic"), "log_partition", "log_offset", epoch_ms("create_ts").alias("created"), epoch_ms("append_ts").alias("stored")
    ) for topic, table in TOPIC_TABLES.items()]
    silences = topics[0].unionByName(topics[1]).where("stored IS NOT NULL").transform(_silences)
    minutes = silences.withColumn("_minute", F.explode(F.sequence(_bucket("silent", _MINUTE_MS), _bucket("resumed", _MINUTE_MS))))
    behind = [stored_records(t.where(F.col("stored") - F.col("created") > BEHIND_MS)) for t in topics]
    held = behind[0].unionByName(behind[1]).withColumn("_minute", _bucket("created", _MINUTE_MS)).join(minutes, [*_PARTITION, "_minute"])
    held = held.where("stored >= resumed AND created >= silent AND created < resumed")

    seconds = held.groupBy(*_PARTITION, "silent", "resumed", _bucket("stored", STEP_MS).alias("_s")).agg(
        F.min("stored").alias("start"), F.max("stored").alias("end"), F.count("*").alias("records"), F.max(F.col("stored") - F.col("created")).alias("behind")
    )
    in_order = Window.partitionBy(*_PARTITION, "silent").orderBy("_s")
    step = F.col("start") - F.coalesce(F.lag("end").over(in_order), "resumed")
    unbroken = seconds.withColumn("_step", step).withColumn("_longest", F.max("_step").over(in_order)).where(F.col("_longest") <= STEP_MS)
    return unbroken.groupBy(*_PARTITION, from_epoch_ms("silent").alias("silent_from")).agg(
        from_epoch_ms(F.min("start")).alias("burst_start"), from_epoch_ms(F.max("end")).alias("burst_end"),
        F.sum("records").alias("records"), F.max("behind").alias("max_behind_ms"),
    )


OUTAGE_BURSTS_SQL = """
WITH r AS (
  SELECT DISTINCT 'web-clicks' AS topic, log_partition, log_offset, create_ts, append_ts FROM click_log
  UNION ALL
  SELECT DISTINCT 'shop-orders', log_partition, log_offset, create_ts, append_ts FROM order_log
),
g AS (SELECT *, lag(append_ts) OVER (PARTITION BY topic, log_partition ORDER BY append_ts, log_offset) AS silent_from FROM r),
s AS (SELECT topic, log_partition, silent_from, append_ts AS resumed_at FROM g WHERE append_ts - silent_from >= INTERVAL 10 SECONDS),
h AS (
  SELECT s.*, r.append_ts, epoch_ms(r.append_ts) - epoch_ms(r.create_ts) AS behind
  FROM s JOIN r USING (topic, log_partition)
  WHERE r.append_ts >= resumed_at AND create_ts >= silent_from AND create_ts < resumed_at AND r.append_ts - create_ts > INTERVAL 5 SECONDS
),
st AS (SELECT *, append_ts - coalesce(lag(append_ts) OVER w, resumed_at) AS step FROM h WINDOW w AS (PARTITION BY topic, log_partition, silent_from ORDER BY append_ts)),
b AS (SELECT *, max(step) OVER (PARTITION BY topic, log_partition, silent_from ORDER BY append_ts) AS longest FROM st)
SELECT topic, log_partition, silent_from, min(append_ts) AS burst_start, max(append_ts) AS burst_end, count(*) AS records, max(behind) AS max_behind_ms
FROM b WHERE longest <= INTERVAL 1 SECOND GROUP BY ALL
"""
