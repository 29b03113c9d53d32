"""Live topics through Spark's Kafka source and sink, in the archive layout the jobs read.

Spark's Kafka rows (``key, value, topic, partition, offset, timestamp, timestampType,
headers``) are mapped to ``log_partition, log_offset, record_key, payload, create_ts,
append_ts, headers``, so every job in :mod:`tidemark.plans` and :mod:`tidemark.streaming` runs
unchanged on a live topic. The connector must be on the classpath
(``spark-sql-kafka-0-10``); :func:`kafka_available` tells whether it is.

Kafka keeps one timestamp per record. With ``CreateTime`` (type 0) it is the producer's event
time, and the arrival time is taken as the time the micro-batch reads the record. With
``LogAppendTime`` (type 1) it is the broker's time, and the producer's time must travel in a
header. The writer therefore puts the event time in an ``event_time`` header (Spark's Kafka
sink does not set record timestamps), and the reader prefers that header when present.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TIME_HEADER = "event_time"


def kafka_available(spark: SparkSession) -> bool:
    """True when Spark's Kafka connector is on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def starting_offsets(topic: str, offsets: DataFrame | None = None, default: str = "earliest") -> str:
    """The ``startingOffsets`` option: ``earliest``, ``latest`` or per-partition offsets.

    ``offsets`` holds ``log_partition, committed_offset`` (for example from
    :func:`tidemark.plans.positions.committed_offsets`). It has one row per partition of the
    topic, so collecting it is bounded by the topic's configuration.
    """
    if offsets is None:
        return default
    rows = offsets.select("log_partition", "committed_offset").collect()
    return json.dumps({topic: {str(r["log_partition"]): int(r["committed_offset"]) for r in rows}})


def _header_value(name: str) -> Column:
    matches = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.when(F.size(matches) > 0, matches[0]["value"].cast("string"))


def to_archive_layout(kafka_rows: DataFrame) -> DataFrame:
    """Kafka rows as archive rows (works on batch and streaming DataFrames)."""
    has_headers = "headers" in kafka_rows.columns
    header_time = _header_value(EVENT_TIME_HEADER) if has_headers else F.lit(None).cast("string")
    producer_time = F.coalesce(
        F.timestamp_millis(F.expr("try_cast(_header_time AS BIGINT)")),
        F.when(F.col("timestampType") == 0, F.col("timestamp")),
    )
    broker_time = F.when(F.col("timestampType") == 1, F.col("timestamp")).otherwise(F.current_timestamp())
    headers = (
        F.transform(F.col("headers"), lambda h: F.struct(h["key"].alias("hkey"), h["value"].cast("string").alias("hvalue")))
        if has_headers
        else F.array().cast("array<struct<hkey:string,hvalue:string>>")
    )
    return kafka_rows.withColumn("_header_time", header_time).select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        producer_time.alias("create_ts"),
        broker_time.alias("append_ts"),
        headers.alias("headers"),
    )


def read_topic(
    spark: SparkSession, servers: str, topic: str, *, starting: str = "earliest", streaming: bool = True,
    max_offsets_per_trigger: int | None = None, options: dict | None = None,
) -> DataFrame:
    """A topic as archive rows, read as a stream (default) or as a bounded batch."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return to_archive_layout(reader.load())


def to_kafka_records(df: DataFrame, key: Column, value: Column, event_time: Column | None = None) -> DataFrame:
    """Rows as Kafka records: key, JSON value and the event time in a header (epoch ms text)."""
    out = df.select(key.cast("string").alias("key"), value.cast("string").alias("value"), *(
        [F.array(F.struct(F.lit(EVENT_TIME_HEADER).alias("key"),
                          F.unix_millis(event_time).cast("string").cast("binary").alias("value"))).alias("headers")]
        if event_time is not None else []
    ))
    return out


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write Kafka records (batch, or a stream when ``checkpoint`` is given; at least once)."""
    if records.isStreaming:
        return (
            records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
