"""The mapping between Kafka rows and the archive layout (no broker needed).

The Kafka-shaped rows below are made up for the test.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from tidemark.plans.ingest import decode_clicks
from tidemark.sources.kafka import kafka_available, starting_offsets, to_archive_layout, to_kafka_records

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, "
    "headers array<struct<key:string,value:binary>>"
)
T0 = datetime.datetime(2025, 11, 3, 8, 0, 0, tzinfo=datetime.timezone.utc)


def test_kafka_rows_become_archive_rows(spark):
    header = [("event_time", str(int(T0.timestamp() * 1000) - 4000).encode())]
    rows = [
        (b"7", b'{"click_id":"a","user_id":7,"url":"/x"}', "web-clicks", 2, 10, T0, 0, []),
        (b"8", b'{"click_id":"b","user_id":8,"url":"/y"}', "web-clicks", 2, 11, T0, 1, header),
    ]
    archive = to_archive_layout(spark.createDataFrame(rows, KAFKA_SCHEMA))
    got = {r.log_offset: r for r in archive.collect()}
    assert got[10].create_ts.timestamp() == T0.timestamp() and got[10].record_key == "7"
    assert got[11].create_ts.timestamp() == T0.timestamp() - 4 and got[11].append_ts.timestamp() == T0.timestamp()
    assert got[11].headers[0].hkey == "event_time"
    clicks = {r.click_id: r.user_id for r in decode_clicks(archive).collect()}
    assert clicks == {"a": 7, "b": 8}


def test_written_records_carry_event_time(spark):
    df = spark.createDataFrame([(7, "/x", T0)], "user_id int, url string, event_time timestamp")
    records = to_kafka_records(df, F.col("user_id"), F.to_json(F.struct("user_id", "url")), F.col("event_time"))
    back = to_archive_layout(
        records.select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
            F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
            F.lit(1).alias("timestampType"), "headers",
        )
    ).first()
    assert back.create_ts.timestamp() == T0.timestamp() and back.payload == '{"user_id":7,"url":"/x"}'


def test_starting_offsets(spark):
    assert starting_offsets("web-clicks") == "earliest"
    offsets = spark.createDataFrame([(0, 15), (1, 20)], "log_partition long, committed_offset long")
    assert json.loads(starting_offsets("web-clicks", offsets)) == {"web-clicks": {"0": 15, "1": 20}}
    assert kafka_available(spark) in (True, False)
