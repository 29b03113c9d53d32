"""Stream runs (stopped and restarted from their checkpoint) end with the batch results."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from tidemark.plans import copies, ingest, lateness, orders
from tidemark.streaming import jobs
from tidemark.streaming import replay as replaying
from tests.conftest import assert_same_rows
from tidemark.session import work_dir
from tidemark.sources.logs import read_table
from tidemark.streaming.changes import ChangeTable
from tidemark.streaming.replay import arrival_segments, read_segments
from tidemark.streaming.tracker import TickWatermarkTracker

CASES = [
    (jobs.click_archive_stream_copy, ingest.CLICK_INGEST_SQL),
    (jobs.first_order_per_customer_stream, orders.FIRST_ORDER_PER_CUSTOMER_SQL),
    (jobs.latest_order_per_customer_stream, orders.LATEST_ORDER_PER_CUSTOMER_SQL),
    (jobs.order_counts_5s_updating_stream, orders.ORDER_COUNTS_5S_UPDATING_SQL),
    (jobs.order_counts_5s_final, lateness.ORDER_COUNTS_5S_FINAL_SQL),
    (jobs.orders_per_second_delta_stream, lateness.ORDERS_PER_SECOND_DELTA_STREAM_SQL),
    (jobs.order_cumulate_counts_stream, lateness.ORDER_CUMULATE_COUNTS_STREAM_SQL),
    (jobs.product_price_change_stream, lateness.PRODUCT_PRICE_CHANGE_STREAM_SQL),
    (jobs.late_vs_total_stream, copies.LATE_VS_TOTAL_SQL),
    (jobs.click_time_sort_stream, lateness.CLICK_TIME_SORT_SQL),
    (jobs.click_current_watermark_stream, lateness.CLICK_CURRENT_WATERMARK_SQL),
    (jobs.order_upsert_latest_stream, orders.ORDER_UPSERT_LATEST_SQL),
]


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir, segment_seconds=45), sql, small_dir)


def test_quarantine_holds_exactly_the_late_clicks(spark, small_dir):
    counts, quarantine = jobs.click_counts_with_late_quarantine_stream(spark, small_dir, segment_seconds=45)
    assert_same_rows(counts, lateness.CLICK_COUNTS_WITH_LATE_QUARANTINE_SQL, small_dir)
    assert_same_rows(quarantine, lateness.LATE_CLICKS_SQL, small_dir)


def test_stream_sort_refuses_other_keys(spark):
    stream = spark.readStream.format("rate").load()
    assert stream.isStreaming
    with pytest.raises(ValueError):
        jobs.refuse_unordered_sort(stream, "timestamp", ["value"])
    jobs.refuse_unordered_sort(stream, "timestamp", ["timestamp"])


def test_change_table_stores_only_changes_and_a_repeated_batch_changes_nothing(spark):
    """Twenty batches that change three of 2,000 rows each."""
    root = work_dir(spark, "change-test")
    table = ChangeTable(spark, root, "id bigint, value bigint", ["id"])
    table.apply(spark.range(2000).selectExpr("id", "0 AS value"), 0)
    expected = dict.fromkeys(range(2000), 0)
    for batch in range(1, 21):
        changed = spark.createDataFrame([(i, batch) for i in (1, batch, 5000 + batch)], "id bigint, value bigint")
        for _ in range(1 + (batch % 7 == 0)):
            table.apply(changed, batch)
        expected |= dict.fromkeys((1, batch, 5000 + batch), batch)
    assert dict(table.read().collect()) == expected
    stored = spark.read.parquet(f"{root}/changes").groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in stored} == {0: 2000, 1: 3} | dict.fromkeys(range(2, 21), 3)
    assert spark.read.parquet(f"{root}/base").count() < 2100


def test_a_stream_starts_once_and_restarts_once(spark):
    """Twelve segments; the writer is built at the start and at the restart only."""
    records = spark.range(120).selectExpr("id", "timestamp_millis(1762156800000 + id * 1000) AS append_ts")
    replay = jobs.Replay(spark, records, "id bigint, append_ts timestamp", work_dir(spark, "replay-test"), "append_ts", 10)
    built, batches = [], {}

    def build(stream):
        built.append(stream)
        return stream.writeStream.foreachBatch(lambda rows, batch: batches.update({batch: [r["id"] for r in rows.collect()]}))

    replay.run(build)
    assert len(built) == 2
    assert {b: sorted(ids) for b, ids in batches.items()} == {b: list(range(10 * b, 10 * b + 10)) for b in range(12)}


def test_state_is_split_by_the_records_not_by_the_session_setting(spark, monkeypatch):
    """Few records need one part of state per core, also where the session's shuffles have fifty tasks."""
    monkeypatch.setattr(jobs, "TASK_RECORDS", 40)
    for n_records, parts in ((40, spark.sparkContext.defaultParallelism), (400, 10)):
        records = spark.range(n_records).selectExpr("id", "timestamp_millis(1762156800000 + id * 1000) AS append_ts")
        replay = jobs.Replay(spark, records, "id bigint, append_ts timestamp", work_dir(spark, "state-test"), "append_ts", None)
        with jobs._session_setting(spark, "spark.sql.shuffle.partitions", "50"):
            replay.run(lambda s: s.groupBy("id").count().writeStream.outputMode("update").foreachBatch(lambda rows, batch: rows.count()))
            assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
        state = os.listdir(f"{replay.work.removeprefix('file:')}/checkpoint/state/0")
        assert len([name for name in state if name.isdigit()]) == parts


@pytest.mark.parametrize("cuts", [(), (3,), (5,), (3, 400)])
def test_watermark_after_a_silence_does_not_depend_on_the_batches(spark, cuts):
    """Partition 1 falls idle in the silence before tick 400, which lets partition 0 lead."""
    rows = [(0, 1, 10_000), (1, 2, 2_000), (0, 4, 60_000), (0, 400, 61_000), (0, 401, 50_000)]
    partitions = spark.createDataFrame([(0,), (1,)], "log_partition bigint")
    tracker = TickWatermarkTracker(spark, work_dir(spark, "tracker-test"), partitions, delay_ms=5_000, idle_ticks=50)
    late = {}
    for batch_id, (low, high) in enumerate(zip((0, *cuts), (*cuts, 10_000), strict=True)):
        batch = spark.createDataFrame([r for r in rows if low <= r[1] < high], "log_partition bigint, tick bigint, event_ms bigint")
        late |= {r["tick"]: (r["watermark_ms"], r["is_late"]) for r in tracker.step(batch, batch_id)[0].collect()}
    assert late[400] == (55_000, False) and late[401] == (56_000, True)


def test_segments_cover_a_fixed_span_and_keep_their_parallelism(spark):
    log = spark.range(4000, numPartitions=4).selectExpr("id", "timestamp_millis(1762156800000 + id * 50) AS append_ts")
    segments = list(arrival_segments(log, "append_ts", 60))
    assert [s.count() for s in segments] == [1200, 1200, 1200, 400]
    assert all(s.rdd.getNumPartitions() == 4 for s in segments)


@pytest.mark.parametrize("gap_ms", [50, 3_600_000])
def test_segments_grow_with_the_records_not_with_the_time_they_cover(spark, monkeypatch, gap_ms):
    """The same 4,000 records within minutes and over months, most of them in the last tenth of the time."""
    monkeypatch.setattr(replaying, "SEGMENT_RECORDS", 1000)
    log = spark.range(4000).selectExpr("id", f"timestamp_millis(1762156800000 + if(id < 400, id * 9, 3600 + id - 400) * {gap_ms}) AS append_ts")
    segments = [[r["id"] for r in s.orderBy("id").collect()] for s in arrival_segments(log, "append_ts")]
    assert sum(segments, []) == list(range(4000))
    assert len(segments) == 4 and all(900 <= len(s) <= 1100 for s in segments)


def test_a_small_archive_still_stops_and_restarts(spark, small_dir):
    assert len(list(arrival_segments(read_table(spark, small_dir, "order_log"), "append_ts"))) == 2
    assert list(arrival_segments(read_table(spark, small_dir, "order_log").limit(0), "append_ts")) == []


FIRST_PROCESS = """
import sys
from tidemark.session import build_session
from tidemark.streaming import jobs
from tidemark.streaming.replay import read_segments
spark = build_session("local[2]", shuffle_partitions=4)
stream = read_segments(spark, sys.argv[1], jobs.LOG_SCHEMA)
jobs.write_latest_orders(stream, sys.argv[2]).trigger(availableNow=True).start().awaitTermination()
print("orders", jobs.latest_order_table(spark, sys.argv[2]).read().count())
"""


def test_a_job_stopped_in_one_process_goes_on_in_another(spark, small_dir):
    source, work = work_dir(spark, "live-source"), work_dir(spark, "live-job")
    older, *newer = arrival_segments(read_table(spark, small_dir, "order_log"), "append_ts", 60)
    older.write.parquet(f"{source}/segment=0")
    paths = [os.path.abspath(p) for p in (source.removeprefix("file:"), work.removeprefix("file:"))]
    ran = subprocess.run([sys.executable, "-c", FIRST_PROCESS, *paths], capture_output=True, text=True, check=True, timeout=300)
    assert int(ran.stdout.split("orders")[1]) > 0
    for i, segment in enumerate(newer, 1):
        segment.write.parquet(f"{source}/segment={i}")
    jobs.write_latest_orders(read_segments(spark, source, jobs.LOG_SCHEMA), work).trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(jobs.latest_order_table(spark, work).read(), orders.ORDER_UPSERT_LATEST_SQL, small_dir)
