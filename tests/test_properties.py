"""Laws the results must satisfy, round trips, and approximate answers against exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark.plans import clicks, copies, ingest, lateness, monitoring, orders
from tidemark.session import work_dir
from tidemark.sources import logs
from tests.conftest import rows_of


def test_watermark_never_falls(spark, medium_dir):
    rows = lateness.click_watermark_progress(spark, medium_dir).orderBy("tick").collect()
    seen = [r.watermark for r in rows if r.watermark is not None]
    assert seen == sorted(seen)
    # Once a watermark exists it never goes back to NULL.
    first = next(i for i, r in enumerate(rows) if r.watermark is not None)
    assert all(r.watermark is not None for r in rows[first:])


def test_late_and_on_time_add_up(spark, medium_dir):
    rows = lateness.click_current_watermark(spark, medium_dir)
    total = ingest.click_ingest(spark, medium_dir).count()
    late = rows.where("is_late").count()
    assert rows.count() == total
    counts = lateness.click_counts_with_late_quarantine(spark, medium_dir).agg(F.sum("clicks")).first()[0]
    with_time = rows.where(F.col("event_time").isNotNull()).count()
    assert counts + late == with_time


def test_delay_sweep_is_monotone(spark, small_dir):
    rows = lateness.watermark_delay_sweep(spark, small_dir).orderBy("delay_s").collect()
    lates = [r.late_events for r in rows]
    assert lates == sorted(lates, reverse=True)


def test_idle_sweep_laws(spark, small_dir):
    rows = {r.idle_timeout_s: r for r in lateness.idle_timeout_sweep(spark, small_dir).collect()}
    positive = [rows[t] for t in sorted(rows) if t > 0]
    assert [r.late_events for r in positive] == sorted((r.late_events for r in positive), reverse=True)
    assert [r.null_ticks for r in positive] == sorted(r.null_ticks for r in positive)
    assert all(rows[0].late_events <= r.late_events for r in positive)


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(lateness.click_current_watermark(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(lateness.click_current_watermark(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_cumulate_last_step_equals_tumble(spark, small_dir):
    cum = orders.order_window_cumulate(spark, small_dir).where(
        F.col("window_end") == F.col("window_start") + F.expr("INTERVAL 60 SECONDS")
    )
    tum = orders.order_window_tumble(spark, small_dir).drop("price")
    assert rows_of(cum.collect()) == rows_of(tum.select(*cum.columns).collect())


def test_approximate_distinct_users_within_bounds(spark, medium_dir):
    approx = {r.window_start: r.approx_users for r in clicks.active_users_per_minute_approx(spark, medium_dir).collect()}
    exact_df = ingest.click_ingest(spark, medium_dir).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    exact = {
        r.w: r.u
        for r in exact_df.groupBy(F.date_trunc("minute", "event_time").alias("w")).agg(F.countDistinct("user_id").alias("u")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[w] - exact[w]) <= 0.15 * exact[w] for w in exact)


def test_delay_percentiles_rank_error(spark, medium_dir):
    got = {r.log_partition: r for r in monitoring.arrival_delay_percentiles(spark, medium_dir).collect()}
    delays = logs.read_log(spark, medium_dir, "web-clicks").where("create_ts IS NOT NULL").select(
        "log_partition", (F.unix_millis("append_ts") - F.unix_millis("create_ts")).alias("d")
    )
    for part, row in got.items():
        values = sorted(r.d for r in delays.where(F.col("log_partition") == part).collect())
        n = len(values)
        assert row.records == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms), (0.999, row.p999_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.001 * n)


def test_json_export_round_trip(spark, small_dir):
    out = work_dir(spark, "json-export-test")
    copies.write_click_json_export(spark, small_dir, out)
    back = copies.read_json_log(spark, out)
    decoded = ingest.decode_clicks(back.withColumn("create_ts", F.col("create_ts")))
    original = ingest.click_ingest(spark, small_dir).select("log_partition", "log_offset", "click_id", "user_id", "url", "event_time")
    assert rows_of(decoded.select(*original.columns).collect()) == rows_of(original.collect())


def test_jittered_copy_moves_forward_and_keeps_order(spark, small_dir):
    copy = copies.jittered_copy_write(spark, small_dir)
    src = ingest.click_ingest(spark, small_dir)
    assert copy.count() == src.count()
    rows = copy.orderBy("out_offset").collect()
    assert [r.out_offset for r in rows] == list(range(len(rows)))
    arrivals = [r.arrival_ts for r in rows]
    assert arrivals == sorted(arrivals)
    assert {r.jitter_s for r in rows} <= set(range(6))


def test_first_thousand_gives_no_row_or_a_positive_count(spark, small_dir):
    rows = copies.late_count_first_thousand(spark, small_dir).collect()
    assert rows == [] or rows[0].late_events > 0


def test_pinned_copy_uses_one_partition(spark, small_dir):
    rows = copies.pinned_copy_write(spark, small_dir).collect()
    assert len(rows) == 500 and len({r.out_partition for r in rows}) == 1
    never = [r for r in copies.pinned_copy_idle_sort(spark, small_dir).collect() if r.idle_timeout_s == 0]
    assert all(r.watermark is None and r.release_tick is None for r in never)


def test_repartition_keeps_users_together(spark, small_dir):
    routed = copies.click_repartition_by_user(spark, small_dir)
    per_key = routed.groupBy("record_key").agg(F.countDistinct("out_partition").alias("n")).where("record_key IS NOT NULL")
    assert per_key.where("n > 1").count() == 0
    gaps = routed.groupBy("out_partition").agg(F.count(F.lit(1)).alias("n"), F.max("out_offset").alias("m"))
    assert gaps.where("m <> n - 1").count() == 0


def test_odd_tables_run(spark, odd_dir):
    assert ingest.click_ingest(spark, odd_dir).count() > 0
    report = {(r.topic, r.log_partition): r for r in ingest.payload_validation_report(spark, odd_dir).collect()}
    for r in report.values():
        assert r.records == r.null_values + r.not_object + r.objects


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = rows_of(monitoring.partition_arrival_rate(spark, small_dir).collect())
        hourly = rows_of(lateness.late_share_per_arrival_hour(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == rows_of(monitoring.partition_arrival_rate(spark, small_dir).collect())
    assert hourly == rows_of(lateness.late_share_per_arrival_hour(spark, small_dir).collect())
