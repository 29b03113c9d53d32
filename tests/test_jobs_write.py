"""Jobs that write outputs: what they write reads back as the rows they compute."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import copies, ingest, lateness, positions
from tidemark.session import work_dir
from tests.conftest import assert_same_rows, rows_of


def test_ingest_writes_table_quarantine_and_view(spark, small_dir):
    out = work_dir(spark, "ingest-test")
    written = ingest.write_ingest(spark, small_dir, "web-clicks", out)
    assert rows_of(written.collect()) == rows_of(ingest.click_ingest(spark, small_dir).collect())
    assert spark.table("clicks").count() == written.count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert rows_of(quarantined.collect()) == rows_of(ingest.click_quarantine(spark, small_dir).collect())


def test_jittered_copy_written_as_json_log(spark, small_dir):
    out = work_dir(spark, "jitter-test")
    copies.write_jittered_copy(spark, small_dir, out)
    back = copies.read_json_log(spark, out)
    assert {r.log_partition for r in back.select("log_partition").distinct().collect()} == {0}
    decoded = back.select(
        F.col("log_offset").alias("out_offset"),
        F.get_json_object("payload", "$.url").alias("url"),
        F.col("create_ts").alias("record_ts"),
        F.col("append_ts").alias("arrival_ts"),
    )
    want = copies.jittered_copy_write(spark, small_dir).select("out_offset", "url", "record_ts", "arrival_ts")
    assert rows_of(decoded.collect()) == rows_of(want.collect())


def test_pinned_copy_fills_one_of_two_partitions(spark, small_dir):
    out = work_dir(spark, "pinned-test")
    copies.write_pinned_copy(spark, small_dir, out)
    back = copies.read_json_log(spark, out)
    assert back.count() == 500
    assert back.select("log_partition").distinct().count() == 1


def test_repartitioned_log_has_one_folder_per_partition(spark, small_dir):
    out = work_dir(spark, "repartition-test")
    copies.write_click_repartition(spark, small_dir, out)
    folders = sorted(name for name in os.listdir(out) if name.startswith("log_partition="))
    routed = copies.click_repartition_by_user(spark, small_dir)
    assert len(folders) == routed.select("out_partition").distinct().count()
    back = copies.read_json_log(spark, out)
    assert back.count() == routed.count()


def test_resume_then_commit(spark, small_dir):
    out = work_dir(spark, "resume-test")
    commits = {r.log_partition: r.committed_offset for r in positions.resume_and_commit(spark, small_dir, out).collect()}
    read = spark.read.parquet(os.path.join(out, "records"))
    ends = {r.log_partition: r.m + 1 for r in read.groupBy("log_partition").agg(F.max("log_offset").alias("m")).collect()}
    for part, end in ends.items():
        assert commits[part] == end


BATCH_TWINS = [
    (lateness.order_counts_5s_final_batch, lateness.ORDER_COUNTS_5S_FINAL_SQL),
    (lateness.order_cumulate_counts_batch, lateness.ORDER_CUMULATE_COUNTS_STREAM_SQL),
    (lateness.orders_per_second_delta_batch, lateness.ORDERS_PER_SECOND_DELTA_STREAM_SQL),
    (lateness.product_price_change_batch, lateness.PRODUCT_PRICE_CHANGE_STREAM_SQL),
]


@pytest.mark.parametrize("fn, sql", BATCH_TWINS, ids=[b[0].__name__ for b in BATCH_TWINS])
def test_batch_twins_of_stream_results(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), sql, small_dir)


JOBS = [
    (ingest.run_click_ingest, ingest.CLICK_INGEST_SQL),
    (ingest.run_order_ingest, ingest.ORDER_INGEST_SQL),
    (copies.run_jittered_copy, copies.JITTERED_COPY_WRITE_SQL),
    (copies.run_pinned_copy, copies.PINNED_COPY_WRITE_SQL),
    (copies.run_click_json_export, copies.CLICK_JSON_EXPORT_SQL),
    (copies.run_click_repartition, copies.CLICK_REPARTITION_BY_USER_SQL),
    (positions.run_scan_from_committed_offsets, positions.SCAN_FROM_COMMITTED_OFFSETS_SQL),
]


@pytest.mark.parametrize("fn, sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_writing_jobs_return_their_rows(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), sql, small_dir)
