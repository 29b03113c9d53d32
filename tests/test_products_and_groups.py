"""Prices as of a moment, consumer groups that read on, and repaired counts, on hand-worked rows."""

from __future__ import annotations

import datetime

import pytest

from tests.conftest import rows_of
from tidemark.operators.asof import latest_as_of
from tidemark.plans import lateness, orders, positions
from tidemark.session import work_dir


def at(seconds: int | None) -> datetime.datetime | None:
    return None if seconds is None else datetime.datetime(2025, 11, 3, 8) + datetime.timedelta(seconds=seconds)


@pytest.mark.parametrize("bucket_ms", [1_000, 60_000, 10**9])
def test_latest_price_as_of_each_view(spark, bucket_ms):
    """Price 2 and 3 share a time, where the greater tie counts; the price of second 50 is not yet known."""
    facts = [("a", 10, 1, 1.0), ("a", 20, 1, 2.0), ("a", 20, 2, 3.0), ("a", 50, 1, None), ("b", 5, 1, 9.0), (None, 0, 1, 7.0), ("a", None, 1, 8.0)]
    facts = spark.createDataFrame([(k, at(t), tie, p, "clash") for k, t, tie, p in facts], "k string, t timestamp, tie int, p double, row string")
    views = {("a", 9): None, ("a", 10): 1.0, ("a", 19): 1.0, ("a", 20): 3.0, ("a", 49): 3.0, ("a", 500): None, ("b", 4000): 9.0, ("c", 20): None, (None, 20): None, ("a", None): None}
    rows = spark.createDataFrame([(k, at(t), i) for i, (k, t) in enumerate(views)], "k string, t timestamp, row int")
    found = latest_as_of(rows, facts, ["k"], "t", ["tie"], {"p": "price"}, bucket_ms)
    assert found.columns == ["k", "t", "row", "price"]
    assert [r["price"] for r in sorted(found.collect(), key=lambda r: r["row"])] == list(views.values())


@pytest.fixture
def group_tables(spark):
    """Two click partitions with gaps, a copied record and an offset beyond one block; no orders."""
    folder = work_dir(spark, "group-tables")
    far = positions.OFFSET_BLOCK + 10
    offsets = [(0, o) for o in (5, 6, 6, 8, far)] + [(1, 0)]
    commits = [("g", "web-clicks", 0, 6, at(1)), ("g", "web-clicks", 0, 5, at(0)), ("h", "web-clicks", 0, far + 1, at(1)), ("h", "shop-orders", 7, 3, at(1))]
    tables = {
        "click_log": (offsets, "log_partition bigint, log_offset bigint"),
        "order_log": ([], "log_partition bigint, log_offset bigint"),
        "log_partitions": ([("web-clicks", 0, 5), ("web-clicks", 1, 0), ("web-clicks", 2, 4), ("shop-orders", 7, 1)], "topic string, log_partition bigint, start_offset bigint"),
        "offset_commits": (commits, "group_id string, topic string, log_partition bigint, committed_offset bigint, commit_ts timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_group_reads_on_and_its_next_run_reads_nothing(spark, group_tables):
    far = positions.OFFSET_BLOCK + 10
    commit_log = work_dir(spark, "commits-test")
    first = positions.catch_up(spark, group_tables, commit_log)
    assert rows_of(first.collect()) == rows_of([
        ("g", "web-clicks", 0, 6, 3, far + 1), ("g", "web-clicks", 1, 0, 1, 1), ("g", "web-clicks", 2, 4, 0, 4),
        ("h", "web-clicks", 0, far + 1, 0, far + 1), ("h", "web-clicks", 1, 0, 1, 1), ("h", "web-clicks", 2, 4, 0, 4), ("h", "shop-orders", 7, 3, 0, 3),
    ])
    second = positions.catch_up(spark, group_tables, commit_log)
    assert rows_of(second.collect()) == rows_of((g, t, p, end, 0, end) for g, t, p, _, _, end in first.collect())


def test_repaired_counts_are_complete_and_a_second_repair_changes_nothing(spark, small_dir):
    out = work_dir(spark, "repair-test")
    corrections = lateness.repair_order_counts(spark, small_dir, out)
    first = spark.read.parquet(out).collect()
    assert {r["window_start"]: r["order_count"] for r in first} == dict(orders.order_counts_5s_updating(spark, small_dir).collect())
    assert corrections.agg({"late_count": "sum"}).first()[0] == lateness.order_late_vs_total(spark, small_dir).first()["late_events"]
    again = lateness.repair_order_counts(spark, small_dir, out)
    assert rows_of(again.collect()) == rows_of(corrections.collect())
    assert rows_of(spark.read.parquet(out).collect()) == rows_of(first)
