"""Sessions and outage bursts on small hand-worked archives (all records are made up for the tests)."""

from __future__ import annotations

import datetime
import json

from tidemark.plans.outages import outage_bursts
from tidemark.plans.sessions import abandoned_checkouts, user_click_sessions

BASE = datetime.datetime(2025, 11, 3, 8, tzinfo=datetime.timezone.utc)
LOG = "log_partition bigint, log_offset bigint, record_key string, payload string, create_ts timestamp, append_ts timestamp"


def at(seconds: float | None):
    return None if seconds is None else BASE + datetime.timedelta(seconds=seconds)


def since(ts) -> float:
    return (ts.replace(tzinfo=datetime.timezone.utc) - BASE).total_seconds()


def archive(spark, folder, name: str, records) -> None:
    """Write records (partition, value, created, stored) in seconds after ``BASE``."""
    rows = [(p, i, None, value, at(created), at(stored)) for i, (p, value, created, stored) in enumerate(records)]
    spark.createDataFrame(rows, LOG).write.parquet(f"{folder}/{name}.parquet")


def test_sessions_and_checkouts_left(spark, tmp_path):
    visits = {
        # The pause of exactly a minute opens a session; the first one pays, the second does not.
        1: [(0, "/a"), (30, "/checkout"), (70, "/checkout/payment"), (130, "/checkout/payment"), (140, " /Checkout/?x=1"), (150, "/b"), (185, None)],
        2: [(10, "/checkout"), (69.999, "/c")],
    }
    clicks = [(0, json.dumps({"click_id": f"{user}-{i}", "user_id": user, "url": url}), t, t) for user, visit in visits.items() for i, (t, url) in enumerate(visit)]
    archive(spark, tmp_path, "click_log", clicks)
    got = {(r.user_id, since(r.session_start)): (since(r.session_end), r.clicks, r.entry_url, r.exit_url) for r in user_click_sessions(spark, str(tmp_path)).collect()}
    assert got == {(1, 0): (130, 3, "/a", "/checkout/payment"), (1, 130): (245, 4, "/checkout/payment", None), (2, 10): (129.999, 2, "/checkout", "/c")}
    left = {(r.user_id, since(r.session_start)): (since(r.checkout_time), r.clicks_after, r.exit_path) for r in abandoned_checkouts(spark, str(tmp_path)).collect()}
    assert left == {(1, 130): (140, 2, None), (2, 10): (10, 1, "/c")}


def test_outage_bursts(spark, tmp_path):
    held_up = [(0, "x", 0, 0), (0, "x", 5, 30), (0, "x", 12, 30.9), (0, "x", 20, 31.9), (0, "x", 21, 33), (0, None, None, 33.1)]
    lull = [(1, "x", 0, 0), (1, "x", 40, 40), (1, "x", 41, 41)]
    archive(spark, tmp_path, "click_log", held_up + lull)
    archive(spark, tmp_path, "order_log", [])
    rows = [(r.topic, r.log_partition, since(r.silent_from), since(r.burst_start), since(r.burst_end), r.records, r.max_behind_ms) for r in outage_bursts(spark, str(tmp_path)).collect()]
    assert rows == [("web-clicks", 0, 0, 30, 31.9, 3, 25_000)]
