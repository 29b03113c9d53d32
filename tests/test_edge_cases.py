"""Hand-worked cases on tiny tables built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions.hashing import md5_bucket
from tidemark.functions.urls import url_path
from tidemark.operators.ordering import global_position
from tidemark.operators.windows import cumulate, hop, tumble
from tidemark.operators.watermarks import partition_states, release_ticks, tick_watermarks
from tidemark.plans.orders import count_delta, customer_pick, price_changes
from tidemark.sources.decode import Field, decode_records, decode_strict, quarantine_records, with_parsed_value

BASE = datetime.datetime(2025, 11, 3, 8, 0, 0, tzinfo=datetime.timezone.utc)


def at(seconds: float) -> datetime.datetime:
    return BASE + datetime.timedelta(seconds=seconds)


def ms(ts) -> int:
    return round(ts.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)


def secs(ts) -> float:
    return (ms(ts) - ms(BASE)) / 1000


@pytest.fixture
def events(spark):
    rows = [(1, at(0)), (2, at(15)), (3, at(59.999)), (4, None)]
    return spark.createDataFrame(rows, "id int, event_time timestamp")


def test_tumble_bounds(events):
    got = {r.id: (secs(r.window_start), secs(r.window_end), secs(r.window_time)) for r in tumble(events, "event_time", "60 seconds").collect()}
    assert got == {1: (0, 60, 59.999), 2: (0, 60, 59.999), 3: (0, 60, 59.999)}


def test_hop_bounds(events):
    got = {}
    for r in hop(events, "event_time", "60 seconds", "15 seconds").collect():
        got.setdefault(r.id, []).append(secs(r.window_start))
    assert {k: sorted(v) for k, v in got.items()} == {1: [-45, -30, -15, 0], 2: [-30, -15, 0, 15], 3: [0, 15, 30, 45]}


def test_cumulate_bounds(events):
    got = {}
    for r in cumulate(events, "event_time", "60 seconds", "15 seconds").collect():
        assert secs(r.window_start) == 0
        got.setdefault(r.id, []).append(secs(r.window_end))
    assert {k: sorted(v) for k, v in got.items()} == {1: [15, 30, 45, 60], 2: [30, 45, 60], 3: [60]}


def test_cumulate_last_step_is_tumble(events):
    last = cumulate(events, "event_time", "60 seconds", "15 seconds").where(
        F.col("window_end") == F.col("window_start") + F.expr("INTERVAL 60 SECONDS")
    )
    assert sorted(r.id for r in last.collect()) == [1, 2, 3]


def _cells(spark, rows):
    df = spark.createDataFrame(rows, "log_partition long, tick long, event_ms long")
    return df.groupBy("log_partition", "tick").agg(F.max("event_ms").alias("max_ms"))


def test_lateness_steps(spark):
    # delay 1 s; ticks hold event times 10, 3 | 20, 4, 9 | 2, 19, 31 (seconds)
    rows = [(0, 0, 10), (0, 0, 3), (0, 1, 20), (0, 1, 4), (0, 1, 9), (0, 2, 2), (0, 2, 19), (0, 2, 31)]
    summary = _cells(spark, [(p, t, s * 1000) for p, t, s in rows])
    parts = spark.createDataFrame([(0,)], "log_partition long")
    wm = {r.tick: r.watermark_ms for r in tick_watermarks(summary, parts, delay_ms=1000, idle_ticks=0).collect()}
    assert wm == {0: None, 1: 9000, 2: 19000}
    late = [s for p, t, s in rows if wm[t] is not None and s * 1000 <= wm[t]]
    assert sorted(late) == [2, 4, 9, 19]


def test_idle_partition_holds_back_until_timeout(spark):
    # Partition 0 gets one row a second (event time = arrival); partition 1 stays empty.
    summary = _cells(spark, [(0, t, t * 1000) for t in range(20)])
    parts = spark.createDataFrame([(0,), (1,)], "log_partition long")
    out = tick_watermarks(summary, parts, delay_ms=5000, idle_ticks=[0, 10], first_tick=0).collect()
    never = {r.tick: r.watermark_ms for r in out if r.idle_ticks == 0}
    ten = {r.tick: r.watermark_ms for r in out if r.idle_ticks == 10}
    assert set(never.values()) == {None}
    assert all(ten[t] is None for t in range(10))
    assert ten[10] == 4000 and ten[19] == 13000
    states = partition_states(summary, parts, summary.select("tick"), delay_ms=5000, idle_ticks=10, first_tick=0)
    idle = {(r.tick, r.log_partition): r.idle for r in states.collect()}
    assert idle[(9, 1)] is False and idle[(10, 1)] is True and idle[(19, 0)] is False


def test_watermark_never_falls_when_a_partition_turns_active(spark):
    # Partition 1 is idle, then wakes up far behind; the table watermark holds.
    rows = [(0, t, 100_000 + t * 1000) for t in range(30)] + [(1, 25, 1_000)]
    summary = _cells(spark, rows)
    parts = spark.createDataFrame([(0,), (1,)], "log_partition long")
    wm = [r.watermark_ms for r in tick_watermarks(summary, parts, delay_ms=0, idle_ticks=5, first_tick=0).orderBy("tick").collect()]
    seen = [w for w in wm if w is not None]
    assert seen == sorted(seen)


def _orders(spark, rows):
    schema = "log_partition long, log_offset long, event_time timestamp, append_ts timestamp, product_id string, price double, customer_id int, order_id string"
    return spark.createDataFrame(rows, schema)


def test_count_delta_skips_empty_seconds(spark):
    rows = [(0, i, at(s), at(s), "1", 1.0, 1, str(i)) for i, s in enumerate([0.1, 0.2, 2.5])]
    got = [(secs(r.window_time), r.order_count, r.previous_count, r.diff) for r in count_delta(_orders(spark, rows)).orderBy("window_time").collect()]
    assert got == [(0.999, 2, None, None), (2.999, 1, 2, -1)]


def test_price_change_with_and_without_default(spark):
    rows = [(0, i, at(i), at(i), "1042", p, 1, str(i)) for i, p in enumerate([10.0, 12.5, 12.5])]
    plain = [(r.previous_price, r.diff) for r in price_changes(_orders(spark, rows)).orderBy("log_offset").collect()]
    assert plain == [(None, None), (10.0, 2.5), (12.5, 0.0)]
    default = [(r.previous_price, r.diff) for r in price_changes(_orders(spark, rows), default_zero=True).orderBy("log_offset").collect()]
    assert default == [(None, 10.0), (10.0, 2.5), (12.5, 0.0)]


def test_price_change_ties_break_by_arrival(spark):
    rows = [(0, 2, at(5), at(7), "7", 3.0, 1, "b"), (0, 1, at(5), at(6), "7", 1.0, 1, "a")]
    got = [(r.log_offset, r.previous_price) for r in price_changes(_orders(spark, rows)).orderBy("log_offset").collect()]
    assert got == [(1, None), (2, 1.0)]


def test_keep_first_and_last(spark):
    # Orders a..d of one customer arrive in this order with event times 10, 3, 3, 10.
    rows = [(0, i, at(s), at(100 + i), "1", 1.0, 3001, oid) for i, (oid, s) in enumerate([("a", 10), ("b", 3), ("c", 3), ("d", 10)])]
    df = _orders(spark, rows)
    assert [r.order_id for r in customer_pick(df, latest=False).collect()] == ["b"]
    assert [r.order_id for r in customer_pick(df, latest=True).collect()] == ["d"]


AB = (Field("a", "int"), Field("b", "string"))


def test_tolerant_decode(spark):
    values = ['{"a":1,"b":"x"}', '{"a":"z","b":"x"}', "{}", "nope", "[1]", '{"a":1', None, '{"a":7.0,"b":12}', '{"a":2147483648,"b":{"c":1}}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "log_offset int, payload string").withColumn("log_partition", F.lit(0))
    got = {r.log_offset: (r.a, r.b) for r in decode_records(df, AB, keep=["log_offset"]).collect()}
    assert got == {0: (1, "x"), 1: (None, "x"), 2: (None, None), 7: (None, "12"), 8: (None, None)}
    bad = sorted(r.log_offset for r in quarantine_records(df, keep=["log_offset"]).collect())
    assert bad == [3, 4, 5, 6]


def test_decode_keeps_number_text_and_judges_whole_values(spark):
    # Made-up values: numbers in unusual forms, text after an object, and repeated keys.
    good = ['{"a":1,"b":1.50}', '{"b" : 1e3}', '{"c":{"b":2.5},"b":2.50}', '{"a":1,"a":2}', ' {"b":true} ', '{"b":-0.10,"a":3.0}']
    bad = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] x', '{"a":1}}', " ", '"{}"']
    df = spark.createDataFrame(list(enumerate(good + bad)), "log_offset int, payload string")
    got = {r.log_offset: (r.a, r.b) for r in decode_records(df, AB, keep=["log_offset"]).collect()}
    assert got == {0: (1, "1.50"), 1: (None, "1e3"), 2: (None, "2.50"), 3: (2, None), 4: (None, "true"), 5: (None, "-0.10")}
    assert {r.raw_value for r in quarantine_records(df, keep=["log_offset"]).collect()} == set(bad)


def test_strict_decode_fails_on_bad_value(spark):
    df = spark.createDataFrame([(0, 1, '{"a":1}'), (0, 2, "nope")], "log_partition int, log_offset int, payload string")
    with pytest.raises(Exception, match="not a well-formed JSON object"):
        decode_strict(df, AB, keep=["log_offset"]).collect()
    good = spark.createDataFrame([(0, 1, '{"a":1}')], "log_partition int, log_offset int, payload string")
    assert decode_strict(good, AB, keep=["log_offset"]).count() == 1


def test_url_path_normalisation(spark):
    # Made-up URLs covering case, blanks, query strings, slashes and non-ASCII text.
    cases = {
        " /Home/ ": "/home", "/": "/", "/search?q=A": "/search", "/Café": "/café", "//": "/", "/STRASSE": "/strasse",
        "/a/?x=1": "/a", "\t/cart/\n": "/cart",
    }
    df = spark.createDataFrame([(k,) for k in cases], "url string")
    got = {r.url: r.p for r in df.select("url", url_path(F.col("url")).alias("p")).collect()}
    assert got == cases


def test_md5_bucket_matches_python(spark):
    import hashlib

    keys = ["7", "2:3134997", '{"partition_key":1}', "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.b for r in df.select("k", md5_bucket(F.col("k"), 6).alias("b")).collect()}
    want = {k: int(hashlib.md5(k.encode()).hexdigest()[:8], 16) % 6 for k in keys}
    assert got == want


def test_unicode_escapes_decode_to_the_raw_text(spark):
    # Made-up payloads: the same URL written raw, with \u escapes and with a surrogate pair.
    values = ['{"b":"/café/\U0001F600"}', '{"b":"/caf\\u00e9/\\ud83d\\ude00"}', '{"b":"/CAF\\u00c9/ "}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "log_offset int, payload string")
    got = {r.log_offset: r.b for r in decode_records(df, AB, keep=["log_offset"]).collect()}
    assert got[0] == got[1] == "/café/\U0001F600"
    paths = df.sparkSession.createDataFrame([(got[0],), (got[2],)], "url string").select(url_path(F.col("url")).alias("p"))
    assert sorted(r.p for r in paths.collect()) == ["/café", "/café/\U0001F600"]


def test_reading_from_start_offsets(spark):
    from tidemark.plans.positions import from_offsets

    # A made-up log of many partitions, five records each.
    parts = 260
    log = spark.range(parts * 5).select((F.col("id") % parts).alias("log_partition"), (F.col("id") / parts).cast("long").alias("log_offset"))
    few = spark.createDataFrame([(0, 3), (1, 0)], "log_partition long, start long")
    many = spark.range(parts).select(F.col("id").alias("log_partition"), F.lit(4).cast("long").alias("start"))
    assert sorted((r.log_partition, r.log_offset) for r in from_offsets(log, few, "start").collect()) == [
        (0, 3), (0, 4), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4)
    ]
    assert from_offsets(log, many, "start").count() == parts


def test_release_ticks_with_clocks_far_off(spark):
    # Made-up event times, two of them stamped in 2000 and 2100.
    past, future = 946_684_800_000, 4_102_444_800_000
    steps = spark.createDataFrame([(1, None), (2, 10_000), (3, 10_400), (4, 10_400), (5, 10_900), (9, 500_000)], "tick bigint, watermark_ms bigint")
    times = [past - 2 * past, 9_999, 10_000, 10_001, 10_400, 10_950, 77_000, 500_000, 500_001, future, None]
    rows = spark.createDataFrame([(t,) for t in times], "event_ms bigint")
    got = {r.event_ms: r.release_tick for r in release_ticks(rows, steps, time_ms_col="event_ms").collect()}
    assert got == dict(zip(times, [2, 2, 2, 3, 3, 9, 9, 9, None, None, None], strict=True))


def test_positions_of_rows_that_share_one_second_are_dealt_to_several_tasks(spark):
    """5,000 rows of one instant, in one key of two."""
    rows = spark.range(5000).selectExpr("id", "id % 10 = 0 AS k", "timestamp_millis(1762156800000) AS t").repartition(6, "id")
    found = global_position(rows, ["t", "id"], "n")
    assert all(r["n"] == r["id"] for r in found.collect())
    per_key = global_position(rows, ["t", "id"], "n", keys=["k"]).collect()
    for key in (True, False):
        ids = sorted((r["n"], r["id"]) for r in per_key if r["k"] == key)
        assert [n for n, _ in ids] == list(range(len(ids))) and [i for _, i in ids] == sorted(i for _, i in ids)
    ranged = rows.repartitionByRange(4, "t", "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(ranged) == 4 and max(r["count"] for r in ranged) < 2500


def test_text_that_imitates_the_end_mark_is_no_object(spark):
    rows = spark.createDataFrame([('{"a":1}',), ('{"a":1},"end of record value"',), ('{"a":1},2',)], "payload string")
    assert [r["_is_object"] for r in with_parsed_value(rows).collect()] == [True, False, False]
