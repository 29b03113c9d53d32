"""Copies of the click topic into new logs: jittered, pinned, exported and re-keyed.

Each copy is a keyed log with ``out_partition``/``out_offset`` positions, a JSON value and
a record timestamp. The ``write_*`` functions store a copy as JSON records (one folder per
output partition) so a reader can consume it like any other topic archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import md5_bucket
from tidemark.functions.jsonenc import json_object
from tidemark.functions.timecols import epoch_ms, tick_of
from tidemark.operators.ordering import global_position
from tidemark.operators.watermarks import is_late, release_ticks, tick_summary, tick_watermarks
from tidemark.plans.common import ARRIVAL, TICK_MS
from tidemark.plans.ingest import CLICK_INGEST_SQL, click_ingest, decode_clicks
from tidemark.session import materialize, work_dir

JITTER_CHOICES = 6  # 0..5 whole seconds


def jittered_copy(clicks: DataFrame) -> DataFrame:
    """Every click with its event time moved forward 0-5 whole seconds, in arrival order.

    The jitter is a deterministic hash of the source position, so reruns give the same copy.
    """
    narrow = materialize(clicks.select("log_partition", "log_offset", "user_id", "url", "event_time", "append_ts"))
    ordered = global_position(narrow, ARRIVAL, "out_offset")
    jitter = md5_bucket(F.concat_ws(":", F.col("log_partition").cast("string"), F.col("log_offset").cast("string")), JITTER_CHOICES)
    return ordered.select(
        "out_offset",
        "user_id",
        "url",
        F.timestamp_millis(epoch_ms("event_time") + jitter * 1000).alias("record_ts"),
        F.col("append_ts").alias("arrival_ts"),
        jitter.cast("int").alias("jitter_s"),
    )


def jittered_copy_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jittered_copy(click_ingest(spark, tables_dir))


def as_log_records(copy: DataFrame, partition: F.Column, offset: str, key: F.Column, value: F.Column, ts: str, arrival: str) -> DataFrame:
    """A copy in archive layout: partition, offset, key, JSON value, record and arrival time."""
    return copy.select(
        partition.cast("bigint").alias("log_partition"),
        F.col(offset).cast("bigint").alias("log_offset"),
        key.alias("record_key"),
        value.alias("payload"),
        F.col(ts).alias("create_ts"),
        F.col(arrival).alias("append_ts"),
    )


def write_log_as_json(records: DataFrame, out_dir: str) -> str:
    """Store archive-layout records as JSON lines, one folder per log partition."""
    records.write.mode("overwrite").partitionBy("log_partition").json(out_dir)
    return out_dir


def read_json_log(spark: SparkSession, path: str) -> DataFrame:
    """Read back a log written by :func:`write_log_as_json` with its declared schema."""
    schema = "record_key string, payload string, create_ts timestamp, append_ts timestamp, log_offset bigint, log_partition bigint"
    return spark.read.schema(schema).json(path)


def write_jittered_copy(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    copy = jittered_copy_write(spark, tables_dir)
    records = as_log_records(
        copy, F.lit(0), "out_offset", F.lit(None).cast("string"), json_object("user_id", "url"), "record_ts", "arrival_ts"
    )
    return write_log_as_json(records, out_dir)


# Lateness of the jittered copy: one partition, 1 s delay, no idleness.
COPY_DELAY_MS = 1_000


def copy_lateness(copy: DataFrame, tick: F.Column) -> DataFrame:
    """Rows of a one-partition copy with the watermark at their ``tick`` and ``is_late``."""
    timed = copy.withColumn("tick", tick).withColumn("event_ms", epoch_ms("record_ts")).withColumn("log_partition", F.lit(0))
    summary = tick_summary(timed)
    parts = summary.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("log_partition"))
    wm = tick_watermarks(summary, parts, delay_ms=COPY_DELAY_MS, idle_ticks=0, query_ticks=summary.select("tick"))
    joined = timed.join(materialize(wm.select("tick", "watermark_ms")), "tick", "left")
    return joined.withColumn("is_late", is_late(F.col("event_ms"), F.col("watermark_ms")))


def live_tick() -> F.Column:
    return tick_of("arrival_ts", TICK_MS)


def replay_tick(records_per_step: int = 2500) -> F.Column:
    return F.floor(F.col("out_offset") / F.lit(records_per_step)).cast("bigint")


def late_vs_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total jittered clicks and how many were late under a 1 s delay (live cadence)."""
    rows = copy_lateness(jittered_copy_write(spark, tables_dir), live_tick())
    return rows.agg(F.count(F.lit(1)).alias("total_events"), F.count_if("is_late").cast("bigint").alias("late_events"))


def late_count_first_thousand(spark: SparkSession, tables_dir: str, first_n: int = 1000) -> DataFrame:
    """Late events among the first ``first_n`` records of the jittered copy; no row when none."""
    # The first n records of the copy are the first n clicks by arrival: a top-n (merged from
    # per-partition top-n lists) instead of numbering the whole table.
    first = click_ingest(spark, tables_dir).orderBy(*ARRIVAL).limit(first_n)
    rows = copy_lateness(jittered_copy(first), live_tick())
    counted = rows.agg(F.count_if("is_late").cast("bigint").alias("late_events"))
    return counted.where(F.col("late_events") > 0)


def lateness_replay_vs_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late share of the jittered copy when replayed from the start versus read live."""
    copy = materialize(jittered_copy_write(spark, tables_dir).select("out_offset", "record_ts", "arrival_ts"))
    out = []
    for cadence, tick in (("live", live_tick()), ("replay", replay_tick())):
        rows = copy_lateness(copy, tick)
        out.append(
            rows.agg(F.count(F.lit(1)).alias("total_events"), F.count_if("is_late").cast("bigint").alias("late_events"))
            .withColumn("cadence", F.lit(cadence))
        )
    both = out[0].unionByName(out[1])
    return both.select(
        "cadence", "total_events", "late_events", (F.lit(100.0) * F.col("late_events") / F.col("total_events")).alias("late_pct")
    )


# Pinned copy: a constant key routes every record to one of two partitions.
PINNED_KEY = '{"partition_key":1}'
PINNED_PARTITIONS = 2
PINNED_RECORDS = 500


def pinned_copy(clicks: DataFrame, n: int = PINNED_RECORDS) -> DataFrame:
    """The first ``n`` clicks in arrival order, keyed by a constant ``partition_key``."""
    first = clicks.orderBy(*ARRIVAL).limit(n)
    ordered = global_position(first, ARRIVAL, "out_offset")
    key = F.lit(PINNED_KEY)
    return ordered.withColumn("partition_key", F.lit(1)).select(
        md5_bucket(key, PINNED_PARTITIONS).cast("int").alias("out_partition"),
        "out_offset",
        "partition_key",
        key.alias("record_key"),
        json_object("partition_key", "user_id", "url").alias("record_value"),
        F.col("event_time").alias("record_ts"),
        F.col("append_ts").alias("arrival_ts"),
        F.col("log_partition").alias("src_partition"),
        F.col("log_offset").alias("src_offset"),
    )


def pinned_copy_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pinned_copy(click_ingest(spark, tables_dir))


def write_pinned_copy(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    copy = pinned_copy_write(spark, tables_dir)
    records = as_log_records(copy, F.col("out_partition"), "out_offset", F.col("record_key"), F.col("record_value"), "record_ts", "arrival_ts")
    return write_log_as_json(records, out_dir)


PINNED_READ_RATE = 25  # records per one-second tick when the copy is read back
PINNED_DELAY_MS = 5_000


def pinned_copy_idle_sort(spark: SparkSession, tables_dir: str, timeouts_s=(0, 10)) -> DataFrame:
    """Read the pinned copy back with a watermark and sort it, for several idle timeouts.

    The copy is read from the start at 25 records a second (tick = one second). The empty
    partition holds the watermark back until it turns idle; with timeout 0 it never does.
    """
    copy = materialize(pinned_copy_write(spark, tables_dir))
    timed = copy.select(
        F.col("out_partition").cast("bigint").alias("log_partition"),
        "out_offset",
        F.col("record_ts").alias("event_time"),
        F.floor(F.col("out_offset") / PINNED_READ_RATE).cast("bigint").alias("tick"),
        epoch_ms("record_ts").alias("event_ms"),
    )
    summary = tick_summary(timed)
    parts = spark.range(PINNED_PARTITIONS).select(F.col("id").alias("log_partition"))
    wm = tick_watermarks(
        summary, parts, delay_ms=PINNED_DELAY_MS, idle_ticks=list(timeouts_s), query_ticks=summary.select("tick"), first_tick=0
    ).withColumnRenamed("idle_ticks", "idle_timeout_s")
    rows = timed.where(F.col("event_ms").isNotNull()).withColumn(
        "idle_timeout_s", F.explode(F.array(*[F.lit(t) for t in timeouts_s]))
    )
    rows = rows.join(wm.select("idle_timeout_s", "tick", "watermark_ms"), ["idle_timeout_s", "tick"], "left")
    rows = rows.withColumn("is_late", is_late(F.col("event_ms"), F.col("watermark_ms")))
    on_time = release_ticks(
        rows.where(~F.col("is_late")), wm.select("idle_timeout_s", "tick", "watermark_ms"),
        time_ms_col="event_ms", keys=["idle_timeout_s"],
    )
    late = rows.where(F.col("is_late")).withColumn("release_tick", F.lit(None).cast("bigint"))
    return on_time.unionByName(late).select(
        F.col("idle_timeout_s").cast("int"), "out_offset", "event_time",
        F.timestamp_millis("watermark_ms").alias("watermark"), "is_late", "release_tick",
    )


def _json_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_ingest(spark, tables_dir).select(
        "log_partition",
        "log_offset",
        F.col("user_id").cast("string").alias("record_key"),
        json_object("click_id", "user_id", "url").alias("record_value"),
        F.col("event_time").alias("record_ts"),
        "append_ts",
    )


def click_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded clicks as keyed JSON records with the event time as record timestamp."""
    return _json_clicks(spark, tables_dir).drop("append_ts")


def write_click_json_export(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the exported records as a log that keeps the clicks' arrival times."""
    records = as_log_records(
        _json_clicks(spark, tables_dir), F.col("log_partition"), "log_offset", F.col("record_key"),
        F.col("record_value"), "record_ts", "append_ts",
    )
    return write_log_as_json(records, out_dir)


REPARTITION_COUNT = 8


def click_repartition_by_user(spark: SparkSession, tables_dir: str, n: int = REPARTITION_COUNT) -> DataFrame:
    """Route clicks into ``n`` partitions by user key; offsets follow arrival within each."""
    clicks = click_ingest(spark, tables_dir)
    key = F.col("user_id").cast("string")
    routed = materialize(
        clicks.select("log_partition", "log_offset", "append_ts", "event_time", key.alias("record_key")).withColumn(
            "out_partition", F.coalesce(md5_bucket(F.col("record_key"), n), F.lit(0)).cast("int")
        )
    )
    ordered = global_position(routed, ARRIVAL, "out_offset", keys=["out_partition"])
    return ordered.select(
        "log_partition", "log_offset", "record_key", "out_partition", "out_offset", F.col("event_time").alias("record_ts")
    )


def write_click_repartition(spark: SparkSession, tables_dir: str, out_dir: str, n: int = REPARTITION_COUNT) -> str:
    routed = click_repartition_by_user(spark, tables_dir, n)
    clicks = click_ingest(spark, tables_dir).select("log_partition", "log_offset", "click_id", "user_id", "url", "append_ts")
    full = routed.join(clicks, ["log_partition", "log_offset"])
    records = as_log_records(
        full, F.col("out_partition"), "out_offset", F.col("record_key"), json_object("click_id", "user_id", "url"),
        "record_ts", "append_ts",
    )
    return write_log_as_json(records, out_dir)


# Reference SQL (DuckDB) used by the tests; views hold the archives.
_MD5_INT = "CAST(('0x' || substr(md5({}), 1, 8)) AS BIGINT)"

JITTERED_COPY_CTE = "clicks AS (" + CLICK_INGEST_SQL + f"""),
copy AS (
  SELECT row_number() OVER (ORDER BY append_ts, log_partition, log_offset) - 1 AS out_offset, user_id, url,
         epoch_ms(epoch_ms(event_time)
           + 1000 * ({_MD5_INT.format("CAST(log_partition AS VARCHAR) || ':' || CAST(log_offset AS VARCHAR)")} % 6))
           AS record_ts,
         append_ts AS arrival_ts,
         CAST({_MD5_INT.format("CAST(log_partition AS VARCHAR) || ':' || CAST(log_offset AS VARCHAR)")} % 6 AS INTEGER)
           AS jitter_s
  FROM clicks
)
"""

JITTERED_COPY_WRITE_SQL = "WITH " + JITTERED_COPY_CTE + "SELECT * FROM copy"


def _copy_late_sql(tick: str, where: str = "TRUE") -> str:
    return f"""
t_{{n}} AS (SELECT *, {tick} AS tick, epoch_ms(record_ts) AS ems FROM copy WHERE {where}),
m_{{n}} AS (SELECT tick, max(ems) AS mx FROM t_{{n}} GROUP BY tick),
w_{{n}} AS (
  SELECT tick, max(mx) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm FROM m_{{n}}
),
c_{{n}} AS (
  SELECT CAST(count(*) AS BIGINT) AS total_events, CAST(count(*) FILTER (WHERE ems <= wm) AS BIGINT) AS late_events
  FROM t_{{n}} JOIN w_{{n}} USING (tick)
)
"""


_LIVE = "CAST(floor(epoch_ms(arrival_ts) / 200) AS BIGINT)"
_REPLAY = "out_offset // 2500"

LATE_VS_TOTAL_SQL = "WITH " + JITTERED_COPY_CTE + "," + _copy_late_sql(_LIVE).format(n=0) + "SELECT * FROM c_0"

LATE_COUNT_FIRST_THOUSAND_SQL = (
    "WITH " + JITTERED_COPY_CTE + "," + _copy_late_sql(_LIVE, "out_offset < 1000").format(n=0)
    + "SELECT late_events FROM c_0 WHERE late_events > 0"
)

LATENESS_REPLAY_VS_LIVE_SQL = (
    "WITH " + JITTERED_COPY_CTE + "," + _copy_late_sql(_LIVE).format(n=0) + "," + _copy_late_sql(_REPLAY).format(n=1)
    + """
SELECT 'live' AS cadence, total_events, late_events, 100.0 * late_events / total_events AS late_pct FROM c_0
UNION ALL
SELECT 'replay', total_events, late_events, 100.0 * late_events / total_events FROM c_1
"""
)

PINNED_COPY_CTE = "clicks AS (" + CLICK_INGEST_SQL + f"""),
f AS (SELECT * FROM clicks ORDER BY append_ts, log_partition, log_offset LIMIT 500),
o AS (SELECT *, row_number() OVER (ORDER BY append_ts, log_partition, log_offset) - 1 AS out_offset FROM f),
pin AS (
  SELECT CAST({_MD5_INT.format("'{{\"partition_key\":1}}'")} % 2 AS INTEGER) AS out_partition, out_offset,
         1 AS partition_key, '{{"partition_key":1}}' AS record_key,
         CAST(json_object('partition_key', 1, 'user_id', user_id, 'url', url) AS VARCHAR) AS record_value,
         event_time AS record_ts, append_ts AS arrival_ts, log_partition AS src_partition, log_offset AS src_offset
  FROM o
)
"""

PINNED_COPY_WRITE_SQL = "WITH " + PINNED_COPY_CTE + "SELECT * FROM pin"

CLICK_JSON_EXPORT_SQL = "WITH clicks AS (" + CLICK_INGEST_SQL + """)
SELECT log_partition, log_offset, CAST(user_id AS VARCHAR) AS record_key,
       CAST(json_object('click_id', click_id, 'user_id', user_id, 'url', url) AS VARCHAR) AS record_value,
       event_time AS record_ts
FROM clicks
"""

CLICK_REPARTITION_BY_USER_SQL = "WITH clicks AS (" + CLICK_INGEST_SQL + f"""),
k AS (
  SELECT *, CAST(user_id AS VARCHAR) AS record_key,
         CAST(coalesce({_MD5_INT.format("CAST(user_id AS VARCHAR)")} % 8, 0) AS INTEGER) AS out_partition
  FROM clicks
)
SELECT log_partition, log_offset, record_key, out_partition,
       row_number() OVER (PARTITION BY out_partition ORDER BY append_ts, log_partition, log_offset) - 1 AS out_offset,
       event_time AS record_ts
FROM k
"""

PINNED_COPY_IDLE_SORT_SQL = "WITH " + PINNED_COPY_CTE + """,
r AS (
  SELECT out_partition AS p, out_offset, record_ts AS event_time, epoch_ms(record_ts) AS ems, out_offset // 25 AS tick
  FROM pin
),
cells AS (SELECT p, tick, max(ems) AS mx FROM r WHERE ems IS NOT NULL GROUP BY p, tick),
grid AS (SELECT t.tick, p.p, v.T FROM range(0, 20) t(tick), (VALUES (0), (1)) p(p), (VALUES (0), (10)) v(T)),
state AS (
  SELECT g.tick, g.p, g.T,
         (SELECT max(c.mx) FROM cells c WHERE c.p = g.p AND c.tick < g.tick) - 5000 AS pw,
         CASE WHEN g.T > 0 THEN g.tick - g.T >= 0
              AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.p = g.p AND c.tick >= g.tick - g.T AND c.tick < g.tick)
              ELSE FALSE END AS idle
  FROM grid g
),
mk AS (
  SELECT T, tick,
         CASE WHEN count(*) FILTER (WHERE NOT idle) = 0 THEN NULL
              WHEN bool_or(pw IS NULL AND NOT idle) THEN NULL
              ELSE min(pw) FILTER (WHERE NOT idle) END AS mk
  FROM state GROUP BY T, tick
),
wm AS (SELECT T, tick, max(mk) OVER (PARTITION BY T ORDER BY tick ROWS UNBOUNDED PRECEDING) AS wm FROM mk),
x AS (
  SELECT w.T, r.out_offset, r.event_time, r.ems, r.tick, w.wm, coalesce(r.ems <= w.wm, FALSE) AS is_late
  FROM r JOIN wm w ON r.tick = w.tick WHERE r.ems IS NOT NULL
)
SELECT CAST(T AS INTEGER) AS idle_timeout_s, out_offset, event_time, epoch_ms(CAST(wm AS BIGINT)) AS watermark, is_late,
       CASE WHEN is_late THEN NULL ELSE
         (SELECT min(w2.tick) FROM wm w2 WHERE w2.T = x.T AND w2.tick >= x.tick AND w2.wm >= x.ems) END AS release_tick
FROM x
"""


def _written(spark: SparkSession, name: str, copy: DataFrame, to_records) -> tuple[DataFrame, str]:
    """Write a computed copy once as a JSON log and return the copy read from its written form."""
    base = work_dir(spark, name)
    copy = materialize(copy)
    write_log_as_json(to_records(copy), f"{base}/log")
    return copy, f"{base}/log"


def run_jittered_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jittered copy job: write the one-partition JSON log (record time = shifted time)."""
    copy, _ = _written(
        spark, "jittered-copy", jittered_copy_write(spark, tables_dir),
        lambda c: as_log_records(c, F.lit(0), "out_offset", F.lit(None).cast("string"), json_object("user_id", "url"),
                                 "record_ts", "arrival_ts"),
    )
    return copy


def run_pinned_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pinned copy job: write keyed JSON records to a two-partition log, one partition used."""
    copy, _ = _written(
        spark, "pinned-copy", pinned_copy_write(spark, tables_dir),
        lambda c: as_log_records(c, F.col("out_partition"), "out_offset", F.col("record_key"), F.col("record_value"),
                                 "record_ts", "arrival_ts"),
    )
    return copy


def run_click_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export job: write keyed JSON records, read the folder back and check the round trip.

    Decoding the written values with the ingest rules and taking the record timestamp as event
    time must give back the clicks; the job fails otherwise.
    """
    export, path = _written(
        spark, "click-json-export", click_json_export(spark, tables_dir),
        lambda c: as_log_records(c, F.col("log_partition"), "log_offset", F.col("record_key"), F.col("record_value"),
                                 "record_ts", "record_ts"),
    )
    key = ["log_partition", "log_offset"]
    values = ["click_id", "user_id", "url", "event_time"]
    back = decode_clicks(read_json_log(spark, path)).select(*key, *[F.col(c).alias(f"back_{c}") for c in values])
    original = click_ingest(spark, tables_dir).select(*key, *values, F.lit(True).alias("_present"))
    # Records are unique by position, so a full outer join on it pairs every record with its copy.
    paired = original.join(back.withColumn("_back", F.lit(True)), key, "full_outer")
    same = F.col("_present").eqNullSafe(F.col("_back"))
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"back_{c}"))
    differences = paired.where(~same).limit(1).count()
    if differences:
        raise RuntimeError(f"the exported click records do not read back as the clicks ({path})")
    return export


def run_click_repartition(spark: SparkSession, tables_dir: str, n: int = REPARTITION_COUNT) -> DataFrame:
    """The re-keying job: write the keyed log with one folder per output partition."""
    routed = materialize(click_repartition_by_user(spark, tables_dir, n))
    clicks = click_ingest(spark, tables_dir).select("log_partition", "log_offset", "click_id", "user_id", "url", "append_ts")
    full = routed.join(clicks, ["log_partition", "log_offset"])
    write_log_as_json(
        as_log_records(full, F.col("out_partition"), "out_offset", F.col("record_key"), json_object("click_id", "user_id", "url"),
                       "record_ts", "append_ts"),
        work_dir(spark, "click-repartition"),
    )
    return routed
