"""Watermark progress and lateness of the click and order tables.

The reader's watermark follows the log's arrival cadence: a 200 ms tick of broker time
(``append_ts``), a bounded out-of-orderness delay per partition, the minimum over declared
partitions that are not idle, and a 10 s idle timeout, exactly as a streaming reader of the
topic would emit it. Lateness of a row is judged against the watermark in force at its own
tick, which its own event time never influences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms, from_epoch_ms, tick_of, truncate_ts
from tidemark.operators.ordering import global_position
from tidemark.operators.prefix import running_count_before, running_max
from tidemark.operators.watermarks import is_late, partition_states, release_ticks, tick_summary, tick_watermarks
from tidemark.operators.windows import cumulate, tumble
from tidemark.plans.common import ARRIVAL, TICK_MS
from tidemark.session import materialize, work_dir
from tidemark.plans.ingest import CLICK_INGEST_SQL, ORDER_INGEST_SQL, click_ingest, order_ingest
from tidemark.plans.orders import count_delta, price_changes
from tidemark.sources.logs import CLICK_TOPIC, ORDER_TOPIC, declared_partitions

DELAY_MS = 5_000
IDLE_TIMEOUT_MS = 10_000


def _ticks(ms: int) -> int:
    return ms // TICK_MS


def with_ticks(rows: DataFrame) -> DataFrame:
    """Add the arrival ``tick`` and the event time in epoch ms."""
    return rows.withColumn("tick", tick_of("append_ts", TICK_MS)).withColumn("event_ms", epoch_ms("event_time"))


def table_rows_with_watermark(
    rows: DataFrame, partitions: DataFrame, delay_ms: int = DELAY_MS, idle_timeout_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Rows of a decoded table with ``tick``, ``watermark_ms`` and ``is_late``."""
    timed = with_ticks(rows)
    summary = tick_summary(timed)
    wm = materialize(
        tick_watermarks(
            summary, partitions, delay_ms=delay_ms, idle_ticks=_ticks(idle_timeout_ms), query_ticks=summary.select("tick")
        ).select("tick", "watermark_ms")
    )
    joined = timed.join(wm, "tick", "left")
    return joined.withColumn("is_late", is_late(F.col("event_ms"), F.col("watermark_ms")))


def clicks_with_watermark(spark: SparkSession, tables_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    return table_rows_with_watermark(
        click_ingest(spark, tables_dir), declared_partitions(spark, tables_dir, CLICK_TOPIC), delay_ms
    )


def orders_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_rows_with_watermark(order_ingest(spark, tables_dir), declared_partitions(spark, tables_dir, ORDER_TOPIC))


def on_time_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with an event time that are not late under the order watermark."""
    return orders_with_watermark(spark, tables_dir).where(F.col("event_time").isNotNull() & ~F.col("is_late"))


def repair_order_counts(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Correct the insert-only 5-second order counts by the late orders they missed.

    Writes the complete table of corrected counts to ``out_dir`` and returns the windows that
    needed a correction. Everything comes from the orders themselves, never from an earlier
    repair, so running it again writes the same table.
    """
    orders = orders_with_watermark(spark, tables_dir).where("event_time IS NOT NULL")
    late = F.coalesce("is_late", F.lit(False))
    counts = tumble(orders.select("event_time", late.alias("late")), "event_time", "5 seconds").groupBy("window_start", "window_end").agg(
        F.count_if(~F.col("late")).alias("emitted_count"), F.count_if("late").alias("late_count"), F.count("*").alias("corrected_count")
    )
    counts = materialize(counts, "order-corrections")
    counts.select("window_start", "window_end", F.col("corrected_count").alias("order_count")).write.mode("overwrite").parquet(out_dir)
    return counts.where("late_count > 0")


def order_count_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windows whose emitted counts missed late orders, with their corrected counts."""
    return repair_order_counts(spark, tables_dir, work_dir(spark, "corrected-order-counts"))


def watermark_progress(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """A decoded table's watermark and number of active partitions per tick holding input."""
    summary = tick_summary(with_ticks(rows))
    wm = tick_watermarks(summary, partitions, delay_ms=DELAY_MS, idle_ticks=_ticks(IDLE_TIMEOUT_MS))
    return wm.select("tick", from_epoch_ms("watermark_ms").alias("watermark"), "active_partitions")


def click_watermark_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click table's watermark and number of active partitions per tick holding input."""
    return watermark_progress(click_ingest(spark, tables_dir), declared_partitions(spark, tables_dir, CLICK_TOPIC))


def order_watermark_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table's watermark and number of active partitions per tick holding input."""
    return watermark_progress(order_ingest(spark, tables_dir), declared_partitions(spark, tables_dir, ORDER_TOPIC))


def ticks_with_newest(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per arrival tick with timed rows: the watermark, the newest event time seen before, and the tick's oldest."""
    timed = with_ticks(rows).where("event_ms IS NOT NULL")
    cells = materialize(timed.groupBy("log_partition", "tick").agg(F.max("event_ms").alias("max_ms"), F.min("event_ms").alias("min_ms")))
    wm = tick_watermarks(cells, partitions, delay_ms=DELAY_MS, idle_ticks=_ticks(IDLE_TIMEOUT_MS)).select("tick", "watermark_ms")
    ticks = cells.groupBy("tick").agg(F.max("max_ms").alias("max_ms"), F.min("min_ms").alias("min_ms"))
    return running_max(ticks, "tick", "max_ms", "newest_ms", inclusive=False).join(wm, "tick", "left")


def watermark_lag_per_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the click watermark trails the newest event time, beside the disorder present.

    ``disorder_ms`` is how far the oldest click of the tick lies behind the newest seen before. The
    tick holds a late click exactly when that reaches ``lag_ms``, so the two size the delay.
    """
    seen = ticks_with_newest(click_ingest(spark, tables_dir), declared_partitions(spark, tables_dir, CLICK_TOPIC))
    behind = F.col("newest_ms") - F.col("min_ms")
    return seen.select(
        "tick", from_epoch_ms("watermark_ms").alias("watermark"), from_epoch_ms("newest_ms").alias("newest_event_time"),
        (F.col("newest_ms") - F.col("watermark_ms")).alias("lag_ms"), F.when(behind < 0, 0).otherwise(behind).alias("disorder_ms"),
    )


def partition_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declared click partition's watermark, idle flag and whether it holds the table back."""
    summary = tick_summary(with_ticks(click_ingest(spark, tables_dir)))
    parts = declared_partitions(spark, tables_dir, CLICK_TOPIC)
    idle = _ticks(IDLE_TIMEOUT_MS)
    table = tick_watermarks(summary, parts, delay_ms=DELAY_MS, idle_ticks=idle).select("tick", "min_ms")
    input_ticks = summary.where(F.col("max_ms").isNotNull()).select("tick")
    states = partition_states(summary, parts, input_ticks, delay_ms=DELAY_MS, idle_ticks=idle)
    joined = states.join(table, "tick", "left")
    holds = ~F.col("idle") & F.coalesce(
        F.col("partition_ms").isNull() | (F.col("partition_ms") == F.col("min_ms")), F.lit(False)
    )
    return joined.select(
        "tick",
        "log_partition",
        from_epoch_ms("partition_ms").alias("partition_watermark"),
        "idle",
        holds.alias("holds_back"),
    )


def click_current_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the watermark in force at its arrival tick and its lateness."""
    rows = clicks_with_watermark(spark, tables_dir)
    return rows.select(
        "log_partition", "log_offset", "user_id", "url", "event_time", "tick",
        from_epoch_ms("watermark_ms").alias("watermark"), "is_late",
    )


def late_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks at or behind the watermark of their tick, with how far behind they were."""
    rows = clicks_with_watermark(spark, tables_dir).where(F.col("is_late"))
    return rows.select(
        "log_partition", "log_offset", "user_id", "url", "event_time",
        from_epoch_ms("watermark_ms").alias("watermark"),
        (F.col("watermark_ms") - F.col("event_ms")).alias("behind_ms"),
    )


def late_share_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and late clicks per declared partition (partitions without rows included)."""
    counts = clicks_with_watermark(spark, tables_dir).groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if("is_late").alias("late_events")
    )
    parts = declared_partitions(spark, tables_dir, CLICK_TOPIC).select("log_partition")
    joined = parts.join(counts, "log_partition", "left")
    total = F.coalesce(F.col("total_events"), F.lit(0)).cast("bigint")
    late = F.coalesce(F.col("late_events"), F.lit(0)).cast("bigint")
    return joined.select(
        "log_partition", total.alias("total_events"), late.alias("late_events"),
        F.when(total > 0, late / total).alias("late_share"),
    )


def late_share_per_arrival_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness per UTC hour of arrival, with the deepest lateness seen."""
    rows = clicks_with_watermark(spark, tables_dir)
    behind = F.when(F.col("is_late"), F.col("watermark_ms") - F.col("event_ms"))
    agg = rows.groupBy(truncate_ts("append_ts", 3_600_000).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if("is_late").alias("late_events"), F.max(behind).alias("max_behind_ms")
    )
    return agg.select(
        "arrival_hour", "total_events", "late_events",
        (F.col("late_events") / F.col("total_events")).alias("late_share"), F.col("max_behind_ms").cast("bigint"),
    )


# Lateness depth buckets: label, lower bound (ms, inclusive), upper bound (ms, exclusive).
DEPTH_BUCKETS = [
    ("0-1s", 0, 1_000),
    ("1-5s", 1_000, 5_000),
    ("5-60s", 5_000, 60_000),
    ("1-10min", 60_000, 600_000),
    ("10min+", 600_000, None),
]


def lateness_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late clicks per depth bucket; all buckets are reported, empty ones with 0."""
    behind = F.col("behind_ms")
    late = late_clicks(spark, tables_dir)
    counts = late.agg(
        *[
            F.count_if((behind >= lo) & (behind < hi) if hi is not None else (behind >= lo)).alias(f"b{i}")
            for i, (_, lo, hi) in enumerate(DEPTH_BUCKETS)
        ]
    )
    stacked = ", ".join(f"'{label}', {i + 1}, b{i}" for i, (label, _, _) in enumerate(DEPTH_BUCKETS))
    return counts.selectExpr(f"stack({len(DEPTH_BUCKETS)}, {stacked}) AS (bucket, bucket_order, late_events)").select(
        "bucket", F.col("bucket_order").cast("int"), F.col("late_events").cast("bigint")
    )


SWEEP_DELAYS_S = [0, 1, 2, 5, 10, 30, 60, 300, 1800, 3600]


def _behind_zero_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with ``behind0 = W0 - event time``, W0 being the click watermark with no delay.

    The delay shifts every partition's watermark, their minimum and the running maximum by
    the same amount, so ``W(d) = W0 - d`` and a row is late under delay ``d`` exactly when
    ``behind0 >= d``: one watermark pass serves every delay.
    """
    rows = clicks_with_watermark(spark, tables_dir, delay_ms=0)
    return rows.withColumn("behind0", F.col("watermark_ms") - F.col("event_ms"))


def watermark_delay_sweep(spark: SparkSession, tables_dir: str, delays_s=tuple(SWEEP_DELAYS_S)) -> DataFrame:
    """Late clicks for several watermark delays at once (one pass, one column per delay)."""
    rows = _behind_zero_delay(spark, tables_dir)
    counts = rows.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("behind0") >= F.lit(d * 1000)).alias(f"d{i}") for i, d in enumerate(delays_s)],
    )
    stacked = ", ".join(f"{d}, d{i}" for i, d in enumerate(delays_s))
    out = counts.selectExpr("total", f"stack({len(delays_s)}, {stacked}) AS (delay_s, late_events)")
    return out.select(
        F.col("delay_s").cast("int"), F.col("total").alias("total_events"), F.col("late_events").cast("bigint"),
        (F.col("late_events") / F.col("total")).alias("late_share"),
    )


def minimal_watermark_delay(spark: SparkSession, tables_dir: str, max_late_share: float = 0.01) -> DataFrame:
    """Smallest whole-second delay keeping late clicks at or below ``max_late_share`` of all.

    Late counts under delay ``d`` are the rows with ``floor(behind0 / 1000) >= d``; a histogram
    over whole seconds of ``behind0`` and its suffix sums give every candidate's count.
    """
    rows = materialize(_behind_zero_delay(spark, tables_dir).select("behind0"))
    total = rows.select(F.count(F.lit(1))).scalar()
    hist = (
        rows.where(F.col("behind0") >= 0)
        .groupBy(F.floor(F.col("behind0") / 1000).cast("bigint").alias("sec"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Late count at delay = sec: rows whose whole-second depth is at least sec.
    neg = hist.withColumn("neg_sec", -F.col("sec"))
    suffix = running_count_before(neg, "neg_sec", "n", "_after", chunk=1 << 12).withColumn(
        "late_at", F.col("_after") + F.col("n")
    )
    allowed = F.floor(total * F.lit(max_late_share))
    # The answer is one past the deepest second whose late count still exceeds the allowance.
    too_many = suffix.where(F.col("late_at") > allowed).agg(F.max("sec").alias("worst"))
    chosen = too_many.select(F.coalesce(F.col("worst") + 1, F.lit(0)).cast("bigint").alias("delay_s"))
    late = rows.where(F.col("behind0") >= F.lit(1000) * chosen.select("delay_s").scalar()).select(F.count(F.lit(1))).scalar()
    return chosen.select("delay_s", late.cast("bigint").alias("late_events"), total.cast("bigint").alias("total_events"))


SWEEP_IDLE_TIMEOUTS_S = [0, 1, 5, 10, 30, 60, 300]


def idle_timeout_sweep(spark: SparkSession, tables_dir: str, timeouts_s=tuple(SWEEP_IDLE_TIMEOUTS_S)) -> DataFrame:
    """Late clicks and ticks without a watermark for several idle timeouts, in one pass."""
    timed = with_ticks(click_ingest(spark, tables_dir))
    summary = tick_summary(timed)
    idle_list = [_ticks(t * 1000) for t in timeouts_s]
    wm = tick_watermarks(
        summary, declared_partitions(spark, tables_dir, CLICK_TOPIC), delay_ms=DELAY_MS, idle_ticks=idle_list,
        query_ticks=summary.select("tick"),
    )
    by_tick = wm.groupBy("tick").pivot("idle_ticks", idle_list).agg(F.first("watermark_ms"))
    by_tick = materialize(by_tick.select("tick", *[F.col(str(t)).alias(f"w{i}") for i, t in enumerate(idle_list)]))
    # Rows give the late counts, input ticks the ticks without a watermark; one aggregate
    # over both avoids joining two separate results.
    per_row = timed.join(by_tick, "tick", "left").select(
        F.lit(1).alias("_row"), *[is_late(F.col("event_ms"), F.col(f"w{i}")).alias(f"x{i}") for i in range(len(idle_list))]
    )
    input_ticks = summary.where(F.col("max_ms").isNotNull()).select("tick").distinct().join(by_tick, "tick", "left")
    per_tick = input_ticks.select(F.lit(0).alias("_row"), *[F.col(f"w{i}").isNull().alias(f"x{i}") for i in range(len(idle_list))])
    both = per_row.unionByName(per_tick)
    counts = both.agg(
        F.count_if(F.col("_row") == 1).alias("total"),
        *[F.count_if((F.col("_row") == 1) & F.col(f"x{i}")).alias(f"l{i}") for i in range(len(idle_list))],
        *[F.count_if((F.col("_row") == 0) & F.col(f"x{i}")).alias(f"n{i}") for i in range(len(idle_list))],
    )
    stacked = ", ".join(f"{t}, l{i}, n{i}" for i, t in enumerate(timeouts_s))
    out = counts.selectExpr("total", f"stack({len(timeouts_s)}, {stacked}) AS (idle_timeout_s, late_events, null_ticks)")
    return out.select(
        F.col("idle_timeout_s").cast("int"), F.col("total").alias("total_events"),
        F.col("late_events").cast("bigint"), F.col("null_ticks").cast("bigint"),
    )


def order_late_vs_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders and those behind the order watermark (both partitions, with idleness)."""
    rows = orders_with_watermark(spark, tables_dir)
    return rows.agg(F.count(F.lit(1)).alias("total_events"), F.count_if("is_late").cast("bigint").alias("late_events"))


def click_time_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final output of a continuous event-time sort of clicks: order and release tick.

    Late clicks are dropped; every other click gets its position in event-time order (ties
    by arrival) and the first tick holding input whose watermark reaches its event time.
    """
    rows = materialize(clicks_with_watermark(spark, tables_dir).select("log_partition", "log_offset", "user_id", "url", "event_time", "append_ts", "event_ms",
                                   "tick", "watermark_ms", "is_late"))
    ticks = rows.select("tick", "watermark_ms").distinct()
    kept = rows.where(F.col("event_ms").isNotNull() & ~F.col("is_late"))
    released = release_ticks(kept, ticks, time_ms_col="event_ms")
    positioned = global_position(released, ["event_time", *ARRIVAL])
    return positioned.select("position", "log_partition", "log_offset", "user_id", "url", "event_time", "release_tick")


def late_and_on_time_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-minute counts of on-time clicks, and the late clicks (the quarantine)."""
    rows = clicks_with_watermark(spark, tables_dir).where(F.col("event_time").isNotNull())
    on_time = tumble(rows.where(~F.col("is_late")), "event_time", "1 minute")
    counts = on_time.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("clicks"))
    return counts, late_clicks(spark, tables_dir)


def click_counts_with_late_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_and_on_time_counts(spark, tables_dir)[0]


def _watermark_sql(ingest_sql: str, topic: str, delay_ms: int, idle_ticks: int) -> str:
    """DuckDB statement of the tick watermark over a dense (tick x partition) grid.

    Defines ``rows`` (the decoded table with tick and event ms) and ``wm`` (tick, wm, mk,
    active) for every tick from the first to the last input tick. It restates the rules
    directly and is meant for tests on small tables only.
    """
    idle = (
        f"(g.tick - {idle_ticks} >= b.f) AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.p = g.p "
        f"AND c.tick >= g.tick - {idle_ticks} AND c.tick < g.tick)"
        if idle_ticks > 0
        else "FALSE"
    )
    return f"""
rows AS (
  SELECT *, CAST(floor(epoch_ms(append_ts) / {TICK_MS}) AS BIGINT) AS tick, epoch_ms(event_time) AS ems
  FROM ({ingest_sql}) d
),
inp AS (SELECT log_partition AS p, tick, ems FROM rows WHERE ems IS NOT NULL),
parts AS (SELECT DISTINCT log_partition AS p FROM log_partitions WHERE topic = '{topic}'),
b AS (SELECT min(tick) AS f, max(tick) AS l FROM inp),
cells AS (SELECT p, tick, max(ems) AS mx FROM inp WHERE p IN (SELECT p FROM parts) GROUP BY p, tick),
grid AS (SELECT t.tick, parts.p FROM b, generate_series(b.f, b.l) AS t(tick), parts),
state AS (
  SELECT g.tick, g.p,
         (SELECT max(c.mx) FROM cells c WHERE c.p = g.p AND c.tick < g.tick) - {delay_ms} AS pw,
         {idle} AS idle
  FROM grid g, b
),
mk AS (
  SELECT tick,
         CASE WHEN count(*) FILTER (WHERE NOT idle) = 0 THEN NULL
              WHEN bool_or(pw IS NULL AND NOT idle) THEN NULL
              ELSE min(pw) FILTER (WHERE NOT idle) END AS mk,
         count(*) FILTER (WHERE NOT idle) AS active
  FROM state GROUP BY tick
),
wm AS (SELECT tick, mk, active, max(mk) OVER (ORDER BY tick ROWS UNBOUNDED PRECEDING) AS wm FROM mk)
"""


def _click_wm_sql(delay_ms: int = DELAY_MS, idle_ticks: int = IDLE_TIMEOUT_MS // TICK_MS) -> str:
    return "WITH " + _watermark_sql(CLICK_INGEST_SQL, "web-clicks", delay_ms, idle_ticks)


WATERMARK_LAG_PER_TICK_SQL = _click_wm_sql() + """
, t AS (SELECT tick, max(ems) AS newest, min(ems) AS oldest FROM inp GROUP BY tick),
n AS (SELECT *, max(newest) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM t)
SELECT n.tick, epoch_ms(CAST(wm AS BIGINT)) AS watermark, epoch_ms(seen) AS newest_event_time, seen - wm AS lag_ms,
       CASE WHEN seen < oldest THEN 0 ELSE seen - oldest END AS disorder_ms
FROM n LEFT JOIN wm ON n.tick = wm.tick
"""

CLICK_WATERMARK_PROGRESS_SQL = _click_wm_sql() + """
SELECT tick, epoch_ms(CAST(wm AS BIGINT)) AS watermark, CAST(active AS INTEGER) AS active_partitions
FROM wm WHERE tick IN (SELECT tick FROM inp)
"""

CLICK_CURRENT_WATERMARK_SQL = _click_wm_sql() + """
SELECT r.log_partition, r.log_offset, r.user_id, r.url, r.event_time, r.tick,
       epoch_ms(CAST(w.wm AS BIGINT)) AS watermark, coalesce(r.ems <= w.wm, FALSE) AS is_late
FROM rows r LEFT JOIN wm w ON r.tick = w.tick
"""

LATE_CLICKS_SQL = _click_wm_sql() + """
SELECT r.log_partition, r.log_offset, r.user_id, r.url, r.event_time,
       epoch_ms(CAST(w.wm AS BIGINT)) AS watermark, CAST(w.wm - r.ems AS BIGINT) AS behind_ms
FROM rows r JOIN wm w ON r.tick = w.tick WHERE r.ems <= w.wm
"""

LATE_SHARE_PER_PARTITION_SQL = _click_wm_sql() + """
, per AS (
  SELECT r.log_partition, count(*) AS total, count(*) FILTER (WHERE r.ems <= w.wm) AS late
  FROM rows r LEFT JOIN wm w ON r.tick = w.tick GROUP BY 1
)
SELECT p.p AS log_partition, CAST(coalesce(total, 0) AS BIGINT) AS total_events,
       CAST(coalesce(late, 0) AS BIGINT) AS late_events,
       CASE WHEN coalesce(total, 0) > 0 THEN late / total END AS late_share
FROM parts p LEFT JOIN per ON per.log_partition = p.p
"""

ORDER_LATE_VS_TOTAL_SQL = "WITH " + _watermark_sql(
    ORDER_INGEST_SQL, "shop-orders", DELAY_MS, IDLE_TIMEOUT_MS // TICK_MS,
) + """
SELECT CAST(count(*) AS BIGINT) AS total_events, CAST(count(*) FILTER (WHERE r.ems <= w.wm) AS BIGINT) AS late_events
FROM rows r LEFT JOIN wm w ON r.tick = w.tick
"""


def _variant_watermark_sql(variants: list[tuple[int, int]]) -> str:
    """DuckDB grid statement of the click watermark for several (delay ms, idle ticks) variants."""
    values = ", ".join(f"({d}, {i})" for d, i in variants)
    return "WITH rows AS (" + f"""
  SELECT *, CAST(floor(epoch_ms(append_ts) / {TICK_MS}) AS BIGINT) AS tick, epoch_ms(event_time) AS ems
  FROM ({CLICK_INGEST_SQL}) d
),
v AS (SELECT * FROM (VALUES {values}) v(d, idle)),
inp AS (SELECT log_partition AS p, tick, ems FROM rows WHERE ems IS NOT NULL),
parts AS (SELECT DISTINCT log_partition AS p FROM log_partitions WHERE topic = 'web-clicks'),
b AS (SELECT min(tick) AS f, max(tick) AS l FROM inp),
cells AS (SELECT p, tick, max(ems) AS mx FROM inp GROUP BY p, tick),
grid AS (SELECT t.tick, parts.p FROM b, generate_series(b.f, b.l) AS t(tick), parts),
base AS (SELECT g.tick, g.p, (SELECT max(c.mx) FROM cells c WHERE c.p = g.p AND c.tick < g.tick) AS run FROM grid g),
state AS (
  SELECT v.d, v.idle, g.tick, g.p, g.run - v.d AS pw,
         CASE WHEN v.idle > 0 THEN (g.tick - v.idle >= b.f) AND NOT EXISTS (
           SELECT 1 FROM cells c WHERE c.p = g.p AND c.tick >= g.tick - v.idle AND c.tick < g.tick) ELSE FALSE END AS idle_now
  FROM base g, b, v
),
mk AS (
  SELECT d, idle, tick,
         CASE WHEN count(*) FILTER (WHERE NOT idle_now) = 0 THEN NULL
              WHEN bool_or(pw IS NULL AND NOT idle_now) THEN NULL
              ELSE min(pw) FILTER (WHERE NOT idle_now) END AS mk
  FROM state GROUP BY d, idle, tick
),
wm AS (SELECT d, idle, tick, max(mk) OVER (PARTITION BY d, idle ORDER BY tick ROWS UNBOUNDED PRECEDING) AS wm FROM mk)
"""


PARTITION_WATERMARKS_SQL = _click_wm_sql() + """
SELECT s.tick, s.p AS log_partition, epoch_ms(CAST(s.pw AS BIGINT)) AS partition_watermark, s.idle,
       (NOT s.idle) AND coalesce(s.pw IS NULL OR s.pw = m.mk, FALSE) AS holds_back
FROM state s JOIN mk m ON s.tick = m.tick WHERE s.tick IN (SELECT tick FROM inp)
"""

LATE_SHARE_PER_ARRIVAL_HOUR_SQL = _click_wm_sql() + """
SELECT date_trunc('hour', r.append_ts) AS arrival_hour, count(*) AS total_events,
       count(*) FILTER (WHERE r.ems <= w.wm) AS late_events,
       count(*) FILTER (WHERE r.ems <= w.wm) / count(*) AS late_share,
       CAST(max(w.wm - r.ems) FILTER (WHERE r.ems <= w.wm) AS BIGINT) AS max_behind_ms
FROM rows r LEFT JOIN wm w ON r.tick = w.tick GROUP BY 1
"""

LATENESS_DEPTH_HISTOGRAM_SQL = _click_wm_sql() + """
, late AS (SELECT w.wm - r.ems AS behind FROM rows r JOIN wm w ON r.tick = w.tick WHERE r.ems <= w.wm),
bk AS (SELECT * FROM (VALUES ('0-1s', 1, 0, 1000), ('1-5s', 2, 1000, 5000), ('5-60s', 3, 5000, 60000),
                             ('1-10min', 4, 60000, 600000), ('10min+', 5, 600000, 9223372036854775807))
       bk(bucket, bucket_order, lo, hi))
SELECT bucket, CAST(bucket_order AS INTEGER) AS bucket_order,
       CAST((SELECT count(*) FROM late WHERE behind >= lo AND behind < hi) AS BIGINT) AS late_events
FROM bk
"""

WATERMARK_DELAY_SWEEP_SQL = _variant_watermark_sql([(d * 1000, 50) for d in SWEEP_DELAYS_S]) + """
SELECT CAST(w.d / 1000 AS INTEGER) AS delay_s, count(*) AS total_events,
       count(*) FILTER (WHERE r.ems <= w.wm) AS late_events, count(*) FILTER (WHERE r.ems <= w.wm) / count(*) AS late_share
FROM rows r JOIN (SELECT DISTINCT d FROM v) dv ON TRUE
LEFT JOIN wm w ON w.tick = r.tick AND w.d = dv.d
GROUP BY dv.d, w.d
"""

IDLE_TIMEOUT_SWEEP_SQL = _variant_watermark_sql([(DELAY_MS, t * 1000 // TICK_MS) for t in SWEEP_IDLE_TIMEOUTS_S]) + """
, late AS (
  SELECT v.idle, count(*) AS total_events, count(*) FILTER (WHERE r.ems <= w.wm) AS late_events
  FROM rows r JOIN v ON TRUE LEFT JOIN wm w ON w.tick = r.tick AND w.idle = v.idle GROUP BY v.idle
),
nt AS (
  SELECT idle, count(*) FILTER (WHERE wm IS NULL) AS null_ticks FROM wm WHERE tick IN (SELECT tick FROM inp) GROUP BY idle
)
SELECT CAST(late.idle * 200 / 1000 AS INTEGER) AS idle_timeout_s, total_events, late_events, null_ticks
FROM late JOIN nt ON late.idle = nt.idle
"""

CLICK_TIME_SORT_SQL = _click_wm_sql() + """
, x AS (
  SELECT r.*, w.wm FROM rows r LEFT JOIN wm w ON r.tick = w.tick
),
ticks AS (SELECT DISTINCT tick, wm FROM x),
kept AS (SELECT * FROM x WHERE ems IS NOT NULL AND NOT coalesce(ems <= wm, FALSE))
SELECT row_number() OVER (ORDER BY event_time, append_ts, log_partition, log_offset) - 1 AS position,
       log_partition, log_offset, user_id, url, event_time,
       (SELECT min(t.tick) FROM ticks t WHERE t.tick >= kept.tick AND t.wm >= kept.ems) AS release_tick
FROM kept
"""

CLICK_COUNTS_WITH_LATE_QUARANTINE_SQL = _click_wm_sql() + """
SELECT epoch_ms((r.ems // 60000) * 60000) AS window_start, epoch_ms((r.ems // 60000) * 60000 + 60000) AS window_end,
       count(*) AS clicks
FROM rows r LEFT JOIN wm w ON r.tick = w.tick
WHERE r.ems IS NOT NULL AND NOT coalesce(r.ems <= w.wm, FALSE) GROUP BY 1, 2
"""


def on_time_window_counts(spark: SparkSession, tables_dir: str, assign) -> DataFrame:
    """Final window counts over orders that are not late under the order watermark."""
    rows = on_time_orders(spark, tables_dir).select("event_time")
    return assign(rows).groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("order_count"))


def order_counts_5s_final_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the insert-only 5-second stream emits in total, computed in one batch pass."""
    return on_time_window_counts(spark, tables_dir, lambda df: tumble(df, "event_time", "5 seconds"))


def order_cumulate_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_time_window_counts(spark, tables_dir, lambda df: cumulate(df, "event_time", "60 seconds", "15 seconds"))


def orders_per_second_delta_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_delta(on_time_orders(spark, tables_dir))


def product_price_change_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes(on_time_orders(spark, tables_dir))


_ORDER_WM = "WITH " + _watermark_sql(ORDER_INGEST_SQL, "shop-orders", DELAY_MS, IDLE_TIMEOUT_MS // TICK_MS) + """
, ontime AS (
  SELECT r.* FROM rows r LEFT JOIN wm w ON r.tick = w.tick
  WHERE r.ems IS NOT NULL AND NOT coalesce(r.ems <= w.wm, FALSE)
)
"""

ORDER_COUNTS_5S_FINAL_SQL = _ORDER_WM + """
SELECT epoch_ms((ems // 5000) * 5000) AS window_start, epoch_ms((ems // 5000) * 5000 + 5000) AS window_end,
       count(*) AS order_count
FROM ontime GROUP BY 1, 2
"""

ORDER_COUNT_CORRECTIONS_SQL = "WITH " + _watermark_sql(ORDER_INGEST_SQL, "shop-orders", DELAY_MS, IDLE_TIMEOUT_MS // TICK_MS) + """
SELECT epoch_ms((r.ems // 5000) * 5000) AS window_start, epoch_ms((r.ems // 5000) * 5000 + 5000) AS window_end,
       count(*) FILTER (WHERE NOT coalesce(r.ems <= w.wm, FALSE)), count(*) FILTER (WHERE r.ems <= w.wm), count(*)
FROM rows r LEFT JOIN wm w ON r.tick = w.tick WHERE r.ems IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE r.ems <= w.wm) > 0
"""

ORDER_CUMULATE_COUNTS_STREAM_SQL = _ORDER_WM + """
, c AS (
  SELECT (ems // 60000) * 60000 AS ws, unnest(range((ems // 15000) * 15000 + 15000, (ems // 60000) * 60000 + 60001, 15000)) AS we
  FROM ontime
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(we) AS window_end, count(*) AS order_count FROM c GROUP BY ws, we
"""

ORDERS_PER_SECOND_DELTA_STREAM_SQL = _ORDER_WM + """
, s AS (SELECT (ems // 1000) * 1000 + 999 AS wt, count(*) AS n FROM ontime GROUP BY 1)
SELECT epoch_ms(wt) AS window_time, n AS order_count, lag(n) OVER (ORDER BY wt) AS previous_count,
       n - lag(n) OVER (ORDER BY wt) AS diff
FROM s
"""

PRODUCT_PRICE_CHANGE_STREAM_SQL = _ORDER_WM + """
, p AS (
  SELECT log_partition, log_offset, event_time, product_id, price,
         lag(price) OVER (PARTITION BY product_id ORDER BY event_time, append_ts, log_partition, log_offset) AS previous_price
  FROM ontime WHERE product_id IS NOT NULL
)
SELECT *, price - previous_price AS diff FROM p
"""

MINIMAL_WATERMARK_DELAY_SQL = _click_wm_sql(delay_ms=0) + """
, b0 AS (SELECT w.wm - r.ems AS behind FROM rows r LEFT JOIN wm w ON r.tick = w.tick),
tot AS (SELECT count(*) AS n FROM b0),
cand AS (SELECT unnest(range(0, CAST(coalesce((SELECT max(behind) FROM b0), 0) // 1000 + 2 AS BIGINT))) AS d),
lc AS (SELECT d, (SELECT count(*) FROM b0 WHERE behind >= 1000 * d) AS late FROM cand)
SELECT CAST(min(d) AS BIGINT) AS delay_s, CAST(arg_min(late, d) AS BIGINT) AS late_events, CAST((SELECT n FROM tot) AS BIGINT) AS total_events
FROM lc WHERE late <= 0.01 * (SELECT n FROM tot)
"""

ORDER_WATERMARK_PROGRESS_SQL = "WITH " + _watermark_sql(ORDER_INGEST_SQL, "shop-orders", DELAY_MS, IDLE_TIMEOUT_MS // TICK_MS) + """
SELECT tick, epoch_ms(CAST(wm AS BIGINT)) AS watermark, CAST(active AS INTEGER) AS active_partitions
FROM wm WHERE tick IN (SELECT tick FROM inp)
"""


def late_orders_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per product and event-time minute, and how many were behind the order watermark.

    Products whose orders keep arriving late point at lagging producers or partitions.
    """
    rows = orders_with_watermark(spark, tables_dir).where(
        F.col("event_time").isNotNull() & F.col("product_id").isNotNull()
    )
    windowed = tumble(rows, "event_time", "1 minute")
    return windowed.groupBy("product_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_late").cast("bigint").alias("late_orders"),
        F.max(F.when(F.col("is_late"), F.col("watermark_ms") - F.col("event_ms"))).cast("bigint").alias("max_behind_ms"),
    )


LATE_ORDERS_PER_PRODUCT_SQL = "WITH " + _watermark_sql(ORDER_INGEST_SQL, "shop-orders", DELAY_MS, IDLE_TIMEOUT_MS // TICK_MS) + """
SELECT r.product_id, epoch_ms((r.ems // 60000) * 60000) AS window_start, epoch_ms((r.ems // 60000) * 60000 + 60000) AS window_end,
       count(*) AS orders, count(*) FILTER (WHERE r.ems <= w.wm) AS late_orders,
       CAST(max(w.wm - r.ems) FILTER (WHERE r.ems <= w.wm) AS BIGINT) AS max_behind_ms
FROM rows r LEFT JOIN wm w ON r.tick = w.tick
WHERE r.ems IS NOT NULL AND r.product_id IS NOT NULL
GROUP BY 1, 2, 3
"""
