"""Click analytics: redelivery removal, page and user counts, per-user sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms
from tidemark.functions.urls import url_path
from tidemark.operators.ordering import global_position
from tidemark.operators.sequence import lag_by_key
from tidemark.operators.windows import hop, tumble
from tidemark.plans.common import ARRIVAL, EVENT_THEN_ARRIVAL, ascii_lower, time_bucket
from tidemark.plans.ingest import CLICK_COLUMNS, CLICK_INGEST_SQL, click_ingest
from tidemark.session import materialize


def dedup_clicks(clicks: DataFrame) -> DataFrame:
    """Keep the first arrival of each click id (ASCII case ignored); NULL ids are kept as they are.

    ``copies`` counts the rows sharing the id. ``min_by`` combines on the map side, so a
    click id resent many times never gathers its copies in one task before reduction.
    """
    keyed = clicks.where(F.col("click_id").isNotNull()).withColumn("_id", ascii_lower(F.col("click_id")))
    firsts = keyed.groupBy("_id").agg(
        F.min_by(F.struct(*CLICK_COLUMNS), F.struct(*ARRIVAL)).alias("_row"), F.count(F.lit(1)).alias("copies")
    )
    kept = firsts.select(*[F.col("_row").getField(c).alias(c) for c in CLICK_COLUMNS], "copies")
    no_id = clicks.where(F.col("click_id").isNull()).select(*CLICK_COLUMNS, F.lit(1).cast("bigint").alias("copies"))
    return kept.unionByName(no_id)


def dedup_redelivered_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_clicks(click_ingest(spark, tables_dir))


def _paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = dedup_redelivered_clicks(spark, tables_dir)
    return clicks.where(F.col("url").isNotNull() & F.col("event_time").isNotNull()).withColumn(
        "url_path", url_path(F.col("url"))
    )


def url_click_counts_tumble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated clicks and distinct users per page path per one-minute window."""
    windowed = tumble(_paths(spark, tables_dir), "event_time", "1 minute")
    return windowed.groupBy("url_path", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")
    )


def clicks_per_minute_from_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two chained window aggregations: per second, then per minute of the seconds' window time."""
    clicks = dedup_redelivered_clicks(spark, tables_dir).where(F.col("event_time").isNotNull())
    per_second = (
        tumble(clicks, "event_time", "1 second")
        .groupBy("window_time")
        .agg(F.count(F.lit(1)).alias("second_count"))
        .withColumnRenamed("window_time", "second_time")
    )
    per_minute = tumble(per_second, "second_time", "1 minute")
    return per_minute.groupBy("window_start", "window_end", "window_time").agg(
        F.sum("second_count").cast("bigint").alias("click_count"),
        F.count(F.lit(1)).cast("int").alias("busy_seconds"),
        F.max("second_count").cast("bigint").alias("peak_second_count"),
    )


def user_click_counts_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's clicks in hopping windows of 60 s sliding by 15 s."""
    clicks = dedup_redelivered_clicks(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    windowed = hop(clicks.select("user_id", "event_time"), "event_time", "60 seconds", "15 seconds")
    return windowed.groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("clicks"))


def top_urls_per_hour(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most clicked page paths per event-time hour (ties by path, UTF-8 order)."""
    hourly = (
        tumble(_paths(spark, tables_dir), "event_time", "1 hour")
        .groupBy(F.col("window_start").alias("hour_start"), "url_path")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    rank = Window.partitionBy("hour_start").orderBy(F.desc("clicks"), F.asc("url_path"))
    ranked = hourly.withColumn("url_rank", F.row_number().over(rank))
    return ranked.where(F.col("url_rank") <= top).select("hour_start", "url_rank", "url_path", "clicks")


def active_users_per_minute_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Clicks and an HyperLogLog++ estimate of distinct users per one-minute window."""
    clicks = click_ingest(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    windowed = tumble(clicks.select("user_id", "event_time"), "event_time", "1 minute")
    return windowed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("bigint").alias("approx_users"),
    )


def user_click_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with the same user's previous click time, the gap and its position."""
    # The narrowed input feeds several branches (ordering, carried values, positions), so it
    # is written once instead of decoding and deduplicating the log for each.
    clicks = materialize(
        dedup_redelivered_clicks(spark, tables_dir)
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("log_partition", "log_offset", "user_id", "event_time", "append_ts")
    )
    with_prev = lag_by_key(
        clicks, ["user_id"], EVENT_THEN_ARRIVAL, {"event_time": "previous_event_time"}, time_bucket("event_time")
    )
    with_seq = global_position(with_prev, EVENT_THEN_ARRIVAL, "click_seq", keys=["user_id"])
    return with_seq.select(
        "log_partition",
        "log_offset",
        "user_id",
        "event_time",
        "previous_event_time",
        (epoch_ms("event_time") - epoch_ms("previous_event_time")).alias("gap_ms"),
        (F.col("click_seq") + 1).alias("click_seq"),
    )


def user_first_last_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: click count, first and last click time and page."""
    clicks = dedup_redelivered_clicks(spark, tables_dir).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    row = F.struct("event_time", "url")
    rank = F.struct(*EVENT_THEN_ARRIVAL)
    agg = clicks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min_by(row, rank).alias("_first"),
        F.max_by(row, rank).alias("_last"),
    )
    return agg.select(
        "user_id",
        "clicks",
        F.col("_first.event_time").alias("first_click_time"),
        F.col("_first.url").alias("first_url"),
        F.col("_last.event_time").alias("last_click_time"),
        F.col("_last.url").alias("last_url"),
    )



# Reference SQL (DuckDB) used by the tests. Views click_log, order_log, log_partitions and
# offset_commits hold the archives.


_ASCII_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
URL_PATH_EXPRESSION = (
    "regexp_replace(lower(regexp_replace(regexp_replace(url, '^\\s+|\\s+$', '', 'g'), '\\?.*$', '')), '(.)/$', '\\1')"
)

DEDUP_CLICKS_CTE = f"""
clicks AS ({CLICK_INGEST_SQL}),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY {_ASCII_LOWER.format('click_id')}
                               ORDER BY append_ts, log_partition, log_offset) AS rn,
         count(*) OVER (PARTITION BY {_ASCII_LOWER.format('click_id')}) AS copies
  FROM clicks WHERE click_id IS NOT NULL
),
dedup AS (
  SELECT log_partition, log_offset, click_id, user_id, url, event_time, append_ts, copies FROM keyed WHERE rn = 1
  UNION ALL
  SELECT log_partition, log_offset, click_id, user_id, url, event_time, append_ts, 1 FROM clicks WHERE click_id IS NULL
)
"""

DEDUP_REDELIVERED_CLICKS_SQL = "WITH " + DEDUP_CLICKS_CTE + "SELECT * FROM dedup"

URL_CLICK_COUNTS_TUMBLE_SQL = "WITH " + DEDUP_CLICKS_CTE + f"""
, p AS (
  SELECT {URL_PATH_EXPRESSION} AS url_path, (epoch_ms(event_time) // 60000) * 60000 AS ws, user_id
  FROM dedup WHERE url IS NOT NULL AND event_time IS NOT NULL
)
SELECT url_path, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       count(*) AS clicks, count(DISTINCT user_id) AS users
FROM p GROUP BY url_path, ws
"""

CLICKS_PER_MINUTE_FROM_SECONDS_SQL = "WITH " + DEDUP_CLICKS_CTE + """
, s AS (
  SELECT (epoch_ms(event_time) // 1000) * 1000 + 999 AS wt, count(*) AS n
  FROM dedup WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT epoch_ms((wt // 60000) * 60000) AS window_start, epoch_ms((wt // 60000) * 60000 + 60000) AS window_end,
       epoch_ms((wt // 60000) * 60000 + 59999) AS window_time, CAST(sum(n) AS BIGINT) AS click_count,
       CAST(count(*) AS INTEGER) AS busy_seconds, max(n) AS peak_second_count
FROM s GROUP BY wt // 60000
"""

USER_CLICK_COUNTS_HOP_SQL = "WITH " + DEDUP_CLICKS_CTE + """
, h AS (
  SELECT user_id, unnest(range((epoch_ms(event_time) // 15000) * 15000 - 45000,
                               (epoch_ms(event_time) // 15000) * 15000 + 1, 15000)) AS ws
  FROM dedup WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, count(*) AS clicks
FROM h GROUP BY user_id, ws
"""

TOP_URLS_PER_HOUR_SQL = "WITH " + DEDUP_CLICKS_CTE + f"""
, c AS (
  SELECT (epoch_ms(event_time) // 3600000) * 3600000 AS hs, {URL_PATH_EXPRESSION} AS url_path, count(*) AS clicks
  FROM dedup WHERE url IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY hs ORDER BY clicks DESC, encode(url_path)) AS url_rank FROM c)
SELECT epoch_ms(hs) AS hour_start, CAST(url_rank AS INTEGER) AS url_rank, url_path, clicks FROM r WHERE url_rank <= 10
"""

USER_CLICK_INTERVALS_SQL = "WITH " + DEDUP_CLICKS_CTE + """
, o AS (
  SELECT log_partition, log_offset, user_id, event_time,
         lag(event_time) OVER w AS previous_event_time, row_number() OVER w AS click_seq
  FROM dedup WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, append_ts, log_partition, log_offset)
)
SELECT log_partition, log_offset, user_id, event_time, previous_event_time,
       epoch_ms(event_time) - epoch_ms(previous_event_time) AS gap_ms, click_seq
FROM o
"""

USER_FIRST_LAST_CLICK_SQL = "WITH " + DEDUP_CLICKS_CTE + """
, o AS (
  SELECT user_id, event_time, url,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, append_ts, log_partition, log_offset) AS a,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, append_ts DESC, log_partition DESC, log_offset DESC) AS d,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM dedup WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT f.user_id, f.n AS clicks, f.event_time AS first_click_time, f.url AS first_url,
       l.event_time AS last_click_time, l.url AS last_url
FROM o f JOIN o l ON f.user_id = l.user_id AND f.a = 1 AND l.d = 1
"""
