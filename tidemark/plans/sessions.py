"""Click sessions: runs of a user's clicks without a long pause, and checkouts left in them.

Clicks of one user in one interval as long as the pause always belong to one session. They are
therefore reduced to one row per user and interval first, and only those rows are ordered: a user
with a large share of all clicks costs no more than the number of intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms, from_epoch_ms
from tidemark.functions.urls import url_path
from tidemark.plans.clicks import DEDUP_CLICKS_CTE, URL_PATH_EXPRESSION, dedup_redelivered_clicks
from tidemark.plans.common import EVENT_THEN_ARRIVAL, time_bucket
from tidemark.session import materialize

PAUSE_MS = 60_000
CHECKOUT, PAYMENT = "/checkout", "/checkout/payment"


def _user_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = dedup_redelivered_clicks(spark, tables_dir).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    return clicks.select("user_id", "url", F.struct(*EVENT_THEN_ARRIVAL).alias("position"), time_bucket("event_time", PAUSE_MS).alias("interval"))


def _intervals(clicks: DataFrame, *more) -> DataFrame:
    """One row per user and interval, with the start of the session it belongs to.

    ``clicks_so_far`` counts the user's clicks up to the end of the interval.
    """
    reduced = clicks.groupBy("user_id", "interval").agg(
        F.min("position").alias("first"), F.max("position").alias("last"), F.count("*").alias("clicks"),
        F.min_by("url", "position").alias("entry_url"), F.max_by("url", "position").alias("exit_url"), *more,
    )
    in_order = Window.partitionBy("user_id").orderBy("interval")
    pause = epoch_ms(F.col("first.event_time")) - epoch_ms(F.lag("last.event_time").over(in_order))
    opened = reduced.withColumn("_opened", F.when(F.coalesce(pause >= PAUSE_MS, F.lit(True)), F.col("first.event_time")))
    return opened.select(
        *reduced.columns, F.max("_opened").over(in_order).alias("session_start"), F.sum("clicks").over(in_order).alias("clicks_so_far")
    )


def user_click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, which end after a minute without a click, with the first and last page."""
    return _intervals(_user_clicks(spark, tables_dir)).groupBy("user_id", "session_start").agg(
        from_epoch_ms(epoch_ms(F.max("last.event_time")) + PAUSE_MS).alias("session_end"),
        F.sum("clicks").alias("clicks"),
        F.min_by("entry_url", "interval").alias("entry_url"),
        F.max_by("exit_url", "interval").alias("exit_url"),
    )


def abandoned_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that opened the checkout and did not reach the payment page afterwards."""
    clicks = materialize(_user_clicks(spark, tables_dir).withColumn("url", url_path(F.col("url"))), "user-clicks")
    on_page = lambda page: F.when(F.col("url") == page, F.col("position"))
    intervals = _intervals(clicks, F.min(on_page(CHECKOUT)).alias("checkout"), F.max(on_page(PAYMENT)).alias("payment"))
    sessions = intervals.groupBy("user_id", "session_start").agg(
        F.min("checkout").alias("checkout"),
        F.max("payment").alias("payment"),
        (F.max("clicks_so_far") - F.min_by("clicks_so_far", "checkout")).alias("in_later_intervals"),
        F.max_by("exit_url", "interval").alias("exit_path"),
    )
    left = materialize(
        sessions.where("checkout IS NOT NULL AND (payment IS NULL OR payment < checkout)")
        .withColumn("interval", time_bucket("checkout.event_time", PAUSE_MS)),
        "left-checkouts",
    )
    # Of the checkout's own interval, only the clicks behind the checkout count.
    same_interval = clicks.join(left.select("user_id", "interval", "checkout", "session_start"), ["user_id", "interval"])
    behind = same_interval.where("position > checkout").groupBy("user_id", "session_start").agg(F.count("*").alias("behind"))
    return left.join(behind, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", F.col("checkout.event_time").alias("checkout_time"),
        (F.col("in_later_intervals") + F.coalesce("behind", F.lit(0))).alias("clicks_after"), "exit_path",
    )


_SESSIONS = "WITH " + DEDUP_CLICKS_CTE + f"""
, c AS (SELECT *, {URL_PATH_EXPRESSION} AS path FROM dedup WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
l AS (
  SELECT *, row_number() OVER w AS n, epoch_ms(event_time) - epoch_ms(lag(event_time) OVER w) AS pause
  FROM c WINDOW w AS (PARTITION BY user_id ORDER BY event_time, append_ts, log_partition, log_offset)
),
s AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause >= 60000) OVER (PARTITION BY user_id ORDER BY n) AS session FROM l)
"""

USER_CLICK_SESSIONS_SQL = _SESSIONS + """
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 60 SECONDS AS session_end, count(*) AS clicks,
       max(CASE WHEN n = a THEN url END) AS entry_url, max(CASE WHEN n = b THEN url END) AS exit_url
FROM (SELECT *, min(n) OVER (PARTITION BY user_id, session) AS a, max(n) OVER (PARTITION BY user_id, session) AS b FROM s)
GROUP BY user_id, session
"""

ABANDONED_CHECKOUTS_SQL = _SESSIONS + """
, k AS (
  SELECT *, min(n) FILTER (WHERE path = '/checkout') OVER p AS opened, max(n) FILTER (WHERE path = '/checkout/payment') OVER p AS paid,
         max(n) OVER p AS b, min(event_time) OVER p AS session_start
  FROM s WINDOW p AS (PARTITION BY user_id, session)
)
SELECT user_id, session_start, max(CASE WHEN n = opened THEN event_time END) AS checkout_time, max(b) - max(opened) AS clicks_after,
       max(CASE WHEN n = b THEN path END) AS exit_path
FROM k WHERE opened IS NOT NULL AND (paid IS NULL OR paid < opened)
GROUP BY user_id, session, session_start
"""
