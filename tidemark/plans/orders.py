"""Order analytics: window assignment and counts, price sequences, first/latest orders, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequence import first_by_key, lag_by_key, last_by_key
from tidemark.operators.windows import cumulate, hop, tumble
from tidemark.plans.common import EVENT_THEN_ARRIVAL, time_bucket
from tidemark.plans.ingest import ORDER_INGEST_SQL, order_ingest
from tidemark.session import materialize



def _timed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ingest(spark, tables_dir).where(F.col("event_time").isNotNull())


def order_window_tumble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its one-minute tumbling window."""
    orders = _timed_orders(spark, tables_dir).select(
        "log_partition", "log_offset", "customer_id", "product_id", "price", "event_time"
    )
    return tumble(orders, "event_time", "1 minute")


def order_window_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with each hopping window of 60 s sliding by 15 s that holds it (4 rows each)."""
    orders = _timed_orders(spark, tables_dir).select("log_partition", "log_offset", "customer_id", "product_id", "event_time")
    return hop(orders, "event_time", "60 seconds", "15 seconds")


def order_window_cumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the cumulating windows of its minute (ends every 15 s up to 60 s)."""
    orders = _timed_orders(spark, tables_dir).select("log_partition", "log_offset", "customer_id", "product_id", "event_time")
    return cumulate(orders, "event_time", "60 seconds", "15 seconds")


def window_counts(orders: DataFrame, size) -> DataFrame:
    """Rows per non-empty tumbling window of ``size``."""
    return (
        tumble(orders.select("event_time"), "event_time", size)
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def order_counts_5s_updating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the updating count per 5-second window start; late orders included."""
    return window_counts(_timed_orders(spark, tables_dir), "5 seconds").select("window_start", "order_count")


def count_delta(orders: DataFrame, size="1 second") -> DataFrame:
    """Counts per non-empty window, each diffed against the previous non-empty window."""
    counts = materialize(
        tumble(orders.select("event_time"), "event_time", size)
        .groupBy("window_time")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    with_prev = lag_by_key(
        counts, [], ["window_time"], {"order_count": "previous_count"}, time_bucket("window_time", 3_600_000)
    )
    return with_prev.select(
        "window_time", "order_count", "previous_count", (F.col("order_count") - F.col("previous_count")).alias("diff")
    )


def orders_per_second_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_delta(_timed_orders(spark, tables_dir))


def price_changes(orders: DataFrame, default_zero: bool = False) -> DataFrame:
    """Per product (exact text), the previous order's price in event-time order and the change."""
    rows = materialize(
        orders.where(F.col("product_id").isNotNull() & F.col("event_time").isNotNull()).select(
            "log_partition", "log_offset", "event_time", "append_ts", "product_id", "price"
        )
    )
    with_prev = lag_by_key(rows, ["product_id"], EVENT_THEN_ARRIVAL, {"price": "previous_price"}, time_bucket("event_time"))
    base = F.coalesce(F.col("previous_price"), F.lit(0.0)) if default_zero else F.col("previous_price")
    return with_prev.select(
        "log_partition", "log_offset", "event_time", "product_id", "price", "previous_price",
        (F.col("price") - base).alias("diff"),
    )


def product_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes(order_ingest(spark, tables_dir))


def product_price_change_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_changes(order_ingest(spark, tables_dir), default_zero=True)


_CUSTOMER_COLS = [
    "customer_id", "order_id", "product_id", "price", "event_time", "log_partition", "log_offset", "append_ts",
]


def customer_pick(orders: DataFrame, latest: bool) -> DataFrame:
    """Each customer's first (or latest) order by event time, ties by arrival."""
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    pick = last_by_key if latest else first_by_key
    picked = pick(rows, ["customer_id"], EVENT_THEN_ARRIVAL, _CUSTOMER_COLS)
    return picked.select(
        *_CUSTOMER_COLS, F.col("event_time").alias("order_time"), F.lit(1).cast("bigint").alias("row_num")
    )


def first_order_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_pick(order_ingest(spark, tables_dir), latest=False)


def latest_order_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_pick(order_ingest(spark, tables_dir), latest=True)


UPSERT_COLUMNS = ["order_id", "customer_id", "product_id", "price", "event_time", "log_partition", "log_offset"]


def version_order() -> list:
    """Version order of an order id: NULL event times rank below all others, then event time, then arrival."""
    return [F.col("event_time").isNotNull(), *[F.col(c) for c in EVENT_THEN_ARRIVAL]]


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per order id: its latest version, plus ``versions`` (all rows of the id)."""
    rows = orders.where(F.col("order_id").isNotNull())
    rank = F.struct(*version_order())
    picked = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*UPSERT_COLUMNS), rank).alias("_row"), F.count(F.lit(1)).alias("versions")
    )
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in UPSERT_COLUMNS], "versions")


def order_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(order_ingest(spark, tables_dir))


def order_correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose price changed between versions, with first and latest price."""
    rows = order_ingest(spark, tables_dir).where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
    rank = F.struct(*EVENT_THEN_ARRIVAL)
    version = F.struct("event_time", "price")
    agg = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(version, rank).alias("_first"),
        F.max_by(version, rank).alias("_latest"),
        F.min("price").alias("_lo"),
        F.max("price").alias("_hi"),
    )
    return agg.where(F.col("_lo") != F.col("_hi")).select(
        "order_id",
        "versions",
        F.col("_first.event_time").alias("first_time"),
        F.col("_first.price").alias("first_price"),
        F.col("_latest.event_time").alias("latest_time"),
        F.col("_latest.price").alias("latest_price"),
        (F.col("_latest.price") - F.col("_first.price")).alias("price_change"),
    )


def order_revenue_cumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue so far within each hour, refreshed every 10 minutes, over latest order versions."""
    latest = latest_versions(order_ingest(spark, tables_dir)).where(F.col("event_time").isNotNull())
    windows = cumulate(latest.select("event_time", "price"), "event_time", "1 hour", "10 minutes")
    return windows.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue")
    )


def product_revenue_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average price per product per minute, over latest order versions."""
    latest = latest_versions(order_ingest(spark, tables_dir)).where(
        F.col("event_time").isNotNull() & F.col("product_id").isNotNull()
    )
    windows = tumble(latest.select("product_id", "event_time", "price"), "event_time", "1 minute")
    return windows.groupBy("product_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"), F.avg("price").alias("avg_price")
    )




# Reference SQL (DuckDB) used by the tests; the view order_log holds the archive.
ORDERS_CTE = f"orders AS ({ORDER_INGEST_SQL})"

ORDER_WINDOW_TUMBLE_SQL = "WITH " + ORDERS_CTE + """
SELECT log_partition, log_offset, customer_id, product_id, price, event_time,
       epoch_ms((epoch_ms(event_time) // 60000) * 60000) AS window_start,
       epoch_ms((epoch_ms(event_time) // 60000) * 60000 + 60000) AS window_end,
       epoch_ms((epoch_ms(event_time) // 60000) * 60000 + 59999) AS window_time
FROM orders WHERE event_time IS NOT NULL
"""

ORDER_WINDOW_HOP_SQL = "WITH " + ORDERS_CTE + """
, h AS (
  SELECT *, unnest(range((epoch_ms(event_time) // 15000) * 15000 - 45000,
                         (epoch_ms(event_time) // 15000) * 15000 + 1, 15000)) AS ws
  FROM orders WHERE event_time IS NOT NULL
)
SELECT log_partition, log_offset, customer_id, product_id, event_time,
       epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, epoch_ms(ws + 59999) AS window_time
FROM h
"""

ORDER_WINDOW_CUMULATE_SQL = "WITH " + ORDERS_CTE + """
, c AS (
  SELECT *, (epoch_ms(event_time) // 60000) * 60000 AS ws,
         unnest(range((epoch_ms(event_time) // 15000) * 15000 + 15000,
                      (epoch_ms(event_time) // 60000) * 60000 + 60001, 15000)) AS we
  FROM orders WHERE event_time IS NOT NULL
)
SELECT log_partition, log_offset, customer_id, product_id, event_time,
       epoch_ms(ws) AS window_start, epoch_ms(we) AS window_end, epoch_ms(we - 1) AS window_time
FROM c
"""

ORDER_COUNTS_5S_UPDATING_SQL = "WITH " + ORDERS_CTE + """
SELECT epoch_ms((epoch_ms(event_time) // 5000) * 5000) AS window_start, count(*) AS order_count
FROM orders WHERE event_time IS NOT NULL GROUP BY 1
"""

ORDERS_PER_SECOND_DELTA_SQL = "WITH " + ORDERS_CTE + """
, s AS (
  SELECT (epoch_ms(event_time) // 1000) * 1000 + 999 AS wt, count(*) AS n
  FROM orders WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT epoch_ms(wt) AS window_time, n AS order_count, lag(n) OVER (ORDER BY wt) AS previous_count,
       n - lag(n) OVER (ORDER BY wt) AS diff
FROM s
"""

_PRICE_CHANGE = """
, p AS (
  SELECT log_partition, log_offset, event_time, product_id, price,
         lag(price) OVER (PARTITION BY product_id ORDER BY event_time, append_ts, log_partition, log_offset)
           AS previous_price
  FROM orders WHERE product_id IS NOT NULL AND event_time IS NOT NULL
)
"""

PRODUCT_PRICE_CHANGE_SQL = "WITH " + ORDERS_CTE + _PRICE_CHANGE + """
SELECT *, price - previous_price AS diff FROM p
"""

PRODUCT_PRICE_CHANGE_DEFAULT_SQL = "WITH " + ORDERS_CTE + _PRICE_CHANGE + """
SELECT *, price - coalesce(previous_price, 0) AS diff FROM p
"""

_CUSTOMER_PICK = """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time {d}, append_ts {d},
                                log_partition {d}, log_offset {d}) AS rn
  FROM orders WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT customer_id, order_id, product_id, price, event_time, log_partition, log_offset, append_ts,
       event_time AS order_time, CAST(rn AS BIGINT) AS row_num
FROM r WHERE rn = 1
"""

FIRST_ORDER_PER_CUSTOMER_SQL = "WITH " + ORDERS_CTE + _CUSTOMER_PICK.format(d="ASC")
LATEST_ORDER_PER_CUSTOMER_SQL = "WITH " + ORDERS_CTE + _CUSTOMER_PICK.format(d="DESC")

LATEST_VERSIONS_CTE = """
, v AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time IS NOT NULL DESC, event_time DESC,
                                 append_ts DESC, log_partition DESC, log_offset DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS versions
  FROM orders WHERE order_id IS NOT NULL
),
latest AS (
  SELECT order_id, customer_id, product_id, price, event_time, log_partition, log_offset, versions FROM v WHERE rn = 1
)
"""

ORDER_UPSERT_LATEST_SQL = "WITH " + ORDERS_CTE + LATEST_VERSIONS_CTE + "SELECT * FROM latest"

ORDER_CORRECTION_AUDIT_SQL = "WITH " + ORDERS_CTE + """
, v AS (
  SELECT order_id, event_time, price,
         row_number() OVER (PARTITION BY order_id ORDER BY event_time, append_ts, log_partition, log_offset) AS a,
         row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, append_ts DESC, log_partition DESC,
                            log_offset DESC) AS d,
         count(*) OVER (PARTITION BY order_id) AS versions,
         count(DISTINCT price) OVER (PARTITION BY order_id) AS prices
  FROM orders WHERE order_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT f.order_id, f.versions, f.event_time AS first_time, f.price AS first_price,
       l.event_time AS latest_time, l.price AS latest_price, l.price - f.price AS price_change
FROM v f JOIN v l ON f.order_id = l.order_id AND f.a = 1 AND l.d = 1
WHERE f.prices >= 2
"""

ORDER_REVENUE_CUMULATE_SQL = "WITH " + ORDERS_CTE + LATEST_VERSIONS_CTE + """
, c AS (
  SELECT price, (epoch_ms(event_time) // 3600000) * 3600000 AS ws,
         unnest(range((epoch_ms(event_time) // 600000) * 600000 + 600000,
                      (epoch_ms(event_time) // 3600000) * 3600000 + 3600001, 600000)) AS we
  FROM latest WHERE event_time IS NOT NULL
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(we) AS window_end, count(*) AS orders, sum(price) AS revenue
FROM c GROUP BY ws, we
"""

PRODUCT_REVENUE_PER_MINUTE_SQL = "WITH " + ORDERS_CTE + LATEST_VERSIONS_CTE + """
SELECT product_id, epoch_ms((epoch_ms(event_time) // 60000) * 60000) AS window_start,
       epoch_ms((epoch_ms(event_time) // 60000) * 60000 + 60000) AS window_end,
       count(*) AS orders, sum(price) AS revenue, avg(price) AS avg_price
FROM latest WHERE event_time IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3
"""
