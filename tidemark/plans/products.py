"""Products across both topics: the price in force at each view, and views against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import truncate_ts
from tidemark.functions.urls import url_path
from tidemark.operators.asof import latest_as_of
from tidemark.plans.clicks import DEDUP_CLICKS_CTE, URL_PATH_EXPRESSION, dedup_redelivered_clicks
from tidemark.plans.common import ARRIVAL
from tidemark.plans.ingest import ORDER_INGEST_SQL, order_ingest
from tidemark.plans.orders import ORDER_UPSERT_LATEST_SQL, order_upsert_latest


def product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated clicks on product pages, with the product's digits as ``product_id``."""
    clicks = dedup_redelivered_clicks(spark, tables_dir).where("event_time IS NOT NULL AND url IS NOT NULL")
    product = F.regexp_extract(url_path(F.col("url")), r"^/product/([0-9]+)\z", 1)
    return clicks.withColumn("product_id", product).where("product_id <> ''").select("log_partition", "log_offset", "user_id", "product_id", "event_time")


def product_click_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click on a product page with the price in force at that moment.

    That is the price of the product's latest order up to the click's event time; late orders,
    corrections and resends count, and a later order never changes it. Clicks before the first
    order have no price.
    """
    prices = order_ingest(spark, tables_dir).where("price IS NOT NULL").withColumn("price_time", F.col("event_time"))
    return latest_as_of(product_views(spark, tables_dir), prices, ["product_id"], "event_time", ARRIVAL, {"price": "price", "price_time": "price_time"})


def product_conversion_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, viewers and orders of each product and hour, to find products viewed but not bought.

    Each side is counted before the join, so orders never multiply views. An order counts once,
    in the hour of its latest version.
    """
    hour = truncate_ts("event_time", 3_600_000).alias("hour_start")
    views = product_views(spark, tables_dir).groupBy("product_id", hour).agg(F.count("*").alias("views"), F.countDistinct("user_id").alias("viewers"))
    latest = order_upsert_latest(spark, tables_dir).where("product_id IS NOT NULL AND event_time IS NOT NULL")
    orders = latest.groupBy("product_id", hour).agg(F.count("*").alias("orders"))
    joined = views.join(orders, ["product_id", "hour_start"], "full").fillna(0, ["views", "viewers", "orders"])
    return joined.withColumn("orders_per_view", F.when(F.col("views") > 0, F.col("orders") / F.col("views")))


# Reference SQL (DuckDB) used by the tests.
PRODUCT_VIEWS_SQL = "WITH " + DEDUP_CLICKS_CTE + f"""
SELECT log_partition, log_offset, user_id, regexp_extract({URL_PATH_EXPRESSION}, '^/product/([0-9]+)$', 1) AS product_id, event_time
FROM dedup WHERE event_time IS NOT NULL AND regexp_full_match({URL_PATH_EXPRESSION}, '/product/[0-9]+')
"""

PRODUCT_CLICK_PRICE_SQL = f"""
WITH v AS ({PRODUCT_VIEWS_SQL}),
o AS (SELECT * FROM ({ORDER_INGEST_SQL}) WHERE product_id IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL),
m AS (
  SELECT v.log_partition, v.log_offset, v.user_id, v.product_id, v.event_time, o.price, o.event_time AS price_time,
         row_number() OVER (PARTITION BY v.log_partition, v.log_offset
                            ORDER BY o.event_time DESC NULLS LAST, o.append_ts DESC, o.log_partition DESC, o.log_offset DESC) AS nth
  FROM v LEFT JOIN o ON o.product_id = v.product_id AND o.event_time <= v.event_time
)
SELECT log_partition, log_offset, user_id, product_id, event_time, price, price_time FROM m WHERE nth = 1
"""

PRODUCT_CONVERSION_PER_HOUR_SQL = f"""
WITH v AS (
  SELECT product_id, date_trunc('hour', event_time) AS h, count(*) AS views, count(DISTINCT user_id) AS viewers
  FROM ({PRODUCT_VIEWS_SQL}) GROUP BY 1, 2
),
o AS (
  SELECT product_id, date_trunc('hour', event_time) AS h, count(*) AS orders
  FROM ({ORDER_UPSERT_LATEST_SQL}) WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(v.product_id, o.product_id), coalesce(v.h, o.h), coalesce(views, 0), coalesce(viewers, 0), coalesce(orders, 0),
       coalesce(orders, 0) / views
FROM v FULL JOIN o ON v.product_id = o.product_id AND v.h = o.h
"""
