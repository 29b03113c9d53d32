"""Operational reports over the stored records of both topics.

Ingestion rate, key skew, redelivered records, arrival delay, idle periods and event-time
disorder. They read stored records whether or not their value decodes, counting a stored
record once even when its row was copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms, truncate_ts
from tidemark.operators.prefix import running_max
from tidemark.operators.sequence import lag_by_key
from tidemark.plans.common import ARRIVAL
from tidemark.plans.ingest import CLICK_INGEST_SQL, click_ingest
from tidemark.session import materialize
from tidemark.sources.logs import (
    CLICK_TOPIC,
    TOPIC_TABLES,
    both_topics,
    declared_partitions,
    read_log,
    read_table,
    stored_records,
)


def partition_arrival_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, payload bytes and busiest second per topic partition and arrival minute."""
    # Payload sizes are taken before copies are dropped, so the payloads are never shuffled.
    parts = []
    for topic, table in TOPIC_TABLES.items():
        parts.append(stored_records(read_table(spark, tables_dir, table).select(
            F.lit(topic).alias("topic"), "log_partition", "log_offset", "append_ts",
            F.coalesce(F.octet_length("payload"), F.lit(0)).alias("_bytes"),
        )))
    records = parts[0].unionByName(parts[1]).select(
        "topic",
        "log_partition",
        truncate_ts("append_ts", 60_000).alias("arrival_minute"),
        truncate_ts("append_ts", 1_000).alias("_second"),
        "_bytes",
    )
    per_second = records.groupBy("topic", "log_partition", "arrival_minute", "_second").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_b")
    )
    return per_second.groupBy("topic", "log_partition", "arrival_minute").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.sum("_b").cast("bigint").alias("payload_bytes"),
        F.max("_n").cast("bigint").alias("peak_per_second"),
    )


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, missing keys, distinct keys and the heaviest key's share.

    Keys are counted per (topic, partition, key) with a partial aggregate first, so a hot key
    reaches the second aggregation as a single row.
    """
    records = both_topics(spark, tables_dir).select("topic", "log_partition", "record_key")
    per_key = records.groupBy("topic", "log_partition", "record_key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("record_key").isNotNull()
    # Heaviest key: most records, ties to the smallest key (binary UTF-8 order). Rows
    # without a key have a NULL ordering and are skipped by min_by.
    heaviest = F.when(keyed, F.struct((F.lit(0) - F.col("n")).alias("neg_n"), F.col("record_key")))
    agg = per_key.groupBy("topic", "log_partition").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.sum(F.when(~keyed, F.col("n")).otherwise(0)).cast("bigint").alias("null_keys"),
        F.count_if(keyed).cast("bigint").alias("distinct_keys"),
        F.min_by(F.struct("record_key", "n"), heaviest).alias("_top"),
    )
    top_n = F.coalesce(F.col("_top.n"), F.lit(0)).cast("bigint")
    return agg.select(
        "topic", "log_partition", "records", "null_keys", "distinct_keys", F.col("_top.record_key").alias("top_key"),
        top_n.alias("top_key_records"), (top_n / F.col("records")).alias("top_key_share"),
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stored records with equal key, value and record timestamp (NULL equals NULL)."""
    records = both_topics(spark, tables_dir)
    # Grouping treats NULLs as equal, which is the rule for delivery groups.
    groups = records.groupBy("topic", "record_key", "payload", "create_ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("log_partition", "log_offset"), F.struct(*ARRIVAL)).alias("_first"),
        (F.max(epoch_ms("append_ts")) - F.min(epoch_ms("append_ts"))).alias("spread_ms"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic",
        F.col("_first.log_partition").alias("first_partition"),
        F.col("_first.log_offset").alias("first_offset"),
        "copies",
        F.col("spread_ms").cast("bigint"),
    )


PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def arrival_delay_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate arrival-delay percentiles per click partition (Greenwald-Khanna sketches).

    ``accuracy`` 10,000 bounds the rank error by records / 10,000, within the required
    0.001 * records.
    """
    records = read_log(spark, tables_dir, CLICK_TOPIC).where(F.col("create_ts").isNotNull())
    delays = records.select("log_partition", (epoch_ms("append_ts") - epoch_ms("create_ts")).alias("delay_ms"))
    agg = delays.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("delay_ms", list(PERCENTILES), accuracy).alias("_q"),
    )
    names = ["p50_ms", "p90_ms", "p99_ms", "p999_ms"]
    return agg.select("log_partition", "records", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


IDLE_TIMEOUT_MS = 10_000


def idle_partition_periods(spark: SparkSession, tables_dir: str, timeout_ms: int = IDLE_TIMEOUT_MS) -> DataFrame:
    """Periods of at least ``timeout_ms`` without records in each declared click partition.

    Gaps are consecutive arrival times within a partition, preceded by the table's first
    arrival; a trailing gap up to the table's last arrival is reported as not resumed.
    """
    records = read_log(spark, tables_dir, CLICK_TOPIC).select("log_partition", epoch_ms("append_ts").alias("t"))
    first = records.select(F.min("t")).scalar()
    last = records.select(F.max("t")).scalar()
    parts = declared_partitions(spark, tables_dir, CLICK_TOPIC).select("log_partition")
    # Distinct arrival instants per partition are enough: equal instants make no gap.
    instants = records.join(parts, "log_partition", "left_semi").select("log_partition", "t").distinct()
    starts = parts.select("log_partition", first.alias("t"))
    seq = materialize(instants.unionByName(starts).distinct())
    with_prev = lag_by_key(
        seq, ["log_partition"], ["t"], {"t": "prev_t"}, F.floor(F.col("t") / F.lit(3_600_000)).cast("bigint")
    )
    gaps = with_prev.where(F.col("prev_t").isNotNull() & (F.col("t") - F.col("prev_t") >= timeout_ms)).select(
        "log_partition", F.col("prev_t").alias("a"), F.col("t").alias("b"), F.lit(True).alias("resumed")
    )
    tail = seq.groupBy("log_partition").agg(F.max("t").alias("a")).where(last - F.col("a") >= timeout_ms).select(
        "log_partition", "a", last.alias("b"), F.lit(False).alias("resumed")
    )
    periods = gaps.unionByName(tail)
    return periods.select(
        "log_partition",
        F.timestamp_millis("a").alias("idle_from"),
        F.timestamp_millis("b").alias("idle_until"),
        (F.col("b") - F.col("a")).cast("bigint").alias("idle_ms"),
        "resumed",
    )


def event_time_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click partition: how often and how far event times run backwards in offset order.

    The running maximum of earlier event times per partition is computed in time buckets of
    offsets (a hot partition is split across tasks) and carried across buckets.
    """
    clicks = click_ingest(spark, tables_dir).where(F.col("event_time").isNotNull()).select(
        "log_partition", "log_offset", epoch_ms("event_time").alias("t")
    )
    prev_max = running_max(clicks, "log_offset", "t", "_max_before", keys=["log_partition"], chunk=1 << 16, inclusive=False)
    behind = F.col("_max_before") - F.col("t")
    flagged = prev_max.withColumn("_behind", F.when(behind > 0, behind))
    return flagged.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_behind").alias("out_of_order"),
        F.coalesce(F.max("_behind"), F.lit(0)).cast("bigint").alias("max_behind_ms"),
        F.count_if(F.col("_behind") > 5000).alias("over_5s"),
    )


# Reference SQL (DuckDB) used by the tests; views hold the archives.
_BOTH = """
rec AS (
  SELECT DISTINCT ON (log_partition, log_offset) 'web-clicks' AS topic, * FROM click_log
  UNION ALL
  SELECT DISTINCT ON (log_partition, log_offset) 'shop-orders' AS topic, * FROM order_log
)
"""

PARTITION_ARRIVAL_RATE_SQL = "WITH " + _BOTH + """
, s AS (
  SELECT topic, log_partition, date_trunc('minute', append_ts) AS m, date_trunc('second', append_ts) AS sec,
         count(*) AS n, sum(coalesce(octet_length(encode(payload)), 0)) AS b
  FROM rec GROUP BY 1, 2, 3, 4
)
SELECT topic, log_partition, m AS arrival_minute, CAST(sum(n) AS BIGINT) AS records,
       CAST(sum(b) AS BIGINT) AS payload_bytes, max(n) AS peak_per_second
FROM s GROUP BY 1, 2, 3
"""

KEY_SKEW_REPORT_SQL = "WITH " + _BOTH + """
, k AS (SELECT topic, log_partition, record_key, count(*) AS n FROM rec GROUP BY 1, 2, 3),
t AS (
  SELECT topic, log_partition, record_key, n,
         row_number() OVER (PARTITION BY topic, log_partition ORDER BY n DESC, encode(record_key)) AS r
  FROM k WHERE record_key IS NOT NULL
),
a AS (
  SELECT topic, log_partition, CAST(sum(n) AS BIGINT) AS records,
         CAST(coalesce(sum(n) FILTER (WHERE record_key IS NULL), 0) AS BIGINT) AS null_keys,
         count(record_key) AS distinct_keys
  FROM k GROUP BY 1, 2
)
SELECT a.topic, a.log_partition, records, null_keys, distinct_keys, t.record_key AS top_key,
       coalesce(t.n, 0) AS top_key_records, coalesce(t.n, 0) / records AS top_key_share
FROM a LEFT JOIN t ON a.topic = t.topic AND a.log_partition = t.log_partition AND t.r = 1
"""

REDELIVERY_REPORT_SQL = "WITH " + _BOTH + """
, g AS (
  SELECT topic, log_partition, log_offset,
         count(*) OVER w AS copies,
         row_number() OVER (PARTITION BY topic, record_key, payload, create_ts
                            ORDER BY append_ts, log_partition, log_offset) AS rn,
         epoch_ms(max(append_ts) OVER w) - epoch_ms(min(append_ts) OVER w) AS spread_ms
  FROM rec WINDOW w AS (PARTITION BY topic, record_key, payload, create_ts)
)
SELECT topic, log_partition AS first_partition, log_offset AS first_offset, copies, spread_ms
FROM g WHERE rn = 1 AND copies >= 2
"""

IDLE_PARTITION_PERIODS_SQL = """
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) log_partition, epoch_ms(append_ts) AS t FROM click_log),
b AS (SELECT min(t) AS f, max(t) AS l FROM rec),
parts AS (SELECT DISTINCT log_partition FROM log_partitions WHERE topic = 'web-clicks'),
seq AS (
  SELECT log_partition, t FROM rec WHERE log_partition IN (SELECT log_partition FROM parts)
  UNION SELECT log_partition, f FROM parts, b
),
g AS (SELECT log_partition, lag(t) OVER (PARTITION BY log_partition ORDER BY t) AS a, t AS b FROM seq),
periods AS (
  SELECT log_partition, a, b, TRUE AS resumed FROM g WHERE a IS NOT NULL AND b - a >= 10000
  UNION ALL
  SELECT log_partition, max(t), (SELECT l FROM b), FALSE FROM seq GROUP BY log_partition
  HAVING (SELECT l FROM b) - max(t) >= 10000
)
SELECT log_partition, epoch_ms(a) AS idle_from, epoch_ms(b) AS idle_until, b - a AS idle_ms, resumed FROM periods
"""

EVENT_TIME_DISORDER_SQL = "WITH clicks AS (" + CLICK_INGEST_SQL + """),
o AS (
  SELECT log_partition, epoch_ms(event_time) AS t,
         max(epoch_ms(event_time)) OVER (PARTITION BY log_partition ORDER BY log_offset
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM clicks WHERE event_time IS NOT NULL
)
SELECT log_partition, count(*) AS rows, count(*) FILTER (WHERE t < m) AS out_of_order,
       CAST(coalesce(max(m - t) FILTER (WHERE t < m), 0) AS BIGINT) AS max_behind_ms,
       count(*) FILTER (WHERE m - t > 5000) AS over_5s
FROM o GROUP BY 1
"""
