"""Reader start positions and consumer-group progress.

A reader starts per partition at an offset: the earliest retained record, the first record
stored after a point in time ("latest" for a reader started then), or a consumer group's last
committed offset. Offsets are resolved from small per-partition tables and applied as a
filter on the log, which Parquet can prune by row-group statistics.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms
from tidemark.plans.ingest import CLICK_INGEST_SQL, clicks_with_flag, decode_clicks
from tidemark.session import folder_exists, materialize, work_dir
from tidemark.sources.logs import CLICK_TOPIC, TOPIC_TABLES, declared_partitions, read_table, stored_records


def from_offsets(log: DataFrame, starts: DataFrame, offset_col: str) -> DataFrame:
    """Rows of ``log`` at or after their partition's start offset; partitions without one are dropped.

    The smallest start offset is pushed into the scan as a lower bound; the rest is a join with
    the table of start offsets, however many partitions there are.
    """
    starts = starts.select("log_partition", F.col(offset_col).alias("_start"))
    lowest = starts.agg(F.min("_start")).first()[0]
    joined = log.where(F.col("log_offset") >= F.lit(lowest)).join(starts, "log_partition")
    return joined.where(F.col("log_offset") >= F.col("_start")).select(*log.columns)


def scan_from_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks a reader started at the log's midpoint in time would read ("latest" start).

    The start instant is the midpoint of the first and last arrival, rounded down to the
    millisecond. Arrival times never fall within a partition, so reading each partition from its
    first record after that instant is a filter on the arrival time, which the scan prunes by.
    """
    log = read_table(spark, tables_dir, "click_log")
    first, last = log.agg(epoch_ms(F.min("append_ts")), epoch_ms(F.max("append_ts"))).first()
    start_at = None if first is None else (first + last) // 2
    declared = declared_partitions(spark, tables_dir, CLICK_TOPIC).select("log_partition")
    kept = log.where(F.col("append_ts") > F.timestamp_millis(F.lit(start_at).cast("bigint"))).join(declared, "log_partition", "left_semi")
    return stored_records(decode_clicks(kept))


DEFAULT_GROUP = "late-monitor"
#: Offsets that are counted together where a whole block is read.
OFFSET_BLOCK = 1 << 16


def committed_offsets(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """A group's last committed offset per partition (latest commit time, ties to the larger offset)."""
    mine = commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
    return mine.groupBy("log_partition").agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed_offset")
    )


def resume_offsets(spark: SparkSession, tables_dir: str, group: str, topic: str) -> DataFrame:
    """Where a restarted group resumes per declared partition: last commit, else the earliest offset."""
    commits = committed_offsets(read_table(spark, tables_dir, "offset_commits"), group, topic)
    parts = declared_partitions(spark, tables_dir, topic)
    return parts.join(commits, "log_partition", "left").select(
        "log_partition", F.coalesce(F.col("committed_offset"), F.col("start_offset")).alias("resume_offset")
    )


def scan_from_committed_offsets(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Click records a restarted consumer group reads, decodable or not."""
    resume = resume_offsets(spark, tables_dir, group, CLICK_TOPIC)
    kept = from_offsets(read_table(spark, tables_dir, "click_log"), resume, "resume_offset")
    return stored_records(clicks_with_flag(kept))


def resume_and_commit(spark: SparkSession, tables_dir: str, out_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Run the resumed read: write the records read, then the offsets to commit next.

    The new commit per partition is one past the last offset read (or the resume offset when
    nothing was read), written to ``out_dir/commits`` after the data is stored.
    """
    read = scan_from_committed_offsets(spark, tables_dir, group)
    read.write.mode("overwrite").parquet(os.path.join(out_dir, "records"))
    stored = spark.read.parquet(os.path.join(out_dir, "records"))
    ends = stored.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("end"))
    resume = resume_offsets(spark, tables_dir, group, CLICK_TOPIC)
    commits = resume.join(ends, "log_partition", "left").select(
        F.lit(group).alias("group_id"),
        F.lit(CLICK_TOPIC).alias("topic"),
        "log_partition",
        F.coalesce(F.col("end"), F.col("resume_offset")).alias("committed_offset"),
        F.current_timestamp().alias("commit_ts"),
    )
    commits.write.mode("overwrite").parquet(os.path.join(out_dir, "commits"))
    return spark.read.parquet(os.path.join(out_dir, "commits"))


def _read_from(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Where every group goes on in each declared partition of its topics."""
    last = commits.groupBy("group_id", "topic", "log_partition").agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed")
    )
    groups = commits.select("group_id", "topic").distinct().join(partitions, "topic")
    return groups.join(last, ["group_id", "topic", "log_partition"], "left").select(
        "group_id", "topic", "log_partition", F.coalesce("committed", "start_offset").alias("read_from")
    )


def unread_records(positions: DataFrame, stored: DataFrame) -> DataFrame:
    """``positions`` with the number of stored ``records`` from ``read_from`` on, and the last one's offset.

    The log is read once for all groups. It is summed in blocks of offsets, and single records are
    compared only in the block where a group goes on, so groups don't multiply the log.
    """
    block = lambda column: F.floor(F.col(column) / OFFSET_BLOCK).cast("bigint")
    records = materialize(stored.select("topic", "log_partition", "log_offset").distinct().withColumn("block", block("log_offset")), "stored-offsets")
    blocks = records.groupBy("topic", "log_partition", F.col("block").alias("later")).agg(F.count("*").alias("n"), F.max("log_offset").alias("last"))
    at = positions.withColumn("block", block("read_from"))
    whole = at.join(blocks, ["topic", "log_partition"]).where(F.col("later") > F.col("block"))
    single = at.join(records, ["topic", "log_partition", "block"]).where(F.col("log_offset") >= F.col("read_from"))
    columns = ["group_id", "topic", "log_partition"]
    read = whole.select(*columns, "n", "last").unionByName(single.select(*columns, F.lit(1).cast("bigint").alias("n"), F.col("log_offset").alias("last")))
    read = read.groupBy(*columns).agg(F.sum("n").alias("records"), F.max("last").alias("last"))
    return positions.join(read, columns, "left").fillna(0, ["records"])


def catch_up(spark: SparkSession, tables_dir: str, commit_log: str) -> DataFrame:
    """Let every consumer group read on to the end of the log, and commit where it goes on next.

    Groups start from the newest of their commits in ``offset_commits`` and in ``commit_log``, a
    folder to which each run adds its commits once its read is complete. A later run, in any
    process, goes on from there. A run that fails before that leaves no commit.
    """
    columns = ["group_id", "topic", "log_partition", "committed_offset", "commit_ts"]
    commits = read_table(spark, tables_dir, "offset_commits").select(*columns)
    if folder_exists(spark, commit_log):
        commits = commits.unionByName(spark.read.parquet(commit_log).select(*columns))
    partitions = read_table(spark, tables_dir, "log_partitions").select("topic", "log_partition", "start_offset").distinct()
    logs = [read_table(spark, tables_dir, table).select(F.lit(topic).alias("topic"), "log_partition", "log_offset") for topic, table in TOPIC_TABLES.items()]
    positions = materialize(_read_from(commits.where(F.col("topic").isin(*TOPIC_TABLES)), partitions), "group-positions")
    read = unread_records(positions, logs[0].unionByName(logs[1]))
    done = materialize(read.withColumn("committed_offset", F.coalesce(F.col("last") + 1, "read_from")).drop("last"), "group-reads")
    newest = commits.agg(F.max("commit_ts").alias("newest"))
    stamped = done.join(F.broadcast(newest)).withColumn("commit_ts", F.greatest(F.current_timestamp(), F.col("newest") + F.expr("INTERVAL 1 MILLISECOND")))
    stamped.select(*columns).write.mode("append").parquet(commit_log)
    return done.select("group_id", "topic", "log_partition", "read_from", "records", "committed_offset")


def consumer_group_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each group reads and commits on its first run over the archive."""
    return catch_up(spark, tables_dir, work_dir(spark, "group-commits"))


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: last commit, log end, lag and whether offsets went back."""
    commits = read_table(spark, tables_dir, "offset_commits")
    order = Window.partitionBy("group_id", "topic", "log_partition").orderBy("commit_ts", "committed_offset")
    stepped = commits.withColumn("_prev_max", F.max("committed_offset").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    last = stepped.groupBy("group_id", "topic", "log_partition").agg(
        F.max("commit_ts").alias("last_commit_ts"),
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed_offset"),
        F.max(F.coalesce(F.col("committed_offset") < F.col("_prev_max"), F.lit(False))).alias("went_back"),
    )
    ends = []
    for topic, table in TOPIC_TABLES.items():
        log = read_table(spark, tables_dir, table)
        ends.append(log.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("_end")).withColumn("topic", F.lit(topic)))
    stored_end = ends[0].unionByName(ends[1])
    parts = read_table(spark, tables_dir, "log_partitions").select("topic", "log_partition", "start_offset").dropDuplicates(
        ["topic", "log_partition"]
    )
    joined = last.join(stored_end, ["topic", "log_partition"], "left").join(parts, ["topic", "log_partition"], "left")
    end = F.coalesce(F.col("_end"), F.col("start_offset"))
    return joined.select(
        "group_id", "topic", "log_partition", "last_commit_ts", "committed_offset", end.alias("end_offset"),
        (end - F.col("committed_offset")).alias("lag"), "went_back",
    )




# Reference SQL (DuckDB) used by the tests; views hold the archives.
SCAN_FROM_LATEST_SQL = "WITH clicks AS (" + CLICK_INGEST_SQL + """),
rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM click_log),
b AS (SELECT (min(epoch_ms(append_ts)) + max(epoch_ms(append_ts))) // 2 AS s FROM rec),
st AS (
  SELECT log_partition, min(log_offset) AS so FROM rec, b WHERE epoch_ms(append_ts) > b.s
  AND log_partition IN (SELECT log_partition FROM log_partitions WHERE topic = 'web-clicks') GROUP BY 1
)
SELECT c.* FROM clicks c JOIN st ON c.log_partition = st.log_partition AND c.log_offset >= st.so
"""

SCAN_FROM_COMMITTED_OFFSETS_SQL = "WITH clicks AS (" + CLICK_INGEST_SQL + """),
rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM click_log),
cm AS (
  SELECT log_partition, committed_offset,
         row_number() OVER (PARTITION BY log_partition ORDER BY commit_ts DESC, committed_offset DESC) AS rn
  FROM offset_commits WHERE group_id = 'late-monitor' AND topic = 'web-clicks'
),
ro AS (
  SELECT p.log_partition, coalesce(cm.committed_offset, p.start_offset) AS ro
  FROM (SELECT DISTINCT log_partition, start_offset FROM log_partitions WHERE topic = 'web-clicks') p
  LEFT JOIN cm ON cm.log_partition = p.log_partition AND cm.rn = 1
)
SELECT r.log_partition, r.log_offset, c.click_id, c.user_id, c.url, r.create_ts AS event_time, r.append_ts,
       c.log_offset IS NOT NULL AS decodable
FROM rec r JOIN ro ON r.log_partition = ro.log_partition AND r.log_offset >= ro.ro
LEFT JOIN clicks c ON c.log_partition = r.log_partition AND c.log_offset = r.log_offset
"""

CONSUMER_GROUP_CATCH_UP_SQL = """
WITH log AS (
  SELECT DISTINCT 'web-clicks' AS topic, log_partition, log_offset FROM click_log
  UNION ALL SELECT DISTINCT 'shop-orders', log_partition, log_offset FROM order_log
),
cm AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, log_partition ORDER BY commit_ts DESC, committed_offset DESC) AS nth
  FROM offset_commits
),
r AS (
  SELECT g.group_id, g.topic, p.log_partition, coalesce(cm.committed_offset, p.start_offset) AS read_from
  FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g
  JOIN (SELECT DISTINCT topic, log_partition, start_offset FROM log_partitions) p ON p.topic = g.topic
  LEFT JOIN cm ON cm.group_id = g.group_id AND cm.topic = g.topic AND cm.log_partition = p.log_partition AND cm.nth = 1
)
SELECT r.group_id, r.topic, r.log_partition, r.read_from, count(log.log_offset), coalesce(max(log.log_offset) + 1, r.read_from)
FROM r LEFT JOIN log ON log.topic = r.topic AND log.log_partition = r.log_partition AND log.log_offset >= r.read_from
GROUP BY r.group_id, r.topic, r.log_partition, r.read_from
"""

CONSUMER_LAG_REPORT_SQL = """
WITH c AS (
  SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, log_partition ORDER BY commit_ts, committed_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
         row_number() OVER (PARTITION BY group_id, topic, log_partition ORDER BY commit_ts DESC, committed_offset DESC) AS rn
  FROM offset_commits
),
g AS (
  SELECT group_id, topic, log_partition, max(commit_ts) AS last_commit_ts,
         max(committed_offset) FILTER (WHERE rn = 1) AS committed_offset,
         coalesce(bool_or(committed_offset < pm), FALSE) AS went_back
  FROM c GROUP BY 1, 2, 3
),
e AS (
  SELECT 'web-clicks' AS topic, log_partition, max(log_offset) + 1 AS e FROM click_log GROUP BY 2
  UNION ALL SELECT 'shop-orders', log_partition, max(log_offset) + 1 FROM order_log GROUP BY 2
),
p AS (SELECT DISTINCT topic, log_partition, start_offset FROM log_partitions)
SELECT g.group_id, g.topic, g.log_partition, last_commit_ts, committed_offset,
       coalesce(e.e, p.start_offset) AS end_offset, coalesce(e.e, p.start_offset) - committed_offset AS lag, went_back
FROM g LEFT JOIN e ON g.topic = e.topic AND g.log_partition = e.log_partition
LEFT JOIN p ON g.topic = p.topic AND g.log_partition = p.log_partition
"""


def run_scan_from_committed_offsets(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """The resume job: read from the group's last commits, store the records, then commit anew."""
    out = work_dir(spark, "resume-" + group)
    resume_and_commit(spark, tables_dir, out, group)
    return spark.read.parquet(os.path.join(out, "records"))
