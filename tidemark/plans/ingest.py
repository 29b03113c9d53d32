"""Decoding the topic archives into typed event tables.

``click_ingest`` / ``order_ingest`` give one row per stored record whose value is a JSON
object, with the record timestamp (``create_ts``) as ``event_time``. Everything else goes
to a quarantine with its partition, offset and raw value. ``write_ingest`` runs the whole
job: typed table and quarantine written as Parquet, and the typed table registered as a
named view for later jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.decode import (
    CLICK_FIELDS,
    ORDER_FIELDS,
    decode_records,
    decode_strict,
    decode_with_flag,
    field_checks,
    quarantine_records,
    with_parsed_value,
)
from tidemark.sources.logs import CLICK_TOPIC, ORDER_TOPIC, TOPIC_TABLES, read_table, stored_records
from tidemark.session import work_dir

_RECORD_COLS = ["log_partition", "log_offset", "create_ts", "append_ts"]

CLICK_COLUMNS = ["log_partition", "log_offset", "click_id", "user_id", "url", "event_time", "append_ts"]
ORDER_COLUMNS = [
    "log_partition", "log_offset", "order_id", "customer_id", "product_id", "price", "event_time", "append_ts",
]


def decode_clicks(records: DataFrame) -> DataFrame:
    """Typed clicks from stored records of the click topic."""
    out = decode_records(records, CLICK_FIELDS, keep=_RECORD_COLS)
    return out.withColumnRenamed("create_ts", "event_time").select(*CLICK_COLUMNS)


def decode_orders(records: DataFrame) -> DataFrame:
    """Typed orders from stored records of the order topic."""
    out = decode_records(records, ORDER_FIELDS, keep=_RECORD_COLS)
    return out.withColumnRenamed("create_ts", "event_time").select(*ORDER_COLUMNS)


def click_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks, one row per stored record.

    Copies of a stored record are identical rows, so values are decoded first and copies are
    dropped afterwards: the shuffle then carries the narrow typed columns, not raw payloads.
    """
    return stored_records(decode_clicks(read_table(spark, tables_dir, "click_log")))


def order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders, one row per stored record (decoded before copies are dropped)."""
    return stored_records(decode_orders(read_table(spark, tables_dir, "order_log")))


def click_ingest_strict(spark: SparkSession, tables_dir: str, table: str = "checked_click_log") -> DataFrame:
    """Clicks of a checked archive: the first value that is not a JSON object fails the job."""
    out = decode_strict(read_table(spark, tables_dir, table), CLICK_FIELDS, keep=_RECORD_COLS)
    return stored_records(out.withColumnRenamed("create_ts", "event_time").select(*CLICK_COLUMNS))


def clicks_with_flag(records: DataFrame) -> DataFrame:
    """Every stored click record, decoded where possible, with a ``decodable`` flag."""
    out = decode_with_flag(records, CLICK_FIELDS, keep=_RECORD_COLS)
    return out.withColumnRenamed("create_ts", "event_time").select(*CLICK_COLUMNS, "decodable")


def quarantine(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Undecodable stored records of ``topic``: partition, offset and raw value."""
    # Bad records are few: find them first, then drop their copies.
    records = read_table(spark, tables_dir, TOPIC_TABLES[topic])
    return stored_records(quarantine_records(records, keep=["log_partition", "log_offset"]))


def write_ingest(spark: SparkSession, tables_dir: str, topic: str, out_dir: str, view_name: str | None = None) -> DataFrame:
    """Run the ingest job for ``topic``: write the typed table and the quarantine.

    The typed table goes to ``out_dir/table``, partitioned by the UTC date of arrival so that
    later jobs reading a time range prune whole days, and the quarantine to
    ``out_dir/quarantine``. The written table is registered as ``view_name`` (default: clicks /
    orders) and returned with its declared columns.
    """
    typed = click_ingest(spark, tables_dir) if topic == CLICK_TOPIC else order_ingest(spark, tables_dir)
    # The declared, all-nullable schema is applied on read: decoding never infers types.
    arrival_day = F.floor(F.unix_millis("append_ts") / 86_400_000).cast("int")
    dated = typed.withColumn("arrival_date", F.date_from_unix_date(arrival_day))
    dated.write.mode("overwrite").partitionBy("arrival_date").parquet(os.path.join(out_dir, "table"))
    quarantine(spark, tables_dir, topic).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    columns = CLICK_COLUMNS if topic == CLICK_TOPIC else ORDER_COLUMNS
    written = spark.read.parquet(os.path.join(out_dir, "table")).select(*columns)
    written.createOrReplaceTempView(view_name or ("clicks" if topic == CLICK_TOPIC else "orders"))
    return written


def payload_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared partition of both topics: how stored values fare against the schema."""
    parts = read_table(spark, tables_dir, "log_partitions").select("topic", "log_partition").dropDuplicates()
    reports = []
    for topic, table, fields in (("web-clicks", "click_log", CLICK_FIELDS), ("shop-orders", "order_log", ORDER_FIELDS)):
        # Per-record flags are computed before copies are dropped, so only the flags are shuffled.
        records = with_parsed_value(read_table(spark, tables_dir, table))
        type_error, missing = field_checks(fields)
        obj = F.col("_is_object")
        flags = stored_records(records.select(
            F.lit(topic).alias("topic"),
            "log_partition",
            "log_offset",
            F.col("payload").isNull().alias("_null"),
            (F.col("payload").isNotNull() & ~obj).alias("_not_obj"),
            obj.alias("_obj"),
            (obj & type_error).alias("_type_err"),
            (obj & missing).alias("_missing"),
            F.col("create_ts").isNull().alias("_null_ts"),
        ))
        reports.append(
            flags.groupBy("topic", "log_partition").agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if("_null").alias("null_values"),
                F.count_if("_not_obj").alias("not_object"),
                F.count_if("_obj").alias("objects"),
                F.count_if("_type_err").alias("with_type_errors"),
                F.count_if("_missing").alias("missing_fields"),
                F.count_if("_null_ts").alias("null_event_time"),
            )
        )
    counts = reports[0].unionByName(reports[1])
    metrics = ["records", "null_values", "not_object", "objects", "with_type_errors", "missing_fields", "null_event_time"]
    return parts.join(counts, ["topic", "log_partition"], "left").select(
        "topic", "log_partition", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


# Reference SQL (DuckDB) for the typed tables, used by the tests as an independent statement
# of the decoding rules. Views ``click_log`` and ``order_log`` hold the archives.
_SCALAR_JSON = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')"

CLICK_INGEST_SQL = f"""
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM click_log),
obj AS (
  SELECT * FROM rec
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT log_partition, log_offset,
  CASE WHEN json_type(payload, '$.click_id') IN {_SCALAR_JSON}
       THEN json_extract_string(payload, '$.click_id') END AS click_id,
  CASE WHEN json_type(payload, '$.user_id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(payload, '$.user_id') AS INTEGER) END AS user_id,
  CASE WHEN json_type(payload, '$.url') IN {_SCALAR_JSON}
       THEN json_extract_string(payload, '$.url') END AS url,
  create_ts AS event_time, append_ts
FROM obj
"""

CLICK_INGEST_STRICT_SQL = CLICK_INGEST_SQL.replace("click_log", "checked_click_log")

ORDER_INGEST_SQL = f"""
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM order_log),
obj AS (
  SELECT * FROM rec
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT log_partition, log_offset,
  CASE WHEN json_type(payload, '$.order_id') IN {_SCALAR_JSON}
       THEN json_extract_string(payload, '$.order_id') END AS order_id,
  CASE WHEN json_type(payload, '$.customer_id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(payload, '$.customer_id') AS INTEGER) END AS customer_id,
  CASE WHEN json_type(payload, '$.product_id') IN {_SCALAR_JSON}
       THEN json_extract_string(payload, '$.product_id') END AS product_id,
  CASE WHEN json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(payload, '$.price') AS DOUBLE) END AS price,
  create_ts AS event_time, append_ts
FROM obj
"""

def _validation_sql(table: str, topic: str, fields: list[tuple[str, str]]) -> str:
    ok = {
        "string": _SCALAR_JSON,
        "int": "('BIGINT', 'UBIGINT')",
        "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    }

    def present(n: str) -> str:
        return f"(json_type(pj, '$.{n}') IS NOT NULL AND json_type(pj, '$.{n}') <> 'NULL')"

    type_err = " OR ".join(
        f"({present(n)} AND (json_type(pj, '$.{n}') NOT IN {ok[k]}"
        + (f" OR TRY_CAST(json_extract(pj, '$.{n}') AS INTEGER) IS NULL" if k == "int" else "")
        + "))"
        for n, k in fields
    )
    missing = " OR ".join(f"NOT {present(n)}" for n, _ in fields)
    return f"""
SELECT '{topic}' AS topic, log_partition, count(*) AS records,
       count(*) FILTER (WHERE payload IS NULL) AS null_values,
       count(*) FILTER (WHERE payload IS NOT NULL AND NOT obj) AS not_object,
       count(*) FILTER (WHERE obj) AS objects,
       count(*) FILTER (WHERE obj AND ({type_err})) AS with_type_errors,
       count(*) FILTER (WHERE obj AND ({missing})) AS missing_fields,
       count(*) FILTER (WHERE create_ts IS NULL) AS null_event_time
FROM (
  SELECT *, coalesce(json_type(pj) = 'OBJECT', FALSE) AS obj
  FROM (
    SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS pj
    FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM {table})
  )
) GROUP BY log_partition
"""


PAYLOAD_VALIDATION_REPORT_SQL = (
    "WITH c AS (" + _validation_sql("click_log", "web-clicks", [("click_id", "string"), ("user_id", "int"), ("url", "string")])
    + "), o AS (" + _validation_sql(
        "order_log", "shop-orders",
        [("order_id", "string"), ("customer_id", "int"), ("product_id", "string"), ("price", "double")],
    ) + """),
a AS (SELECT * FROM c UNION ALL SELECT * FROM o),
p AS (SELECT DISTINCT topic, log_partition FROM log_partitions)
SELECT p.topic, p.log_partition,
       CAST(coalesce(records, 0) AS BIGINT) AS records, CAST(coalesce(null_values, 0) AS BIGINT) AS null_values,
       CAST(coalesce(not_object, 0) AS BIGINT) AS not_object, CAST(coalesce(objects, 0) AS BIGINT) AS objects,
       CAST(coalesce(with_type_errors, 0) AS BIGINT) AS with_type_errors,
       CAST(coalesce(missing_fields, 0) AS BIGINT) AS missing_fields,
       CAST(coalesce(null_event_time, 0) AS BIGINT) AS null_event_time
FROM p LEFT JOIN a ON a.topic = p.topic AND a.log_partition = p.log_partition
"""
)


def click_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored click records that are not JSON objects: partition, offset and raw value."""
    return quarantine(spark, tables_dir, CLICK_TOPIC)


def order_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order records that are not JSON objects: partition, offset and raw value."""
    return quarantine(spark, tables_dir, ORDER_TOPIC)


def _quarantine_sql(table: str) -> str:
    return f"""
SELECT log_partition, log_offset, payload AS raw_value
FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM {table})
WHERE NOT coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', FALSE)
"""


CLICK_QUARANTINE_SQL = _quarantine_sql("click_log")
ORDER_QUARANTINE_SQL = _quarantine_sql("order_log")


def run_click_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click ingest job: typed table and quarantine written, table registered as ``clicks``."""
    return write_ingest(spark, tables_dir, CLICK_TOPIC, work_dir(spark, "click-ingest"), "clicks")


def run_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order ingest job: typed table and quarantine written, table registered as ``orders``."""
    return write_ingest(spark, tables_dir, ORDER_TOPIC, work_dir(spark, "order-ingest"), "orders")
