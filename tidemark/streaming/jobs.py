"""Stream jobs over a replayed topic archive.

The ``write_...`` functions take any stream with the columns of an archive, a live topic included
(:mod:`tidemark.sources.kafka`), and a work folder. Start the writer they return; the folder
holds all progress and the result, so a job stopped in one process goes on in another.

The other jobs read an archive as a stream in arrival order (see :mod:`tidemark.streaming.replay`),
are stopped after part of it and restarted from their checkpoint, and return the final content
of their output. Spark's own stateful operators hold windows, latest rows and counts. Jobs that
report the log's watermark itself, or sort by it, carry it from batch to batch with
:class:`TickWatermarkTracker`.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.timecols import epoch_ms, from_epoch_ms, tick_of
from tidemark.operators.ordering import global_position
from tidemark.operators.sequence import first_by_key, lag_by_key, last_by_key
from tidemark.operators.watermarks import is_late, release_ticks
from tidemark.operators.windows import cumulate, tumble
from tidemark.plans.common import EVENT_THEN_ARRIVAL, TICK_MS
from tidemark.plans.copies import jittered_copy_write
from tidemark.plans.lateness import CLICK_CURRENT_WATERMARK_SQL, ticks_with_newest, with_ticks
from tidemark.plans.orders import (
    FIRST_ORDER_PER_CUSTOMER_SQL,
    LATEST_ORDER_PER_CUSTOMER_SQL,
    ORDER_UPSERT_LATEST_SQL,
    UPSERT_COLUMNS,
    version_order,
)
from tidemark.plans.ingest import CLICK_COLUMNS, CLICK_INGEST_SQL, decode_clicks, decode_orders, order_ingest
from tidemark.session import materialize, work_dir
from tidemark.sources.logs import CLICK_TOPIC, ORDER_TOPIC, RECORD_ID, declared_partitions, read_table
from tidemark.streaming.changes import ChangeTable
from tidemark.streaming.previous import PreviousPrice
from tidemark.streaming.replay import SEGMENT_RECORDS, arrival_segments, read_segments
from tidemark.streaming.state import VersionedTable, move_folder
from tidemark.streaming.tracker import TickWatermarkTracker

LOG_SCHEMA = (
    "log_partition bigint, log_offset bigint, record_key string, payload string, create_ts timestamp, "
    "append_ts timestamp, headers array<struct<hkey:string,hvalue:string>>"
)
#: How often a running stream looks for its next segment.
POLLING = "200 milliseconds"
#: About how many records of a segment one stateful task takes.
TASK_RECORDS = 250_000
DELAY_MS = 5_000
IDLE_TICKS = 10_000 // TICK_MS
FLUSH_AFTER_MS = 24 * 3_600_000
FLUSH_PARTITION = -1
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class Replay:
    """An archive staged for replay, and where a job keeps its checkpoint and outputs."""

    spark: SparkSession
    records: DataFrame
    schema: str
    work: str
    time_col: str
    seconds: int | None

    def run(self, build_writer) -> None:
        """Run one stream over the archive's segments, stopped after the first and restarted once.

        A segment is written elsewhere and then moved, so the running stream sees it whole and
        takes it as one micro-batch.
        """
        replay_dir, query, tasks = f"{self.work}/replay", None, str(self.state_tasks())
        for i, segment in enumerate(arrival_segments(self.records, self.time_col, self.seconds)):
            segment.write.parquet(f"{self.work}/staged/segment={i}")
            move_folder(self.spark, f"{self.work}/staged/segment={i}", f"{replay_dir}/segment={i}")
            if i < 2:
                if query:
                    query.stop()
                stream = read_segments(self.spark, replay_dir, self.schema)
                writer = build_writer(stream).option("checkpointLocation", f"{self.work}/checkpoint")
                with _session_setting(self.spark, "spark.sql.shuffle.partitions", tasks):
                    query = writer.trigger(processingTime=POLLING).start()
            query.processAllAvailable()
        if query:
            query.stop()

    def state_tasks(self) -> int:
        """How many tasks a stateful step of the stream needs: one per core, and more for large segments.

        A stream keeps this number for life, and adaptive execution cannot lower it. Every task opens
        and commits its own part of the state in every micro-batch, even when it has no rows. There
        are at most as many as the session's shuffles have.
        """
        needed = -(-min(self.records.count(), SEGMENT_RECORDS) // TASK_RECORDS)
        return min(max(needed, self.spark.sparkContext.defaultParallelism), int(self.spark.conf.get("spark.sql.shuffle.partitions")))


def _replay(spark: SparkSession, tables_dir: str, table: str, name: str, seconds: int | None) -> Replay:
    return Replay(spark, read_table(spark, tables_dir, table), LOG_SCHEMA, work_dir(spark, name), "append_ts", seconds)


# ---------------------------------------------------------------- Spark-native stream jobs


def write_click_copy(stream: DataFrame, work: str) -> DataStreamWriter:
    """Copy decoded clicks into the Parquet folder ``work/table``, each stored record once."""
    # Copies of a stored record share their arrival time, so a short watermark bounds the state.
    once = stream.withWatermark("append_ts", "1 minute").dropDuplicatesWithinWatermark(RECORD_ID)
    writer = decode_clicks(once).writeStream.format("parquet").option("path", f"{work}/table").outputMode("append")
    return writer.option("checkpointLocation", f"{work}/checkpoint")


def click_archive_stream_copy(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Copy decoded clicks into a Parquet folder exactly once, across a stop and restart."""
    replay = _replay(spark, tables_dir, "click_log", "click-archive-copy", segment_seconds)
    replay.run(lambda stream: write_click_copy(stream, replay.work))
    return spark.read.parquet(f"{replay.work}/table").select(*CLICK_COLUMNS)


def _write_changes(changed: DataFrame, table: ChangeTable, work: str) -> DataStreamWriter:
    """Keep a table in ``work`` up to date with the rows that each batch changed."""
    return changed.writeStream.outputMode("update").foreachBatch(table.apply).option("checkpointLocation", f"{work}/checkpoint")


_CUSTOMER_COLS = ["customer_id", "order_id", "product_id", "price", "event_time", "log_partition", "log_offset", "append_ts"]
_CUSTOMER_SCHEMA = (
    "customer_id int, order_id string, product_id string, price double, event_time timestamp, "
    "log_partition bigint, log_offset bigint, append_ts timestamp"
)


def customer_order_table(spark: SparkSession, work: str) -> ChangeTable:
    """The table that :func:`write_customer_orders` keeps in ``work``: one order per customer."""
    return ChangeTable(spark, f"{work}/target", _CUSTOMER_SCHEMA, ["customer_id"])


def write_customer_orders(stream: DataFrame, work: str, latest: bool) -> DataStreamWriter:
    """Keep each customer's latest (or first) order; Spark holds the best row so far in its state store."""
    pick = last_by_key if latest else first_by_key
    orders = decode_orders(stream).where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    best = pick(orders, ["customer_id"], EVENT_THEN_ARRIVAL, _CUSTOMER_COLS)
    return _write_changes(best, customer_order_table(stream.sparkSession, work), work)


def _customer_stream(spark: SparkSession, tables_dir: str, latest: bool, segment_seconds: int | None) -> DataFrame:
    name = "latest-order-per-customer" if latest else "first-order-per-customer"
    replay = _replay(spark, tables_dir, "order_log", name, segment_seconds)
    replay.run(lambda stream: write_customer_orders(stream, replay.work, latest))
    return customer_order_table(spark, replay.work).read().select(
        *_CUSTOMER_COLS, F.col("event_time").alias("order_time"), F.lit(1).cast("bigint").alias("row_num")
    )


def first_order_per_customer_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    return _customer_stream(spark, tables_dir, latest=False, segment_seconds=segment_seconds)


def latest_order_per_customer_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    return _customer_stream(spark, tables_dir, latest=True, segment_seconds=segment_seconds)


def order_count_table(spark: SparkSession, work: str) -> ChangeTable:
    """The table that :func:`write_order_counts` keeps in ``work``: orders per 5-second window."""
    return ChangeTable(spark, f"{work}/target", "window_start timestamp, order_count bigint", ["window_start"])


def write_order_counts(stream: DataFrame, work: str) -> DataStreamWriter:
    """Keep the number of orders per 5-second window start, revised whenever late orders arrive."""
    once = stream.withWatermark("append_ts", "1 minute").dropDuplicatesWithinWatermark(RECORD_ID)
    orders = decode_orders(once).where(F.col("event_time").isNotNull())
    counts = tumble(orders.select("event_time"), "event_time", "5 seconds").groupBy("window_start").agg(F.count("*").alias("order_count"))
    return _write_changes(counts, order_count_table(stream.sparkSession, work), work)


def order_counts_5s_updating_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Updating count per 5-second window start; every revision updates the target table."""
    replay = _replay(spark, tables_dir, "order_log", "order-counts-updating", segment_seconds)
    replay.run(lambda stream: write_order_counts(stream, replay.work))
    return order_count_table(spark, replay.work).read()


_UPSERT_SCHEMA = (
    "order_id string, customer_id int, product_id string, price double, event_time timestamp, "
    "log_partition bigint, log_offset bigint, versions bigint"
)


def latest_order_table(spark: SparkSession, work: str) -> ChangeTable:
    """The table that :func:`write_latest_orders` keeps in ``work``: the latest version of each order."""
    return ChangeTable(spark, f"{work}/target", _UPSERT_SCHEMA, ["order_id"])


def write_latest_orders(stream: DataFrame, work: str) -> DataStreamWriter:
    """Keep each order's latest version and its number of stored records.

    Both live in Spark's state store; each micro-batch adds the rows it updated to the table.
    """
    once = stream.withWatermark("append_ts", "1 minute").dropDuplicatesWithinWatermark(RECORD_ID)
    orders = decode_orders(once).where(F.col("order_id").isNotNull())
    latest = orders.groupBy("order_id").agg(
        F.max_by(F.struct(*UPSERT_COLUMNS), F.struct(*version_order())).alias("_row"), F.count("*").alias("versions")
    )
    latest = latest.select(*[F.col("_row").getField(c).alias(c) for c in UPSERT_COLUMNS], "versions")
    return _write_changes(latest, latest_order_table(stream.sparkSession, work), work)


def order_upsert_latest_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Merge order records into a table keyed by order id, keeping each order's latest version."""
    replay = _replay(spark, tables_dir, "order_log", "order-upsert-latest", segment_seconds)
    replay.run(lambda stream: write_latest_orders(stream, replay.work))
    return latest_order_table(spark, replay.work).read()


# ------------------------------------------------------ jobs on the log's tick watermark


def _delta(emitted: DataFrame, last: DataFrame) -> DataFrame:
    """Previous count and difference for windows emitted in window order.

    ``last`` holds the last window emitted before (at most one row); windows emitted later
    always end later, so the emitted sequence is the sequence of all final windows.
    """
    prior = last.select("window_end", "order_count", F.lit(True).alias("_prior"))
    seq = emitted.select("window_end", "order_count", F.lit(False).alias("_prior")).unionByName(prior)
    with_prev = lag_by_key(seq, [], ["window_end"], {"order_count": "previous_count"},
                           F.floor(epoch_ms("window_end") / F.lit(3_600_000)).cast("bigint"))
    return with_prev.where(~F.col("_prior")).select(
        from_epoch_ms(epoch_ms("window_end") - 1).alias("window_time"), "order_count", "previous_count",
        (F.col("order_count") - F.col("previous_count")).alias("diff"), "window_end",
    )


_COUNTS = "window_start timestamp, window_end timestamp, order_count bigint"
_DELTAS = "window_time timestamp, order_count bigint, previous_count bigint, diff bigint, window_end timestamp"


def _on_time_orders(spark: SparkSession, tables_dir: str, name: str, segment_seconds: int | None):
    """A replay of the order log, and a function that turns its stream into on-time orders, each once.

    The log's watermark per arrival tick is a table, and a join with it removes late orders. The
    stream's own watermark trails the newest event time by as much as the log's ever did, so Spark's
    stateful operators never drop an order that is on time. A last record without an order, later
    than all others, lets them hand out what they still hold.
    """
    replay = _replay(spark, tables_dir, "order_log", name, segment_seconds)
    ticks = materialize(ticks_with_newest(order_ingest(spark, tables_dir), declared_partitions(spark, tables_dir, ORDER_TOPIC)), "order-ticks")
    behind = F.col("newest_ms") - F.coalesce("watermark_ms", "min_ms")
    lag_ms, newest = ticks.agg(F.greatest(F.max(behind), F.lit(0)) + 1, F.greatest(F.max("newest_ms"), F.max("max_ms"))).first()
    flush_at = F.timestamp_millis(F.lit((newest or 0) + lag_ms + FLUSH_AFTER_MS))
    flush = replay.records.agg(F.max("append_ts").alias("append_ts")).where("append_ts IS NOT NULL")
    flush = flush.select(
        "append_ts", F.lit(FLUSH_PARTITION).cast("bigint").alias("log_partition"), F.lit(0).cast("bigint").alias("log_offset"),
        F.lit("{}").alias("payload"), flush_at.alias("create_ts"),
    )
    replay.records = replay.records.unionByName(flush, allowMissingColumns=True)
    watermarks = ticks.select("tick", "watermark_ms")

    def on_time(stream: DataFrame) -> DataFrame:
        orders = with_ticks(decode_orders(stream).where("event_time IS NOT NULL")).join(watermarks, "tick", "left")
        kept = orders.where(~is_late(F.col("event_ms"), F.col("watermark_ms")))
        return kept.withWatermark("event_time", f"{lag_ms} milliseconds").dropDuplicatesWithinWatermark(RECORD_ID)

    return replay, on_time


def _final_order_counts(spark: SparkSession, tables_dir: str, name: str, segment_seconds: int | None, size: str, write) -> str:
    """Insert-only order counts per tumbling window, each final once the watermark has passed its end.

    Spark's windowed aggregate keeps the open windows in its state and hands out each one once.
    ``write`` gets the finished windows (``window_start``, ``window_end``, ``order_count``) and the
    job's work folder, and returns the stream's writer. Returns the work folder.
    """
    replay, on_time = _on_time_orders(spark, tables_dir, name, segment_seconds)

    def build(stream: DataFrame):
        counts = on_time(stream).groupBy(F.window("event_time", size)).agg(F.count("*").alias("order_count"))
        return write(counts.select("window.start", "window.end", "order_count").toDF("window_start", "window_end", "order_count"), replay.work)

    replay.run(build)
    return replay.work


def _appended_order_counts(spark: SparkSession, tables_dir: str, name: str, segment_seconds: int | None, size: str) -> DataFrame:
    """The finished windows as a table that the stream only ever appends to."""

    def append(counts: DataFrame, work: str):
        return counts.writeStream.format("parquet").option("path", f"{work}/table").outputMode("append")

    work = _final_order_counts(spark, tables_dir, name, segment_seconds, size, append)
    return spark.read.schema(_COUNTS).parquet(f"{work}/table")


def order_counts_5s_final(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Insert-only 5-second order counts; late orders dropped, each window emitted once."""
    return _appended_order_counts(spark, tables_dir, "order-counts-final", segment_seconds, "5 seconds")


def order_cumulate_counts_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Cumulating counts (60 s by 15 s), summed from the finished 15-second steps of the stream."""
    steps = _appended_order_counts(spark, tables_dir, "order-cumulate", segment_seconds, "15 seconds")
    within = cumulate(steps.select("order_count", F.col("window_start").alias("step")), "step", "60 seconds", "15 seconds")
    return within.groupBy("window_start", "window_end").agg(F.sum("order_count").alias("order_count"))


def orders_per_second_delta_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Final per-second counts, emitted in window order, each diffed against the previous one."""

    def compared(work: str) -> VersionedTable:
        return VersionedTable(spark, f"{work}/deltas", _DELTAS, keep_history=True)

    def write(counts: DataFrame, work: str):
        last = VersionedTable(spark, f"{work}/last", _COUNTS)

        def compare(batch: DataFrame, batch_id: int) -> None:
            ready, prior = materialize(batch), last.before(batch_id)
            compared(work).write(_delta(ready, prior), batch_id)
            last.write(ready.unionByName(prior).orderBy(F.desc("window_end")).limit(1), batch_id)

        return counts.writeStream.outputMode("append").foreachBatch(compare)

    work = _final_order_counts(spark, tables_dir, "orders-per-second", segment_seconds, "1 second", write)
    return compared(work).all_versions().select("window_time", "order_count", "previous_count", "diff")


def late_vs_total_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Running total and late count of the jittered copy as an updating stream.

    Each batch writes its own partial counts under its batch id, so a retried batch replaces
    rather than adds; the result is the sum of all partials (the final update).
    """
    copy = jittered_copy_write(spark, tables_dir).select("out_offset", "record_ts", "arrival_ts")
    replay = Replay(spark, materialize(copy), "out_offset bigint, record_ts timestamp, arrival_ts timestamp",
                    work_dir(spark, "late-vs-total"), "arrival_ts", segment_seconds)
    one = spark.range(1).select(F.lit(0).cast("bigint").alias("log_partition"))
    tracker = TickWatermarkTracker(spark, f"{replay.work}/watermark", one, delay_ms=1_000, idle_ticks=0)
    partials = VersionedTable(spark, f"{replay.work}/partials", "total_events bigint, late_events bigint", keep_history=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        timed = batch.select(
            F.lit(0).cast("bigint").alias("log_partition"), tick_of("arrival_ts", TICK_MS).alias("tick"),
            epoch_ms("record_ts").alias("event_ms"),
        )
        marked, _ = tracker.step(timed, batch_id)
        partials.write(
            marked.agg(F.count(F.lit(1)).alias("total_events"), F.count_if("is_late").cast("bigint").alias("late_events")),
            batch_id,
        )

    replay.run(lambda s: s.writeStream.foreachBatch(step))
    return partials.all_versions().agg(
        F.sum("total_events").cast("bigint").alias("total_events"), F.sum("late_events").cast("bigint").alias("late_events")
    )


_PRICES = "log_partition bigint, log_offset bigint, event_ms bigint, product_id string, price double, previous_price double"


def product_price_change_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Each on-time order with its product's previous price, in event-time order as the watermark passes.

    Every product's last price and its orders still waiting live in Spark's state store, which
    the checkpoint carries over a restart. The result is a table that is only appended to.
    """
    replay, on_time = _on_time_orders(spark, tables_dir, "product-price-change", segment_seconds)
    out = f"{replay.work}/table"

    def build(stream: DataFrame):
        orders = on_time(stream).where(F.col("product_id").isNotNull() | (F.col("log_partition") == FLUSH_PARTITION))
        rows = orders.select(F.coalesce("product_id", F.lit("")).alias("product_id"), "event_time", "event_ms", epoch_ms("append_ts").alias("append_ms"), *RECORD_ID, "price")
        changes = rows.groupBy("product_id").transformWithStateInPandas(PreviousPrice(), _PRICES, "append", "eventTime")
        return changes.writeStream.format("parquet").option("path", out).outputMode("append")

    with _session_setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB):
        replay.run(build)
    changes = spark.read.schema(_PRICES).parquet(out)
    return changes.select(*RECORD_ID, from_epoch_ms("event_ms").alias("event_time"), "product_id", "price", "previous_price", (F.col("price") - F.col("previous_price")).alias("diff"))


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


_SORT_ROW = (
    "log_partition bigint, log_offset bigint, user_id int, url string, event_time timestamp, append_ts timestamp, "
    "event_ms bigint"
)
_SORT_OUT = (
    "position bigint, log_partition bigint, log_offset bigint, user_id int, url string, event_time timestamp, "
    "release_tick bigint"
)


def click_time_sort_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Continuous event-time sort of clicks: buffer, release as the watermark passes, flush at the end.

    Only the time attribute can order a stream, so the sort key is fixed to event time (ties
    by arrival). Late clicks are dropped. Positions continue across batches from a carried
    count of rows already emitted.
    """
    replay = _replay(spark, tables_dir, "click_log", "click-time-sort", segment_seconds)
    parts = declared_partitions(spark, tables_dir, CLICK_TOPIC)
    tracker = TickWatermarkTracker(spark, f"{replay.work}/watermark", parts, delay_ms=DELAY_MS, idle_ticks=IDLE_TICKS)
    pending = VersionedTable(spark, f"{replay.work}/pending", _SORT_ROW)
    emitted = VersionedTable(spark, f"{replay.work}/emitted", _SORT_OUT, keep_history=True)
    count = VersionedTable(spark, f"{replay.work}/count", "emitted bigint")

    def emit(rows: DataFrame, batch_id: int) -> None:
        before = count.before(batch_id).first()
        base = 0 if before is None else before["emitted"]
        out = global_position(rows, ["release_tick", *EVENT_THEN_ARRIVAL])
        out = out.withColumn("position", F.col("position") + F.lit(base))
        emitted.write(out.select(*[c.split()[0] for c in _SORT_OUT.split(", ")]), batch_id)
        n = emitted.latest().count()
        count.write(spark.createDataFrame([(base + n,)], "emitted bigint"), batch_id)

    def step(batch: DataFrame, batch_id: int) -> None:
        clicks = decode_clicks(batch.dropDuplicates(RECORD_ID))
        # Read for the watermark and again for the rows, so decoded once.
        timed = materialize(clicks.withColumn("tick", tick_of("append_ts", TICK_MS)).withColumn("event_ms", epoch_ms("event_time")))
        marked, wm = tracker.step(timed, batch_id)
        fresh = marked.where(F.col("event_ms").isNotNull() & ~F.col("is_late")).select(*[c.split()[0] for c in _SORT_ROW.split(", ")])
        waiting = materialize(pending.before(batch_id).unionByName(fresh))
        with_release = materialize(release_ticks(waiting, wm, time_ms_col="event_ms"))
        emit(with_release.where(F.col("release_tick").isNotNull()), batch_id)
        pending.write(with_release.where(F.col("release_tick").isNull()).drop("release_tick"), batch_id)

    replay.run(lambda s: s.writeStream.foreachBatch(step))
    emit(pending.latest().withColumn("release_tick", F.lit(None).cast("bigint")), 1 << 40)
    return emitted.all_versions()


def refuse_unordered_sort(df: DataFrame, time_col: str, sort_cols: list[str]) -> None:
    """A stream can only be sorted on its time attribute; any other key is refused."""
    if df.isStreaming and list(sort_cols) != [time_col]:
        raise ValueError(f"a stream can only be sorted by its time attribute {time_col!r}, not {sort_cols!r}")


_LATE_ROW = (
    "log_partition bigint, log_offset bigint, user_id int, url string, event_time timestamp, watermark timestamp, "
    "behind_ms bigint"
)


def click_counts_with_late_quarantine_stream(
    spark: SparkSession, tables_dir: str, segment_seconds: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Insert-only per-minute click counts; late clicks go to a quarantine table, once each.

    Returns ``(counts, quarantine)``.
    """
    replay = _replay(spark, tables_dir, "click_log", "click-late-quarantine", segment_seconds)
    parts = declared_partitions(spark, tables_dir, CLICK_TOPIC)
    tracker = TickWatermarkTracker(spark, f"{replay.work}/watermark", parts, delay_ms=DELAY_MS, idle_ticks=IDLE_TICKS)
    schema = "window_start timestamp, window_end timestamp, clicks bigint"
    open_windows = VersionedTable(spark, f"{replay.work}/open", schema)
    emitted = VersionedTable(spark, f"{replay.work}/emitted", schema, keep_history=True)
    quarantine = VersionedTable(spark, f"{replay.work}/quarantine", _LATE_ROW, keep_history=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        clicks = decode_clicks(batch.dropDuplicates(RECORD_ID))
        timed = clicks.withColumn("tick", tick_of("append_ts", TICK_MS)).withColumn("event_ms", epoch_ms("event_time"))
        marked, _ = tracker.step(timed, batch_id)
        marked = materialize(marked.where(F.col("event_ms").isNotNull()))
        quarantine.write(
            marked.where(F.col("is_late")).select(
                "log_partition", "log_offset", "user_id", "url", "event_time", from_epoch_ms("watermark_ms").alias("watermark"),
                (F.col("watermark_ms") - F.col("event_ms")).alias("behind_ms"),
            ),
            batch_id,
        )
        counts = tumble(marked.where(~F.col("is_late")).select("event_time"), "event_time", "1 minute").groupBy(
            "window_start", "window_end"
        ).agg(F.count(F.lit(1)).alias("clicks"))
        merged = materialize(
            open_windows.before(batch_id).unionByName(counts).groupBy("window_start", "window_end").agg(
                F.sum("clicks").cast("bigint").alias("clicks")
            )
        )
        reached = tracker.final_watermark()
        done = F.lit(False) if reached is None else (epoch_ms("window_end") - 1 <= F.lit(reached))
        emitted.write(merged.where(done), batch_id)
        open_windows.write(merged.where(~done), batch_id)

    replay.run(lambda s: s.writeStream.foreachBatch(step))
    emitted.write(open_windows.latest(), 1 << 40)
    return emitted.all_versions(), quarantine.all_versions()




def click_counts_with_late_quarantine(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Per-minute counts of on-time clicks from the stream (late clicks are in the quarantine)."""
    return click_counts_with_late_quarantine_stream(spark, tables_dir, segment_seconds)[0]


_MARKED = (
    "log_partition bigint, log_offset bigint, user_id int, url string, event_time timestamp, tick bigint, "
    "watermark timestamp, is_late boolean"
)


def click_current_watermark_stream(spark: SparkSession, tables_dir: str, segment_seconds: int | None = None) -> DataFrame:
    """Every click marked, as it streams in, with the watermark in force at its tick and its lateness."""
    replay = _replay(spark, tables_dir, "click_log", "click-current-watermark", segment_seconds)
    parts = declared_partitions(spark, tables_dir, CLICK_TOPIC)
    tracker = TickWatermarkTracker(spark, f"{replay.work}/watermark", parts, delay_ms=DELAY_MS, idle_ticks=IDLE_TICKS)
    marked_out = VersionedTable(spark, f"{replay.work}/marked", _MARKED, keep_history=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        clicks = decode_clicks(batch.dropDuplicates(RECORD_ID))
        timed = clicks.withColumn("tick", tick_of("append_ts", TICK_MS)).withColumn("event_ms", epoch_ms("event_time"))
        marked, _ = tracker.step(timed, batch_id)
        marked_out.write(
            marked.select("log_partition", "log_offset", "user_id", "url", "event_time", "tick",
                          from_epoch_ms("watermark_ms").alias("watermark"), "is_late"),
            batch_id,
        )

    replay.run(lambda s: s.writeStream.foreachBatch(step))
    return marked_out.all_versions()


# Reference SQL (DuckDB) for the stream results: a stream run must end with exactly what a
# batch pass over the whole archive computes.
CLICK_ARCHIVE_STREAM_COPY_SQL = CLICK_INGEST_SQL
FIRST_ORDER_PER_CUSTOMER_STREAM_SQL = FIRST_ORDER_PER_CUSTOMER_SQL
LATEST_ORDER_PER_CUSTOMER_STREAM_SQL = LATEST_ORDER_PER_CUSTOMER_SQL
CLICK_CURRENT_WATERMARK_STREAM_SQL = CLICK_CURRENT_WATERMARK_SQL
ORDER_UPSERT_LATEST_STREAM_SQL = ORDER_UPSERT_LATEST_SQL
