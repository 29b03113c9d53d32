"""Event-time watermarks of a partitioned log, computed per arrival tick.

A streaming reader tracks, per source partition, the greatest event time seen so far minus a
delay (bounded out-of-orderness), and the table's watermark is the minimum over partitions
that are not idle, never moving back. On an archive the arrival cadence is explicit: every
row has an integer ``tick`` (e.g. ``floor(append ms / 200)``). Rules, for tick ``k``:

1. Partition ``p``'s watermark is the greatest event time among its rows with tick < k,
   minus the delay; NULL before its first row.
2. With an idle timeout ``T`` > 0 (in ticks), ``p`` is idle at ``k`` when ``k - T >= first``
   (the first input tick) and ``p`` has no row with tick in ``[k - T, k)``. ``T = 0``
   disables idleness.
3. ``m_k`` is the minimum over declared, non-idle partitions; NULL if any of them is NULL
   or all are idle.
4. The table watermark ``W_k`` is the running maximum of ``m`` (NULLs ignored).

How it is computed without a (tick x partition) grid:

* Rows are reduced to cells, one per (partition, tick) holding rows, with a map-side
  partial aggregate. A partition's cells are ordered in one window; a partition has at most
  one cell per tick, so a hot partition costs no more than the number of ticks.
* Each cell opens a *segment* of ticks ``[t + 1, min(next + 1, t + 1 + T))`` during which
  the partition is active with a known value; a partition with no row yet has a NULL
  segment from the first tick. Segments of one partition never overlap.
* ``m_k`` is the minimum over segments covering ``k``. Each segment is decomposed into
  O(log length) aligned dyadic blocks; blocks are aggregated by (level, index), and ``m_k``
  is the minimum over the O(log span) blocks that contain ``k``. Everything is group-by
  and equi-join; the work is O(cells log T) and nothing is broadcast unmeasured.
* ``m`` only changes at segment bounds, so it is evaluated there and at requested ticks,
  and the running maximum uses the chunked prefix helper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.prefix import running_max
from tidemark.session import materialize

# Marks an active partition that has no watermark yet; below every real epoch value.
_NO_WATERMARK = -(1 << 62)
_FAR = 1 << 62


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _timeout_end(start: Column) -> Column:
    """End of the active span opened at ``start`` when no later row arrives."""
    return F.when(F.col("_to") > 0, start + F.col("_to")).otherwise(F.lit(_FAR))


def tick_summary(
    rows: DataFrame, *, part_col: str = "log_partition", tick_col: str = "tick", time_ms_col: str = "event_ms"
) -> DataFrame:
    """Per (partition, tick) holding rows: greatest event time (``max_ms``) and row count.

    This is the only pass over the rows that the watermark needs. The result is at most one
    row per partition and tick, and it is written to the checkpoint folder so that the
    several steps reading it never rescan or re-decode the source.
    """
    summary = rows.groupBy(F.col(part_col).alias(part_col), F.col(tick_col).cast("bigint").alias("tick")).agg(
        F.max(time_ms_col).alias("max_ms"), F.count(F.lit(1)).alias("rows")
    )
    return materialize(summary)


def tick_watermarks(
    summary: DataFrame,
    partitions: DataFrame,
    *,
    delay_ms: int,
    idle_ticks,
    query_ticks: DataFrame | None = None,
    first_tick=None,
    from_tick=None,
    carry_ms=None,
    part_col: str = "log_partition",
) -> DataFrame:
    """Watermark per requested tick.

    ``summary`` comes from :func:`tick_summary` (``part_col, tick, max_ms``; ticks whose rows
    all lack an event time have NULL ``max_ms`` and are not input). ``partitions`` lists the
    declared partitions in ``part_col``. ``idle_ticks`` is one timeout or a list of timeouts
    (in ticks, 0 = never idle); a list adds an ``idle_ticks`` column and computes all
    variants in one pass. ``query_ticks`` (column ``tick``) defaults to the input ticks.

    Returns ``[idle_ticks,] tick, min_ms, watermark_ms, active_partitions`` where ``min_ms``
    is ``m_k`` and ``watermark_ms`` is ``W_k``. Ticks before the first input tick are left
    out (no watermark exists there); callers attach the result with a left join.

    Incremental use (one micro-batch at a time): ``summary`` holds the batch's cells plus each
    partition's last earlier cell carrying its running maximum, ``first_tick`` the first
    input tick of the whole stream, ``from_tick`` the batch's first tick and ``carry_ms`` the
    watermark reached before it. Only ticks from ``from_tick`` on are evaluated.
    """
    timeouts = [idle_ticks] if isinstance(idle_ticks, int) else list(idle_ticks)
    sweep = not isinstance(idle_ticks, int)

    ev = summary.select(F.col(part_col).alias("_p"), "tick", F.col("max_ms").alias("_mx")).where(
        F.col("_mx").isNotNull() & F.col("tick").isNotNull()
    )
    declared = partitions.select(F.col(part_col).alias("_p")).distinct()
    if query_ticks is None:
        query_ticks = ev.select("tick")
    qt = query_ticks.select(F.col("tick").cast("bigint").alias("tick")).distinct()

    # Two numbers bound the tick range; one small aggregate over the summary reads both.
    both = ev.select("tick", F.lit(True).alias("_input")).unionByName(qt.select("tick", F.lit(False).alias("_input")))
    bounds = both.agg(F.min(F.when(F.col("_input"), F.col("tick"))).alias("f"), F.max("tick").alias("l")).first()
    first = F.lit(int(first_tick) if first_tick is not None else (bounds["f"] if bounds["f"] is not None else 0))
    last = F.lit(int(bounds["l"] if bounds["l"] is not None else 0))
    to_col = F.explode(F.array(*[F.lit(int(t)) for t in timeouts]))

    cells = ev.join(declared, "_p", "left_semi")

    by_part = Window.partitionBy("_to", "_p").orderBy("tick")
    ordered = cells.withColumn("_to", to_col).select(
        "_to",
        "_p",
        "tick",
        (F.col("tick") + 1).alias("_s"),
        F.least(
            F.coalesce(F.lead("tick").over(by_part) + 1, F.lit(_FAR)),
            _timeout_end(F.col("tick") + 1),
            last + 1,
        ).alias("_e"),
        F.max("_mx").over(by_part.rowsBetween(Window.unboundedPreceding, 0)).alias("_v"),
        F.row_number().over(by_part).alias("_rn"),
    )
    valued = ordered.select("_to", "_p", "_s", "_e", "_v")
    # A partition's first cell comes out of the same ordered window: no separate aggregate.
    first_row = ordered.where(F.col("_rn") == 1).select("_to", "_p", F.col("tick").alias("_f"))
    unseen = (
        declared.withColumn("_to", to_col)
        .join(first_row, ["_to", "_p"], "left")
        .select(
            "_to",
            "_p",
            first.alias("_s"),
            F.least(F.coalesce(F.col("_f") + 1, F.lit(_FAR)), _timeout_end(first), last + 1).alias("_e"),
            F.lit(_NO_WATERMARK).cast("bigint").alias("_v"),
        )
    )
    segments = materialize(valued.unionByName(unseen).where(F.col("_s") < F.col("_e")))

    # Dyadic decomposition of each segment [s, e): at level l, with a = ceil(s / 2^l) and
    # b = floor(e / 2^l), block a is canonical when a is odd and block b - 1 when b is odd.
    blocks = (
        segments.withColumn("_l", F.explode(F.sequence(F.lit(0), F.length(F.bin(F.col("_e") - F.col("_s"))) - 1)))
        .withColumn("_a", F.expr("shiftright(_s + shiftleft(1L, _l) - 1, _l)"))
        .withColumn("_b", F.expr("shiftright(_e, _l)"))
        .withColumn(
            "_i",
            F.explode(
                F.array(
                    F.when((F.col("_a") < F.col("_b")) & (F.col("_a") % 2 == 1), F.col("_a")),
                    F.when((F.col("_a") < F.col("_b")) & (F.col("_b") % 2 == 1), F.col("_b") - 1),
                )
            ),
        )
        .where(F.col("_i").isNotNull())
        .groupBy("_to", "_l", "_i")
        .agg(F.min("_v").alias("_bv"), F.count(F.lit(1)).alias("_bn"))
    )

    bounds = segments.select("_to", F.col("_s").alias("tick")).unionByName(
        segments.select("_to", F.col("_e").alias("tick"))
    )
    low = F.greatest(first, F.lit(int(from_tick))) if from_tick is not None else first
    # Requested ticks are flagged rather than joined back at the end.
    probes = (
        bounds.withColumn("_q", F.lit(False))
        .unionByName(qt.withColumn("_to", to_col).withColumn("_q", F.lit(True)))
        .where((F.col("tick") >= low) & (F.col("tick") <= last))
        .groupBy("_to", "tick")
        .agg(F.max("_q").alias("_q"))
    )
    top_level = F.length(F.bin(F.when(F.col("_to") > 0, F.col("_to")).otherwise(last - first + 1))) - 1
    lookups = (
        probes.withColumn("_l", F.explode(F.sequence(F.lit(0), top_level)))
        .withColumn("_i", F.expr("shiftright(tick, _l)"))
        .join(blocks, ["_to", "_l", "_i"], "left")
        .groupBy("_to", "tick")
        .agg(
            F.min("_bv").alias("_m"),
            F.coalesce(F.sum("_bn"), F.lit(0)).cast("int").alias("active_partitions"),
            F.max("_q").alias("_q"),
        )
    )
    m = lookups.withColumn(
        "min_ms", F.when(F.col("_m") == F.lit(_NO_WATERMARK), F.lit(None)).otherwise(F.col("_m") - F.lit(delay_ms))
    ).drop("_m")
    progressed = running_max(m, "tick", "min_ms", "watermark_ms", keys=["_to"])
    if carry_ms is not None:
        progressed = progressed.withColumn("watermark_ms", F.greatest(F.col("watermark_ms"), F.lit(carry_ms).cast("bigint")))

    # Ticks before the first input tick are not evaluated; callers join with a left join.
    out = progressed.where(F.col("_q")).select(
        F.col("_to").alias("idle_ticks"), "tick", F.col("min_ms").cast("bigint"), F.col("watermark_ms").cast("bigint"),
        F.coalesce(F.col("active_partitions"), F.lit(0)).alias("active_partitions"),
    )
    return out if sweep else out.drop("idle_ticks")


def partition_states(
    summary: DataFrame,
    partitions: DataFrame,
    ticks: DataFrame,
    *,
    delay_ms: int,
    idle_ticks: int,
    first_tick=None,
    part_col: str = "log_partition",
) -> DataFrame:
    """Each declared partition's own watermark and idle flag at each tick of ``ticks``.

    The result is by definition one row per (tick, declared partition). The last earlier
    cell of a partition is found with one ordered window per partition over its cells and
    the requested ticks, so no pairwise join of ticks and rows is made.
    Returns ``tick, part_col, partition_ms, idle``.
    """
    ev = summary.select(F.col(part_col).alias("_p"), "tick", F.col("max_ms").alias("_mx")).where(
        F.col("_mx").isNotNull() & F.col("tick").isNotNull()
    )
    declared = partitions.select(F.col(part_col).alias("_p")).distinct()
    first = _as_col(first_tick) if first_tick is not None else ev.select(F.min("tick")).scalar()
    cells = ev.join(declared, "_p", "left_semi")

    qt = ticks.select(F.col("tick").cast("bigint").alias("tick")).distinct()
    # The report has one row per (tick, declared partition). The declared partitions are
    # topic metadata, so their list is inlined into every tick row.
    part_list = declared.agg(F.sort_array(F.collect_set("_p")).alias("_all")).scalar()
    grid = qt.withColumn("_p", F.explode(part_list))
    merged = grid.select("_p", "tick", F.lit(None).cast("bigint").alias("_mx"), F.lit(0).alias("_kind")).unionByName(
        cells.select("_p", "tick", "_mx", F.lit(1).alias("_kind"))
    )
    # Cells at the same tick sort after the query row, so only strictly earlier cells count.
    w = Window.partitionBy("_p").orderBy("tick", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    seen = merged.withColumn("_run", F.max("_mx").over(w)).withColumn(
        "_last", F.max(F.when(F.col("_kind") == 1, F.col("tick"))).over(w)
    )
    q = seen.where(F.col("_kind") == 0)
    if idle_ticks > 0:
        idle = ((F.col("tick") - F.lit(idle_ticks)) >= first) & (
            F.col("_last").isNull() | (F.col("_last") < F.col("tick") - F.lit(idle_ticks))
        )
    else:
        idle = F.lit(False)
    return q.select(
        "tick",
        F.col("_p").alias(part_col),
        (F.col("_run") - F.lit(delay_ms)).cast("bigint").alias("partition_ms"),
        idle.alias("idle"),
    )


def is_late(time_col: Column, watermark_col: Column) -> Column:
    """Late means at or behind the watermark; NULL on either side is not late."""
    return F.coalesce(time_col <= watermark_col, F.lit(False))


def release_ticks(rows: DataFrame, watermarks: DataFrame, *, time_ms_col: str, keys=(), out_col: str = "release_tick") -> DataFrame:
    """First tick whose watermark reaches each row's event time (an event-time sort's release).

    ``watermarks`` holds ``keys, tick, watermark_ms`` for the ticks at which output can be
    released; the watermark never falls along ticks. A row is released at the first such
    tick with ``watermark >= time``; NULL when none (the row waits for the final flush).
    Callers pass only rows that were not late, whose own tick's watermark is below their
    time, so the found tick always lies after their own tick.

    The steps are grouped by the second of their watermark, and every second that holds rows or
    steps also gets the first tick of the later seconds. A row then meets one row of that table,
    so clocks that are years off cost nothing.
    """
    keys = list(keys)
    steps = (
        watermarks.where(F.col("watermark_ms").isNotNull())
        .groupBy(*keys, "watermark_ms")
        .agg(F.min("tick").alias("tick"))
        .groupBy(*keys, F.floor(F.col("watermark_ms") / 1000).alias("_sec"))
        .agg(F.collect_list(F.struct("watermark_ms", "tick")).alias("_steps"), F.min("tick").alias("_first"))
    )
    timed = rows.withColumn("_sec", F.floor(F.col(time_ms_col) / 1000))
    seconds = timed.where("_sec IS NOT NULL").select(*keys, "_sec").distinct().join(steps, [*keys, "_sec"], "full")
    # The least tick of later seconds is a running maximum with both signs turned.
    turned = seconds.withColumns({"_back": -F.col("_sec"), "_turned": -F.col("_first")})
    later = running_max(turned, "_back", "_turned", "_later", keys, inclusive=False).select(*keys, "_sec", "_steps", "_later")
    reached = F.filter("_steps", lambda step: step["watermark_ms"] >= F.col(time_ms_col))
    release = F.coalesce(F.array_min(F.transform(reached, lambda step: step["tick"])), -F.col("_later"))
    return timed.join(later, [*keys, "_sec"], "left").select(*rows.columns, release.alias(out_col))
