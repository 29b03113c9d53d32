"""Mixing sources to target sizes, where documents may belong to several sources.

Documents are summed by membership pattern (the set of sources they belong to), which leaves a
small network: patterns supply words, sources demand their quotas. A minimum-cost flow decides
how many words each pattern gives, where taking a pattern's words again costs more with every
repetition, so nothing is repeated before everything usable was taken once. Each pattern then
takes whole passes over its documents and, for the rest, documents in a seeded order.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import text_parts
from tidemark.session import materialize

MAX_REPEATS = 2
ORDER_BUCKETS = 4096
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5


def min_cost_flow(patterns: dict[tuple, int], quotas: dict, max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each pattern so that quotas are filled with the least repetition.

    ``patterns`` maps a tuple of sources to its words. The k-th pass over a pattern costs k per
    word, so costs are convex. Augments along cheapest paths until no quota can grow.
    """
    arcs: list[list] = []  # [to, capacity left, cost]; arc i ^ 1 is the reverse of arc i
    out: dict = {}

    def connect(a, b, capacity: int, cost: int) -> None:
        for start, end, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(start, []).append(len(arcs))
            arcs.append([end, room, price])

    for pattern, words in patterns.items():
        for k in range(max_repeats):
            connect("start", ("pattern", pattern), words, k)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), words * max_repeats, 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", quota, 0)
    while True:
        cost, came, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            node = queue.popleft()
            for i in out.get(node, ()):
                end, room, price = arcs[i]
                if room and cost[node] + price < cost.get(end, float("inf")):
                    cost[end], came[end] = cost[node] + price, i
                    queue.append(end)
        if "end" not in cost:
            break
        path, node = [], "end"
        while node != "start":
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return {p: sum(arcs[i ^ 1][1] for i in out["start"] if arcs[i][0] == ("pattern", p)) for p in patterns}


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with its number of words as ``size`` (0 for NULL)."""
    others = [c for c in docs.columns if c != text]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)

    def count(batches):
        for part, texts in text_parts(batches, text):
            sizes = [len(t.split()) if t else 0 for t in texts]
            yield pa.record_batch([*(part.column(c) for c in others), pa.array(sizes, pa.int64())], names=[*others, "size"])

    return docs.mapInArrow(count, f"{fields}, size bigint")


def mix(sizes: DataFrame, quotas: dict, sources: str = "sources", keys: tuple[str, ...] = ("doc_id",), seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` with ``repeats``: how often the mix takes each document (0 to ``max_repeats``).

    ``sizes`` has a ``size`` in words and an array of ``sources`` per document; it is read
    several times, so pass a stored table. Sources without a quota get nothing, an empty or NULL
    array gives 0 repeats, and documents without words are never repeated. The same rows, quotas
    and seed give the same mix; rows with equal keys share their place in the order.
    """
    pattern = F.array_sort(F.array_distinct(F.coalesce(sources, F.array())))
    order = F.xxhash64(F.lit(seed), *keys)
    rows = sizes.withColumns({"_pattern": F.to_json(pattern, {"ignoreNullFields": "false"}), "_order": order, "_bucket": F.pmod(order, F.lit(ORDER_BUCKETS))})
    buckets = rows.groupBy("_pattern", "_bucket").agg(F.sum("size").alias("_words"), F.first(pattern).alias("_sources"))
    totals = buckets.groupBy("_pattern").agg(F.sum("_words").alias("words"), F.first("_sources").alias("sources")).collect()
    taken = min_cost_flow({tuple(r["sources"]): r["words"] for r in totals}, quotas, max_repeats)
    plan = [(r["_pattern"], taken[tuple(r["sources"])] // max(r["words"], 1), taken[tuple(r["sources"])] % max(r["words"], 1)) for r in totals]
    plan = sizes.sparkSession.createDataFrame(plan, "_pattern string, _passes bigint, _rest bigint")
    before = F.sum("_words").over(Window.partitionBy("_pattern").orderBy("_bucket")) - F.col("_words")
    starts = buckets.select("_pattern", "_bucket", before.alias("_before")).join(plan, "_pattern")
    within = F.sum("size").over(Window.partitionBy("_pattern", "_bucket").orderBy("_order", *keys).rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("_before") + F.col("_within") - F.col("size") / 2
    joined = rows.withColumn("_within", within).join(starts, ["_pattern", "_bucket"])
    repeats = F.when(F.col("size") > 0, F.col("_passes") + (middle <= F.col("_rest")).cast("int")).otherwise(F.least("_passes", F.lit(1)))
    return joined.select(*sizes.columns, repeats.cast("int").alias("repeats"))


def weighted_quotas(sizes: dict, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MAX_REPEATS) -> dict:
    """Targets in words: ``share`` of all words divided by cycling weights over sorted sources.

    A source's target stops at ``most`` times its size; the excess goes to the others by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_names, targets = share * sum(sizes.values()), names, {}
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] > most * sizes[s]]
        for s in full or open_names:
            targets[s] = float(most * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_names = [s for s in open_names if s not in targets]
    return targets


def mix_by_source(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Mix ``docs`` so that each ``source`` nears its weighted target.

    Returns the keys, ``size``, ``source_size``, ``target``, ``taken`` and ``repeats``. A NULL
    source counts as a source of its own.
    """
    sized = materialize(word_counts(docs.select(*keys, "source", "text")), "document-sizes")
    by_source = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = weighted_quotas(by_source)
    mixed = mix(sized.withColumn("sources", F.array("source")), {s: round(t) for s, t in targets.items()}, keys=keys)
    facts = docs.sparkSession.createDataFrame([(s, by_source[s], targets[s]) for s in targets], "_source string, source_size bigint, target double")
    joined = mixed.join(F.broadcast(facts), mixed["source"].eqNullSafe(facts["_source"]))
    return joined.select(*keys, "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mix_by_source(spark.read.parquet(f"{tables_dir}/documents.parquet"))
