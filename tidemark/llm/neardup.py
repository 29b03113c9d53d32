"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are merged first, so copies cost nothing further. The rest are
banded on their MinHash signatures; within a bucket every member is a candidate only against the
smallest one and, where that leaves a bucket in several groups, against a few more. Signatures of candidate pairs are then compared a few hashes at a time:
once the posterior probability that the pair is similar enough falls below the chosen miss
probability, it is dropped. Survivors are confirmed on their full shingle sets. These quick rounds
unite most groups; an exact join of the shingle sets then finds every link left between groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.idfilter import only_likely
from tidemark.llm.setjoin import parities, possible_pairs
from tidemark.llm.texts import mixed_bits, text_parts, word_hashes
from tidemark.session import materialize

SIMILARITY = 0.8
SHINGLE_WORDS = 5
HASHES = 125
BAND_ROWS = 5
COMPARED_AT_ONCE = 25
MISS_PROBABILITY = 1e-4
PIVOTS = 8


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the lower-cased text's runs of ``width`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = word_hashes(words)
    width = min(width, len(words))
    shingles = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        shingles = mixed_bits(shingles + hashes[i : len(words) - width + 1 + i])
    return np.unique(shingles)


def signatures(docs: DataFrame, width: int, hashes: int = HASHES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``signature``, and the
    shingles' upper 32 bits as ``items`` with their ``parity``."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    factors, shifts = np.random.default_rng(7).integers(1, 1 << 63, (2, hashes), dtype=np.uint64)
    factors |= np.uint64(1)

    def sign(batches):
        for part, texts in text_parts(batches, "text"):
            sets = [shingle_hashes(t, width) for t in texts]
            sizes = np.array([len(s) for s in sets])
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            table = np.zeros((len(sets), hashes), dtype="<u4")
            if sizes.any():
                every, full = np.concatenate(sets), sizes > 0
                starts = (np.cumsum(sizes) - sizes)[full]
                for i in range(hashes):
                    table[full, i] = np.minimum.reduceat(every * factors[i] + shifts[i], starts) >> np.uint64(32)
            signed = [row.tobytes() if size else None for row, size in zip(table, sizes, strict=True)]
            items = [(s >> np.uint64(32)).astype("<u4") for s in sets]
            binary = (keys, signed, [i.tobytes() for i in items], [parities(i) for i in items])
            yield pa.record_batch([part.column("id"), pa.array(sizes), *(pa.array(c, pa.binary()) for c in binary)], names=["id", "n_shingles", "set_key", "signature", "items", "parity"])

    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles bigint, set_key binary, signature binary, items binary, parity binary")


def least_matches(similarity: float, hashes: int, at_once: int, miss: float) -> list[tuple[int, int]]:
    """After how many compared hashes how many must match for a pair to stay.

    With a uniform prior, m matches of n give the similarity a Beta(m + 1, n - m + 1) posterior.
    A pair stays while it is at least ``similarity`` with a probability of ``miss`` or more.
    """
    limits = []
    for n in range(at_once, hashes + 1, at_once):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        limits.append((n, m))
    return limits


def likely_pairs(pairs: DataFrame, signed: DataFrame, similarity: float, hashes: int = HASHES, miss: float = MISS_PROBABILITY) -> DataFrame:
    """The (``a``, ``b``) pairs whose signatures leave enough hope of similarity."""
    limits = least_matches(similarity, hashes, COMPARED_AT_ONCE, miss)
    both = pairs.join(signed.select(F.col("id").alias("a"), F.col("signature").alias("of_a")), "a").join(signed.select(F.col("id").alias("b"), F.col("signature").alias("of_b")), "b")

    def prune(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u4").reshape(-1, hashes) for c in ("of_a", "of_b"))
            alive, matches, done = np.arange(len(left)), np.zeros(len(left), dtype=np.int64), 0
            for compared, least in limits:
                matches[alive] += (left[alive, done:compared] == right[alive, done:compared]).sum(axis=1)
                alive, done = alive[matches[alive] >= least], compared
            yield batch.select(["a", "b"]).take(pa.array(alive))

    kind = signed.schema["id"].dataType.simpleString()
    return both.mapInArrow(prune, f"a {kind}, b {kind}")


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, width: int, similarity: float, doc_id: str, text: str) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    of_a = only_likely(texts, pairs, "id", "a").select(F.col("id").alias("a"), F.col("text").alias("of_a"))
    of_b = only_likely(texts, pairs, "id", "b").select(F.col("id").alias("b"), F.col("text").alias("of_b"))
    share = round(100 * similarity)

    def confirm(batches):
        last, others = None, None
        for batch in batches:
            for rows, texts in text_parts([batch], "of_a"):
                keep = []
                pivots, pivot_texts = rows.column("b").to_pylist(), rows.column("of_b")
                for i, of_a in enumerate(texts):
                    if others is None or pivots[i] != last:
                        last, others = pivots[i], shingle_hashes(pivot_texts[i].as_py().encode(), width)
                    own = shingle_hashes(of_a, width)
                    shared = len(np.intersect1d(own, others, assume_unique=True))
                    keep.append(100 * shared >= share * (len(own) + len(others) - shared))
                yield rows.select(["a", "b"]).filter(pa.array(keep))

    kind = texts.schema["id"].dataType.simpleString()
    return pairs.join(of_a, "a").join(of_b, "b").mapInArrow(confirm, f"a {kind}, b {kind}")


def _banded(signed: DataFrame) -> DataFrame:
    """(``id``, ``band``) for every band of a signature; equal bands make a bucket."""
    bands = (F.xxhash64(F.lit(i), F.substring("signature", 4 * i + 1, 4 * BAND_ROWS)) for i in range(0, HASHES, BAND_ROWS))
    return signed.select("id", F.explode(F.array(*bands)).alias("band"))


def _further_candidates(banded: DataFrame, groups: DataFrame, tried: DataFrame) -> DataFrame:
    """Untried pairs of different groups in buckets that the first links did not unite.

    A document may resemble others of its bucket but not the smallest. Each member is therefore
    paired with ``PIVOTS`` more members, picked by hash, which keeps a bucket's pairs in
    proportion to its size; similar documents share many buckets, each with its own picks.
    """
    members = banded.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    split = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
    members = materialize(members.join(split, "band"), "split-buckets")
    picked = Window.partitionBy("band").orderBy(F.xxhash64("band", "id"), "id")
    pivots = members.withColumn("nth", F.row_number().over(picked)).where(F.col("nth") <= PIVOTS)
    pivots = pivots.select("band", F.col("id").alias("pivot"), F.col("component").alias("of_pivot"))
    pairs = members.join(pivots, "band").where("component <> of_pivot")
    pairs = pairs.select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct()
    return materialize(pairs.join(tried, ["a", "b"], "left_anti"), "candidates")


def _united(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (``id``, ``component``) after further links between them."""
    known = groups.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    return materialize(connected_components(known.unionByName(links)).select(F.col("node").alias("id"), "component"), "groups")


def _links(candidates: DataFrame, classes: DataFrame, docs: DataFrame, width: int, similarity: float, doc_id: str, text: str) -> DataFrame:
    likely = materialize(likely_pairs(candidates, classes, similarity), "likely-pairs")
    return materialize(confirmed_pairs(likely, docs, width, similarity, doc_id, text), "links")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of lower-cased ``width``-word shingles have at least the
    given Jaccard similarity; ``component_id`` is the smallest id that links reach, and ``kept``
    is true for that document alone. Texts that are NULL or without words are linked with
    nothing. Rows without an id take no part and get NULL and true. Ids should be unique; rows
    that repeat an id and text get equal results.
    """
    signed = materialize(signatures(docs, width, doc_id=doc_id, text=text), "signatures")
    classes = signed.where("id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key").agg(F.min(F.struct("id", "signature")).alias("first"))
    classes = materialize(classes.select("set_key", "first.id", "first.signature"), "shingle-sets")
    banded = _banded(classes)
    buckets = banded.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    first = materialize(banded.join(buckets, "band").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "candidates")
    links = _links(first, classes, docs, width, similarity, doc_id, text)
    groups = materialize(connected_components(links).select(F.col("node").alias("id"), "component"), "first-groups")
    more = _links(_further_candidates(banded, groups, first), classes, docs, width, similarity, doc_id, text)
    groups = _united(groups, more)
    of_each = materialize(classes.select("id").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component")), "group-of-each")
    possible = materialize(possible_pairs(signed.where("id IS NOT NULL AND set_key IS NOT NULL"), of_each, similarity), "possible-pairs")
    components = _united(groups, materialize(confirmed_pairs(possible, docs, width, similarity, doc_id, text), "last-links"))
    of_class = classes.select("set_key", "id").join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    rows = signed.select("id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=2)
