"""Passages that documents repeat from one another, by a sparse suffix array.

A suffix array of a whole corpus has an entry per word. Here only suffixes at minimisers are kept:
of every 26 consecutive 25-word runs the one with the smallest hash. The choice depends on the
content alone, so any passage of 50 words keeps the same suffixes wherever it stands, at about
one word in thirteen. Where documents share the first 25 words of a suffix, Spark brings together
the 50-word runs around it and finds the smallest document with each; matches are then extended
to the left and right on the texts to their full length.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.idfilter import only_likely
from tidemark.llm.texts import mixed_bits, text_parts, word_hashes
from tidemark.session import materialize

MIN_WORDS = 50
RADIX = np.uint64(0xD1342543DE82EF95)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Two positions are packed into one integer, the second in its lower 32 bits; this moves both by one word.
BOTH_NEXT = (1 << 32) + 1


def minimiser_suffixes(words: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the kept suffixes, the first run of ``min_words`` words that keeps each and the hash of
    the suffix's first words; and the hashes of all such runs.

    The runs that keep one suffix stand together.
    """
    prefix = min_words // 2
    starts, count = len(words) - prefix + 1, len(words) - min_words + 1
    if count < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    powers = np.cumprod(np.full(prefix, RADIX))[::-1]
    hashes, keys = word_hashes(words), np.zeros(starts, dtype=np.uint64)
    for i, power in enumerate(powers):
        keys += hashes[i : i + starts] * power
    keys = mixed_bits(keys)
    # The two halves, and the word between them where the number of words is odd.
    runs = mixed_bits(mixed_bits(keys[:count] + hashes[prefix : prefix + count]) + keys[min_words - prefix :])
    chosen = np.lib.stride_tricks.sliding_window_view(keys, min_words - prefix + 1).argmin(axis=1) + np.arange(count)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    return first, keys[chosen[first]], runs


def kept_suffixes(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(``id``, ``position``, ``key``, ``runs``) of every kept suffix of the ``id``, ``text`` rows.

    ``runs`` has the hashes of the runs of ``min_words`` words that keep it, from ``position`` on.
    """

    def select(batches):
        for part, texts in text_parts(batches, "text"):
            found = [minimiser_suffixes(t.split() if t else [], min_words) for t in texts]
            rows = np.repeat(np.arange(len(texts)), [len(p) for p, _, _ in found])
            positions, keys = (np.concatenate(c) for c in list(zip(*found, strict=True))[:2])
            runs = [r[a:b].tobytes() for p, _, r in found for a, b in zip(p, [*p[1:], len(r)], strict=len(p) > 0)]
            yield pa.record_batch([part.column("id").take(pa.array(rows)), pa.array(positions, pa.int32()), pa.array(keys.view(np.int64)), pa.array(runs, pa.binary())], names=["id", "position", "key", "runs"])

    return docs.mapInArrow(select, f"id {docs.schema['id'].dataType.simpleString()}, position int, key bigint, runs binary")


def _single_runs(suffixes: DataFrame) -> DataFrame:
    """(``id``, ``position``, ``run``) of every run of the given suffixes."""

    def unfold(batches):
        for batch in batches:
            runs = [np.frombuffer(r, dtype="<i8") for r in batch.column("runs").to_pylist()]
            counts = np.array([len(r) for r in runs], dtype=np.int64)
            offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            positions = np.repeat(batch.column("position").to_numpy(), counts) + offsets
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(len(runs)), counts)))
            yield pa.record_batch([ids, pa.array(positions, pa.int32()), pa.array(np.concatenate([*runs, np.zeros(0, "<i8")]))], names=["id", "position", "run"])

    return suffixes.select("id", "position", "runs").mapInArrow(unfold, f"id {suffixes.schema['id'].dataType.simpleString()}, position int, run bigint")


def all_starts(first: list[int], last: list[int]) -> list[tuple[int, int]]:
    """All pairs of positions in the stretches with the given first and last packed pairs."""

    def along(packed: int) -> tuple[int, int]:
        return (packed & 0xFFFFFFFF) - (packed >> 32), packed

    stretches = zip(sorted(first, key=along), sorted(last, key=along), strict=True)
    return [(s >> 32, s & 0xFFFFFFFF) for a, b in stretches for s in range(a, b + 1, BOTH_NEXT)]


def extended_matches(own: list[bytes], other: list[bytes], starts: list[tuple[int, int]], prefix: int, min_words: int) -> list[tuple[int, int, int]]:
    """Maximal common runs of at least ``min_words`` words around the given pairs of positions.

    Returns start and end in ``own`` and start in ``other``.
    """
    found, from_word, to_word = [], 0, 0
    for a, b in sorted(starts):
        # All runs of min_words words around this suffix lie in the last match already.
        known = from_word <= max(0, a + prefix - min_words) and min(len(own), a + min_words) <= to_word
        if known or own[a : a + prefix] != other[b : b + prefix]:
            continue
        left, right = 0, prefix
        while left < min(a, b) and own[a - left - 1] == other[b - left - 1]:
            left += 1
        while right < min(len(own) - a, len(other) - b) and own[a + right] == other[b + right]:
            right += 1
        if left + right >= min_words:
            found.append((a - left, a + right, b - left))
            if a + right > to_word:
                from_word, to_word = a - left, a + right
    return found


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller id has as well.

    One row per passage: the document's id, ``start_word`` and ``end_word`` (exclusive), and the
    ``source_id`` and ``source_word`` of the earlier one, so the first document of a repeated
    passage gets no row for it. Passages of one document may overlap when they come from
    different sources. Words are compared exactly. NULL and short texts and rows without an id
    have no passages; ids should be unique. Every run of ``min_words`` words that a smaller document
    has lies in a passage, whose source is the smallest document with such a run.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    kind = texts.schema["id"].dataType.simpleString()
    suffixes = materialize(kept_suffixes(texts, min_words), "suffixes")
    common = suffixes.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("key")
    common = materialize(common, "common-keys")
    runs = _single_runs(only_likely(suffixes, common, "key", "key").join(common, "key"))
    # A window shuffles the runs, which are many, only once.
    by_id = Window.partitionBy("run").orderBy("id", "position")
    shared = runs.select("id", "position", F.first("id").over(by_id).alias("source"), F.first("position").over(by_id).alias("at")).where("id <> source")
    starts = F.collect_list(F.shiftleft(F.col("position").cast("bigint"), 32) + F.col("at")).alias("starts")
    # Runs that follow one another in both documents are kept as the first and the last of them.
    ends = [F.array_except("starts", F.transform("starts", lambda s, by=by: s + by)).alias(name) for name, by in (("first", BOTH_NEXT), ("last", -BOTH_NEXT))]
    pairs = materialize(shared.groupBy("id", "source").agg(starts).select("id", "source", *ends), "suffix-pairs")
    sources = only_likely(texts, pairs, "id", "source").select(F.col("id").alias("source"), F.col("text").alias("of_source"))
    both = pairs.join(only_likely(texts, pairs, "id", "id"), "id").join(sources, "source")

    def extend(batches):
        for batch in batches:
            for rows, own in text_parts([batch], "text"):
                found = []
                for i, t in enumerate(own):
                    starts = all_starts(rows.column("first")[i].as_py(), rows.column("last")[i].as_py())
                    other = rows.column("of_source")[i].as_py().encode().split()
                    found += [(i, *m) for m in extended_matches(t.split(), other, starts, min_words, min_words)]
                at, start, end, source = (np.array(found, dtype=np.int64).reshape(-1, 4)).T
                yield pa.record_batch([rows.column("id").take(pa.array(at)), pa.array(start), pa.array(end), rows.column("source").take(pa.array(at)), pa.array(source)], names=["id", "start_word", "end_word", "source_id", "source_word"])

    found = both.mapInArrow(extend, f"id {kind}, start_word bigint, end_word bigint, source_id {kind}, source_word bigint")
    return found.withColumnRenamed("id", doc_id)


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given runs of words; white space before a run goes with it."""
    gone = np.zeros(len(text.split()) + 1, dtype=np.int64)
    for start, end in spans:
        gone[start] += 1
        gone[end] -= 1
    parts, end = [], 0
    for word, inside in zip(WORD.finditer(text), np.cumsum(gone).tolist(), strict=False):
        if not inside:
            parts.append(text[end : word.end()])
        end = word.end()
    return b"".join([*parts, text[end:]]).lstrip() if gone.any() else text


def remove_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages; a document that is all repetition stays with an empty text."""
    spans = passages.groupBy(F.col(doc_id).alias("_id")).agg(F.collect_set(F.struct("start_word", "end_word")).alias("_spans"))
    joined = docs.join(spans, F.col(doc_id) == F.col("_id"), "left").drop("_id")
    names = docs.columns

    def cut(batches):
        for batch in batches:
            for rows, texts in text_parts([batch], text):
                spans = rows.column("_spans").to_pylist()
                left = [without_words(t, [(s["start_word"], s["end_word"]) for s in own]) if t and own else t for t, own in zip(texts, spans, strict=True)]
                yield pa.record_batch([pa.array(left, pa.binary()).cast(pa.string()) if n == text else rows.column(n) for n in names], names=names)

    return joined.mapInArrow(cut, docs.schema)


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
