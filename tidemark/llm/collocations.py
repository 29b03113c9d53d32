"""Phrases of several words that occur together more often than their parts do apart.

Frequent phrases are mined in the manner of Toivonen. A sample of the documents, read with a
lowered threshold, proposes phrases. One pass over all documents then counts exactly every
proposed phrase together with the negative border: phrases that the sample did not propose
although both of their shorter parts were. A phrase of the border that turns out to be frequent
means that the sample missed something behind it, so further passes count what has become
reachable, until no pass finds such a phrase. The sample thus decides how much work there is, and
never what the result is.

Proposed phrases reach the tasks as a bit set of fixed size. Where more phrases are proposed than
it can tell apart, more phrases are counted, with the same result.

Most of what the first pass would count is rare. Phrases are therefore counted by a hash before
that, in arrays of numbers: together, those that share a hash occur at least as often as each
of them, so only phrases with a frequent hash are counted by their words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import mixed_bits, text_parts
from tidemark.session import materialize

LEAST = 30
LONGEST = 4
TOP = 2000
COVERED_PERCENT = 80
SCALE = 2_000_000
SAMPLE_ONE_IN = 8
SAMPLE_LEAST = 2
SLOT_BITS = 26
PART_BYTES = 512 << 10
HELD_HASHES = 1_000_000
SHARD_TEXT_BYTES = 4 << 20

# A-Z become a-z, tabs become spaces, and the marks and line ends that no phrase spans become \n.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 9 * b"\n")
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))


class WordWindows:
    """All runs of 1 to ``longest`` words in texts of one language, with a hash of each."""

    def __init__(self, texts: list[bytes], language: str, longest: int = LONGEST):
        data = np.frombuffer(b"\n".join([*texts, b""]).translate(_FOLDED), dtype=np.uint8)
        inner = (data != 32) & (data != 10)
        after = np.concatenate(([False], inner[:-1]))
        starts = np.flatnonzero(inner & ~after)
        lengths = np.flatnonzero(after & ~inner) - starts
        pieces = np.cumsum(data == 10, dtype=np.int32)[starts]
        joined = np.where(data == 10, np.uint8(32), data)[inner | after]
        self.joined = joined.tobytes()
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.hashes, self.whole = {}, {}
        if not len(starts):
            return
        place = np.arange(len(joined)) - np.repeat(self.starts, lengths + 1)
        words = np.add.reduceat(_POWERS[place & 0xFFFF] * (joined + np.uint64(1)), self.starts)
        seed = np.uint64(xxhash.xxh3_64_intdigest(language))
        for n in range(1, min(longest, len(starts)) + 1):
            self.hashes[n] = mixed_bits(words ^ seed) if n == 1 else mixed_bits(self.hashes[n - 1][:-1] * np.uint64(3) + words[n - 1 :])
            self.whole[n] = pieces[: len(pieces) - n + 1] == pieces[n - 1 :]

    def phrases(self, n: int, chosen: np.ndarray) -> list[bytes]:
        """The words of the chosen windows of ``n`` words, joined by single spaces."""
        at = np.flatnonzero(chosen)
        text = self.joined
        return [text[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at + n - 1].tolist(), strict=True)]


class PhraseSet:
    """A bit set of phrase hashes: never misses a member, rarely takes another phrase for one."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - SLOT_BITS)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def reaches(self, windows: WordWindows, n: int) -> np.ndarray:
        """Which windows of ``n`` words have both of their parts of ``n - 1`` words in the set."""
        parts = self.has(windows.hashes[n - 1])
        return parts[:-1] & parts[1:] & windows.whole[n]


def _phrase_set(hashes: DataFrame) -> PhraseSet:
    """The set of the 64-bit values in column ``hash``; its size doesn't depend on their number."""
    slot = F.shiftrightunsigned("hash", 64 - SLOT_BITS)
    page_bits = 1 << 15
    pages = hashes.groupBy((slot / page_bits).cast("int").alias("page")).agg(F.bitmap_construct_agg(slot % page_bits).alias("bits"))
    bits = np.zeros((1 << SLOT_BITS) // 8, dtype=np.uint8)
    for page in pages.toLocalIterator():
        start = page["page"] * page_bits // 8
        bits[start : start + page_bits // 8] = np.frombuffer(page["bits"], dtype=np.uint8)
    return PhraseSet(bits)


def _by_language(part: pa.RecordBatch, texts: list[bytes | None]) -> dict[str, list[bytes]]:
    groups = defaultdict(list)
    for language, text in zip(part.column("lang").to_pylist(), texts, strict=True):
        if text:
            groups[language].append(text)
    return groups


def _hashes(phrases: DataFrame) -> DataFrame:
    """The hashes of the phrases, as :class:`WordWindows` computes them."""

    def hashes(batches):
        for part, texts in text_parts(batches, "text", PART_BYTES):
            for language, some in _by_language(part, texts).items():
                words = np.array([t.count(b" ") + 1 for t in some])
                windows = WordWindows(some, language, int(words.max()))
                first = np.cumsum(words) - words
                for n in np.unique(words).tolist():
                    yield pa.record_batch([pa.array(windows.hashes[n][first[words == n]].view(np.int64))], names=["hash"])

    return phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(hashes, "hash bigint")


def _packed_counts(values: np.ndarray, counts: np.ndarray | None, least: int) -> np.ndarray:
    """Every different hash once, sorted, with its count up to ``least`` in place of its lowest bits.

    ``values`` are sorted hashes. Where ``counts`` is missing, each of them counts once.
    """
    low = np.uint64(least.bit_length())
    keys = values >> low
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    totals = np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts, starts)
    return keys[starts] << low | np.minimum(totals, least).astype(np.uint64)


def _frequent_hashes(docs: DataFrame, least: int, longest: int, known: PhraseSet | None = None) -> PhraseSet:
    """The phrases of 1 to ``longest`` words whose hash occurs ``least`` times in the documents.

    With ``known``, phrases of several words are only counted where it reaches them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = min(max(int(text_bytes) // SHARD_TEXT_BYTES, 1).bit_length(), 32)
    mask = np.uint64((1 << least.bit_length()) - 1)

    def shards(held):
        packed = _packed_counts(np.sort(np.concatenate(held)), None, least)
        of = packed >> np.uint64(64 - shard_bits)
        starts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
        data = [part.tobytes() for part in np.split(packed, starts[1:])]
        return pa.record_batch([pa.array(of[starts].astype(np.int64)), pa.array(data, pa.binary())], names=["shard", "packed"])

    def gather(batches):
        known, held, count = shared.value, [], 0
        for part, texts in text_parts(batches, "text", PART_BYTES):
            for language, some in _by_language(part, texts).items():
                windows = WordWindows(some, language, longest)
                for n, values in windows.hashes.items():
                    held.append(values[windows.whole[n] if n == 1 or known is None else known.reaches(windows, n)])
                    count += len(held[-1])
            if count > HELD_HASHES:
                yield shards(held)
                held, count = [], 0
        if count:
            yield shards(held)

    def frequent(table: pa.Table) -> pa.Table:
        packed = np.sort(np.frombuffer(b"".join(table.column("packed").to_pylist()), dtype=np.uint64))
        totals = _packed_counts(packed, (packed & mask).astype(np.int64), least)
        return pa.table({"hash": totals[totals & mask == least].view(np.int64)})

    parts = docs.mapInArrow(gather, "shard bigint, packed binary")
    return _phrase_set(parts.groupBy("shard").applyInArrow(frequent, "hash bigint"))


def _counted(docs: DataFrame, known: PhraseSet, before: PhraseSet | None, longest: int, least: int) -> DataFrame:
    """Exact counts of the phrases that ``known`` reaches and ``before`` did not.

    Without ``before``, single words are counted too, and their total under the empty phrase.
    Phrases that occur less than ``least`` times may then be missing.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((known, before, _frequent_hashes(docs, least, longest, known) if before is None else None))

    def count(batches):
        known, before, frequent = shared.value
        for part, texts in text_parts(batches, "text", PART_BYTES):
            for language, some in _by_language(part, texts).items():
                windows = WordWindows(some, language, longest)
                for n in windows.hashes:
                    if n == 1:
                        chosen = windows.whole[1] if before is None else None
                    else:
                        chosen = known.reaches(windows, n)
                        if before is not None:
                            chosen &= ~before.reaches(windows, n)
                    if chosen is not None and frequent is not None:
                        chosen = chosen & frequent.has(windows.hashes[n])
                    if chosen is None or not (n == 1 or chosen.any()):
                        continue
                    phrases, counts = pa.array(windows.phrases(n, chosen), pa.binary()).value_counts().flatten()
                    if n == 1:
                        phrases = pa.concat_arrays([phrases, pa.array([b""])])
                        counts = pa.concat_arrays([counts, pa.array([len(chosen)], pa.int64())])
                    yield pa.record_batch([pa.repeat(language, len(phrases)), phrases.cast(pa.string()), counts], names=["lang", "phrase", "f"])

    return docs.mapInArrow(count, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, sample_one_in: int = SAMPLE_ONE_IN, sample_least: int = SAMPLE_LEAST) -> DataFrame:
    """Every phrase of 1 to ``longest`` words that occurs ``least`` times in its language.

    ``docs`` has ``doc_id``, ``lang`` (NULL counts as ``und``) and ``text`` (NULL has no words).
    Returns ``lang``, ``phrase`` and the exact number of occurrences ``f``; the empty phrase
    stands for all words of the language. Phrases end at ``. , ; : ! ?`` and line ends, and A-Z
    are lower-cased.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample_one_in)) == 0)
    known = _frequent_hashes(sample.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), sample_least, longest - 1)
    before, found = None, None
    while True:
        counted = _counted(texts, known, before, longest, least)
        new = materialize(counted.where((F.col("f") >= least) | (F.col("phrase") == "")), "frequent-phrases")
        found = new if found is None else found.unionByName(new)
        extendable = new.where((F.col("phrase") != "") & (_words("phrase") < longest))
        wider = PhraseSet(known.bits | _phrase_set(_hashes(extendable)).bits)
        if np.array_equal(wider.bits, known.bits):
            return found
        before, known = known, wider


def _words(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def _exact(number: str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return F.col(number).cast("decimal(19,0)")


def collocations(phrases: DataFrame, top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``phrases`` comes from :func:`frequent_phrases`. A phrase is judged by its weakest cut: with
    ``a`` occurrences of the phrase, ``l`` of the words before the cut and ``r`` of those after
    it, the score is ``2000000 * a / (l + r)``, rounded down. A phrase gives way to a longer one
    around it that occurs at least ``covered_percent`` as often.
    """
    several = phrases.where(_words("phrase") > 1).withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = several.select("lang", "phrase", F.col("f").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("rest"))
    counts = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
    score = F.expr(f"CAST({SCALE} AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, size(w) - 1), n -> transform(sequence(1, size(w) - n + 1), i -> array_join(slice(w, i, n), ' '))))")
    inside = several.where(F.size("w") > 2).select("lang", F.explode(spans).alias("phrase"), "f")
    around = inside.groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    covered = 100 * _exact("around") >= covered_percent * _exact("a")
    kept = weakest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations(frequent_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet")))
