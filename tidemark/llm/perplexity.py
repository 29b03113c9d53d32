"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

Tasks count words and word pairs of their part of the corpus, and Spark brings the partial
counts of one shard of keys together. Each shard becomes a file of sorted 64-bit keys with their
counts in the shared folder. Scoring tasks map these files into memory: they look keys up by
binary search, and the operating system loads only the pages they touch, once for all tasks of a
machine. Nothing of the model passes through Spark's driver but the list of files.
"""

from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.files import mapped_file, new_file
from tidemark.llm.language import in_fold
from tidemark.llm.texts import sums_per_text, text_parts
from tidemark.session import materialize, work_dir

#: Stands for the end of a text, and as context for its beginning. No word contains a space.
END = b" "
WORD_SHARD_BYTES, PAIR_SHARD_BYTES = 64 << 20, 16 << 20
HELD_PAIRS = 4_000_000
KNOWN_WORDS = 400_000
LARGE = 255
PARTIAL = "shard int, keys binary, counts binary"
SHARD = "shard int, path string, keys bigint, large bigint, total bigint, ones bigint, twos bigint, threes bigint, fours bigint"


def _shards_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """The shard of each key, spread evenly whatever the keys' own distribution."""
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), dtype=np.int64)


def _by_shard(keys: np.ndarray, bits: int):
    """Shard number and positions of its keys, for every shard that has any."""
    shards = _shards_of(keys, bits)
    order = np.argsort(shards, kind="stable")
    for positions in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
        if len(positions):
            yield int(shards[positions[0]]), positions


def _partial_counts(keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    rows = [(shard, keys[at].tobytes(), counts[at].astype("<u4").tobytes()) for shard, at in _by_shard(keys, bits)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["shard", "keys", "counts"])


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(which, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def _stored_shards(partials: DataFrame, folder: str) -> list:
    """Sum partial counts per shard and write each as a file of sorted keys; returns the list."""

    def store(table: pa.Table) -> pa.Table:
        keys, counts = _summed(*([np.frombuffer(b, dtype=t) for b in table.column(c).to_pylist()] for c, t in (("keys", "<u8"), ("counts", "<u4"))))
        large = np.flatnonzero(counts >= LARGE)
        path = f"{folder}/{uuid.uuid4().hex}.counts"
        with new_file(path) as out:
            for part in (keys, large.astype("<i8"), counts[large].astype("<i8"), np.minimum(counts, LARGE).astype("u1")):
                out.write(part.tobytes())
        row = [table.column("shard")[0].as_py(), path, len(keys), len(large), int(counts.sum()), *(int((counts == i).sum()) for i in (1, 2, 3, 4))]
        return pa.table([[v] for v in row], names=[f.split()[0] for f in SHARD.split(", ")]).cast(pa.schema([("shard", pa.int32()), ("path", pa.string()), *((f.split()[0], pa.int64()) for f in SHARD.split(", ")[2:])]))

    return materialize(partials.groupBy("shard").applyInArrow(store, SHARD), "count-shards").orderBy("shard").collect()


class SortedCounts:
    """Counts by 64-bit key over mapped shard files; every key also has a dense number."""

    def __init__(self, shards: list, bits: int):
        self.bits = bits
        self.files = {r["shard"]: (r["path"], r["keys"], r["large"]) for r in shards}
        self.first = dict(zip(self.files, np.cumsum([0, *(r["keys"] for r in shards)]).tolist(), strict=False))
        self.size, self.total = sum(r["keys"] for r in shards), sum(r["total"] for r in shards)
        self.discounts = _discounts(*(sum(r[c] for r in shards) for c in ("ones", "twos", "threes", "fours")))
        self._open: dict[int, tuple] = {}

    def __getstate__(self):
        return {**self.__dict__, "_open": {}}

    def arrays(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if shard not in self._open:
            path, keys, large = self.files[shard]
            data = mapped_file(path).read_buffer()
            ends = np.cumsum([0, 8 * keys, 8 * large, 8 * large, keys])
            self._open[shard] = tuple(np.frombuffer(data[a:b], dtype=t) for a, b, t in zip(ends.tolist(), ends[1:].tolist(), ("<u8", "<i8", "<i8", "u1"), strict=False))
        return self._open[shard]

    def counts(self, shard: int) -> np.ndarray:
        _, large, values, small = self.arrays(shard)
        counts = small.astype(np.int64)
        counts[large] = values
        return counts

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 where unknown) and count (0 where unknown) of each key."""
        numbers, counts = np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        for shard, at in _by_shard(keys, self.bits):
            if shard not in self.files:
                continue
            known, large, values, small = self.arrays(shard)
            place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
            hit = known[place] == keys[at]
            place, at = place[hit], at[hit]
            numbers[at], counts[at] = place + self.first[shard], small[place]
            if len(large):
                big = small[place] == LARGE
                counts[at[big]] = values[np.searchsorted(large, place[big])]
        return numbers, counts


def _discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, kept positive where a corpus is too small."""
    y = ones / max(ones + 2 * twos, 1)
    raw = [1 - 2 * y * twos / max(ones, 1), 2 - 3 * y * threes / max(twos, 1), 3 - 4 * y * fours / max(threes, 1)]
    return np.array([0, *(np.clip(d, 0.05, 0.95 * i) for i, d in enumerate(raw, 1))])


@dataclass
class KneserNey:
    """A trained model: word and pair counts, and a file per word shard that says how many
    different words precede each word and how many follow it once, twice or more often."""

    words: SortedCounts
    pairs: SortedCounts
    neighbours: dict[int, str]
    before_counts: tuple[int, int, int, int]

    @cached_property
    def _known(self) -> tuple[dict[bytes, int], list[np.ndarray]]:
        return {}, [np.zeros((0, 6), dtype=np.int64)]

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_known"}

    def word_rows(self, words: list[bytes]) -> np.ndarray:
        """Per word: number, count, words before it, words after it by how often (1, 2, 3+).

        Rows are remembered between the parts of a task.
        """
        known, table = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
            table[0] = table[0][:0]
        new = [w for w in set(words) if w not in known]
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            numbers, counts = self.words.find(_hashes(new))
            rows = np.zeros((len(new), 6), dtype=np.int64)
            rows[:, 0], rows[:, 1] = numbers, counts
            for shard, path in self.neighbours.items():
                first = self.words.first[shard]
                here = np.flatnonzero((numbers >= first) & (numbers < first + self.words.files[shard][1]))
                if len(here):
                    rows[here, 2:] = np.frombuffer(mapped_file(path).read_buffer(), dtype="<i8").reshape(-1, 4)[numbers[here] - first]
            table[0] = np.concatenate([table[0], rows])
        return table[0][np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))]

    def log10_probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of words after their contexts, both given as rows of :meth:`word_rows`."""
        lower = _discounts(*self.before_counts)
        before, pairs = word[:, 2], max(self.pairs.size, 1)
        mass = (lower[1:] * np.array([*self.before_counts[:2], self.words.size - sum(self.before_counts[:2])])).sum() / pairs if self.pairs.size else 1.0
        base = (before - lower[np.minimum(before, 3)]) / pairs + mass / (self.words.size + 1)
        seen = (context[:, 0] >= 0) & (word[:, 0] >= 0)
        count = np.zeros(len(word), dtype=np.int64)
        count[seen] = self.pairs.find(_pair_keys(context[seen, 0], word[seen, 0]))[1]
        total = np.maximum(context[:, 1], 1)
        left = np.where(context[:, 1] > 0, context[:, 3:] @ self.pairs.discounts[1:] / total, 1.0)
        return np.log10((count - self.pairs.discounts[np.minimum(count, 3)]) / total + left * base)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)


def _tokens(texts: list[bytes | None]) -> list[list[bytes]]:
    """Lower-cased words of each text and one end."""
    return [[*t.lower().split(), END] if t else [END] for t in texts]


def train_kneser_ney(docs: DataFrame, text: str = "text") -> KneserNey:
    """Count the whole of ``docs`` (NULL texts count as empty) into a model in the shared folder.

    Word pairs are keyed by two 32-bit word numbers, enough for 4 billion different words.
    """
    rows = docs.select(F.col(text).alias("text"))
    folder = work_dir(docs.sparkSession, "kneser-ney")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_bits, pair_bits = ((int(size) // b).bit_length() for b in (WORD_SHARD_BYTES, PAIR_SHARD_BYTES))

    def count_words(batches):
        counts: Counter = Counter()
        for _, texts in text_parts(batches, "text"):
            counts.update(chain.from_iterable(_tokens(texts)))
            if len(counts) > HELD_PAIRS // 4:
                yield _partial_counts(_hashes(list(counts)), np.array(list(counts.values())), word_bits)
                counts.clear()
        if counts:
            yield _partial_counts(_hashes(list(counts)), np.array(list(counts.values())), word_bits)

    words = SortedCounts(_stored_shards(rows.mapInArrow(count_words, PARTIAL), folder), word_bits)
    model = KneserNey(words, SortedCounts([], pair_bits), {}, (0, 0, 0, 0))
    if not words.total:
        return model

    def count_pairs(batches):
        keys, counts, held = [], [], 0
        for _, texts in text_parts(batches, "text"):
            numbers = model.word_rows([END, *chain.from_iterable(_tokens(texts))])[:, 0]
            distinct, times = np.unique(_pair_keys(numbers[:-1], numbers[1:]), return_counts=True)
            keys.append(distinct)
            counts.append(times)
            held += len(distinct)
            if held > HELD_PAIRS:
                yield _partial_counts(*_summed(keys, counts), pair_bits)
                keys, counts, held = [], [], 0
        if held:
            yield _partial_counts(*_summed(keys, counts), pair_bits)

    pairs = SortedCounts(_stored_shards(rows.mapInArrow(count_pairs, PARTIAL), folder), pair_bits)
    stored = _stored_neighbours(docs.sparkSession, words, pairs, folder)
    before = tuple(sum(r[c] for r in stored) for c in ("ones", "twos", "threes", "fours"))
    return KneserNey(words, pairs, {r["shard"]: r["path"] for r in stored}, before)


def _stored_neighbours(spark: SparkSession, words: SortedCounts, pairs: SortedCounts, folder: str) -> list:
    """Per word shard, a file with the number of different neighbours of each word."""
    shards = np.array(list(words.first))
    firsts = np.array([words.first[s] for s in words.files])

    def count(batches):
        for batch in batches:
            for pair_shard in batch.column("shard").to_pylist():
                keys, times = pairs.arrays(pair_shard)[0], np.minimum(pairs.arrays(pair_shard)[3], 3)
                kinds = [(keys & np.uint64(0xFFFFFFFF), 0), *((keys[times == k] >> np.uint64(32), k) for k in (1, 2, 3))]
                rows = []
                for numbers, kind in kinds:
                    distinct, counts = np.unique(numbers.astype(np.int64), return_counts=True)
                    cuts = np.searchsorted(distinct, [*firsts, words.size])
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        if b > a:
                            rows.append((int(shards[i]), kind, (distinct[a:b] - firsts[i]).astype("<u4").tobytes(), counts[a:b].astype("<u4").tobytes()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["shard", "kind", "numbers", "counts"])

    def store(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        totals = np.zeros((words.files[shard][1], 4), dtype="<i8")
        for kind, numbers, counts in zip(*(table.column(c).to_pylist() for c in ("kind", "numbers", "counts")), strict=True):
            totals[np.frombuffer(numbers, dtype="<u4"), kind] += np.frombuffer(counts, dtype="<u4")
        path = f"{folder}/{uuid.uuid4().hex}.neighbours"
        with new_file(path) as out:
            out.write(totals.tobytes())
        return pa.table({"shard": pa.array([shard], pa.int32()), "path": [path], **{c: pa.array([int((totals[:, 0] == i).sum())]) for i, c in enumerate(("ones", "twos", "threes", "fours"), 1)}})

    listed = spark.createDataFrame([(s,) for s in pairs.files], "shard int").repartition(max(1, len(pairs.files)))
    counted = listed.mapInArrow(count, "shard int, kind int, numbers binary, counts binary")
    schema = "shard int, path string, ones bigint, twos bigint, threes bigint, fours bigint"
    return materialize(counted.groupBy("shard").applyInArrow(store, schema), "neighbour-shards").collect()


def score_texts(docs: DataFrame, model: KneserNey, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the lower-cased words and one end per text; NULL counts as empty. ``score`` is the
    model's log10 probability of the text, so its perplexity is 10 ** (-score / n_tokens).
    ``base_score`` is that of single words with one added to every count, for comparison.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def score(batches):
        model = shared.value
        for part, texts in text_parts(batches, "text"):
            tokens = _tokens(texts)
            lengths = np.array([len(t) for t in tokens])
            word = model.word_rows(list(chain.from_iterable(tokens)))
            context = np.concatenate([model.word_rows([END]), word[:-1]])
            base = np.log10((word[:, 1] + 1) / (model.words.total + model.words.size + 1))
            sums = [sums_per_text(v, lengths) for v in ((word[:, 1] > 0).astype(np.int64), base, model.log10_probabilities(context, word))]
            yield pa.record_batch([part.column("id"), pa.array(lengths), *map(pa.array, sums)], names=["id", "n_tokens", "n_known", "base_score", "score"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", doc_id)


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = in_fold("doc_id", 7, 2)
    model = train_kneser_ney(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.words.total).cast("bigint").alias("train_tokens"), "base_score", "score")
