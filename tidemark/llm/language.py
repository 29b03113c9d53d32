"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts learned from labelled texts. A byte costs the negative
logarithm of its probability in the longest context seen in training; a byte not seen there
escapes to the next shorter context. The statistics are frozen after training, so the escape
probability of every context can be normalised once: the probabilities of all 256 bytes sum to
one in every context, and the sum of costs is an exact code length. The language with the
shortest code wins.

Contexts reach back at most to the white space before a word. The code length of a text is
therefore the sum over its words, and a task computes each distinct word only once.
"""

from __future__ import annotations

import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import sums_per_text, text_parts, use_cache

UNDETERMINED = "und"
MAX_ORDER = 4
SAMPLE_BYTES = 1 << 20
KNOWN_WORDS = 400_000


class ContextTrees:
    """Frozen PPM statistics of several languages.

    For each order, ``entries`` holds the sorted (context, byte) keys seen in any language with
    the log2 probability per language (NaN where a language did not see it), and ``contexts``
    the sorted context keys with the log2 weight that an escape multiplies the shorter
    context's probability by (0 where a language did not see the context).
    """

    def __init__(self, samples: dict[str, list[str]], max_order: int = MAX_ORDER):
        self.languages = sorted(lang for lang, texts in samples.items() if any(t.split() for t in texts))
        self.max_order = max_order
        self.key = uuid.uuid4().hex
        self.entries: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        coded = {lang: _Positions([w for t in samples[lang] for w in t.lower().encode().split()], max_order) for lang in self.languages}
        below: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for order in range(max_order + 1):
            entries, contexts = {}, {}
            for lang in self.languages:
                at = coded[lang].depth >= order
                keys, counts = np.unique(coded[lang].keys(order)[at], return_counts=True)
                ctx, first, inverse = np.unique(keys >> np.uint64(8), return_index=True, return_inverse=True)
                total, kinds = np.bincount(inverse, weights=counts, minlength=len(ctx)), np.bincount(inverse, minlength=len(ctx))
                p = counts / (total + kinds)[inverse]
                if order:
                    shorter = keys & np.uint64((1 << 8 * order) - 1)
                    lower = below[lang][1][np.searchsorted(below[lang][0], shorter)]
                else:
                    lower = np.full(len(keys), 1 / 256)
                free = np.maximum(1 - np.bincount(inverse, weights=lower, minlength=len(ctx)), 1e-9)
                entries[lang], contexts[lang] = (keys, np.log2(p)), (ctx, np.log2(kinds / (total + kinds) / free))
                below[lang] = keys, p
            self.entries.append(self._merged(entries, np.nan))
            self.contexts.append(self._merged(contexts, 0))

    def _merged(self, tables: dict[str, tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(k for k, _ in tables.values())]))
        values = np.full((len(keys), len(self.languages)), missing, dtype=np.float32)
        for i, lang in enumerate(self.languages):
            values[np.searchsorted(keys, tables[lang][0]), i] = tables[lang][1]
        return keys, values

    def word_bits(self, words: list[bytes]) -> np.ndarray:
        """Code length in bits of each word with the white space after it, per language."""
        folded = [w.decode().lower().encode() for w in words]
        return -sums_per_text(self.log2_probabilities(folded), np.array([len(w) + 1 for w in folded], dtype=np.int64))

    def log2_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Of every byte of the words and of the space after each, per language."""
        at = _Positions(words, self.max_order)
        logp = np.full((len(at.depth), len(self.languages)), -8, dtype=np.float32)
        active = np.arange(len(at.depth))
        for order in range(self.max_order + 1):
            active = active[at.depth[active] >= order]
            keys = at.keys(order)[active]
            ctx, weight = self.contexts[order]
            found = np.minimum(np.searchsorted(ctx, keys >> np.uint64(8)), len(ctx) - 1)
            seen = ctx[found] == keys >> np.uint64(8)
            active, keys = active[seen], keys[seen]
            known, p = self.entries[order]
            entry = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            direct = np.where((known[entry] == keys)[:, None], p[entry], np.nan)
            logp[active] = np.where(np.isnan(direct), logp[active] + weight[found[seen]], direct)
        return logp


class _Positions:
    """The bytes to code of white-space separated words, with packed contexts.

    Every word is preceded by one space, which is context only; its own bytes and the space
    after it are coded.
    """

    def __init__(self, words: list[bytes], max_order: int):
        self.bytes = np.frombuffer(b" " + b"".join(w + b" " for w in words), dtype=np.uint8).astype(np.uint64)
        where = np.arange(len(self.bytes))
        last_space = np.maximum.accumulate(np.where(self.bytes == 32, where, 0))
        self.depth = np.minimum(where[1:] - last_space[:-1], max_order)

    def keys(self, order: int) -> np.ndarray:
        """``order`` bytes of context and the coded byte, packed; valid where depth >= order."""
        key = np.zeros(len(self.bytes) - 1, dtype=np.uint64)
        for back in range(min(order, len(self.bytes) - 1) + 1):
            first = max(back - 1, 0)
            key[first:] |= self.bytes[first + 1 - back : len(self.bytes) - back] << np.uint64(8 * back)
        return key


def train_context_trees(docs: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = SAMPLE_BYTES, max_order: int = MAX_ORDER) -> ContextTrees:
    """Context trees from a sample of about ``sample_bytes`` of distinct text per language.

    Texts are sampled by their hash, so copies count once and reruns agree. Rows without a text
    or language, and texts longer than the whole sample, are left out of training.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    rows = rows.withColumns({"hash": F.xxhash64("text"), "size": F.octet_length("text")}).where(F.col("size").between(1, sample_bytes))
    sizes = rows.groupBy("lang", "hash").agg(F.max("size").alias("size")).groupBy("lang").agg(F.sum("size").alias("bytes"))
    share = F.broadcast(sizes.withColumn("limit", F.lit(sample_bytes * float(1 << 30)) / F.col("bytes")).select("lang", "limit"))
    chosen = rows.join(share, "lang").where(F.pmod("hash", F.lit(1 << 30)) < F.col("limit"))
    samples: dict[str, list[str]] = {}
    for row in chosen.groupBy("lang", "hash").agg(F.first("text").alias("text")).orderBy("lang", "hash").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return ContextTrees(samples, max_order)


_WORD_BITS: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}


def identify_language(docs: DataFrame, trees: ContextTrees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred`` and ``score``.

    The score is the winner's posterior probability when all languages are equally likely
    beforehand. A text that is NULL or has no letter gets ``und`` and score 0, as does every
    text when no language was learned; equal code lengths go to the language that sorts first.
    Repeated rows each get their own, equal result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches):
        model = shared.value
        for part, texts in text_parts(batches, "text"):
            words = [t.split() if t else [] for t in texts]
            labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if model.languages:
                bits = sums_per_text(_bits_of(model, list(chain.from_iterable(words))), np.array([len(w) for w in words]))
                best = bits.argmin(axis=1)
                posterior = 1 / np.exp2(np.minimum(bits.min(axis=1, keepdims=True) - bits, 0)).sum(axis=1)
                lettered = [any(map(str.isalpha, t.decode())) if t else False for t in texts]
                labels = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
                scores = np.where(lettered, posterior, 0.0)
            yield pa.record_batch([part.column("id"), pa.array(labels), pa.array(scores)], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id)


def _bits_of(model: ContextTrees, words: list[bytes]) -> np.ndarray:
    """Code lengths of words, remembered between the parts and tasks of one Python worker."""
    use_cache(_WORD_BITS.clear)
    if model.key not in _WORD_BITS or len(_WORD_BITS[model.key][0]) > KNOWN_WORDS:
        _WORD_BITS.clear()
        _WORD_BITS[model.key] = {}, [np.zeros((0, len(model.languages)), dtype=np.float32)]
    known, table = _WORD_BITS[model.key]
    new = [w for w in set(words) if w not in known]
    if new:
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        table[0] = np.concatenate([table[0], model.word_bits(new).astype(np.float32)])
    return table[0][np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))]


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text falls into the given fold; false for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    trees = train_context_trees(docs.where(~in_fold("doc_id", 4, 2)))
    return identify_language(docs, trees).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
