"""Quality rules learned as a decision list over simple text statistics.

Sequential covering: one rule at a time, a conjunction of thresholds is grown on part of the
labelled documents until it matches almost only bad ones, then pruned on the others while that
improves it. The documents it covers are set aside and the next rule is learned from the rest.
The list is an ordered Spark ``CASE WHEN`` that anyone can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import text_parts
from tidemark.session import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
#: What rules may test: Spark expressions over the statistics, each a rate that length does not drive.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}
TRAINING_ROWS = 50_000
MIN_WORDS = 50
WHITE_SPACE, SYMBOLS, MARKS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", b"!?"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text; all 0 for NULL."""
    text = text or b""
    words = text.split()
    solid = text.translate(None, WHITE_SPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    without = lambda characters: len(solid) - len(solid.translate(None, characters))
    return (len(words), len(solid.decode()), without(SYMBOLS), len(lines) - len(set(lines)),
            _repeated_words(words, distinct), without(CAPITALS), without(MARKS))


def _repeated_words(words: list[bytes], numbers: dict[bytes, int]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4 or len(numbers) == len(words):
        return 0
    ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    pairs = ids[:-2] * len(numbers) + ids[1:-1]
    if len(numbers) > 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : len(again) + shift] |= again
    return int(covered.sum())


def with_text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and the ``STATISTICS`` of its whole text."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def measure(batches):
        for part, texts in text_parts(batches, "text"):
            columns = zip(*map(text_statistics, texts), strict=True)
            yield pa.record_batch([part.column("id"), *(pa.array(c, pa.int64()) for c in columns)], names=["id", *STATISTICS])

    fields = ", ".join(f"{s} bigint" for s in STATISTICS)
    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, {fields}").withColumnRenamed("id", doc_id)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: dict[str, np.ndarray]) -> np.ndarray:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def matches(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(features) for c in rule])


def learn_rules(features: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 5, max_rules: int = 20, seed: int = 0) -> list[Rule]:
    """Ordered rules, each matching documents of which at least ``min_precision`` are bad."""
    grow = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < max_rules and (bad & left & grow).sum() >= min_covered:
        rule = _pruned(_grown(features, bad, left & grow), features, bad, left & ~grow)
        covered = matches(rule, features) & left if rule else np.zeros(len(bad), dtype=bool)
        if covered.sum() < min_covered or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _grown(features: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only bad documents match."""
    rule: Rule = ()
    while rows.any() and not bad[rows].all():
        p, n = bad[rows].sum(), rows.sum()
        best, gain = None, 1e-9
        for name in features:
            values, order = features[name][rows], np.argsort(features[name][rows], kind="stable")
            ranked, hits = values[order], np.cumsum(bad[rows][order])
            cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
            if not len(cuts):
                continue
            for above in (False, True):
                hit = p - hits[cuts] if above else hits[cuts]
                size = n - cuts - 1 if above else cuts + 1
                gains = hit * (np.log2(np.maximum(hit, 1e-9) / size) - np.log2(p / n))
                i = int(gains.argmax())
                if gains[i] > gain:
                    best, gain = Condition(name, above, float((ranked[cuts[i]] + ranked[cuts[i] + 1]) / 2)), gains[i]
        if best is None:
            break
        rule += (best,)
        rows = rows & best.holds(features)
    return rule


def _pruned(rule: Rule, features: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Drop last conditions while that keeps or raises the rule's worth on unseen documents."""

    def worth(candidate: Rule) -> float:
        hit = matches(candidate, features) & rows
        return (2 * (bad & hit).sum() - hit.sum()) / max(hit.sum(), 1)

    while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
        rule = rule[:-1]
    return rule


def train_rules(statistics: DataFrame, labels: DataFrame, doc_id: str = "doc_id", quality: str = "quality", max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Label 0 is bad and any other good; documents without a label or without words teach nothing.
    """
    labelled = statistics.where("n_words > 0").join(labels.select(doc_id, F.col(quality).alias("_quality")).where("_quality IS NOT NULL"), doc_id)
    chosen = labelled.orderBy(F.xxhash64(doc_id), doc_id).limit(max_rows)
    rows = chosen.select((F.col("_quality") == 0).alias("bad"), *(F.expr(e).alias(f) for f, e in FEATURES.items())).toPandas()
    return learn_rules({f: rows[f].to_numpy(dtype=float) for f in FEATURES}, rows["bad"].to_numpy(dtype=bool)) if len(rows) else []


def kept_by(rules: list[Rule]) -> Column:
    """The decision list as one expression: false for the first rule that matches, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.expr(" AND ".join(f"({c.sql()})" for c in rule)), F.lit(False)).otherwise(verdict)
    return verdict


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it passes the fixed limits and the learned rules."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    statistics = materialize(with_text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = kept_by(train_rules(statistics, labels))
    return statistics.select("doc_id", *STATISTICS[:5], failed.alias("base_failed"), (~failed & kept).alias("kept"))
