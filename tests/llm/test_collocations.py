"""Collocation mining against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.collocations import SLOT_BITS, PhraseSet, _counted, collocations, frequent_phrases


def counted(rows: list[tuple]) -> dict[str, Counter]:
    """All phrases of up to four words per language; the empty one stands for all words."""
    counts = defaultdict(Counter)
    for _, lang, text in rows:
        of = counts[lang or "und"]
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            of[""] += len(words)
            of.update(" ".join(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts


def strongest(counts: Counter, least: int, top: int) -> list[tuple]:
    phrases = {p: a for p, a in counts.items() if " " in p and a >= least}
    found = []
    for phrase, a in phrases.items():
        if any(f" {phrase} " in f" {q} " and 100 * b >= 80 * a for q, b in phrases.items() if q != phrase):
            continue
        words = phrase.split(" ")
        parts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        found.append((-score, -a, phrase.encode(), left, right))
    return [(i + 1, p.decode(), -a, x, y, counts[""], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:top])]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents with fixed phrases, odd spacing, control characters and NULLs."""
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "\x00", "B2", " x"]
    fixed = ["New York city", "as far as possible", "w1 w2 w3 w4"]
    made = [(0, "en", None), (1, None, ""), (2, "en", "?! \t\r\n"), (3, "long", "again " * 40_000)]
    for i in range(4, 900):
        words = [draw.choice(vocabulary + fixed) for _ in range(draw.randint(0, 40))]
        made.append((i, draw.choice(["en", "en", "de", None, "und"]), "".join(w + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\x0b"]) for w in words)))
    return [*made, made[10]]


@pytest.mark.parametrize("sample_least", [2, 10**9])
def test_equals_a_count_of_all_phrases(spark, rows, sample_least):
    """The result is the same when the sample proposes nothing and all is found by expansion."""
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("phrase", F.lit("clash"))
    phrases = frequent_phrases(docs.repartition(3), sample_least=sample_least)
    counts = counted(rows)
    assert {(r["lang"], r["phrase"]): r["f"] for r in phrases.collect()} == {(lang, p): n for lang, of in counts.items() for p, n in of.items() if n >= 30 or (p == "" and n)}
    got = defaultdict(list)
    for lang, *rest in collocations(phrases, top=25).collect():
        got[lang].append(tuple(rest))
    assert {lang: sorted(found) for lang, found in got.items()} == {lang: found for lang, of in counts.items() if (found := strongest(of, 30, 25))}


def test_rare_phrases_are_not_counted_by_their_words(spark, rows):
    """Only phrases that may be frequent are shuffled as text, even where all are proposed."""
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = PhraseSet(np.full((1 << SLOT_BITS) // 8, 255, dtype=np.uint8))
    found = {(r["lang"], r["phrase"]): r["f"] for r in _counted(docs.repartition(3), every, None, 4, 30).collect()}
    counts = {(lang, p): n for lang, of in counted(rows).items() for p, n in of.items()}
    assert {k: n for k, n in found.items() if n >= 30} == {k: n for k, n in counts.items() if n >= 30}
    assert sum(n < 30 for n in found.values()) < sum(n < 30 for n in counts.values()) / 100


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    assert collocations(frequent_phrases(docs)).collect() == []
