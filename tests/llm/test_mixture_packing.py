"""Mixture-controlled packing: exact round trips, full sequences and target proportions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.mixpacking import MixturePlan, pack_mixture
from tidemark.llm.tokens import tokenizer_file


def sequences_of(plan: MixturePlan, sizes: dict, step: int = 3) -> dict[int, list[tuple]]:
    """The pieces (offset, length, source, token) of each sequence, from documents of ``step`` tokens."""
    filled = defaultdict(list)
    for source, size in sizes.items():
        for start in range(0, size, step):
            covered = 0
            for at, length, sequence, offset in plan.pieces(source, start, min(step, size - start)):
                assert at == covered and length > 0
                covered += length
                filled[sequence].append((offset, length, source, start + at))
            assert covered == min(step, size - start)
    return filled


SIZES = st.dictionaries(st.sampled_from([None, "a", "b", "c", "d"]), st.integers(1, 90), max_size=5)


@settings(max_examples=300, deadline=None)
@given(SIZES, st.dictionaries(st.sampled_from([None, "a", "b", "c"]), st.sampled_from([0, 0.25, 1, 1 / 3, 7])))
def test_every_token_has_one_place_and_only_the_last_sequences_are_short(sizes, weights):
    filled = sequences_of(MixturePlan(sizes, weights or None, 16), sizes)
    lengths = []
    for sequence in sorted(filled):
        end = 0
        for offset, length, *_ in sorted(filled[sequence], key=lambda p: p[0]):
            assert offset == end
            end += length
        lengths.append(end)
    assert sorted(filled) == list(range(len(lengths)))
    full, rest = divmod(sum(sizes.values()), 16)
    assert lengths == [16] * full + [1 << k for k in range(3, -1, -1) if rest >> k & 1]


def test_each_sequence_holds_the_target_proportions_until_a_source_runs_empty():
    sizes, weights = {"a": 40_000, "b": 3_000, "c": 9_000}, {"a": 0.5, "b": 0.2, "c": 0.3}
    filled = sequences_of(MixturePlan(sizes, weights, 100), sizes, 37)
    taken = Counter()
    for sequence in range(150):
        here = Counter()
        for _, length, source, _ in filled[sequence]:
            here[source] += length
        taken += here
        for source, weight in weights.items():
            assert abs(here[source] - 100 * weight) <= 2
            assert abs(taken[source] - 100 * weight * (sequence + 1)) <= 2
    assert all(source == "a" for _, _, source, _ in filled[max(filled) - 10])


@pytest.mark.parametrize("weights", [None, {"s1": 2, "s2": 1}])
def test_documents_round_trip(spark, weights):
    """Made-up documents, among them a NULL and an empty text, a repeated row and a very long one."""
    path = tokenizer_file("word_bpe_49k.json")
    texts = [f"some words {i} " * (i % 50) for i in range(300)] + ["word " * 30_000, None, ""]
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id bigint, source string, text string, tokens int").repartition(4)
    found = pack_mixture(docs, path, weights).collect()
    sequences, documents = defaultdict(list), defaultdict(set)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].add((r["start"], r["ids"]))
    for pieces in sequences.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] == 4096 or ends[-1] & (ends[-1] - 1) == 0
    tokenizer = Tokenizer.from_file(path)
    for i, _, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        if i != 5:
            assert b"".join(part for _, part in sorted(documents[i])) == ids.tobytes()
    assert sum(r["length"] for r in found if r["doc_id"] == 5) == 2 * next(r["doc_tokens"] for r in found if r["doc_id"] == 5)


def test_no_documents(spark):
    assert pack_mixture(spark.createDataFrame([], "doc_id bigint, source string, text string"), tokenizer_file("word_bpe_49k.json")).collect() == []
