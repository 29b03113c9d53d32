"""The corpus operators against direct computations, exact round trips and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import language, maintext, mixing, neardup, neighbours, packing, passages, perplexity, quality, setjoin, tokenfiles
from tidemark.llm.components import connected_components
from tidemark.llm.idfilter import only_likely
from tidemark.llm.labelled_pages import labelled_pages
from tidemark.llm.tokens import TextEncoder, tokenizer_file
from tidemark.session import work_dir


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Made-up documents: random words, edited copies and shared passages."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7))) for _ in range(3000)]
    words = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    shared, docs = words(70), {}
    for i in range(160):
        own = words(draw.randint(1, 300))
        if i % 8 == 1:
            own = docs[i - 1].split()
            for _ in range(len(own) // 40):
                own[draw.randrange(len(own))] = "edited"
        elif i % 10 == 4:
            own[len(own) // 2 : len(own) // 2] = shared
        docs[i] = " ".join(own)
    return docs


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = {i: frozenset(zip(w, w[1:], strict=False)) if len(w := t.split()) > 1 else frozenset(w) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: r for r in neardup.near_duplicates(docs, width=2).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_that_share_no_band_are_linked(spark):
    """Made-up pairs with 40 of 80 words in common: bands of equal hashes alone miss almost half."""
    words = lambda *names: " ".join(f"{name}{k}" for name, n in names for k in range(n))
    rows = [(2 * i + j, words((f"s{i}x", 40), (f"o{i}y{j}x", 20))) for i in range(40) for j in (0, 1)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=1, similarity=0.5)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: i - i % 2 for i, _ in rows}


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_set_join_finds_every_similar_pair_of_different_groups(spark, similarity):
    draw = np.random.default_rng(3)
    # Few items, some in almost every set, so that many sets meet at each.
    chance = np.concatenate([np.full(12, 0.9), np.full(40, 0.05), np.full(200, 0.003)])
    values = np.sort(draw.choice(1 << 32, len(chance), replace=False).astype("<u4"))
    sets = {i: values[draw.random(len(chance)) < chance] for i in range(300)}
    component = {i: i % 7 if i % 3 else i for i in sets}
    rows = [(i, s.tobytes(), setjoin.parities(s)) for i, s in sets.items()]
    pairs = setjoin.possible_pairs(spark.createDataFrame(rows, "id bigint, items binary, parity binary"), spark.createDataFrame(list(component.items()), "id bigint, component bigint"), similarity)
    similar = set()
    for a in sets:
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if component[a] != component[b] and shared >= similarity * (len(sets[a]) + len(sets[b]) - shared):
                similar.add((a, b))
    assert similar and similar <= {tuple(r) for r in pairs.collect()}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 140)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**dict.fromkeys(range(10, 31), 10), **dict.fromkeys(range(100, 140), 100)}


def test_id_filter_loses_no_match(spark):
    rows = spark.range(2000)
    kept = {r[0] for r in only_likely(rows, rows.where("id % 7 = 0"), "id", "id", slots=1 << 16).collect()}
    assert set(range(0, 2000, 7)) <= kept and len(kept) < 400


def test_stretches_of_shared_runs_unfold_to_every_pair_of_positions():
    """Two stretches on one diagonal, one that crosses them, and a single pair."""
    pairs = [(i, i + 5) for i in (0, 1, 2, 7, 8)] + [(i, i - 1) for i in range(2, 9)] + [(3, 40)]
    packed = {(a << 32) + b for a, b in pairs}
    first = [s for s in packed if s - passages.BOTH_NEXT not in packed]
    last = [s for s in packed if s + passages.BOTH_NEXT not in packed]
    assert len(first) == len(last) == 4
    assert sorted(passages.all_starts(first, last)) == sorted(pairs)


def test_repeated_passages_against_all_windows(docs, texts):
    first, expected = {}, defaultdict(set)
    for i, text in texts.items():
        words = text.split()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) != i:
                expected[i].update(range(k, k + 50))
    got = defaultdict(set)
    found = passages.repeated_passages(docs)
    for r in found.collect():
        got[r["doc_id"]].update(range(r["start_word"], r["end_word"]))
        assert texts[r["doc_id"]].split()[r["start_word"]] == texts[r["source_id"]].split()[r["source_word"]]
    assert got == expected
    left = dict(passages.remove_passages(docs, found).collect())
    assert left == {i: " ".join(w for k, w in enumerate(t.split()) if k not in got[i]) for i, t in texts.items()}


def test_passage_around_a_phrase_that_an_earlier_document_has(spark):
    """Made-up words: all three share 45 words, but only the last two share the 55 around them."""
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    phrase = words("phrase", 45)
    shared = f"{words('left', 5)} {phrase} {words('right', 5)}"
    rows = [(1, f"{words('a', 30)} {phrase} {words('b', 30)}"), (2, f"{words('c', 30)} {shared} {words('d', 30)}"), (3, f"{words('e', 20)} {shared} {words('f', 30)}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [tuple(r) for r in found] == [(3, 20, 75, 2, 30)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_packing_is_within_one_sequence_of_the_optimum(lengths):
    plan = packing.PackingPlan(Counter(lengths), 20)
    filled = defaultdict(list)
    for length, count in Counter(lengths).items():
        for sequence, offset in zip(*plan.places(np.full(count, length), np.arange(count)), strict=True):
            filled[int(sequence)].append((int(offset), length))
    for pieces in filled.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 20

    def fewest(rest, gaps):
        if not rest:
            return len(gaps)
        tried = [fewest(rest[1:], tuple(sorted((*gaps[:i], g - rest[0], *gaps[i + 1 :])))) for i, g in enumerate(gaps) if g >= rest[0] and g not in gaps[:i]]
        return min([*tried, fewest(rest[1:], (*gaps, 20 - rest[0]))]) if len(gaps) < 5 else min(tried, default=len(rest) + len(gaps))

    assert len(filled) == plan.sequences <= fewest(sorted(lengths, reverse=True), ()) + 1


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab'sÉé é\n\t  9!<|endoftext|>中"), max_size=40))
def test_encoding_by_word_equals_encoding_whole_texts(text):
    path = tokenizer_file("word_bpe_49k.json")
    assert TextEncoder(path).encode([text.encode()])[0].tolist() == _tokenizer(path).encode(text, add_special_tokens=False).ids


@lru_cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def test_token_files_round_trip(spark, docs, texts):
    path, start = tokenizer_file("word_bpe_49k.json"), 0
    manifest = tokenfiles.write_token_files(docs, work_dir(spark, "token-test"), path)
    got = {r["doc_id"]: r for r in tokenfiles.read_token_documents(manifest).collect()}
    for i in sorted(texts):
        ids = np.array([*_tokenizer(path).encode(texts[i], add_special_tokens=False).ids, 2], dtype="<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids, mask = tokenfiles.TokenFile(manifest.first()["path"]).sequence(0)
    assert len(ids) == len(mask) == tokenfiles.SEQUENCE_LENGTH


def test_overlapping_sources_share_without_needless_repeats():
    taken = mixing.min_cost_flow({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert sum(mixing.min_cost_flow({("a",): 100, ("b",): 10}, {"a": 150, "b": 60}).values()) == 170


def test_mix_nears_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, " ".join(["w"] * (i % 30))) for i in range(3000)]
    mixed = mixing.mix_by_source(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()
    source, taken = dict(r[:2] for r in rows), Counter()
    for r in mixed:
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(taken[source[r["doc_id"]]] - r["target"]) <= 30 for r in mixed)


def test_language_model_equals_direct_formula(docs, texts):
    tokens = {i: [None, *t.split(), None] for i, t in texts.items()}
    pairs = Counter(p for t in tokens.values() for p in zip(t, t[1:], strict=False))
    counts, before, after = Counter(w for t in tokens.values() for w in t[1:]), Counter(b for _, b in pairs), defaultdict(Counter)
    for (a, _), n in pairs.items():
        after[a][min(n, 3)] += 1
    of = lambda c: perplexity._discounts(*(sum(v == i for v in c.values()) for i in (1, 2, 3, 4)))
    upper, lower = of(pairs), of(before)
    spare = sum(lower[min(n, 3)] for n in before.values()) / len(pairs) / (len(counts) + 1)
    base = lambda w: (before[w] - lower[min(before[w], 3)]) / len(pairs) + spare
    chance = lambda a, b: ((pairs[a, b] - upper[min(pairs[a, b], 3)]) + sum(n * upper[k] for k, n in after[a].items()) * base(b)) / counts[a]
    assert math.isclose(sum(chance("edited", w) for w in counts) + sum(n * upper[k] for k, n in after["edited"].items()) * spare / counts["edited"], 1)
    for r in perplexity.score_texts(docs, perplexity.train_kneser_ney(docs)).collect():
        own = tokens[r["doc_id"]]
        assert math.isclose(r["score"], sum(math.log10(chance(a, b)) for a, b in zip(own, own[1:], strict=False)), rel_tol=1e-9)


def test_search_recall(spark):
    points = np.random.default_rng(0).normal(size=(6000, 24))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), count=10).collect():
        found[r["query_id"]].add(r["vec_id"])
    best = lambda q: {int(i) for i in np.argsort(-(points @ points[q]))[:11] if i != q}
    assert np.mean([len(found[q] & set(sorted(best(q), key=lambda i: -points[i] @ points[q])[:10])) / 10 for q in range(0, 6000, 100)]) >= 0.9


def test_ppm_probabilities_sum_to_one():
    trees = language.ContextTrees({"x": ["abra cadabra abracadabra"], "y": ["the cat sat"]})
    for context in (b"", b"a", b"abr", b"th", b"zz", b"cadab"):
        after = [trees.log2_probabilities([context + bytes([b])])[len(context)] for b in range(256) if b != 32]
        end = trees.log2_probabilities([context])[len(context)]
        assert np.allclose(np.exp2([*after, end]).sum(axis=0), 1, atol=1e-4)


def test_held_out_language_accuracy(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    held_out = language.in_fold("doc_id", 4, 2)
    found = language.identify_language(docs.where(held_out), language.train_context_trees(docs.where(~held_out)))
    rows = found.join(docs, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()
    assert rows[0] >= 0.97


def test_quality_statistics_and_rules():
    text = b"one two three one two three\n# x\n# x\n \n"
    assert quality.text_statistics(text)[:5] == (10, 26, 2, 1, 6)
    draw = np.random.default_rng(1)
    features = {f: draw.random(3000) for f in quality.FEATURES}
    bad = (features["symbols_per_word"] > 0.8) | ((features["marks_per_word"] > 0.7) & (features["capital_share"] > 0.6))
    rules = quality.learn_rules(features, bad)
    dropped = np.logical_or.reduce([quality.matches(r, features) for r in rules])
    assert (dropped == bad).mean() > 0.97


def test_main_text_of_unseen_pages():
    field = maintext.ContentField([(maintext.block_features(b), np.array([int(x[-1] == "content") for x in b])) for b in map(maintext.leaf_blocks, labelled_pages())])
    right = []
    for page in labelled_pages(copies=4, seed=77):
        blocks = maintext.leaf_blocks(page)
        right += [int(b[-1] == "content") == y for b, y in zip(blocks, field.labels(maintext.block_features(blocks)), strict=True)]
    assert np.mean(right) > 0.97
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First  line<br>second.<p>Third one here.<script>x()</script></article><footer>End</footer>"
    assert maintext.main_text(page, field) == "A & B\n\nFirst line second.\n\nThird one here."
