"""Every corpus operator on rows with NULLs, empty and long texts, repeats and clashing names."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tidemark.llm import language, maintext, mixing, neardup, neighbours, packing, passages, perplexity, quality, tokenfiles
from tidemark.llm.tokens import tokenizer_file
from tidemark.session import work_dir

LONG = " ".join(f"word{i % 997}" for i in range(30_000))
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, size int, id string, component_id string, score string"
ROWS = [
    (1, "the cat sat on the mat and the dog ran", "en", "a", 38),
    (2, "the cat sat on the mat and the dog ran", "en", None, 38),
    (2, "the cat sat on the mat and the dog ran", "en", None, 38),
    (3, None, "en", "a", None),
    (4, "", None, "b", 0),
    (5, " \t\n", "fr", "b", 3),
    (6, "12 34 !?", "fr", "b", 8),
    (7, LONG, "en", "a", len(LONG)),
    (None, "un chat noir et un chien blanc", "fr", "a", 30),
    (8, "un chat noir et un chien blanc dans la rue", "fr", "a", 42),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    rows = [(*r, 9, "x", "y", "z") for r in ROWS] if request.param == "odd" else []
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_operators_return_a_row_per_document(docs):
    count = docs.count()
    model = perplexity.train_kneser_ney(docs)
    results = [
        language.identify_language(docs, language.train_context_trees(docs)),
        neardup.near_duplicates(docs),
        quality.with_text_statistics(docs),
        mixing.mix_by_source(docs),
        perplexity.score_texts(docs, model),
        maintext.extract_main_text(docs, maintext.ContentField([]), html="text", keep=("doc_id", "score")),
    ]
    assert [r.count() for r in results] == [count] * len(results)


def test_token_files_and_packing_keep_every_document(spark, docs):
    count, tokenizer = docs.count(), tokenizer_file("word_bpe_49k.json")
    manifest = tokenfiles.write_token_files(docs, work_dir(spark, "odd-tokens"), tokenizer)
    assert tokenfiles.read_token_documents(manifest).count() == count
    packed = packing.pack_texts(docs)
    assert packed.where("piece = 0").count() == count and packed.where("sequence_id IS NULL").count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        kept.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([r[:3] for r in ROWS], "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_language(docs, language.train_context_trees(docs)).collect()}
    assert [got[i]["lang_pred"] for i in (3, 4, 5, 6)] == ["und"] * 4 and got[3]["score"] == 0
    assert got[1]["lang_pred"] == "en" and got[8]["lang_pred"] == "fr"


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([r[:2] for r in ROWS], "doc_id bigint, text string")
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in neardup.near_duplicates(docs).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True), (None, None, True)} <= got


def test_neighbours_skip_unusable_vectors_and_rank_copies_by_id(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [3.0]), (9, [2.0, 2.0]), (10, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id IN (0, 3, 4, 5)"), count=2).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == [(0, 1, 9, 2.0), (0, 2, 1, 1.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_repeated_passages_of_short_and_empty_texts(spark):
    docs = spark.createDataFrame([r[:2] for r in ROWS], "doc_id bigint, text string")
    assert passages.repeated_passages(docs).count() == 0
    assert passages.remove_passages(docs, passages.repeated_passages(docs)).count() == len(ROWS)


def test_tokenizer_folder_is_named():
    assert os.path.exists(tokenizer_file("word_bpe_49k.json"))
