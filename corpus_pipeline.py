"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the tables folder.
All but the last return documents with the same columns. Rows may hold NULLs and ids may repeat;
rows with equal ids are kept or dropped together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language import UNDETERMINED, identify_language, train_context_trees
from tidemark.llm.mixing import mix_by_source
from tidemark.llm.neardup import near_duplicates
from tidemark.llm.packing import pack_texts
from tidemark.llm.passages import remove_passages, repeated_passages
from tidemark.session import materialize

MIN_LANGUAGE_SCORE = 0.5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the dropped ids, which are stored first so that their true size is known."""
    return docs.join(materialize(dropped.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages; texts without letters go."""
    found = identify_language(docs, train_context_trees(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id has as well."""
    cut = remove_passages(docs, materialize(repeated_passages(docs), "passages"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for: not at all, once or twice."""
    repeats = mix_by_source(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("repeats").alias("_repeats")).where("_repeats > 0")
    taken = docs.join(repeats, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_repeats"))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and place every document in 4,096-token sequences."""
    return pack_texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each one keeps."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
