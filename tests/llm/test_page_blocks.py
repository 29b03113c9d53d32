"""Leaf blocks of pages that leave out end tags or hold hidden elements within a line."""

import pytest
from pyspark.sql import functions as F

from tidemark.llm.maintext import leaf_blocks, sample_marked_up_pages


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<html><head><title>T</title><body><p>One.</p><p>Two.</p></body></html>", ["One.", "Two."]),
        ("<head><meta charset=utf-8><title>T</title><p>One.<p>Two.", ["One.", "Two."]),
        ("<head><title>T</title><b>One</b> line.", ["One line."]),
        ("<head><title>T</title>Bare text.", ["Bare text."]),
        ("<head><title>T</title><style>p {}</style></head><body><p>One.", ["One."]),
        ("<body><button>Menu<article><p>One.</p></article>", ["One."]),
        ("<body><div><button>Menu</div><div>One.</div>", ["One."]),
        ("<body><button><div>Menu</div></button><p>One.", ["One."]),
        ("<body><select><option>A<option>B<p>One.", ["One."]),
        ("<p>Where <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math> holds.", ["Where x=2 holds."]),
        ("<p>Before <script>var a = '<p>';</script>after.", ["Before after."]),
        ("", []),
    ],
)
def test_blocks_of_pages_with_missing_end_tags(html, texts):
    assert [text for text, *_ in leaf_blocks(html)] == texts


@pytest.mark.parametrize("n_pages", [0, 40, 5000])
def test_sample_holds_the_marked_up_pages_with_the_smallest_hashes(spark, n_pages):
    pages = spark.range(n_pages).select(F.concat(F.lit("<Article><p>"), F.col("id").cast("string")).alias("page"))
    others = spark.createDataFrame([(None,), ("",), ("<p>no article",), ("<main>" + "x" * 200,)], "page string")
    got = sample_marked_up_pages(pages.union(pages).union(others), "page", 100, 50).collect()
    smallest = pages.select("page", F.xxhash64("page").alias("order")).orderBy("order").collect()[:100]
    assert [tuple(r) for r in got] == [tuple(r) for r in smallest]
