"""Main text of web pages by a linear-chain conditional random field (CRF).

A page is a sequence of leaf blocks: runs of text between block-level tags. The CRF labels each
block as content or not, from the tags and class names around it, its own text, and the label of
the block before it; Viterbi decoding finds the best labelling of the whole page. It is trained
on a small set of labelled page layouts (``labelled_pages``) and on a bounded sample of the
pages at hand whose own markup says which part is the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled_pages import LABEL, labelled_pages
from tidemark.llm.texts import text_parts

SAMPLE_PAGES = 300
SAMPLE_CHARACTERS = 20_000
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins del kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea button title annotation annotation-xml".split())
#: Hidden elements that may stand within a line of text without ending its block.
HIDDEN_IN_LINE = frozenset("script style annotation annotation-xml".split())
#: All that a head may hold: its end tag may be left out, and anything else ends it.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: Parts of a text that never stand in a control, so they end one whose end tag is missing.
ENDS_CONTROL = frozenset("article aside blockquote footer form h1 h2 h3 h4 h5 h6 header main nav p section table".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Block-level tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split())
PEERS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table select".split())
PAGE_PARTS = frozenset("nav header footer aside form dialog menu search".split())
#: Words in class names and ids that page authors use for what surrounds an article, and for it.
AROUND = re.compile(r"(?:^|[-_\s])(?:nav\w*|menu\w*|header|masthead|footer|side(?:bar)?|aside|widget\w*|ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|cookie\w*|consent|notice\w*|alert\w*|popup|modal|comments?\w*|repl(?:y|ies)|respond|disqus\w*|share|sharing|social\w*|related\w*|recommend\w*|more|subscribe\w*|newsletter\w*|signup|login|search\w*|breadcrumbs?|pagination|pager|tags?|toolbar|legal|copyright)(?:$|[-_\s\d])", re.I)
CONTENT = re.compile(r"(?:^|[-_\s])(?:article\w*|content|post|entry|main|story|body|text|prose)(?:$|[-_\s\d])", re.I)
SPACE = re.compile(r"\s+")
FEATURES = ("bias", "page_part", "around", "article", "content", "nearest_around", "nearest_content", "heading", "paragraph", "list_item",
            "in_links", "some_links", "one_word", "short", "long", "sentence", "first", "last")


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page with the block-level elements that are open there."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], str | None]] = []
        self.blocks: list[tuple[str, int, str, list[frozenset[str]], str | None]] = []
        self.text: list[str] = []
        self.linked, self.in_link = 0, False

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            label = next((own for _, _, own in reversed(self.open) if own), None)
            self.blocks.append((text, self.linked, self.open[-1][0] if self.open else "", [kinds for _, kinds, _ in self.open if kinds], label))
        self.text, self.linked = [], 0

    def close_element(self, *tags: str) -> None:
        at = max((i for i, (t, _, _) in enumerate(self.open) if t in tags), default=None)
        if at is not None:
            del self.open[at:]

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_element("head")

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.close_element("head")
        elif tag not in HEAD_PARTS:
            self.end_head()
        if tag in ENDS_CONTROL:
            self.close_element("button", "select")
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in INLINE:
            return
        if tag not in HIDDEN_IN_LINE:
            self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.close_element("p")
        elif tag in PEERS:
            around = next((t for t, _, _ in reversed(self.open) if t in PEERS[tag] or t in LISTS), "")
            if around in PEERS[tag]:
                self.close_element(around)
        if tag not in EMPTY:
            names = dict(attrs)
            named = " ".join(names.get(n) or "" for n in ("class", "id", "role"))
            kinds = {"page_part": tag in PAGE_PARTS, "article": tag in ("article", "main"), "around": AROUND.search(named), "content": CONTENT.search(named)}
            self.open.append((tag, frozenset(k for k, found in kinds.items() if found), names.get(LABEL)))

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag not in INLINE:
            if tag not in HIDDEN_IN_LINE:
                self.end_block()
            self.close_element(tag)

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not any(t in HIDDEN for t, _, _ in self.open):
            self.text.append(data)
            self.linked += len(data.strip()) * self.in_link


def leaf_blocks(html: str) -> list[tuple[str, int, str, list[frozenset[str]], str | None]]:
    """Per leaf block its text, characters in links, innermost tag, signals around it, label."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[tuple], without: frozenset[str] = frozenset()) -> np.ndarray:
    """A row of ``FEATURES`` per block; ``without`` leaves out signals, for training."""
    rows = []
    for i, (text, linked, tag, signals, _) in enumerate(blocks):
        signals = [k - without for k in signals if k - without]
        every, nearest = frozenset().union(*signals), signals[-1] if signals else frozenset()
        words, share = text.count(" ") + 1, linked / len(text)
        rows.append((
            1, "page_part" in every, "around" in every, "article" in every, "content" in every,
            bool(nearest & {"page_part", "around"}), bool(nearest) and nearest <= {"article", "content"},
            tag[:1] == "h" and tag[1:].isdigit(), tag in ("p", "pre", "blockquote"), tag in ("li", "td", "dd", "dt"),
            share > 0.6, 0 < share <= 0.6, words == 1, 1 < words < 8, words > 30, text[-1] in ".!?", i == 0, i == len(blocks) - 1,
        ))
    return np.array(rows, dtype=np.float64).reshape(-1, len(FEATURES))


class ContentField:
    """A linear-chain CRF with the labels 0 (around) and 1 (content)."""

    def __init__(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 300, rate: float = 0.1, decay: float = 1e-3):
        """Fit to (features, labels) pairs by gradient ascent on the conditional likelihood."""
        self.weights, self.moves = np.zeros(len(FEATURES)), np.zeros((2, 2))
        pages = [p for p in pages if len(p[1])]
        if not pages:
            return
        longest = max(len(y) for _, y in pages)
        x, y, real = np.zeros((len(pages), longest, len(FEATURES))), np.zeros((len(pages), longest), dtype=int), np.zeros((len(pages), longest), dtype=bool)
        for i, (features, labels) in enumerate(pages):
            x[i, : len(labels)], y[i, : len(labels)], real[i, : len(labels)] = features, labels, True
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
        mean, spread = np.zeros(len(FEATURES) + 4), np.zeros(len(FEATURES) + 4)
        for step in range(1, steps + 1):
            ones, pairs = self._expected(x @ self.weights, real)
            slope = np.concatenate([((y - ones) * real).ravel() @ x.reshape(-1, len(FEATURES)), (seen - pairs).ravel()]) / real.sum()
            slope -= decay * np.concatenate([self.weights, self.moves.ravel()])
            mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
            move = rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
            self.weights, self.moves = self.weights + move[:-4], self.moves + move[-4:].reshape(2, 2)

    def _expected(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1 per block and expected label pairs, by forward-backward."""
        pages, length = scores.shape
        unary = np.stack([np.zeros_like(scores), np.clip(scores, -50, 50)], axis=2)
        forward, backward = np.zeros((pages, length, 2)), np.zeros((pages, length, 2))
        forward[:, 0] = unary[:, 0]
        for t in range(1, length):
            into = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.moves, axis=1) + unary[:, t]
            forward[:, t] = np.where(real[:, t, None], into, forward[:, t - 1])
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        for t in range(length - 2, -1, -1):
            back = np.logaddexp.reduce(self.moves + (unary[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], back, 0)
        ones = np.exp(forward[:, :, 1] + backward[:, :, 1] - total)
        pairs = np.exp(forward[:, :-1, :, None] + self.moves + (unary + backward)[:, 1:, None] - total[:, :, None, None])
        return ones, (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))

    def labels(self, features: np.ndarray) -> list[int]:
        """The most probable labels of a page, by Viterbi decoding."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        zero = one = 0.0
        came = []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                from0, from1 = zero + to1 > one + stay1, zero + stay0 >= one + to0
                came.append((0 if from1 else 1, 0 if from0 else 1))
                zero, one = max(zero + stay0, one + to0), max(zero + to1, one + stay1)
            one += score
        path = [int(one > zero)] if len(features) else []
        for back in reversed(came):
            path.append(back[path[-1]])
        return path[::-1]


def _marked_up(blocks: list[tuple]) -> np.ndarray | None:
    """Labels that a page's own markup gives: inside an article and not in a part around it."""
    kinds = [frozenset().union(*signals) for _, _, _, signals, _ in blocks]
    if not any("article" in k for k in kinds):
        return None
    return np.array([int("article" in k and not k & {"page_part", "around"}) for k in kinds])


def sample_marked_up_pages(pages: DataFrame, html: str, sample_pages: int, sample_characters: int) -> DataFrame:
    """The ``sample_pages`` distinct pages with an article element whose hashes are smallest.

    Hashes spread evenly, so a threshold that one and a half times as many pages are expected
    to meet leaves out the rest before anything is sorted, however large the table is.
    """
    rows = pages.select(F.col(html).alias("html")).where((F.length("html") <= sample_characters) & F.col("html").rlike("(?i)<(article|main)"))
    rows = rows.withColumn("order", F.xxhash64("html"))
    found = rows.agg(F.count_distinct("order")).first()[0]
    if found > 1.5 * sample_pages:
        rows = rows.where(F.col("order") < int(1.5 * sample_pages / found * 2**64) - 2**63)
    return rows.distinct().orderBy("order").limit(sample_pages)


def train_content_field(pages: DataFrame, html: str = "html", sample_pages: int = SAMPLE_PAGES, sample_characters: int = SAMPLE_CHARACTERS) -> ContentField:
    """Train on the labelled layouts and at most ``sample_pages`` pages with an article element.

    Sampled pages have at most ``sample_characters`` characters and are picked by hash. Every
    second one is learned without its article and page-part tags, so that text features count.
    """
    training = []
    for page in labelled_pages():
        blocks = leaf_blocks(page)
        training.append((block_features(blocks), np.array([int(label == "content") for *_, label in blocks])))
    for i, row in enumerate(sample_marked_up_pages(pages, html, sample_pages, sample_characters).collect()):
        blocks = leaf_blocks(row["html"])
        labels = _marked_up(blocks)
        if labels is not None:
            training.append((block_features(blocks, frozenset(("article", "page_part")) if i % 2 else frozenset()), labels))
    return ContentField(training)


def main_text(html: str, field: ContentField) -> str:
    """The content blocks of a page in order, with an empty line between them."""
    blocks = leaf_blocks(html)
    return "\n\n".join(b[0] for b, label in zip(blocks, field.labels(block_features(blocks)), strict=True) if label)


def extract_main_text(pages: DataFrame, field: ContentField, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Per row of ``pages``: the ``keep`` columns, ``text`` and ``n_chars`` (its code points).

    The text is empty where the page is NULL, empty or has no content.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field)
    rows = pages.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(keep)), F.col(html).alias("html"))
    names = [f"_{i}" for i in range(len(keep))]

    def extract(batches):
        for part, texts in text_parts(batches, "html"):
            found = [main_text(t.decode(), shared.value) if t else "" for t in texts]
            yield pa.record_batch([*(part.column(n) for n in names), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], names=[*names, "text", "n_chars"])

    fields = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    return rows.mapInArrow(extract, f"{fields}, text string, n_chars bigint").toDF(*keep, "text", "n_chars")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages, train_content_field(pages))
