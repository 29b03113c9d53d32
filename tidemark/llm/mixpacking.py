"""Packing documents into fixed-length sequences that all hold the sources in target proportions.

Each source is a queue of tokens. Sequences are filled by deficit round-robin: for every sequence
a source earns credit by its weight, gives as many whole tokens as it has credit for, and carries
the rest on to the next sequence. Documents are cut where a source's turn ends, so every sequence
is full and each source's share of it is within a few tokens of its target. When a queue runs
empty, the others share its part by their weights.

Between two moments at which a queue runs empty the credit of every source has a closed form, so
the plan holds a few numbers per source, and tasks compute the places of their documents without
seeing the sequences before them: the deficits carry across partitions.

What remains after the last full sequence goes into shorter ones whose lengths are powers of two.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import text_parts
from tidemark.llm.tokens import text_encoder, tokenizer_file
from tidemark.session import materialize

CAPACITY = 4096
END_ID = 2
TURNS_AT_ONCE = 256


class Round:
    """Consecutive sequences of one length that the same sources fill with the same weights.

    The tokens of the first n sequences are halved down a tree over the sources, each time in
    proportion to the weights on both sides and rounded down for the left. What a source has
    given so never falls from one sequence to the next, and all sequences are full.
    """

    def __init__(self, first: int, sequences: int, length: int, weights: list[int], queued: list[int]):
        self.first, self.sequences, self.length = first, sequences, length
        self.upto = [0, *accumulate(weights)]
        self.queued = queued  # tokens each source gave before this round

    def given(self, source: int, sequences):
        """Tokens that the source, and those before it, give in the first ``sequences`` sequences."""
        low, high, tokens, before = 0, len(self.upto) - 1, sequences * self.length, 0
        while high - low > 1:
            middle = (low + high) // 2
            left = tokens * (self.upto[middle] - self.upto[low]) // max(self.upto[high] - self.upto[low], 1)
            if source < middle:
                high, tokens = middle, left
            else:
                low, tokens, before = middle, tokens - left, before + left
        return tokens, before

    def turns(self, source: int, token: int) -> tuple[int, list[int], list[int]]:
        """The source's turns around its n-th token in this round.

        Returns a first sequence, and for it and the following ones what :meth:`given` says.
        """
        weight = self.upto[source + 1] - self.upto[source]
        first = token * self.upto[-1] // (weight * self.length)
        while first and self.given(source, first)[0] > token:
            first -= 1
        sequences = np.arange(first, min(first + TURNS_AT_ONCE, self.sequences) + 1).astype(object)
        return first, *(np.broadcast_to(n, len(sequences)).tolist() for n in self.given(source, sequences))


class MixturePlan:
    """Where every token of every source goes.

    ``sizes`` has the tokens of each source and ``weights`` its target share, in any unit; without
    weights, sources are mixed by their sizes and all run empty together.
    """

    def __init__(self, sizes: dict, weights: dict | None = None, capacity: int = CAPACITY):
        self.sources = {source: i for i, source in enumerate(sizes)}
        self.left = list(sizes.values())
        self.given = [0] * len(self.left)
        shares = [Fraction((weights or sizes).get(s) or 0).limit_denominator(1 << 40) for s in sizes]
        unit = lcm(*(s.denominator for s in shares)) if shares else 1
        self.weights = [int(s * unit) for s in shares]
        self.rounds: list[Round] = []
        self.sequences = 0
        while sum(self.left) >= capacity:
            self._add(self._full_sequences(capacity), capacity, self._active())
        rest = sum(self.left)
        while rest:
            length = 1 << (rest.bit_length() - 1)
            self._add(1, length, self._last_turns(length))
            rest -= length
        self.starts = [[r.queued[i] for r in self.rounds] for i in range(len(self.left))]
        self.turns: dict[int, tuple] = {}

    def _active(self) -> list[int]:
        """The weights of the sources with tokens left; of equal weight if none has a target."""
        active = [w if n else 0 for w, n in zip(self.weights, self.left, strict=True)]
        return active if any(active) else [int(n > 0) for n in self.left]

    def _full_sequences(self, capacity: int) -> int:
        """How many sequences all sources with credit can fill before one of them runs empty."""
        active = self._active()
        fewest = min(n * sum(active) // (w * capacity) + 1 for w, n in zip(active, self.left, strict=True) if w)
        trial = Round(0, fewest, capacity, active, self.given)
        while fewest and any(trial.given(i, fewest)[0] > n for i, n in enumerate(self.left)):
            fewest -= 1
        return fewest

    def _last_turns(self, length: int) -> list[int]:
        """Tokens of each source in one sequence during which queues run empty."""
        turns = [0] * len(self.left)
        while (room := length - sum(turns)) > 0:
            left = [n - t for n, t in zip(self.left, turns, strict=True)]
            active = [w if n else 0 for w, n in zip(self.weights, left, strict=True)]
            active = active if any(active) else [int(n > 0) for n in left]
            upto = [room * w // sum(active) for w in accumulate(active)]
            turns = [t + min(n, b - a) for t, n, a, b in zip(turns, left, [0, *upto], upto, strict=False)]
        return turns

    def _add(self, sequences: int, length: int, weights: list[int]) -> None:
        if not sequences:
            sequences, weights = 1, self._last_turns(length)
        added = Round(self.sequences, sequences, length, weights, list(self.given))
        self.rounds.append(added)
        self.sequences += sequences
        for i in range(len(self.left)):
            tokens, _ = added.given(i, sequences)
            self.given[i] += tokens
            self.left[i] -= tokens

    def pieces(self, source, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """The pieces (start, length, sequence, offset) of tokens that follow each other in a queue."""
        i, done = self.sources[source], 0
        while done < length:
            at, first, given, before = self._turns_with(i, start + done)
            token = start + done - self.starts[i][at]
            nth = bisect_right(given, token) - 1
            offset = before[nth + 1] - before[nth] + token - given[nth]
            piece = min(given[nth + 1] - token, length - done)
            yield done, piece, self.rounds[at].first + first + nth, offset
            done += piece

    def _turns_with(self, source: int, token: int) -> tuple[int, int, list[int], list[int]]:
        """The source's turns that hold its n-th token; remembered, as documents follow each other."""
        known = self.turns.get(source)
        if known is None or not known[2][0] <= token - self.starts[source][known[0]] < known[2][-1]:
            at = bisect_right(self.starts[source], token) - 1
            known = self.turns[source] = (at, *self.rounds[at].turns(source, token - self.starts[source][at]))
        return known


def token_queues(docs: DataFrame, tokenizer: str, end_id: int = END_ID, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The tokens of every document, with its place in its source's queue.

    A document is the ids of its whole text (none for NULL) and ``end_id``. ``part`` and
    ``before`` give the place: queues are ordered by part, and within it by the tokens before the
    document. ``ids`` are little-endian unsigned integers of ``width`` bytes. Store the result
    before use, since another run may deal the documents to other parts.
    """

    def encode(batches):
        encoder, part, queued = text_encoder(tokenizer), TaskContext.get().partitionId(), {}
        width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        for rows, texts in text_parts(batches, "text"):
            before, tokens, data = [], [], []
            for name, ids in zip(rows.column("source").to_pylist(), encoder.encode(texts), strict=True):
                before.append(queued.get(name, 0))
                tokens.append(len(ids) + 1)
                data.append(np.append(ids, np.uint32(end_id)).astype(f"<u{width}").tobytes())
                queued[name] = before[-1] + tokens[-1]
            columns = [rows.column("id"), rows.column("source"), pa.repeat(pa.scalar(part, pa.int32()), len(data)), pa.array(before, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.record_batch([*columns, pa.repeat(pa.scalar(width, pa.int32()), len(data)), pa.array(data, pa.binary())], names=["id", "source", "part", "before", "tokens", "width", "ids"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
    kinds = {name: rows.schema[name].dataType.simpleString() for name in ("id", "source")}
    return rows.mapInArrow(encode, f"id {kinds['id']}, source {kinds['source']}, part int, before bigint, tokens bigint, width int, ids binary")


def pack_mixture(docs: DataFrame, tokenizer: str, weights: dict | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """All tokens of ``docs`` in sequences that hold the sources in proportion to ``weights``.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` and ``length`` in the document's
    tokens, ``ids`` (unsigned little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset``. A NULL source is a source of its own. Without ``weights`` sources are mixed by
    their size. Sources without a weight follow when the others have run empty.
    """
    queues = materialize(token_queues(docs, tokenizer, end_id), "token-queues")
    parts = queues.groupBy("source", "part").agg(F.sum("tokens").alias("n"))
    sizes = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").collect()}
    plan = docs.sparkSession.sparkContext.broadcast(MixturePlan(sizes, weights, capacity))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    bases = materialize(parts.select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), earlier.alias("earlier")), "queue-parts")
    placed = queues.join(bases, queues["source"].eqNullSafe(bases["of_source"]) & (queues["part"] == bases["of_part"]))
    placed = placed.select("id", "source", (F.col("earlier") + F.col("before")).alias("queued"), "tokens", "width", "ids")

    def cut(batches):
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                rows, pieces, data = [], [], []
                columns = (some.column(c).to_pylist() for c in ("source", "queued", "tokens", "width", "ids"))
                for row, (source, queued, tokens, width, ids) in enumerate(zip(*columns, strict=True)):
                    wide = np.frombuffer(ids, dtype=f"<u{width}").astype("<u4").tobytes()
                    for piece in plan.value.pieces(source, queued, tokens):
                        rows.append(row)
                        pieces.append(piece)
                        data.append(wide[4 * piece[0] : 4 * (piece[0] + piece[1])])
                start, length, sequence, offset = np.array(pieces, dtype=np.int64).reshape(-1, 4).T
                taken = some.take(pa.array(rows, pa.int64()))
                yield pa.record_batch(
                    [taken.column("id"), taken.column("source"), pa.array(start), pa.array(length), pa.array(data, pa.binary()), taken.column("tokens"), pa.array(sequence), pa.array(offset)],
                    names=["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    kinds = {name: placed.schema[name].dataType.simpleString() for name in ("id", "source")}
    return placed.mapInArrow(cut, f"doc_id {kinds['id']}, source {kinds['source']}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def mixture_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 4,096 tokens that mix the sources evenly."""
    packed = pack_mixture(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
