"""Packing token pieces into as few fixed-length training sequences as possible.

Only the lengths matter for the packing, so it is planned on the histogram of lengths, which has
at most one row per possible length however large the corpus is. The plan first applies
dominance reductions in the manner of Martello and Toth: where one small set of pieces beats
every other way of completing a sequence around a piece, that set is fixed for good, for as many
copies as the histogram holds. The rest is packed best-fit decreasing, again many equal
sequences at a time. Every piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import text_parts
from tidemark.llm.tokens import text_encoder, tokenizer_file
from tidemark.session import materialize

CAPACITY = 4096
END_ID = 1
RANK_BUCKETS = 1024


class PackingPlan:
    """Where the n-th piece of each length goes.

    ``runs`` has rows (length, first rank, first sequence, pieces per sequence, offset): from
    its first rank on, pieces of that length fill consecutive sequences, so many in each.
    """

    def __init__(self, histogram: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in histogram.items():
            self.left[length] = count
        self.counts = self.left.copy()
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.gaps: list[int] = []
        self._fix_dominating_sets()
        for length in np.flatnonzero(self.left)[::-1].tolist():
            self._best_fit(length)
        self.runs.sort()

    def _fix_dominating_sets(self) -> None:
        """Fix pairs, or single pieces, that dominate every other set around a piece."""
        for length in np.flatnonzero(self.left)[::-1].tolist():
            while self.left[length]:
                partner = self._dominating_partner(length)
                if partner is None:
                    break
                times = int(self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner] or self.left[length]))
                first = self._start(times)
                gap = self._place(first, times, self.capacity, length, 1)
                if partner:
                    gap = self._place(first, times, gap, partner, 1)
                self._keep_open(first, times, gap)

    def _dominating_partner(self, length: int) -> int | None:
        """The piece to put beside one of ``length``: 0 for none, or None if no set dominates."""
        room = self.capacity - length
        self.left[length] -= 1
        try:
            fitting = np.flatnonzero(self.left[: room + 1])
            if not len(fitting):
                return 0
            largest = int(fitting[-1])
            smallest = np.repeat(fitting[:3], np.minimum(self.left[fitting[:3]], 3))[:3]
            if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
                return largest
            if (len(smallest) < 3 or smallest.sum() > room) and self._largest_pair(fitting, room) <= largest:
                return largest
            return None
        finally:
            self.left[length] += 1

    def _largest_pair(self, fitting: np.ndarray, room: int) -> int:
        """The largest sum of two different remaining pieces within ``room``."""
        other = np.searchsorted(fitting, room - fitting, side="right") - 1
        same = (other >= 0) & (fitting[other] == fitting) & (self.left[fitting] < 2)
        other = np.where(same, other - 1, other)
        sums = np.where(other >= 0, fitting + fitting[np.maximum(other, 0)], 0)
        return int(sums.max())

    def _best_fit(self, length: int) -> None:
        """Put all pieces of a length into the fullest sequences that still take them."""
        while self.left[length]:
            at = bisect_left(self.gaps, length)
            if at < len(self.gaps):
                gap = self.gaps[at]
                first, sequences = self.open[gap].pop()
                if not self.open[gap]:
                    del self.gaps[at]
                each = min(gap // length, int(self.left[length]))
                filled = min(sequences, int(self.left[length]) // each)
                self._keep_open(first + filled, sequences - filled, gap)
            else:
                gap = self.capacity
                each = min(gap // length, int(self.left[length]))
                filled = int(self.left[length]) // each
                first = self._start(filled)
            self._keep_open(first, filled, self._place(first, filled, gap, length, each))

    def _start(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def _place(self, first: int, sequences: int, gap: int, length: int, each: int) -> int:
        """Put ``each`` pieces into each of the sequences; returns the gap that stays."""
        self.runs.append((length, int(self.counts[length] - self.left[length]), first, each, self.capacity - gap))
        self.left[length] -= sequences * each
        return gap - each * length

    def _keep_open(self, first: int, sequences: int, gap: int) -> None:
        if gap and sequences:
            if not self.open[gap]:
                insort(self.gaps, gap)
            self.open[gap].append((first, sequences))

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        runs = np.array(self.runs, dtype=np.int64).reshape(-1, 5)
        order = int(self.counts.max()) + 1
        run = runs[np.searchsorted(runs[:, 0] * order + runs[:, 1], lengths * order + ranks, side="right") - 1]
        nth = ranks - run[:, 1]
        return run[:, 2] + nth // run[:, 3], run[:, 4] + nth % run[:, 3] * lengths


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token pieces of every document: ``piece``, ``start``, ``length`` and ``ids`` (binary).

    A document is the ids of its whole text (none for NULL) and ``end_id``. Documents longer than
    ``capacity`` are cut into pieces of that length, the last one as long as what remains. The
    ids are unsigned little-endian 32-bit integers.
    """

    def cut(batches):
        encoder = text_encoder(tokenizer)
        for part, texts in text_parts(batches, "text"):
            rows, pieces, starts, lengths, data = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append(row)
                    pieces.append(start // capacity)
                    starts.append(start)
                    lengths.append(len(piece))
                    data.append(piece.tobytes())
            yield pa.record_batch(
                [part.column("id").take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(data, pa.binary())],
                names=["id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids binary").withColumnRenamed("id", doc_id)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length", keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each is placed.

    ``pieces`` is read twice, so pass a stored table; ``keys`` order pieces of equal length.
    Pieces without a length between 1 and ``capacity`` fit nowhere and get NULL for both. Pieces
    of one length are ranked in hash buckets, so a length that a third of all pieces share is
    still ranked by many tasks.
    """
    fits = F.coalesce(F.col(length).between(1, capacity), F.lit(False))
    size = F.when(fits, F.col(length)).otherwise(0).cast("bigint")
    bucketed = pieces.withColumns({"_size": size, "_bucket": F.pmod(F.xxhash64(*keys), F.lit(RANK_BUCKETS))})
    counts = bucketed.groupBy("_size", "_bucket").agg(F.count("*").alias("_count"))
    histogram = {r["_size"]: r["n"] for r in counts.groupBy("_size").agg(F.sum("_count").alias("n")).collect() if r["_size"]}
    plan = pieces.sparkSession.sparkContext.broadcast(PackingPlan(histogram, capacity))
    before = F.sum("_count").over(Window.partitionBy("_size").orderBy("_bucket")) - F.col("_count")
    nth = F.row_number().over(Window.partitionBy("_size", "_bucket").orderBy(*keys))
    ranked = bucketed.withColumn("_nth", nth - 1).join(counts.select("_size", "_bucket", before.alias("_before")), ["_size", "_bucket"])
    ranked = ranked.select(*pieces.columns, "_size", (F.col("_before") + F.col("_nth")).alias("_rank"))
    names = pieces.columns

    def placed(batches):
        for batch in batches:
            size, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("_size", "_rank"))
            sequence, offset = np.zeros_like(size), np.zeros_like(size)
            fitting = size > 0
            if fitting.any():
                sequence[fitting], offset[fitting] = plan.value.places(size[fitting], rank[fitting])
            columns = [batch.column(c) for c in names]
            yield pa.record_batch([*columns, pa.array(sequence, mask=~fitting), pa.array(offset, mask=~fitting)], names=[*names, "sequence_id", "offset"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return ranked.mapInArrow(placed, ", ".join([*fields, "sequence_id bigint", "offset bigint"]))


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The placed pieces of ``docs``, each with the CRC-32 of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"))
    stored = materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return pack(stored, keys=("doc_id", "piece", "start", "ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in the 4,096-token training sequences."""
    return pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
