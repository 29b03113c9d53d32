"""An exact join of similar sets that lie in different groups.

Two sets can only reach a Jaccard similarity if they share one of their rarest items: of a set
of n items, all but ``similarity * n`` and one more. Items are ranked by how many sets have them,
rarest first, so few sets meet at an item. The first item that two sets share also bounds how many
they can share at all: that one and those ranked after it. The counts are files of one byte per
slot in the shared folder, which tasks map into memory. Nothing is sampled or capped: sets that
meet and could be similar by their sizes, that bound and their parities all become pairs.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.files import mapped_file, new_file
from tidemark.session import materialize, work_dir

SHARD_BITS = 21
PARITY_BITS = 1024
HELD_ITEMS = 8_000_000


def parities(items: np.ndarray) -> bytes:
    """Whether each of ``PARITY_BITS`` slots holds an odd number of the items.

    Where two sets differ in a slot, they differ in an item, so differing bits never outnumber
    the items that only one set has.
    """
    return np.packbits(np.bincount(items % PARITY_BITS, minlength=PARITY_BITS).astype(np.uint8) & 1).tobytes()


def _items(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b or b"", dtype="<u4") for b in batch.column("items").to_pylist()]


def _stored_levels(sets: DataFrame, bits: int) -> dict[int, str]:
    """Per shard of slots, a file that says how many sets have an item there: 0 for one set,
    then eight steps for every doubling."""
    folder, shard_bits = work_dir(sets.sparkSession, "item-counts"), min(bits, SHARD_BITS)

    def rows(held):
        slots = np.sort(np.concatenate(held) >> np.uint32(32 - bits))
        cuts = np.flatnonzero(np.diff(slots >> np.uint32(shard_bits))) + 1
        parts = [p for p in np.split(slots, cuts) if len(p)]
        return pa.record_batch([pa.array([int(p[0]) >> shard_bits for p in parts], pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["shard", "slots"])

    def gather(batches):
        held, count = [], 0
        for batch in batches:
            held += _items(batch)
            count = sum(map(len, held))
            if count > HELD_ITEMS:
                yield rows(held)
                held, count = [], 0
        if count:
            yield rows(held)

    def store(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << shard_bits, dtype=np.int64)
        for part in table.column("slots").to_pylist():
            counts += np.bincount(np.frombuffer(part, dtype="<u4") & np.uint32((1 << shard_bits) - 1), minlength=len(counts))
        path = f"{folder}/{uuid.uuid4().hex}.levels"
        with new_file(path) as out:
            out.write(np.minimum(8 * np.log2(np.maximum(counts, 1)), 255).astype("u1").tobytes())
        return pa.table({"shard": table.column("shard").slice(0, 1), "path": [path]})

    partial = sets.select("items").mapInArrow(gather, "shard int, slots binary")
    return dict(materialize(partial.groupBy("shard").applyInArrow(store, "shard int, path string"), "item-shards").collect())


def _rarest_items(sets: DataFrame, share: int) -> DataFrame:
    """(``item``, ``id``, ``n``, ``later``) of the items of which a similar set must share one, if other
    sets have them; ``later`` is how many of the set's ``n`` items rank after it."""
    total = sets.agg(F.sum(F.octet_length("items"))).first()[0] or 0
    bits = min(32, max(16, (int(total) // 2).bit_length()))
    shard_bits, paths = min(bits, SHARD_BITS), _stored_levels(sets, bits)

    def select(batches):
        levels = {s: np.frombuffer(mapped_file(p).read_buffer(), dtype="u1") for s, p in paths.items()}
        for batch in batches:
            sizes, found, later = [], [], []
            for items in _items(batch):
                slots = items >> np.uint32(32 - bits)
                shards = slots >> np.uint32(shard_bits)
                # Items are sorted, so each shard's slots stand together.
                starts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist()] if len(items) else []
                level = [levels[int(shards[a])][slots[a:b] & np.uint32((1 << shard_bits) - 1)] for a, b in zip(starts, [*starts[1:], len(items)], strict=True)]
                ranked = np.sort(np.concatenate([*level, np.zeros(0, "u1")]).astype(np.uint64) << np.uint64(32) | items)
                ranked = ranked[: len(items) + (-share * len(items)) // 100 + 1]
                shared = np.flatnonzero(ranked >> np.uint64(32))
                found.append((ranked[shared] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
                later.append(len(items) - 1 - shared)
                sizes.append(len(items))
            counts = np.array([len(f) for f in found], dtype=np.int64)
            of = pa.array(np.repeat(np.arange(len(found)), counts))
            columns = [np.concatenate([*found, np.zeros(0, np.int32)]), np.repeat(np.array(sizes, dtype=np.int32), counts), np.concatenate([*later, np.zeros(0, np.int64)]).astype(np.int32)]
            item, n, after = map(pa.array, columns)
            yield pa.record_batch([item, batch.column("id").take(of), n, after], names=["item", "id", "n", "later"])

    return sets.select("id", "items").mapInArrow(select, f"item int, id {sets.schema['id'].dataType.simpleString()}, n int, later int")


def possible_pairs(sets: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Every pair (``a``, ``b``) of different groups that may reach the similarity, ``a`` above ``b``.

    ``sets`` has ``id``, ``items`` (sorted 32-bit hashes of the different items) and ``parity``;
    ``groups`` has the ``id`` and ``component`` of the sets to join. At each item, the members of
    the largest group are only paired with the rest, so one large group costs no more than its size.
    """
    share = round(100 * similarity)
    met = materialize(_rarest_items(sets, share).join(groups, "id"), "rarest-items")
    sizes = met.groupBy("item", "component").agg(F.count("*").alias("size"))
    split = sizes.groupBy("item").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    met = materialize(met.join(split.select("item", "largest"), "item"), "split-items")
    rest = met.where("component <> largest").select("item", F.col("id").alias("x"), F.col("component").alias("of_x"), F.col("n").alias("n_x"), F.col("later").alias("later_x"))
    total = F.col("n").cast("bigint") + F.col("n_x")
    reachable = (100 + share) * (1 + F.least("later", "later_x").cast("bigint")) >= share * total
    fits = (F.col("component") != F.col("of_x")) & (100 * F.least("n", "n_x") >= share * F.greatest("n", "n_x")) & reachable
    pairs = met.join(rest, "item").where(fits).select(F.greatest("id", "x").alias("a"), F.least("id", "x").alias("b")).distinct()
    own = sets.join(groups.select("id"), "id", "left_semi").select("id", "parity", (F.octet_length("items") / 4).cast("bigint").alias("n"))
    both = pairs.join(own.toDF("a", "of_a", "n_a"), "a").join(own.toDF("b", "of_b", "n_b"), "b")

    def near(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u8").reshape(-1, PARITY_BITS // 64) for c in ("of_a", "of_b"))
            differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
            n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + share) * differ <= (100 - share) * n))

    kind = sets.schema["id"].dataType.simpleString()
    return both.mapInArrow(near, f"a {kind}, b {kind}")
