"""Byte-level helpers for tasks that read text columns as Arrow batches.

A word is a run of bytes other than the six ASCII white-space characters, which is exactly how
``bytes.split()`` cuts; ``bytes.lower()`` lower-cases A-Z and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PART_BYTES = 512 << 10
KNOWN_WORDS = 200_000
_WORD_HASHES: dict[bytes, int] = {}
_in_use: list[Callable[[], None]] = []


def text_parts(batches: Iterable[pa.RecordBatch], column: str, part_bytes: int = PART_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of the batches holding about ``part_bytes`` of text each, with their texts as bytes.

    Work on a slice needs several times its text in memory, so slices bound a task's memory
    whatever the batch size; only a single longer text makes a larger slice.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // part_bytes)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ends)], strict=True):
            if end > start:
                yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()


def sums_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` (rows), one run of each length; empty runs give 0."""
    totals = np.zeros((len(lengths), *values.shape[1:]), dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    full = lengths > 0
    if full.any():
        starts = (np.cumsum(lengths) - lengths)[full]
        totals[full] = np.add.reduceat(values, starts, axis=0, dtype=totals.dtype)
    return totals


def use_cache(clear: Callable[[], None]) -> None:
    """Tell that the words remembered behind ``clear`` are in use, which empties all others.

    A Python worker outlives the stages of a job, and each step remembers other facts of words.
    """
    if _in_use and _in_use[0] != clear:
        _in_use.pop()()
    if not _in_use:
        _in_use.append(clear)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of the words, remembered between the tasks of one Python worker."""
    use_cache(_WORD_HASHES.clear)
    if len(_WORD_HASHES) > KNOWN_WORDS:
        _WORD_HASHES.clear()
    for word in set(words):
        if word not in _WORD_HASHES:
            _WORD_HASHES[word] = xxhash.xxh3_64_intdigest(word)
    return np.fromiter(map(_WORD_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits (one to one, so different values stay different)."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))
