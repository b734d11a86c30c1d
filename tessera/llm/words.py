"""Words of whole batches of texts as NumPy arrays, for operators that run inside Arrow batches.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``. Texts are handled a few
megabytes at a time, so that memory stays bounded whatever a batch holds; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``starts`` and ``ends`` are byte positions in ``data``; text i holds words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts and the last ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows whose texts take about ``limit`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> Words:
    data, offsets = utf8_bytes(texts)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begin, end = word.copy(), word.copy()
    begin[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    filled = np.diff(offsets) > 0
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[heads], end[tails] = word[heads], word[tails]
    starts = np.flatnonzero(begin)
    return Words(data, starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets))


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, BASE))])


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    sizes = words.ends - words.starts
    if not len(sizes):
        return np.empty(0, np.uint64)
    before = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(before, sizes)
    letters = words.data[np.repeat(words.starts, sizes) + place].astype(np.uint64) + np.uint64(1)
    power = _powers(1 << int(sizes.max()).bit_length())[place]
    return scramble(np.add.reduceat(scramble(letters) * power, before))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, by its first word; runs may cross texts."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for j in range(size):
        total = total * BASE + hashes[j:j + count]
    return scramble(total)
