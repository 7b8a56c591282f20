"""Vectorised work on whole texts: words, hashes of words and of runs of words.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  The functions take Arrow batches
inside Spark tasks and treat all texts of a batch at once with numpy, so the
cost per word is a few dozen nanoseconds and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes of text handled at a time: arrays of eight bytes per character stay near the CPU's caches.
SLICE_BYTES = 2 << 20

_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_TAILS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one-to-one)."""
    h = h ^ (h >> np.uint64(32))
    h *= _M1
    h ^= h >> np.uint64(29)
    h *= _M2
    h ^= h >> np.uint64(32)
    return h


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in ascending order; for many of them, sorting is several times faster than ``np.unique``."""
    hashes = np.sort(hashes)
    return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary array; a null counts as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, at = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Words:
    """The words of several texts: where each lies in ``data``, and the words before each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # per text the number of words before it; one entry more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash per word, of its bytes and length."""
        data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=data.data, strides=(1,))
        left = self.ends - self.starts
        h = mix(left.astype(np.uint64) * _GOLDEN + np.uint64(seed))
        h = mix(h ^ (eights[self.starts] & _TAILS[np.minimum(left, 8)]))
        rest, at = np.flatnonzero(left > 8), 8
        while len(rest):
            h[rest] = mix((h[rest] + _GOLDEN) ^ (eights[self.starts[rest] + at] & _TAILS[np.minimum(left[rest] - at, 8)]))
            at += 8
            rest = rest[left[rest] > at]
        return h


def find_words(texts: pa.Array, lower: bool = False, letters: np.ndarray = IS_WORD) -> Words:
    """The words of every text; ``lower`` turns A-Z into a-z first, ``letters`` marks the bytes that words consist of."""
    data, at = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    heads = at[:-1][np.diff(at) > 0]
    begins[heads] = inside[1:-1][heads]  # a text's first byte starts a word even right after the text before
    stops[heads[1:] - 1] = inside[1:-1][heads[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring hashes, in order; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, length, np.uint64)
    for k in range(length):
        h *= _GOLDEN
        h += hashes[k : k + n]
        h ^= h >> np.uint64(31)
    return mix(h)


def run_starts(firsts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of the runs over all texts' words lie within one text (a mask for ``runs``)."""
    inside = np.ones(max(0, total - length + 1), dtype=bool)
    for k in range(1, length):
        at = firsts[1:-1] - k
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside
