"""Document fingerprints by winnowing.

Every run of GRAM bytes of a text is hashed; of each WINDOW neighbouring
hashes the smallest is chosen, the rightmost one if several are equal, and its
position is kept.  Two texts that share a passage of GUARANTEED bytes or more
therefore share a chosen hash, and a chosen hash of fewer than GRAM shared
bytes is no match.

Windows that start in the first HEAD bytes of a text, and those at its end, are
narrower, so that a text of a line or less keeps several hashes and an edit
leaves some of them.  That only adds hashes: the smallest of a window is also
the smallest of every narrower one around it.

A fingerprint is text: for each chosen hash, in order, four bytes of the hash
and one of the distance to the one before (never above WINDOW), in base 64.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flightlens.llm.words import mix, slices, text_buffer

GRAM, WINDOW = 8, 24
HEAD, HEAD_WINDOW = 96, 8
GUARANTEED = GRAM + WINDOW - 1

_ENTRY = np.dtype([("hash", "<u4"), ("gap", "u1")])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on (zeros follow the end), by doubling."""
    h = mix(data.astype(np.uint64) + np.uint64(1))
    total, step, factor, length, rest = None, h, np.array([_BASE]), 1, GRAM
    while rest:
        if rest & 1:
            total, done = (step, length) if total is None else (total * factor + _ahead(step, done), done + length)
        rest >>= 1
        if rest:
            step, factor, length = step * factor + _ahead(step, length), factor * factor, length * 2
    return mix(total)


def _ahead(values: np.ndarray, by: int, fill: int = 0) -> np.ndarray:
    return np.concatenate([values[by:], np.full(min(by, len(values)), fill, values.dtype)])


def _least_ahead(least: np.ndarray, width: int, wanted: int) -> np.ndarray:
    """The smallest of the ``wanted`` values from each place on, given that of the first ``width``."""
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least, _ahead(least, step, _NONE))
        width += step
    return least


def chosen_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, positions in their text, entries before each text) that winnowing chooses.

    A text shorter than GRAM bytes has one hash, of all its bytes; one with
    fewer than HEAD_WINDOW hashes has its smallest.  An empty text has none.
    """
    data, at = text_buffer(texts)
    sizes = np.diff(at)
    gap = GRAM + WINDOW
    heads = at[:-1] + gap * np.arange(len(sizes))  # each text is followed by zeros
    spread = np.zeros(len(data) + gap * len(sizes), np.uint8)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread[np.arange(len(data)) + gap * owner] = data
    hashes = _gram_hashes(spread)

    grams = np.where(sizes > 0, np.maximum(sizes - GRAM + 1, 1), 0)
    valid = np.zeros(len(spread) + 1, np.int32)
    np.add.at(valid, heads, 1)
    np.add.at(valid, heads + grams, -1)
    # The hash above, the complement of the position below: the smallest is the rightmost of equals.
    keys = (hashes & ~np.uint64(0xFFFFFFFF)) | (np.uint64(0xFFFFFFFF) - np.arange(len(spread), dtype=np.uint64))
    keys[np.cumsum(valid[:-1]) == 0] = _NONE
    narrow = _least_ahead(keys, 1, HEAD_WINDOW)
    wide = _least_ahead(narrow, HEAD_WINDOW, WINDOW)
    windows = np.where(sizes > 0, np.maximum(grams - HEAD_WINDOW + 1, 1), 0)
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(heads, windows) + place
    chosen = np.where(place < HEAD, narrow[starts], wide[starts])
    chosen = chosen[np.append(True, chosen[1:] != chosen[:-1])] if len(chosen) else chosen
    places = (np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))).astype(np.int64)
    firsts = np.searchsorted(places, np.append(heads, len(spread)))
    inside = places - np.repeat(heads, np.diff(firsts))
    return (chosen >> np.uint64(32)).astype(np.uint32), inside, firsts


def fingerprints(texts: pa.Array) -> tuple[list[str], list[np.ndarray]]:
    """The fingerprint of each text, and its distinct chosen hashes."""
    hashes, places, firsts = chosen_hashes(texts)
    entries = np.zeros(len(hashes), _ENTRY)
    entries["hash"], entries["gap"] = hashes, np.diff(places, prepend=0)
    heads = firsts[:-1][np.diff(firsts) > 0]
    entries["gap"][heads] = places[heads]
    spans = list(zip(firsts[:-1].tolist(), firsts[1:].tolist()))
    return [base64.b64encode(entries[a:b].tobytes()).decode() for a, b in spans], [np.unique(hashes[a:b]) for a, b in spans]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two sets of distinct hashes; two empty texts are alike."""
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def with_fingerprints(docs: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``fingerprint`` of its column ``text``, and a comparison with ``others``.

    Each other text column X adds ``X_fingerprint`` and ``near_X``, the
    likeness (0 to 1) of both fingerprints.  Columns of these names are
    replaced.  Equal texts have equal fingerprints, repeated rows too; a null
    text counts as empty, whose fingerprint is empty; an empty table stays empty.
    """
    added = [("fingerprint", T.StringType())]
    for other in others:
        added += [(f"{other}_fingerprint", T.StringType()), (f"near_{other}", T.DoubleType())]
    docs = docs.drop(*(name for name, _ in added))
    names = [*docs.columns, *(name for name, _ in added)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 20):
                own, chosen = fingerprints(part["text"])
                columns = [pa.array(own, pa.string())]
                for other in others:
                    theirs, other_chosen = fingerprints(part[other])
                    near = pa.array(map(likeness, chosen, other_chosen), pa.float64())
                    columns += [pa.array(theirs, pa.string()), near]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names)

    return docs.mapInArrow(compare, T.StructType([*docs.schema, *(T.StructField(*field) for field in added)]))
