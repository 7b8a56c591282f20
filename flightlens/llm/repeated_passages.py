"""Removing passages that an earlier document already has.

A window is 13 neighbouring words of one document.  A word goes if it lies in a
window whose words also start somewhere in a document with a smaller doc_id.

Most windows of a corpus occur once, so a count-min sketch sorts those out
first: every task counts its windows in a sketch of its own, the sketches are
merged cell by cell, and the merged counts can only be too large.  The second
pass compares exactly (by 64-bit hash of the words) the windows that the sketch
takes for repeated; a window that is repeated is always among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.blocks import ask_corpus, pack_numbers, unpack_numbers
from flightlens.llm.tables import documents, text_bytes
from flightlens.llm.words import Words, find_words, run_starts, runs, slices

WINDOW = 13
LAST = 2**63 - 1  # stands for a null doc_id, which counts as larger than any other

# The merged sketch has one bit per cell (counted twice or more) and DEPTH rows of at most 2**MOST_BITS
# cells, 64 MB in all.  A fuller sketch only sends more windows to the exact pass.
DEPTH, LEAST_BITS, MOST_BITS = 2, 16, 28
# Windows that a task counts before it sends a partial sketch on.
COUNTED_AT_ONCE = 3_000_000


def _cells(windows: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each window in a row of the sketch: other bits of its hash for each row."""
    turned = windows * np.uint64(2 * row * 0x9E3779B97F4A7C15 + 1 & 2**64 - 1)
    return (turned >> np.uint64(64 - bits)).astype(np.int64)


class RepeatSketch:
    """The merged sketch: tells whether a window may occur twice or more."""

    def __init__(self, rows: list[np.ndarray], bits: int):
        self.rows, self.bits = rows, bits  # each row packed, eight cells per byte

    def may_repeat(self, windows: np.ndarray) -> np.ndarray:
        found = np.ones(len(windows), dtype=bool)
        for row, packed in enumerate(self.rows):
            cells = _cells(windows, row, self.bits)
            found &= (packed[cells >> 3] >> (7 - (cells & 7)) & 1).astype(bool)
        return found


def windows_of(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """(words, hash of each window, its first word), over all texts."""
    words = find_words(texts)
    hashes = words.hashes()
    inside = run_starts(words.firsts, WINDOW, len(hashes))
    return words, runs(hashes, WINDOW)[inside], np.flatnonzero(inside)


def sketch_windows(docs: DataFrame) -> RepeatSketch:
    """Count the windows of all texts: partial sketches per task, merged by ranges of cells."""
    size = text_bytes(docs)
    bits = min(MOST_BITS, max(LEAST_BITS, int(size // 3).bit_length()))
    range_bits = min(bits, max(4, int(size >> 23).bit_length()))  # ranges of a few MB of counts each

    def partial(windows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        every = np.concatenate(windows)
        for row in range(DEPTH):
            cells = np.sort(_cells(every, row, bits))
            if len(cells) > 2:  # a cell counts up to two
                cells = cells[np.append([True, True], cells[2:] != cells[:-2])]
            ranges = cells >> (bits - range_bits)
            cuts = np.flatnonzero(np.diff(ranges, prepend=-1))
            spans = zip(cuts, [*cuts[1:], len(cells)])
            steps = [pack_numbers(np.diff(cells[a:b], prepend=0).astype("<u4")) for a, b in spans]
            yield pa.RecordBatch.from_pydict(
                {"sketch_row": [row] * len(cuts), "cell_range": pa.array(ranges[cuts]), "steps": steps}
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(windows_of(part["text"])[1])
                n += len(held[-1])
                if n >= COUNTED_AT_ONCE:
                    yield from partial(held)
                    held, n = [], 0
        if n:
            yield from partial(held)

    def merge(table: pa.Table) -> pa.Table:
        width = 1 << (bits - range_bits)
        once, twice = np.zeros(width, dtype=bool), np.zeros(width, dtype=bool)
        for steps in table["steps"]:
            cells = np.cumsum(unpack_numbers(steps.as_py(), "<u4"), dtype=np.int64) & (width - 1)
            again = np.append(False, cells[1:] == cells[:-1])
            twice[cells[once[cells] | again]] = True
            once[cells] = True
        packed = np.packbits(twice).tobytes()
        return pa.table({"sketch_row": table["sketch_row"][:1], "cell_range": table["cell_range"][:1], "repeated": [packed]})

    merged = (
        docs.select("text")
        .mapInArrow(count, "sketch_row long, cell_range long, steps binary")
        .groupBy("sketch_row", "cell_range")
        .applyInArrow(merge, "sketch_row long, cell_range long, repeated binary")
    )
    rows = [np.zeros(max(1, (1 << bits) // 8), np.uint8) for _ in range(DEPTH)]
    width = (1 << (bits - range_bits)) // 8
    for found in merged.toLocalIterator():
        rows[found.sketch_row][found.cell_range * width :][:width] = np.frombuffer(found.repeated, np.uint8)
    return RepeatSketch(rows, bits)


RESULT = "doc_id long, n_words long, n_removed long, kept string"


def without_repeated_passages(docs: DataFrame, digest: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the passages that an earlier document has.

    ``kept`` is the words that stay, joined by one space, or with ``digest``
    their SHA-256.  Windows are judged on the input, not on what is left of
    it.  A null text has no words; rows that repeat a doc_id do not count as
    earlier than each other; a null doc_id counts as the largest.
    """
    docs = docs.select("doc_id", "text")
    sketch: Broadcast[RepeatSketch] = docs.sparkSession.sparkContext.broadcast(sketch_windows(docs))

    def candidates(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """(words, windows that may repeat, their first words, their doc_ids)."""
        words, windows, starts = windows_of(table["text"])
        chosen = sketch.value.may_repeat(windows)
        windows, starts = windows[chosen], starts[chosen]
        ids = table["doc_id"].combine_chunks().fill_null(LAST).to_numpy()
        return words, windows, starts, ids[np.searchsorted(words.firsts, starts, side="right") - 1]

    def first_here(windows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, windows))
        heads = order[np.append(True, np.diff(windows[order]) != 0)] if len(order) else order
        return windows[heads], ids[heads]

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, windows, _, ids = candidates(table)
        return first_here(windows, ids)

    def remove(table: pa.Table, first_ids: np.ndarray) -> pa.Table:
        words, windows, starts, ids = candidates(table)
        keys, _ = first_here(windows, ids)
        known = starts[ids > first_ids[np.searchsorted(keys, windows)]] if len(keys) else starts
        covered = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(covered, known, 1)
        np.add.at(covered, known + WINDOW, -1)
        stays = np.cumsum(covered[:-1]) == 0
        kept = []
        for text, a, b in zip(table["text"].cast(pa.binary()), words.firsts[:-1], words.firsts[1:]):
            own = compress((text.as_py() or b"").split(), stays[a:b].tolist())
            joined = b" ".join(own)
            kept.append(hashlib.sha256(joined).hexdigest() if digest else joined)
        total = np.concatenate([[0], np.cumsum(~stays)])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(words.counts),
                "n_removed": pa.array(total[words.firsts[1:]] - total[words.firsts[:-1]]),
                "kept": pa.array(kept).cast(pa.string()),
            }
        )

    return ask_corpus(docs, keys_of, np.minimum, remove, RESULT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone."""
    left = without_repeated_passages(documents(spark, tables_dir), digest=True)
    return left.withColumnRenamed("kept", "kept_sha256")
