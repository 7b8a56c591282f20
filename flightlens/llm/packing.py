"""Packing documents into fixed-length token sequences, similar documents together.

Each document's token ids are hashed into a vector and projected to three
dimensions; its place on a Hilbert curve through that space orders the
documents, so near texts become neighbours.  The table is range-sorted by that
key, and each range is cut into sequences of ``length`` tokens along the curve.
Ranges are chosen by rows, so a long document has a row for each CHUNK of its
tokens: however long the documents of a range are, it holds at most CHUNK
tokens a row.
Documents run on from one sequence to the next, so nothing is lost or padded
but for the end of a range: there the rest is cut into powers of two, which
need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.tables import documents, saved
from flightlens.llm.tokens import encoder, free_memory, tokenizer_file
from flightlens.llm.words import slices

SEQUENCE_LENGTH = 2048
# Tokens that one range of the curve (one task) holds, about.
RANGE_TOKENS = 8_000_000
# Most tokens of one row before packing.
CHUNK = 512
DIMENSIONS, LEVELS = 3, 16


def hilbert_index(points: np.ndarray, levels: int) -> np.ndarray:
    """Distance along the Hilbert curve of integer points (n, dimensions) below 2**levels.

    Skilling's transform (2004): undo the rotations from the highest bit down,
    Gray-encode, then interleave the bits.
    """
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(levels - 1, 0, -1):
        q = one << np.uint64(bit)
        for axis in x:
            swap = np.where(axis & q, np.uint64(0), (x[0] ^ axis) & (q - one))
            x[0] ^= np.where(axis & q, q - one, swap)
            axis ^= swap if axis is not x[0] else np.uint64(0)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(levels - 1, 0, -1):
        turn ^= np.where(x[-1] & (one << np.uint64(bit)), (one << np.uint64(bit)) - one, np.uint64(0))
    x ^= turn
    index = np.zeros_like(turn)
    for bit in range(levels - 1, -1, -1):
        for axis in x:
            index = (index << one) | ((axis >> np.uint64(bit)) & one)
    return index.astype(np.int64)


def curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The Hilbert key of each document: the place of its average token, whatever its length."""
    direction = np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
    sums = np.zeros((len(counts), DIMENSIONS))
    full = counts > 0
    heads = (np.cumsum(counts) - counts)[full]
    for d in range(DIMENSIONS):
        if len(heads):
            sums[full, d] = np.add.reduceat(direction[ids & 0xFFFF, d], heads, dtype=np.float64)
    average = sums / np.maximum(counts, 1)[:, None]
    cells = (0.5 + 0.5 * np.tanh(average)) * ((1 << LEVELS) - 1)
    return hilbert_index(cells, LEVELS)


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, curve_key, doc_tokens, start, ids), one row per CHUNK of a document's tokens.

    ``ids`` are little-endian 32-bit numbers, the document's last one is
    ``end_id``; ``start`` is the number of its tokens before them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, counts = encoder(tokenizer).encode(part["text"])
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                chunks = -(-counts // CHUNK)
                row = np.repeat(np.arange(len(counts)), chunks)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * CHUNK
                offsets = np.append((np.cumsum(counts) - counts)[row] + start, len(ids)) * 4
                blobs = pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
                )
                numbers = [pa.array(x, pa.int64()) for x in (curve_keys(ids, counts)[row], counts[row], start)]
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row)), *numbers, blobs], names)
        free_memory()

    names = ["doc_id", "curve_key", "doc_tokens", "start", "ids"]
    schema = "doc_id long, curve_key long, doc_tokens long, start long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


class _Cutter:
    """Cuts a stream of documents into sequences; keeps what does not fill one for the next batch."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence, self.rest, self.held = length, first_sequence, [], 0

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> Iterator[tuple]:
        """Append tokens of a document of ``total`` tokens, from its token ``start`` on."""
        while len(ids):
            take = min(self.length - self.held, len(ids))
            self.rest.append((doc_id, start, ids[:take], total, self.held))
            self.held, start, ids = self.held + take, start + take, ids[take:]
            if self.held == self.length:
                yield from self._close()

    def _close(self) -> Iterator[tuple]:
        joined: list[list] = []
        for doc_id, start, ids, total, offset in self.rest:
            last = joined[-1] if joined else None
            if last and (last[0], last[1] + last[2], last[3]) == (doc_id, start, total):
                last[2] += len(ids)
                last[-1] += ids.tobytes()
            else:
                joined.append([doc_id, start, len(ids), total, self.sequence, offset, ids.tobytes()])
        yield from map(tuple, joined)
        self.sequence, self.rest, self.held = self.sequence + 1, [], 0

    def finish(self) -> Iterator[tuple]:
        """Cut the rest into sequences whose lengths are powers of two, the largest first."""
        left, self.rest, held = self.rest, [], self.held
        self.held, whole = 0, self.length
        for doc_id, start, ids, total, _ in left:
            while len(ids):
                if not self.held:
                    self.length = 1 << (held.bit_length() - 1)
                take = min(self.length - self.held, len(ids))
                self.rest.append((doc_id, start, ids[:take], total, self.held))
                self.held += take
                held, start, ids = held - take, start + take, ids[take:]
                if self.held == self.length:
                    yield from self._close()
        self.length = whole


PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack (doc_id, text) into sequences; one row per piece of a document.

    ``start`` is the piece's place in its document, ``offset`` its place in
    its sequence, ``ids`` its tokens (little-endian, 32 bits each).  A null or
    empty text is its end token alone; repeated rows are packed as often as
    they come; equal keys are ordered by doc_id.  An empty table gives none.
    """
    ready = saved(tokenised(docs, tokenizer, end_id), "packing")
    total = (ready.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) // 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _Cutter(length, TaskContext.get().partitionId() << 32)
        schema = pa.schema(list(zip(PIECE.replace(",", "").split()[::2], [pa.int64()] * 6 + [pa.binary()])))

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        rows: list[tuple] = []
        for batch in batches:
            known = (batch[name].to_pylist() for name in ("doc_id", "start", "doc_tokens"))
            for doc_id, start, doc_tokens, ids in zip(*known, batch["ids"]):
                rows += cutter.add(doc_id, start, np.frombuffer(ids.as_buffer(), "<u4"), doc_tokens)
                if len(rows) >= 2000:
                    yield table(rows)
                    rows = []
        rows += cutter.finish()
        if rows:
            yield table(rows)

    return (
        ready.repartitionByRange(1 + total // RANGE_TOKENS, "curve_key", "doc_id", "start")
        .sortWithinPartitions("curve_key", "doc_id", "start")
        .mapInArrow(cut, PIECE)
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
