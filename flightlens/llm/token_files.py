"""Token files: the ids of a corpus as compressed frames that can be read one document at a time.

A file is a row of independent zstandard frames, each holding the ids of some
whole documents (little-endian, 32 bits each), and then a seek table.  The
table is the payload of a skippable frame, so ``zstd -dc`` unpacks a whole file:

    frame ... frame | skippable header | table | table size (4 bytes) | b"TOKENS1\\n"

The table lists the file's place among the files, each frame's compressed
size, CRC-32 of its ids and number of documents, and each document's doc_id
and number of ids.  A reader unpacks the table at the end, then only the
frames that hold the documents it wants.

Spark writes the files: one row per range of doc_id, with the committer of the
file system in use, so retried tasks leave no second copy.  Its text writer
ends every row with a line feed, which is the last byte of the format.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.tables import documents, text_bytes
from flightlens.llm.tokens import encoder, free_memory, tokenizer_file
from flightlens.llm.words import slices
from flightlens.plans.common import run_dir

MAGIC = b"TOKENS1\n"
SKIPPABLE = 0x184D2A5E
FRAME_IDS = 1 << 18  # a frame is closed once it has so many ids; a longer document has a frame of its own
FILE_TEXT_BYTES = 24 << 20  # text that one file (one task) holds, about

FRAME = np.dtype([("size", "<u8"), ("crc", "<u4"), ("docs", "<u4")])
ENTRY = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("ids", "<u8")])


class FileBuilder:
    """Collects documents and returns the finished file's bytes."""

    def __init__(self, ordinal: int):
        self.ordinal, self.out, self.frames, self.entries = ordinal, [], [], []
        self.open, self.open_ids, self.open_docs = [], 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.entries.append((doc_id or 0, doc_id is not None, len(ids)))
        self.open.append(ids.astype("<u4").tobytes())
        self.open_ids, self.open_docs = self.open_ids + len(ids), self.open_docs + 1
        if self.open_ids >= FRAME_IDS:
            self._close()

    def _close(self) -> None:
        raw = b"".join(self.open)
        self.out.append(zstandard.ZstdCompressor(level=1, write_checksum=True).compress(raw))
        self.frames.append((len(self.out[-1]), zlib.crc32(raw), self.open_docs))
        self.open, self.open_ids, self.open_docs = [], 0, 0

    def finish(self) -> bytes:
        if self.open:
            self._close()
        table = zstandard.ZstdCompressor(level=3).compress(
            struct.pack("<QQ", self.ordinal, len(self.frames))
            + np.array(self.frames, FRAME).tobytes()
            + np.array(self.entries, ENTRY).tobytes()
        )
        size = len(table) + 4 + len(MAGIC)
        return b"".join([*self.out, struct.pack("<II", SKIPPABLE, size), table, struct.pack("<I", len(table)), MAGIC])


@dataclass
class FileReader:
    """One token file; ``content`` may be any bytes-like object, such as a memory map."""

    content: memoryview

    def __post_init__(self) -> None:
        end = len(self.content) - len(MAGIC)
        if end < 4 or bytes(self.content[end:]) != MAGIC:
            raise ValueError("not a token file, or cut short")
        (size,) = struct.unpack("<I", self.content[end - 4 : end])
        table = zstandard.ZstdDecompressor().decompress(self.content[end - 4 - size : end - 4])
        self.ordinal, n = struct.unpack_from("<QQ", table)
        self.frames = np.frombuffer(table, FRAME, n, 16)
        self.entries = np.frombuffer(table, ENTRY, offset=16 + n * FRAME.itemsize)

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, ids of the file before it, its ids); unpacks only frames with ``wanted`` documents."""
        at = first = start = 0
        for size, crc, docs in self.frames.tolist():
            entries = self.entries[first : first + docs].tolist()
            ids = None
            if wanted is None or any(known and doc_id in wanted for doc_id, known, _ in entries):
                ids = zstandard.ZstdDecompressor().decompress(self.content[at : at + size])
                if zlib.crc32(ids) != crc:
                    raise ValueError(f"frame at byte {at} is damaged")
            inside = 0
            for doc_id, known, n in entries:
                if ids is not None and (wanted is None or (known and doc_id in wanted)):
                    yield (doc_id if known else None), start, ids[4 * inside : 4 * (inside + n)]
                inside, start = inside + n, start + n
            at, first = at + size, first + docs


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, add ``end_id``, and write the documents to ``folder`` in ascending doc_id order.

    A null text counts as empty; a null doc_id comes last; rows with one
    doc_id are ordered by their text's checksum.  The folder must be new.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = FileBuilder(TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch):
                ids, counts = encoder(tokenizer).encode(part["text"])
                for doc_id, own in zip(part["doc_id"].to_pylist(), np.split(ids, np.cumsum(counts)[:-1])):
                    file.add(doc_id, np.append(own, np.uint32(end_id)))
        if file.entries:
            yield pa.RecordBatch.from_arrays([pa.array([file.finish()[:-1]], pa.binary())], ["file"])
        del file
        free_memory()

    rows = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("tie"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("tie")]
    (
        rows.repartitionByRange(1 + text_bytes(docs) // FILE_TEXT_BYTES, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(build, "file binary")
        .select(F.col("file").cast("string"))
        .write.text(folder, lineSep="\n")
    )


def read_token_files(spark: SparkSession, folder: str, wanted: set[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents in ``folder``, or of the ``wanted`` doc_ids.

    ``start`` counts the ids of all documents before it, across files.
    """
    files = spark.read.format("binaryFile").load(folder).where(F.col("length") > 0).select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = FileReader(memoryview(content.as_buffer()))
                yield pa.RecordBatch.from_pydict({"file": [file.ordinal], "ids": [int(file.entries["ids"].sum())]})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "doc_id", "in_file", "n_tokens", "ids"]
        types = [pa.int64()] * 4 + [pa.binary()]
        for batch in batches:
            for content in batch["content"]:
                file = FileReader(memoryview(content.as_buffer()))
                rows = []
                for doc_id, start, ids in file.documents(wanted):
                    rows.append((file.ordinal, doc_id, start, len(ids) // 4, ids))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.mapInArrow(totals, "file long, ids long").select(
        "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")
    )
    found = files.mapInArrow(unpack, "file long, doc_id long, in_file long, n_tokens long, ids binary")
    return found.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids"
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and list what they hold."""
    folder = run_dir(spark, "token_files")
    write_token_files(documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
