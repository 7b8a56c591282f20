"""Exact deduplication with an index of live text digests, kept as cuckoo filters.

Two texts are equal when they are identical after each run of ASCII white
space is replaced by one space; a null text counts as empty.  Texts are known
by the SHA-256 digest of that form.

The index is dealt over segments by digest.  Each segment is a cuckoo filter:
a digest may lie in one of two buckets of four slots, and its slot holds a
short fingerprint beside the stored key and what is known of the text.  A
lookup compares fingerprints first, and only a hit is checked against the key
in that slot.  Digests can be removed again, and when an insertion finds no
room the segment doubles and is refilled from its stored keys, so no digest is
ever lost or merged with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.tables import SPACE_RUN, documents, saved

SLOTS = 4
KICKS = 200
LEAST_SEGMENTS = 256
SEGMENT_ROWS = 50_000  # documents per segment in a larger index
# Copies of one text are first combined in so many parts, so that no task meets all copies of a common text.
SALTS = 32


class CuckooIndex:
    """Live digests with the smallest doc_id and the number of documents of each text."""

    def __init__(self, buckets: int = 64):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets  # a power of two
        self.prints = [0] * (buckets * SLOTS)
        self.entries: list[list | None] = [None] * (buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint (never 0) and the two buckets; either follows from the other and the fingerprint."""
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[10:18], "little") & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 >> 7) & (self.buckets - 1))

    def _find(self, digest: bytes) -> int | None:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.prints[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return None

    def insert(self, digest: bytes, doc_id: int | None, count: int = 1) -> bool:
        """Add documents with this text; True if the text was not live before."""
        slot = self._find(digest)
        if slot is not None:
            entry = self.entries[slot]
            if doc_id is not None and (entry[1] is None or doc_id < entry[1]):
                entry[1] = doc_id
            entry[2] += count
            return False
        entry = [digest, doc_id, count]
        left_over = self._place(entry)
        if left_over is not None:
            self._grow(left_over)
        return True

    def _place(self, entry: list) -> list | None:
        """Put an entry into a free slot, moving others on; returns the one left over, if any."""
        mark, bucket, second = self._places(entry[0])
        for place in (bucket, second):
            for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.entries[slot] = mark, entry
                    return None
        for kick in range(KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            self.prints[slot], mark = mark, self.prints[slot]
            self.entries[slot], entry = entry, self.entries[slot]
            bucket = self._other(bucket, mark)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.entries[slot] = mark, entry
                    return None
        return entry

    def _grow(self, left_over: list) -> None:
        stored = [*self.items(), left_over]
        while True:
            self._clear(self.buckets * 2)
            if all(self._place(entry) is None for entry in stored):
                return

    def delete(self, digest: bytes) -> bool:
        """Withdraw a text; True if it was live."""
        slot = self._find(digest)
        if slot is None:
            return False
        self.prints[slot], self.entries[slot] = 0, None
        return True

    def items(self) -> Iterator[list]:
        return (entry for entry in self.entries if entry is not None)


def text_digest(text: str = "text"):
    """SHA-256 of the text with each run of ASCII white space made one space."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE_RUN, " ").cast("binary"), 256)


def _segment(segments: int):
    return F.pmod(F.xxhash64("digest"), F.lit(segments)).alias("segment")


INDEX = "digest string, keep_id long, group_size long"


def update_index(index: DataFrame | None, added: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """The live digests (digest, keep_id, group_size) after withdrawing texts and adding documents.

    ``added`` has (digest, doc_id), ``withdrawn`` has (digest); either may
    repeat rows.  ``keep_id`` is the smallest non-null doc_id of the text.
    """
    combined = added.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")
    )
    steps = combined.select("digest", "doc_id", "n", F.lit(2).alias("step"))
    if withdrawn is not None:
        gone = withdrawn.distinct().select("digest", F.lit(None).cast("long"), F.lit(0).cast("long"), F.lit(1))
        steps = steps.union(gone)
    if index is not None:
        steps = steps.union(index.select("digest", "keep_id", "group_size", F.lit(0)))
    segments = max(LEAST_SEGMENTS, added.count() // SEGMENT_ROWS)

    def fill(rows: pa.Table) -> pa.Table:
        live = CuckooIndex()
        for digest, doc_id, n, step in sorted(
            zip(*(rows[c].to_pylist() for c in ("digest", "doc_id", "n", "step"))), key=lambda row: row[3]
        ):
            key = bytes.fromhex(digest)
            if step == 1:
                live.delete(key)
            else:
                live.insert(key, doc_id, n)
        found = list(live.items())
        return pa.table(
            {
                "digest": pa.array([e[0].hex() for e in found], pa.string()),
                "keep_id": pa.array([e[1] for e in found], pa.int64()),
                "group_size": pa.array([e[2] for e in found], pa.int64()),
            }
        )

    return steps.groupBy(_segment(segments)).applyInArrow(fill, INDEX)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id stays.  If rows repeat
    that doc_id too, one of them stays; a null doc_id stays only where its
    text has no other.  An empty table gives an empty one.
    """
    digests = saved(docs.select("doc_id", text_digest().alias("digest")), "exact_dedup")
    live = update_index(None, digests)
    rows = digests.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        rows.join(live, "digest")
        .select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    key = "_text_and_id"
    kept = exact_groups(docs).where("kept").select(F.concat_ws(" ", "text_sha256", "doc_id").alias(key))
    keyed = docs.withColumn(key, F.concat_ws(" ", text_digest(), "doc_id"))
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))  # above 1 for a repeated row
    return keyed.join(kept, key, "left_semi").withColumn("_copy", copy).where("_copy = 1").select(*docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every text of the corpus."""
    return exact_groups(documents(spark, tables_dir))
