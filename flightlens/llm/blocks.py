"""Corpus-wide values for the hashed n-grams of a text, exchanged between blocks of documents.

Many jobs ask of every n-gram of every document something that only the whole
corpus can tell: how often it occurs, or which document has it first.  A row
per n-gram would cost far more than the texts themselves, so documents are
dealt into blocks of a few megabytes.  Each block sends the distinct keys it
has, as packed numbers, to the tasks that own them; these combine what all
blocks sent and answer in the order of the keys asked.  A key that every
document has is sent once per block, so no task sees one row per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.tables import text_bytes

BLOCK_BYTES = 6 << 20  # text of one block
OWNER_BYTES = 8 << 20  # text whose keys one owner answers for


def pack_numbers(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack_numbers(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys as their differences, all lowest bytes first, so that leading zeros compress away."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_keys(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def ask_corpus(
    docs: DataFrame,
    keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    combine: np.ufunc,
    finish: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    told: DataFrame | None = None,
) -> DataFrame:
    """Run ``finish(block, answers)`` on every block of (doc_id, text).

    ``keys_of(block)`` gives the block's distinct 64-bit keys in ascending
    order and a number for each; the answers are, for the same keys, the
    numbers of all blocks put together with ``combine`` (such as np.add).
    ``told`` has further keys and numbers to put together with them, as
    packed by ``pack_keys`` and ``pack_numbers``.
    """
    size = text_bytes(docs)
    return ask_blocks(docs.select("doc_id", "text", block_of(size)), size, keys_of, combine, finish, schema, told)


def block_of(size: int) -> Column:
    """The block of a document (doc_id, text) in a corpus of ``size`` bytes of text."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)).alias("block")


def ask_blocks(
    blocks: DataFrame,
    size: int,
    keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    combine: np.ufunc,
    finish: Callable[..., pa.Table],
    schema: str,
    told: DataFrame | None = None,
    least: int | None = None,
) -> DataFrame:
    """As ``ask_corpus``, for rows of any columns that are dealt into blocks already (column ``block``).

    ``size`` is the number of text bytes that the rows stand for.  With
    ``least``, only keys whose number reaches it are answered: ``finish`` then
    gets (block, those keys in ascending order, their numbers).
    """
    owner_bits = max(0, int(size // OWNER_BYTES).bit_length())

    def dealt(block: int | None, keys: np.ndarray, numbers: np.ndarray) -> pa.Table:
        owners = (keys >> np.uint64(64 - owner_bits)).astype(np.int64) if owner_bits else np.zeros(len(keys), np.int64)
        cuts = np.flatnonzero(np.diff(owners, prepend=-1))
        spans = list(zip(cuts, [*cuts[1:], len(keys)]))
        return pa.table(
            {
                "block": pa.array([block] * len(spans), pa.int64()),
                "owner": pa.array(owners[cuts], pa.int64()),
                "keys": pa.array([pack_keys(keys[a:b]) for a, b in spans], pa.binary()),
                "numbers": pa.array([pack_numbers(numbers[a:b].astype(np.int64)) for a, b in spans], pa.binary()),
            }
        )

    def ask(table: pa.Table) -> pa.Table:
        return dealt(table["block"][0].as_py(), *keys_of(table))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, numbers in zip(batch["keys"], batch["numbers"]):
                yield from dealt(None, unpack_keys(keys.as_py()), unpack_numbers(numbers.as_py(), "<i8")).to_batches()

    def answer(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(x.as_py()) for x in table["keys"]]
        numbers = np.concatenate([unpack_numbers(x.as_py(), "<i8") for x in table["numbers"]])
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        every = every[order]
        heads = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        totals = np.empty(len(every), np.int64)
        totals[order] = np.repeat(combine.reduceat(numbers[order], heads), np.diff(np.append(heads, len(every))))
        parts = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
        if least is not None:
            keys, parts = [k[p >= least] for k, p in zip(keys, parts)], [p[p >= least] for p in parts]
        return pa.table(
            {
                "block": table["block"],
                "owner": table["owner"],
                "answers": pa.array([pack_numbers(x) for x in parts], pa.binary()),
                "keys": pa.array([None if least is None else pack_keys(k) for k in keys], pa.binary()),
            }
        ).filter(table["block"].is_valid())  # nobody asked for what was told

    def complete(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("owner")
        found = np.concatenate([np.zeros(0, np.int64), *(unpack_numbers(x.as_py(), "<i8") for x in answers["answers"])])
        if least is None:
            return finish(table, found)
        return finish(table, np.concatenate([np.zeros(0, np.uint64), *(unpack_keys(x.as_py()) for x in answers["keys"])]), found)

    sent = "block long, owner long, keys binary, numbers binary"
    asked = blocks.groupBy("block").applyInArrow(ask, sent)
    if told is not None:
        asked = asked.union(told.select("keys", "numbers").mapInArrow(tell, sent))
    answered = asked.groupBy("owner").applyInArrow(answer, "block long, owner long, answers binary, keys binary")
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(complete, schema)
