"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library.

Natural text repeats its words, so texts are cut where white space follows a
word, each distinct piece is encoded once, and the ids are put together again.
Both supported kinds of tokenizer (byte-level BPE whose tokens may start with
the space, and BPE that drops white space) never form a token across such a
cut, so the ids are those of the whole text.
"""

from __future__ import annotations

import ctypes
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flightlens.llm.words import IS_WORD, Words, text_buffer

# Distinct pieces handed to the tokenizer at a time; bounds its temporary objects.
PIECES_AT_ONCE = 10_000
# Pieces whose ids a task process remembers (some tens of bytes each); beyond it, it starts afresh.
REMEMBERED = 1_000_000

# Pieces of Latin letters and ASCII signs without digits can be encoded in one text, parted by " 0".
_JOINABLE = r"^[ \t\n\v\f\r]?[!-/:-~\x{C0}-\x{2AF}]+$"
_PARTING = " 0"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, and at each white space right after a character that is none.

    A printable ASCII character, or one of two bytes with a lead byte C3-DF,
    is no white space; after longer characters no cut is made.
    """
    before = np.concatenate([np.zeros(2, np.uint8), data])
    one, two = before[1:-1], before[:-2]
    solid = ((one > 0x20) & (one < 0x7F)) | ((one >= 0x80) & (two >= 0xC3) & (two <= 0xDF))
    cut = ~IS_WORD[data] & solid
    cut[at[:-1][np.diff(at) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes batches of texts and remembers the ids of the pieces it has met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # "<|endoftext|>" written in a text is ordinary text
        self.parting = self._ids([_PARTING])[0]
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # of the known pieces, by hash
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and counts of joinable pieces from one text; None if the parting marks cannot be told apart."""
        if len(self.parting) != 1:
            return None
        text = _PARTING.join([*pieces.to_pylist(), ""])
        ids = np.array(self._ids([text])[0], np.uint32)
        marks = ids == self.parting[0]
        ends = np.flatnonzero(marks)
        if len(ends) != len(pieces):
            return None
        return ids[~marks], np.diff(ends, prepend=-1) - 1

    def _hashes(self, pieces: pa.Array) -> np.ndarray:
        data, at = text_buffer(pieces)
        return Words(data, at[:-1], at[1:], at).hashes()

    def _find(self, pieces: pa.Array) -> np.ndarray:
        """Places of pieces among the remembered ones, or -1; equal hashes are checked by the text."""
        hashes = self._hashes(pieces)
        at = np.searchsorted(self.hashes, hashes)
        hit = np.flatnonzero(at < len(self.hashes))
        hit = hit[self.hashes[at[hit]] == hashes[hit]]
        found = self.places[at[hit]]
        same = pc.equal(self.known.take(pa.array(found)), pieces.take(pa.array(hit))).to_numpy(zero_copy_only=False)
        places = np.full(len(pieces), -1, np.int64)
        places[hit[same]] = found[same]
        return places

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode pieces not met before; returns their places among the remembered ones."""
        joinable = pc.match_substring_regex(pieces, _JOINABLE).to_numpy(zero_copy_only=False)
        new, order = [], []
        for at, join in ((np.flatnonzero(joinable), True), (np.flatnonzero(~joinable), False)):
            for start in range(0, len(at), PIECES_AT_ONCE):
                order.append(at[start : start + PIECES_AT_ONCE])
                some = pieces.take(pa.array(order[-1]))
                found = self._joined(some) if join else None
                if found is None:
                    each = self._ids(some.to_pylist())
                    found = np.fromiter(chain.from_iterable(each), np.uint32), np.array([*map(len, each)], np.int64)
                new.append((some, *found))
        places = np.empty(len(pieces), np.int64)
        places[np.concatenate(order)] = np.arange(len(self.known), len(self.known) + len(pieces))
        some, ids, counts = zip(*new)
        hashes = self._hashes(pieces)
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.places = (np.insert(old, at, x[order]) for old, x in ((self.hashes, hashes), (self.places, places)))
        self.known = pa.concat_arrays([self.known, *some])
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids per text) without special tokens; null counts as empty."""
        data, at = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cuts = _cuts(data, at)
        bounds = pa.py_buffer(np.append(cuts, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(cuts), [None, bounds, pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        distinct = pieces.dictionary.cast(pa.large_string())
        if len(self.known) > REMEMBERED:
            self._forget()
        places = self._find(distinct)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = self._learn(distinct.take(pa.array(new)))
        which = places[pieces.indices.to_numpy()]
        heads, lengths = self.ends[which], self.ends[which + 1] - self.ends[which]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(heads - (ends - lengths), lengths) + np.arange(ends[-1])]
        return ids, np.diff(np.concatenate([[0], ends])[np.searchsorted(cuts, at)])


def free_memory() -> None:
    """Give freed memory back to the system; Spark keeps task processes for later tasks, beside new ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim is not None:
        trim(0)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The task process's own encoder for a tokenizer file."""
    return Encoder(path)
