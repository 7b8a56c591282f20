"""Chat formatting: whole conversations as token ids, with a loss mask over what the assistant says.

A conversation is written as one text, in which control strings mark its turns:

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi there<|end|>

The same strings inside roles and texts are escaped (``<|`` becomes ``<\\|``, and
so on), which can be undone.  The text is encoded once, with the place of every
token.  Control strings are tokens of their own, so no token reaches from one
turn into another, and a binary search of the sorted turns' places among the
sorted tokens' places gives the tokens to learn from.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# A conversation longer than this is written as several rows, cut between turns; bounds a task's memory.
ROW_CHARS = 4 << 20
# Text handed to the tokenizer at a time, and the longest piece of it.
ENCODED_CHARS, PIECE_CHARS = 1 << 20, 1 << 18

# No token of a byte-level tokenizer reaches over white space that follows another character.
_CUT = re.compile(r"(?<=[^\s])(?=\s)")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

FORMATTED = "conv_id long, part int, text string, ids array<int>, token_ends array<int>, learned array<boolean>"


def escaped(text: str) -> str:
    """``text`` without any ``<|``: each such pair gets a backslash between, and one more if it has some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@lru_cache(maxsize=2)
def chat_tokenizer(path: str) -> Tokenizer:
    """The byte-level tokenizer of a file, with the control strings as further tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(s, normalized=False, special=True) for s in (TURN, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a token's place includes its space
    return tokenizer


@dataclass
class Rendered:
    """A conversation, or a part of one, as text with the places of the turns to learn from."""

    conv_id: int | None
    part: int = 0
    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    size: int = 0

    def add(self, role: str | None, text: str | None) -> None:
        head, body = f"{TURN}{escaped(role or '')}{TEXT}", escaped(text or "")
        if role == LEARNED_ROLE:
            self.spans.append((self.size + len(head), self.size + len(head) + len(body)))
        self.pieces.append(head + body + END)
        self.size += len(self.pieces[-1])


def render(rows: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[Rendered]:
    """Conversations from (conv_id, role, text) in order; a very long one comes in several parts."""
    now = None
    for conv_id, role, text in rows:
        if now is None or conv_id != now.conv_id:
            if now is not None:
                yield now
            now = Rendered(conv_id)
        elif now.size >= ROW_CHARS:
            yield now
            now = Rendered(conv_id, now.part + 1)
        now.add(role, text)
    if now is not None:
        yield now


def _cut(text: str) -> list[str]:
    """``text`` in pieces of about PIECE_CHARS whose tokens are those of the whole."""
    pieces, start = [], 0
    while len(text) - start > PIECE_CHARS:
        cut = _CUT.search(text, start + PIECE_CHARS)
        if cut is None:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def learned_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in the spans; both are sorted by place."""
    inside = np.zeros(len(ends), dtype=bool)
    if spans:
        begin, stop = np.array(spans).T
        for first, last in zip(np.searchsorted(ends, begin, side="right"), np.searchsorted(starts, stop, side="left")):
            inside[first:last] = True
    return inside


def encode(tokenizer: Tokenizer, batch: list[Rendered]) -> pa.RecordBatch:
    """Rows of FORMATTED for some conversations, each encoded once."""
    texts = ["".join(r.pieces) for r in batch]
    pieces = [_cut(text) for text in texts]
    found = iter(tokenizer.encode_batch([p for cut in pieces for p in cut], add_special_tokens=False))
    ids, ends, learned = [], [], []
    for rendered, cut in zip(batch, pieces):
        own, places, at = [], [], 0
        for piece in cut:
            encoding = next(found)
            own.append(np.array(encoding.ids, np.int32))
            places.append(np.array(encoding.offsets, np.int32).reshape(-1, 2) + at)
            at += len(piece)
        starts, stops = np.concatenate(places).T
        ids.append(np.concatenate(own))
        ends.append(stops)
        learned.append(learned_tokens(starts, stops, rendered.spans))
    firsts = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(firsts, pa.array(np.concatenate(x))) for x in (ids, ends, learned)]
    return pa.RecordBatch.from_arrays(
        [pa.array([r.conv_id for r in batch], pa.int64()), pa.array([r.part for r in batch], pa.int32()), pa.array(texts), *lists],
        ["conv_id", "part", "text", "ids", "token_ends", "learned"],
    )


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Conversations from rows (conv_id, turn, role, text), one row each, in the columns of FORMATTED.

    ``token_ends`` has the characters of ``text`` before each token's end and
    ``learned`` is the loss mask: exactly the tokens of the assistant's texts.
    Turns are ordered by ``turn``, ties by role and text, and repeated rows are
    turns of their own.  A null role or text counts as empty, a null turn comes
    last, and rows without conv_id form one conversation.  A conversation of
    more than ROW_CHARS characters has several rows, numbered by ``part``; its
    turns pass through one task, which holds one such row at a time.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Rendered] = []
        for rendered in render(rows(batches)):
            held.append(rendered)
            if sum(r.size for r in held) >= ENCODED_CHARS:
                yield encode(chat_tokenizer(tokenizer), held)
                held = []
        if held:
            yield encode(chat_tokenizer(tokenizer), held)

    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text")
        .mapInArrow(run, FORMATTED)
    )


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    return [(unescaped(role), unescaped(said)) for role, said in _TURNS.findall(text)]


def learned_texts(text: str, token_ends: np.ndarray, learned: np.ndarray) -> list[str]:
    """What the tokens under the loss mask say, one text per run of such tokens."""
    edges = np.flatnonzero(np.diff(learned, prepend=False, append=False))
    before = np.concatenate([[0], token_ends])
    return [unescaped(text[before[a] : before[b]]) for a, b in zip(edges[::2], edges[1::2])]
