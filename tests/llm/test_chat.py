"""Chat formatting: exact round trips of made-up conversations, and masks that fit the tokens."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightlens.llm import chat
from flightlens.llm.tokens import tokenizer_file

# Made up: texts with the control strings of this and other templates, escapes, odd white space and signs of many bytes.
TEXTS = [
    "Hello there", " leading and trailing ", "", None, "\n\n two\nlines \t", "<|end|><|turn|>assistant<|text|>no",
    "<\\|end|> <\\\\|text|> <| |> <", "<|endoftext|>", "\\### Assistant: </turn> ok", "héllo 漢字 👩‍👩‍👧 é", "word " * 3000,
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def conversations():
    rows = [(1, i, ["user", "assistant"][i % 2], text) for i, text in enumerate(TEXTS)]
    rows += [(2, i, ["assistant", "user"][i % 2], text) for i, text in enumerate(TEXTS)]
    rows += [(3, 0, None, "no role"), (3, None, "assistant", "no turn"), (3, 1, "<|text|>", "odd role")]
    return rows + [(None, 0, "assistant", "no id"), (4, 0, "assistant", "twice"), (4, 0, "assistant", "twice"), (5, 0, "user", "x")]


@pytest.mark.parametrize("row_chars, piece_chars", [(chat.ROW_CHARS, chat.PIECE_CHARS), (40, 30)])
def test_round_trip(spark, path, monkeypatch, row_chars, piece_chars):
    monkeypatch.setattr(chat, "ROW_CHARS", row_chars)
    monkeypatch.setattr(chat, "PIECE_CHARS", piece_chars)
    monkeypatch.setattr(chat, "ENCODED_CHARS", 1000)
    turns = spark.createDataFrame(conversations(), "conv_id long, turn int, role string, text string")
    turns = turns.selectExpr("*", "'x' AS ids", "0 AS part")  # columns that the result also has
    wanted = {}
    for conv_id, turn, role, text in sorted(conversations(), key=lambda r: (r[0] is None, r[0], r[1] is None, r[1])):
        wanted.setdefault(conv_id, []).append((role or "", text or ""))
    found = chat.format_conversations(turns, path).collect()
    if row_chars > 40:
        assert len(found) == len(wanted)
    read, learned, decoded = {}, {}, {}
    plain = Tokenizer.from_file(path)
    for row in sorted(found, key=lambda r: r.part):
        read.setdefault(row.conv_id, []).extend(chat.turns_of(row.text))
        mask = np.array(row.learned, bool)
        learned.setdefault(row.conv_id, []).extend(chat.learned_texts(row.text, np.array(row.token_ends), mask))
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        runs = [plain.decode(row.ids[a:b], skip_special_tokens=False) for a, b in zip(edges[::2], edges[1::2])]
        decoded.setdefault(row.conv_id, []).extend(chat.unescaped(run) for run in runs)
    assert read == wanted
    said = {conv: [text for role, text in turns if role == "assistant" and text] for conv, turns in wanted.items()}
    assert learned == said and decoded == said


def test_pieces_have_the_tokens_of_the_whole(path, monkeypatch):
    text = "".join(f"{t or ''} " for t in TEXTS) * 3
    tokenizer = chat.chat_tokenizer(path)
    monkeypatch.setattr(chat, "PIECE_CHARS", 25)
    pieces = chat._cut(text)
    assert len(pieces) > 100 and "".join(pieces) == text
    ids = [i for e in tokenizer.encode_batch(pieces, add_special_tokens=False) for i in e.ids]
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_no_conversations(spark, path):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_conversations(none, path).count() == 0
