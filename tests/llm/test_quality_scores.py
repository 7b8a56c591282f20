"""Quality scores against a plain average over a text's own words and characters."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import quality
from flightlens.llm.words import Words, mix

from .rows import corpus

TEXTS = ["ab", "", None, "abc", "abcd", "word word word other", "é é", "x", " \n "] + [t for _, t, _ in corpus(5, 20)]


def slot(data: bytes) -> int:
    """The table entry of one word."""
    size = np.array([0, len(data)])
    hashed = Words(np.frombuffer(data, np.uint8), size[:1], size[1:], size).hashes()
    return int(hashed[0] & np.uint64(quality.BUCKETS - 1))


def plain_score(text: str | None, table: np.ndarray) -> float:
    data = (text or "").encode()
    found, before = [table[0]], None
    for word in data.split():
        found.append(table[1 if word == before else slot(word)])
        before = word
    for at in range(len(data) - quality.GRAM + 1):
        gram = np.array([int.from_bytes(data[at : at + quality.GRAM], "big")], np.uint64)
        found.append(table[int(mix(gram)[0] & np.uint64(quality.BUCKETS - 1))])
    return 1 / (1 + math.exp(-sum(found) / len(found)))


def test_scores_depend_on_the_text_alone():
    table = np.random.default_rng(1).normal(0, 2, quality.BUCKETS)
    short = [t for t in TEXTS if len(t or "") < 2000]
    together = quality.score_texts(pa.array(short), table)
    assert together == pytest.approx([plain_score(t, table) for t in short])
    alone = [quality.score_texts(pa.array([t], pa.string()), table)[0] for t in short]
    assert together == pytest.approx(alone)
    assert quality.score_texts(pa.array(short[::-1]), table) == pytest.approx(together[::-1])
