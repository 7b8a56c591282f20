"""Phrase mining against plain counting of all runs of words."""

from __future__ import annotations

import collections
import re

import numpy as np

from flightlens.llm import blocks, phrases

from .rows import SCHEMA, corpus, table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for m in range(1, 6):
                counts[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            q[i : i + m]
            for q, b in frequent.items()
            for m in range(2, len(q))
            for i in range(len(q) - m + 1)
            if 100 * b >= 100 * f[q[i : i + m]]
        }
        rated = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return out


def test_phrases_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)  # several blocks, and several tasks that sum their counts
    monkeypatch.setattr(blocks, "OWNER_BYTES", 50_000)
    # Made up: capital letters, punctuation inside phrases, odd white space, a missing language.
    more = ["New York, new  york; NEW\tYORK. New\nYork city in new york", "of the of the of the of the", "É é É é", "a", " . , "]
    rows = [(lang, text) for i, (_, text, _) in enumerate(corpus()) for lang in [["en", None, "und"][i % 3]]]
    rows += [(lang, text) for text in more * 4 for lang in ("en", "de")]
    docs = spark.createDataFrame([(i, t, lang, "s", 0, 1, "k", "s", 2) for i, (lang, t) in enumerate(rows)], SCHEMA)
    for least, top in ((3, 10_000), (2, 25)):
        found = [tuple(row) for row in phrases.phrases(docs, least, top).collect()]
        assert sorted(found) == sorted(plain_phrases(rows, least, top))


def test_nothing_frequent(spark):
    assert phrases.phrases(table(spark, [])).count() == 0
    assert phrases.phrases(table(spark, [(1, None, "s"), (2, "one two three", "s")])).count() == 0


def test_index_finds_runs_and_their_neighbours():
    runs = np.array([0, 1, 2, 3, 0, 1, 2, 4, 0, 5, 1, 2, 4, 0], np.int32)
    index = phrases.PhraseIndex.build(runs)
    found = {}
    for level in index.phrases(lambda words: np.ones(len(words), bool)):
        for words, left, right in zip(level.words.tolist(), level.left, level.right):
            found[tuple(words)] = (int(left), int(right))
    assert found == {
        (1, 2): (0, 0), (2, 3): (1, 0), (2, 4): (1, 0), (5, 1): (0, 2),
        (1, 2, 3): (0, 0), (1, 2, 4): (0, 0), (5, 1, 2): (0, 4), (5, 1, 2, 4): (0, 0),
    }
    counts = [sorted(sizes.tolist()) for _, sizes in index.counts(np.arange(5, dtype=np.uint64))]
    assert counts == [[1, 1, 2, 3], [1, 1, 2], [1], []]
