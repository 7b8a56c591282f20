"""The filter audit against plain filters applied one after another to made-up documents."""

from __future__ import annotations

import re
from itertools import permutations

from flightlens.llm import filter_audit

from .rows import SCHEMA

TEXTS = [
    None,
    "",
    " \t\n",
    "Some text of a few words",
    "Some text of a few words",
    "some text of a few words",
    " ".join(f"word{i}" for i in range(200)),
    " ".join(f"word{i}" for i in range(199)),
    "again " * 300 + "end",
    "again " * 300 + "end",
    " ".join(f"WORD{i}" for i in range(250)),
    " ".join(f"word{i}" for i in range(250)) + " 5 % & more",
    " ".join(f"word{i % 110}" for i in range(220)),
    " ".join(f"word{i % 109}" for i in range(220)),
    "é" * 50_000,
]


def plain_failures(text: str, earlier: set[str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier,
    }
    return {letter for letter, failed in fails.items() if failed}


def plain_audit(rows: list[tuple], quality: dict, toxic: dict) -> set[tuple]:
    """Apply the filters of each order in turn, removing documents as it goes."""
    fails, texts = {}, {}
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        earlier = {t for i, t in texts.items() if i < doc_id}
        fails[doc_id, lang or ""] = plain_failures(text or "", earlier)
        texts[doc_id] = text or ""
    out, removed_by = [], {}
    for part in {part for _, part in fails}:
        for order in permutations("ABCDE"):
            left = [i for i, p in fails if p == part]
            for step, letter in enumerate(order, 1):
                hit = [i for i in left if letter in fails[i, part]]
                before = len([i for i, p in fails if p == part and letter in fails[i, p]]) - len(hit)
                alone = len([i for i, p in fails if p == part and fails[i, p] == {letter}])
                left = [i for i in left if i not in hit]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(hit)
                lost = [sum(labels.get(i) == 1 for i in hit) for labels in (quality, toxic)]
                out.append((part, "".join(order), step, len(left), len(hit), before, alone, *lost, letter))
    return {(*row[:-1], removed_by[row[0], row[-1]]) for row in out}


def test_audit_matches_filters_applied_in_turn(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_AT_ONCE", 3)  # so that common texts are dealt over tasks here
    rows = [(i * 7 % 150, text, [None, "en", "de"][i % 3]) for i, text in enumerate(TEXTS * 10)]
    quality, toxic = {i: i % 2 for i in range(0, 150, 3)}, {i: i % 5 == 0 and 1 for i in range(0, 150, 4)}
    docs = spark.createDataFrame([(i, t, lang, "s", 0, 1, "k", "s", 2) for i, t, lang in rows], SCHEMA)
    known = [(i, quality.get(i), int(toxic[i]) if i in toxic else None) for i in {*quality, *toxic}]
    labels = spark.createDataFrame(known, "doc_id long, quality int, toxic int")
    found = filter_audit.order_audit(filter_audit.failure_counts(docs, labels))
    assert {tuple(row) for row in found.collect()} == plain_audit(rows, quality, toxic)


def test_missing_and_repeated_ids(spark):
    text = "made up text"
    docs = spark.createDataFrame([(None, text, "en"), (5, text, "en"), (5, text, "en"), (7, text, "en")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {row.bits: row.n for row in filter_audit.failure_counts(docs, none).collect()}
    assert found == {1: 3, 17: 1}  # all are short; only the last one has an earlier copy
    assert filter_audit.order_audit(filter_audit.failure_counts(docs.limit(0), none)).count() == 0
