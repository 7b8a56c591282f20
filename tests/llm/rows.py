"""Small corpora, made up for the tests: repeated, empty, missing and very long texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Columns that the operators also use internally must not disturb them.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block long, key string, size string, digest int"


def corpus(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None, str | None]]:
    """(doc_id, text, source), with near copies, shared passages and odd rows."""
    random.seed(seed)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 9))) for _ in range(400)]
    passage = " ".join(random.choices(words, k=20))
    rows: list = []
    for i in range(n):
        own = random.choices(words, k=random.randint(1, 120))
        if i % 5 == 4:
            own = rows[i - 1][1].split()
            own[random.randrange(len(own))] = "changed"
        text = " ".join(own)
        rows.append((i, f"{text}\n{passage}" if i % 7 == 0 else text, f"s{i % 4}" if i % 9 else None))
    rows += [(n, None, "s1"), (n + 1, "", None), (n + 2, " \t\n ", "s2"), (n + 3, "one two", "s0"), (n + 4, "One  TWO", "s0")]
    rows += [(n + 5, "word " * 30_000, "s3"), (n + 6, "x" * 50_000, "s3"), rows[3], rows[3], (n + 7, rows[3][1], "s9")]
    return rows


def table(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", s, 0, 1, "k", "s", 2) for i, t, s in rows], SCHEMA)
