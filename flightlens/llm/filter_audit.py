"""How quality filters interact: what each one removes, alone and in every order of application.

Five filters judge a document:

* A: it has fewer than 200 words;
* B: fewer than half of its words are distinct;
* C: more than 3 % of its characters are capital letters A-Z;
* D: it holds one of the characters ``#$%&*|``;
* E: a document with a smaller doc_id has the same text.

E is an existential self-join: a left-semi join on a hash of the text, the text
itself and a smaller doc_id.  Its ids are put together with the failures of the
other filters, and documents are counted by the combination of filters they
fail.  There are at most 32 combinations in a part of the corpus, and those
counts tell the outcome of all 120 orders without reading a text again.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.tables import SPACE_RUN, documents, labels

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT, MOST_CAPITALS = 50, 3  # per cent of the words and of the characters
SYMBOLS = r"[#$%&*|]"
# Copies of one text that one task compares with the earliest of them.
COPIES_AT_ONCE = 1000


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_failures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``bits``, the filters A to D that each text fails; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words, distinct = F.col("_words"), F.size(F.array_distinct("_words"))
    fails = {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * distinct < LEAST_DISTINCT * F.size(words),
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > MOST_CAPITALS * F.char_length(text),
        "D": text.rlike(SYMBOLS),
    }
    bits = sum((F.when(failed, _bit(letter)).otherwise(0) for letter, failed in fails.items()), F.lit(0))
    return docs.withColumn("_words", F.array_remove(F.split(text, SPACE_RUN), "")).withColumn("bits", bits).drop("_words")


def copies_of_earlier(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, text_hash, ...) whose exact text a smaller doc_id has too.

    Only texts whose hash repeats are compared.  A text with very many copies
    is dealt over several tasks, each of which gets its earliest document.
    """
    hashes = docs.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = docs.join(hashes, "text_hash").withColumn("shares", 1 + F.floor(F.col("copies") / COPIES_AT_ONCE))
    earliest = (
        repeated.groupBy("text_hash", "text", "shares")
        .agg(F.min("doc_id").alias("earliest"))
        .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    )
    later = repeated.withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares")).alias("later")
    same = [F.col(f"later.{c}") == F.col(f"earliest.{c}") for c in ("text_hash", "share", "text")]
    return later.join(earliest.alias("earliest"), [*same, F.col("earliest") < F.col("doc_id")], "left_semi").select(*docs.columns)


def failure_counts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(part, bits, n, good, toxic): documents per language and combination of failed filters.

    ``good`` and ``toxic`` count those whose label of that name is 1.  Rows
    that repeat a doc_id are documents of their own; a null doc_id is neither
    smaller nor larger than another.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    ids = ["doc_id", "part", "text_hash"]
    own = text_failures(texts).select(*ids, "bits", F.lit(1).alias("rows"))
    copied = copies_of_earlier(texts).select(*ids, F.lit(_bit("E")), F.lit(0))
    failed = own.union(copied).groupBy(*ids).agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))
    marks = known.groupBy("doc_id").agg(*[F.max(F.col(c) == 1).cast("int").alias(c) for c in ("quality", "toxic")])
    marks = marks.where("quality = 1 OR toxic = 1")
    count = lambda c: F.coalesce(F.sum(F.col("rows") * F.col(c)), F.lit(0))
    return failed.join(marks, "doc_id", "left").groupBy("part", "bits").agg(
        F.sum("rows").alias("n"), count("quality").alias("good"), count("toxic").alias("toxic")
    )


def _steps() -> Column:
    """Every step of every order: the order, the step's number, its filter and the filters before it."""
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": _bit(order[i]), "before": sum(map(_bit, order[:i]))}
        for order in permutations(FILTERS)
        for i in range(len(order))
    ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")


def order_audit(counts: DataFrame) -> DataFrame:
    """What each step of each filter order does to each part, from the counts of ``failure_counts``.

    ``shapley`` adds up what the step's filter removes over all orders.  A
    document that fails k filters is removed by each of them in 120 / k orders.
    """
    fails = F.col("bits").bitwiseAND(F.col("own")) != 0
    gone = F.col("bits").bitwiseAND(F.col("before")) != 0
    total = lambda chosen, what="n": F.sum(F.when(chosen, F.col(what)).otherwise(0))
    orders = 120 * F.col("n") / F.bit_count("bits")
    return (
        counts.select("*", F.inline(_steps()))
        .groupBy("part", "filter_order", "step")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(F.col("bits") == F.col("own")).alias("unique_fails"),
            total(fails & ~gone, "good").alias("good_lost"),
            total(fails & ~gone, "toxic").alias("toxic_lost"),
            F.sum(F.when(fails, orders).otherwise(0)).cast("long").alias("shapley"),
        )
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all five filters over the whole corpus, per language."""
    return order_audit(failure_counts(documents(spark, tables_dir), labels(spark, tables_dir)))
