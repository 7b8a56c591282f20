"""A quality classifier with learned subword embeddings.

Words and character n-grams are hashed into a table of learned vectors; a
document is the average of its vectors, and a softmax layer on top gives the
chance that its quality label is 1.  Both layers are trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents.

Once trained, the average and the linear layer can change places: every table
entry becomes one number (its vector's share of the logit), and a document's
logit is the average of its entries.  That table of half a megabyte is all
that scoring tasks need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.tables import documents, labels
from flightlens.llm.training import held_out, labelled_sample, sigmoid
from flightlens.llm.words import find_words, mix, run_starts, slices, text_buffer

BUCKETS = 1 << 17
GRAM = 4  # bytes per character n-gram
DIMENSIONS, EPOCHS, RATE = 12, 6, 2.0
# Labelled documents that the model is fitted on, per label.
SAMPLE_PER_CLASS = 1000
GOOD_FROM = 0.7


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of several texts as (table entries, entries before each text), one pair per kind.

    The kinds are words (one that repeats the word before it counts as
    "repeated", whatever it is), character n-grams, and a mark that every text has.
    """
    words = find_words(texts)
    hashes = words.hashes()
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.firsts[:-1][words.counts > 0]] = False
    entries = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
    entries[again] = 1

    data, at = text_buffer(texts)
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        grams = (grams << np.uint64(8)) | data[k : k + len(grams)]
    inside = run_starts(at, GRAM, len(data))
    starts = np.concatenate([[0], np.cumsum(inside)])[np.minimum(at, len(grams))]
    grams = (mix(grams[inside]) & np.uint64(BUCKETS - 1)).astype(np.int64)
    return [(entries, words.firsts), (grams, starts), (np.zeros(len(texts), np.int64), np.arange(len(texts) + 1))]


def train(sample: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Fit on (label, distinct entries, their shares); returns each entry's share of the logit."""
    random = np.random.default_rng(1)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    steps, step = EPOCHS * len(sample), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(sample)):
            label, entries, shares = sample[i]
            rate = np.float32(RATE * (1 - step / steps))
            average = shares @ vectors[entries]
            odds = np.exp(average @ layer - (average @ layer).max())
            error = odds / odds.sum()
            error[label] -= 1
            pull = layer @ error
            layer -= rate * 0.1 * np.outer(average, error)
            vectors[entries] -= rate * shares[:, None] * len(entries) ** 0.5 * pull
            step += 1
    return vectors @ (layer[:, 1] - layer[:, 0])


def fit_quality(docs: DataFrame, known: DataFrame) -> np.ndarray:
    """Train on up to SAMPLE_PER_CLASS documents of each quality label; without any, every score is 0.5."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                entries, n = np.unique(
                    np.concatenate([x for x, _ in features(batch["text"].slice(row, 1))]), return_counts=True
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["label"].slice(row, 1).cast(pa.int32()),
                        pa.array([entries.astype(np.int32).tobytes()]),
                        pa.array([(n / n.sum()).astype(np.float32).tobytes()]),
                    ],
                    ["label", "entries", "shares"],
                )

    rows = (
        labelled_sample(docs, known, "quality", SAMPLE_PER_CLASS)
        .select("doc_id", "label", "text")
        .mapInArrow(count, "label int, entries binary, shares binary")
        .collect()
    )
    rows = sorted((r.label, bytes(r.entries), bytes(r.shares)) for r in rows)  # reruns agree
    return train([(label, np.frombuffer(e, np.int32), np.frombuffer(s, np.float32)) for label, e, s in rows])


def score_texts(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for entries, firsts in features(texts):
        sums = np.concatenate([[0.0], np.cumsum(table[entries], dtype=np.float64)])
        total += sums[firsts[1:]] - sums[firsts[:-1]]
        count += np.diff(firsts)
    return sigmoid(total / count)


def with_quality(docs: DataFrame, known: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that each document is good; works on whole texts.

    A null text counts as empty; an empty text gets the score of the mark that
    all texts share.  Labels, language, source and doc_id are never inputs, so
    repeated rows score alike.  A column named ``column`` is replaced; an empty
    table stays empty.
    """
    table = fit_quality(docs, known)
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(score_texts(part["text"], table))], [*part.schema.names, column]
                )

    return docs.mapInArrow(score, T.StructType([*docs.schema, T.StructField(column, T.DoubleType())]))


def good_documents(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns."""
    unused = "_" + max(docs.columns, key=len)
    return with_quality(docs, known, unused).where(F.col(unused) >= GOOD_FROM).select(*docs.columns)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = with_quality(docs, labels(spark, tables_dir))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
