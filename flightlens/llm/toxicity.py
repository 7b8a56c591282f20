"""Toxicity categories, predicted one after another by a chain of classifiers.

Each category has a logistic regression on the distinct words of a document
(hashed).  Every model but the first also sees the probabilities of the
categories before it.  For training, those probabilities are out-of-fold: each
document's come from models that were fitted without it, so a later model
learns how far to trust them on new text.

The labels only say whether a document is toxic.  Within toxic documents the
narrower categories are told by seed words (a document is an insult if it is
labelled toxic and calls somebody a name), and the chain ends with the label
label itself, so words that no seed lists are learned too.

Which words tell something is counted over up to WORDS_PER_CLASS labelled documents
of each label, none of them held out.  The chain is fitted on a sample of them.  Its models also see the sum
of the words' log odds by those counts, so a word too rare for the sample still
weighs in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.llm.tables import documents, labels, saved
from flightlens.llm.training import held_out, sampled_labels, sigmoid
from flightlens.llm.words import find_words, mix, slices

# Seed words of the narrower categories; "toxic" is the label.
SEEDS = {
    "insult": ["idiot", "moron", "loser", "clown", "fool", "stupid", "dumb", "scum"],
    "contempt": ["trash", "garbage", "pathetic", "worthless", "disgusting", "useless"],
}
CATEGORIES = [*SEEDS, "toxic"]

BUCKETS = 1 << 18
FOLDS, NEWTON_STEPS, RIDGE = 4, 12, 0.05
LOOKS, ORDERS = 8, 8
# A word tells something about the label from so many documents and standard errors on.
LEAST_DOCUMENTS, CLEARLY = 5, 4.0
# Words with a weight of their own besides their log odds: those that most documents of the sample have.
OWN_INPUTS = 500
# Labelled documents whose words are counted, and those that the chain is fitted on, per label.
WORDS_PER_CLASS = 50_000
SAMPLE_PER_CLASS = 1000
TOXIC_FROM = 0.5

# Words here are runs of letters and digits, so "Moron!" and "moron" are one.
_LETTERS = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(table entries, entries before each text): each text's distinct hashed words."""
    words = find_words(texts, lower=True, letters=_LETTERS)
    row = np.repeat(np.arange(len(texts), dtype=np.int64), words.counts)
    keys = np.unique(row * BUCKETS + (words.hashes() & np.uint64(BUCKETS - 1)).astype(np.int64))
    return keys % BUCKETS, np.searchsorted(keys // BUCKETS, np.arange(len(texts) + 1))


def counts_by_label(rows: DataFrame) -> np.ndarray:
    """(2, BUCKETS + 1): documents of each label with each table entry, and all of them, from (label, entries)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for label, row in zip(batch["label"].to_pylist(), batch["entries"]):
                found[label, np.frombuffer(row.as_buffer(), np.int32)] += 1
                found[label, BUCKETS] += 1
        label, entry = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (label, entry, found[label, entry])], ["label", "entry", "n"])

    found = rows.select("label", "entries").mapInArrow(count, "label long, entry long, n long")
    totals = found.groupBy("label", "entry").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    counts[totals["label"].to_numpy(), totals["entry"].to_numpy()] = totals["n"].to_numpy()
    return counts


def without_near_copies(rows: DataFrame) -> DataFrame:
    """The rows of (id, label, entries) with words that are no near copies of one with a smaller id.

    Near copies share rare words that then look telling.  Two documents count
    as near copies if in one of LOOKS looks, each of ORDERS random orders puts
    the same word of both first.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), np.int32) for x in batch["entries"]]
            ids = batch["id"].filter(pa.array([len(x) > 0 for x in own], pa.bool_()))
            if len(ids):
                words = np.concatenate(own).astype(np.uint64)
                heads = np.cumsum([0, *(len(x) for x in own if len(x))])[:-1]
                for k in range(LOOKS):
                    sign = np.full(len(heads), k, np.uint64)
                    for n in range(k * ORDERS, (k + 1) * ORDERS):
                        sign = mix(sign + np.minimum.reduceat(mix(words + np.uint64((n + 1) << 32)), heads))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(sign.view(np.int64))], ["id", "look"])

    looks = rows.select("id", "entries").mapInArrow(look, "id long, look long")
    firsts = looks.groupBy("look").agg(F.min("id").alias("id")).groupBy("id").count()
    return rows.join(firsts.where(F.col("count") == LOOKS).select("id"), "id", "left_semi").dropDuplicates(["id"])


def telling_entries(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries whose share of documents differs clearly by label, and the log odds of each.

    Most words of a corpus are rare; a model could learn the sample by heart
    from them.  The test is the usual one for two proportions.
    """
    sizes = np.maximum(counts[:, BUCKETS], 1)
    counts = counts[:, :BUCKETS]
    pooled = counts.sum(axis=0) / sizes.sum()
    error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / sizes).sum())
    apart = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) / error
    telling = np.flatnonzero((apart >= CLEARLY) & (counts.sum(axis=0) >= LEAST_DOCUMENTS))
    shares = (counts[:, telling] + 0.5) / (sizes[:, None] + 1)
    return telling, np.log(shares[1] / shares[0])


def fit_linear(inputs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Logistic regression with a ridge penalty by Newton steps; the last weight is the intercept."""
    x = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.full(x.shape[1], RIDGE)
    weights = np.zeros(x.shape[1])
    for _ in range(NEWTON_STEPS):
        p = sigmoid(x @ weights)
        slope = x.T @ (wanted - p) - penalty * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
    return weights


def fit_chain(rows: list[np.ndarray], wanted: np.ndarray, telling: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """One row per category: a weight per table entry, one per earlier category, the intercept.

    ``wanted`` has a column of 0 and 1 for each category, the label last.  The
    words that most documents of the sample have get inputs of their own; all
    of them share the sum of their log odds.
    """
    has = np.array([np.isin(telling, row) for row in rows], bool).reshape(len(rows), len(telling))
    often = np.argsort(-has.sum(axis=0), kind="stable")[:OWN_INPUTS]
    inputs = np.column_stack([has[:, often], has @ odds])
    folds = np.arange(len(rows)) % FOLDS
    chain = np.zeros((wanted.shape[1], BUCKETS + wanted.shape[1]), np.float32)
    for k, category in enumerate(wanted.T):
        weights = fit_linear(inputs, category)
        chain[k, telling] = weights[len(often)] * odds
        chain[k, telling[often]] += weights[: len(often)]
        chain[k, BUCKETS : BUCKETS + k] = weights[len(often) + 1 : -1]
        chain[k, -1] = weights[-1]
        unseen = np.zeros(len(rows))
        for fold in range(FOLDS):
            weights = fit_linear(inputs[folds != fold], category[folds != fold])
            unseen[folds == fold] = sigmoid(inputs[folds == fold] @ weights[:-1] + weights[-1])
        inputs = np.column_stack([inputs, unseen])
    return chain


def fit_toxicity(docs: DataFrame, known: DataFrame) -> np.ndarray:
    """Choose words by up to WORDS_PER_CLASS documents of each label and train the chain on SAMPLE_PER_CLASS."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                entries, firsts = distinct_words(batch["text"])
                own = [entries[a:b].astype(np.int32).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(own, pa.binary())], ["doc_id", "label", "entries"])

    labelled = sampled_labels(known, "toxic", WORDS_PER_CLASS).select("doc_id", F.col("label").cast("long"))
    texts = docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id").select("doc_id", "label", "text")
    rows = texts.mapInArrow(read, T.StructType([docs.schema["doc_id"], T.StructField("label", T.LongType()), T.StructField("entries", T.BinaryType())]))
    rows = saved(rows.select(F.xxhash64("doc_id", "entries").alias("id"), "label", "entries"), "toxicity_words")
    rows = saved(without_near_copies(rows), "toxicity_unlike")
    telling, odds = telling_entries(counts_by_label(rows))

    sample = [r for x in (0, 1) for r in rows.where(F.col("label") == x).orderBy("id").limit(SAMPLE_PER_CLASS).collect()]
    sample.sort(key=lambda r: r.id)  # reruns agree
    entries = [np.frombuffer(r.entries, np.int32) for r in sample]
    seeds = [distinct_words(pa.array([" ".join(words)]))[0] for words in SEEDS.values()]
    wanted = [[*(float(r.label and np.isin(words, e).any()) for words in seeds), float(r.label)] for r, e in zip(sample, entries)]
    return fit_chain(entries, np.array(wanted).reshape(len(sample), len(CATEGORIES)), telling, odds)


def chain_probabilities(texts: pa.Array, chain: np.ndarray) -> np.ndarray:
    """(texts, categories): each category's probability, given those of the categories before it."""
    entries, firsts = distinct_words(texts)
    found = np.zeros((len(texts), len(chain)))
    for k, weights in enumerate(chain):
        sums = np.concatenate([[0.0], np.cumsum(weights[entries], dtype=np.float64)])
        earlier = found[:, :k] @ weights[BUCKETS : BUCKETS + k]
        found[:, k] = sigmoid(sums[firsts[1:]] - sums[firsts[:-1]] + earlier + weights[-1])
    return found


def toxicity(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, insult, contempt, toxic): the probability of each category for every document.

    A null text counts as empty and gets the score of a text without words;
    repeated rows are scored alike.  Without labels every score is 0.5.
    """
    chain = fit_toxicity(docs, known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = chain_probabilities(part["text"], chain).T
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns)], ["doc_id", *CATEGORIES])

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.DoubleType()) for c in CATEGORIES)])
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its category probabilities and the verdict (predicted 1: toxic)."""
    found = toxicity(documents(spark, tables_dir), labels(spark, tables_dir))
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        *SEEDS,
        F.col("toxic").alias("score"),
        (F.col("toxic") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
