"""Bounded samples of labelled documents for models that are fitted on the Spark driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents whose checksum leaves this remainder are held out: no model sees their labels.
PARTS, HELD_OUT = 4, 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing; a null doc_id has no label and is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % PARTS == HELD_OUT, F.lit(False))


def sampled_labels(labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """(doc_id, label) of about ``per_class`` documents of each label 0 and 1, none of them held out.

    All are taken if there are fewer.  The choice is a cut-off on a hash of
    doc_id, so reruns agree, and no task sees all rows of a label.  A doc_id
    with several labels counts by its largest; null labels are left out.
    """
    known = labels.where(F.col(column).isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max(column).alias("label"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    last = {x: min(2**63 - 1, (per_class * 2**64) // n - 2**63) for x, n in sizes.items()}
    chosen = F.lit(False)
    for label, hash_ in last.items():
        chosen |= (F.col("label") == label) & (F.xxhash64("doc_id") <= hash_)
    return known.where(chosen)


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """(doc_id, label, text): up to ``per_class`` documents of each label, those with the smallest hashes of doc_id.

    Of rows that repeat a doc_id all are taken.
    """
    candidates = sampled_labels(labels, column, 2 * per_class)  # so many that enough remain by all odds
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = candidates.withColumn("place", place).where(F.col("place") <= per_class).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
