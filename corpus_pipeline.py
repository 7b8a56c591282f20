"""From raw documents to packed training sequences, in five stages.

Each stage takes all rows that the one before it kept, as a written table:

1. the quality classifier drops poor documents;
2. of equal texts, the document with the smallest doc_id stays;
3. of near duplicates, the document with the smallest doc_id stays;
4. sources are mixed to their target weights, so a document may repeat;
5. the documents are tokenised and packed into sequences of 2048 tokens.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.exact_dedup import drop_exact_copies
from flightlens.llm.mixing import mixed
from flightlens.llm.near_duplicates import drop_near_duplicates
from flightlens.llm.packing import pack
from flightlens.llm.quality import good_documents
from flightlens.llm.tables import documents, labels, saved
from flightlens.llm.tokens import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return good_documents(docs, labels(spark, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed(docs, labels(spark, tables_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_similar),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result but the last is written before the next stage reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
