"""Reading the corpus tables and saving intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.plans.common import run_dir, table_path

# Words are separated by ASCII white space; these are the same characters as in ``words.SPACES``.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


# Spark's setting to remove a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back.

    Later steps then read the finished rows, a few columns at a time, and a
    lost executor costs no more than the step that was running.  The shuffle
    files of the step are freed at once, so a job of many steps needs the disk
    of one.
    """
    path = run_dir(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts; sizes the number of groups that later steps deal the work into."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
