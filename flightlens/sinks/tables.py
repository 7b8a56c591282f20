"""Publishing a table so that a rerun replaces it without deleting anything.

Each run writes a new version folder next to the earlier ones and then
appends a commit record.  Readers take the newest committed version, so a
rerun replaces the table for every reader, a failed run (data written but no
commit) is never seen, and no earlier output is removed while someone may
still read it.  Old versions are left for the operator's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    writer: Callable | None = None,
) -> str:
    """Write ``df`` as a new version of ``table_dir`` and commit it; returns the version's path."""
    version = new_version()
    path = f"{table_dir}/v_{version}"
    if writer is not None:
        writer(df, path)
    else:
        w = df.write.format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
    spark = df.sparkSession
    record = spark.createDataFrame([(version, path)], "version string, path string")
    record.coalesce(1).write.mode("append").json(f"{table_dir}/{COMMITS}")
    return path


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of ``table_dir``, or None when nothing is committed."""
    try:
        commits = spark.read.schema("version string, path string").json(f"{table_dir}/{COMMITS}")
        row = commits.agg(F.max_by("path", "version").alias("path")).first()
    except Exception as e:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
    return row["path"] if row is not None else None


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest committed version of a published table."""
    path = current_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
