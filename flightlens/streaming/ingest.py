"""Incremental ingest: append newly landed lines to the typed flight table, each line once.

Every micro-batch is typed, deduplicated on (src_file, src_line), and
anti-joined with the rows already in the table for the same delivery
files; only new lines are appended.  The table is partitioned by
``src_file``, so the anti-join reads just the partitions of the files in the
batch (a short list, since a batch takes at most ``MAX_FILES`` landed files).  Because the
check runs against the table itself, a batch replayed after a failure, or
a copy of a line delivered again months later, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.quality import dedup_batch
from flightlens.schema import FLIGHT_FIELDS, LINEAGE_FIELDS, TYPED_FLIGHT_SCHEMA
from flightlens.sources.flights import type_flights
from flightlens.streaming.source import landed_lines

TYPED_COLUMNS = FLIGHT_FIELDS + LINEAGE_FIELDS
# Landed files in one micro-batch; a first run over a backlog takes several batches.
MAX_FILES = 1000


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(TYPED_FLIGHT_SCHEMA).parquet(path).limit(0).collect()
        return True
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise


def append_new_lines(batch: DataFrame, table_path: str) -> None:
    """Append the lines of ``batch`` (raw) that the typed table does not hold yet."""
    spark = batch.sparkSession
    fresh = dedup_batch(type_flights(batch)).persist()
    try:
        files = [r["src_file"] for r in fresh.select("src_file").distinct().collect()]
        if not files:
            return
        if _table_exists(spark, table_path):
            existing = (
                spark.read.schema(TYPED_FLIGHT_SCHEMA)
                .parquet(table_path)
                .where(F.col("src_file").isin(files))
                .select("src_file", "src_line")
            )
            fresh_only = fresh.join(existing, on=["src_file", "src_line"], how="left_anti")
        else:
            fresh_only = fresh
        # Rebalancing on the partition column gives each delivery file's folder a few
        # well-sized files instead of one small file per task.
        out = fresh_only.select(*TYPED_COLUMNS).hint("rebalance", "src_file")
        out.write.mode("append").partitionBy("src_file").parquet(table_path)
    finally:
        fresh.unpersist()


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = MAX_FILES,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the incremental ingest of ``landing_dir`` into the typed table at ``table_path``."""
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint_dir)
        .queryName("incremental_flight_ingest")
        .foreachBatch(lambda df, _batch_id: append_new_lines(df, table_path))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed flight table written by the incremental ingest, columns in table order."""
    if not _table_exists(spark, table_path):
        return spark.createDataFrame([], TYPED_FLIGHT_SCHEMA)
    return spark.read.schema(TYPED_FLIGHT_SCHEMA).parquet(table_path).select(*TYPED_COLUMNS)
