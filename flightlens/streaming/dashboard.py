"""The live dashboard: route, season and disruption documents kept current from landing lines.

One stream counts lines per document.  Every batch publishes the documents it
changed, and no others, as bulk entries with stable ids, so that an index that
loads them twice still holds each once.  Files land in ``landed_at`` order,
late by ``DELAY`` at most; older copies of a line are dropped as late, newer
ones are remembered.  Counts and progress are in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.seasons import season_of
from flightlens.operators.geo import airport_points
from flightlens.operators.joins import bounded_broadcast
from flightlens.sinks.documents import bulk_actions
from flightlens.sources.flights import type_flights
from flightlens.streaming.results import SnapshotTable
from flightlens.streaming.source import landed_lines

DELAY = "1 day"
KEYS = ["index_name", "month", "origin", "destination", "cancelled", "diverted"]
KINDS = {"month": "int", "cancelled": "int", "diverted": "int"}
SCHEMA = ", ".join(f"{k} {KINDS.get(k, 'string')}" for k in KEYS) + ", count bigint"


def _document(index: F.Column, when: F.Column, **fields: F.Column) -> F.Column:
    """The key of the document that a line counts for; NULL if it counts for none."""
    values = [fields.get(k, F.lit(None)).cast(KINDS.get(k, "string")).alias(k) for k in KEYS[1:]]
    return F.when(when, F.struct(index.alias("index_name"), *values))


def document_counts(lines: DataFrame, airports: DataFrame) -> DataFrame:
    """Lines per document: at most one route, one season and one disruption document for each line."""
    codes = bounded_broadcast(airports.select("iata"))
    ends = [codes.select(F.col("iata").alias(end), F.lit(True).alias(f"{end}_mapped")) for end in ("origin", "dest")]
    once = type_flights(lines).withWatermark("landed_at", DELAY).dropDuplicates(["src_file", "src_line", "landed_at"])
    typed = once.join(ends[0], "origin", "left").join(ends[1], "dest", "left")
    month, origin, dest, cancelled, diverted = map(F.col, ["month", "origin", "dest", "cancelled", "diverted"])
    disrupted = month.isNotNull() & cancelled.isNotNull() & diverted.isNotNull() & ((cancelled == 1) | (diverted == 1))
    mapped = month.isNotNull() & F.col("origin_mapped") & F.col("dest_mapped")
    documents = F.array(
        _document(F.lit("route_month"), mapped, month=month, origin=origin, destination=dest),
        _document(season_of("month"), season_of("month").isNotNull(), destination=dest),
        _document(F.lit("disruption_month"), disrupted, month=month, cancelled=cancelled, diverted=diverted),
    )
    counted = typed.select(F.explode(documents).alias("document")).where("document IS NOT NULL").select("document.*")
    return counted.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"))


def publish_changes(changed: DataFrame, points: DataFrame, path: str) -> None:
    """Write changed documents as bulk entries; a batch that is run again replaces its own folder's entries by id."""
    ends = [points.select(F.col("iata").alias(e), F.col("coordinates").alias(f"{e}_coordinates")) for e in ("origin", "destination")]
    docs = changed.join(ends[0], "origin", "left").join(ends[1], "destination", "left")
    docs = docs.withColumn("id", F.to_json(F.array(*[F.col(k).cast("string") for k in KEYS[1:]])))
    entries = bulk_actions(docs, F.col("index_name"), id_col="id", exclude=("index_name",))
    entries.select(F.concat_ws("\n", "action", "source").alias("value")).write.mode("append").text(path)


def start_dashboard(spark: SparkSession, landing_dir: str, airports: DataFrame, work_dir: str, **trigger) -> StreamingQuery:
    """Start the stream; ``trigger`` is Spark's (``availableNow=True`` by default: work off what has landed, then stop).

    ``airports`` has one row per code with valid coordinates.
    """
    points = bounded_broadcast(airport_points(airports))
    table = SnapshotTable(spark, f"{work_dir}/documents", KEYS)

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            publish_changes(changed, points, f"{work_dir}/published/batch={batch_id}")
            table.upsert(changed, batch_id)
        finally:
            changed.unpersist()

    return (
        document_counts(landed_lines(spark, landing_dir), airports)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(publish)
        .start()
    )


def current_documents(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every document's count as of the last committed batch (no rows before the first)."""
    current = SnapshotTable(spark, f"{work_dir}/documents", KEYS).current(SCHEMA)
    return current if current is not None else spark.createDataFrame([], SCHEMA)
