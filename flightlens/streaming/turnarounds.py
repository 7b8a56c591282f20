"""Live turnarounds: each departure matched with its aircraft's arrival shortly before, as lines land.

Every micro-batch joins its new lines with each other and with the earlier
lines that can still match, and writes three folders: its ``lines``, its
``matches`` and the ``open`` lines for the next batch.  These are plain Spark
joins over files, which spill, so a long backlog needs no more memory than a
short one.  Files land in ``landed_at`` order, late by ``DELAY_DAYS`` at most:
older lines are dropped, so copies are told without remembering every line.
A batch counts once it is committed, and one that is run again replaces its
first run: results are exactly-once over stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.clock import minute_of_day
from flightlens.operators.joins import bounded_broadcast
from flightlens.operators.quality import dedup_batch
from flightlens.sources.flights import type_flights
from flightlens.streaming.results import BatchLog
from flightlens.streaming.source import landed_lines

DELAY_DAYS = 1
LANDED_APART_DAYS = 7
LONGEST_MINUTES = 240
DAY = ["tail_num", "year", "month", "day_of_month"]
LINE = ["src_file", "src_line"]
LINES_SCHEMA = (
    "tail_num string, year int, month int, day_of_month int, crs_dep_time int, crs_arr_time int, dep_delay int, arr_delay int,"
    " origin string, dest string, src_file string, src_line long, landed_at timestamp"
)
MATCHES_SCHEMA = (
    "tail_num string, airport string, arrival_file string, arrival_line long, departure_file string, departure_line long,"
    " planned_minutes int, actual_minutes int"
)


def registered_lines(lines: DataFrame, planes: DataFrame) -> DataFrame:
    """Typed lines of registered aircraft."""
    known = bounded_broadcast(planes.select(F.col("tailnum").alias("tail_num")).distinct())
    return type_flights(lines).join(known, "tail_num")


def matches(lines: DataFrame) -> DataFrame:
    """Arrivals with the departures of the same aircraft, day and airport 1 to LONGEST_MINUTES minutes later.

    At least one line of each match is ``new``.
    """
    came, left = minute_of_day("crs_arr_time"), minute_of_day("crs_dep_time")
    arrivals = lines.where(came > left).select(
        *[F.col(c).alias(f"_{c}") for c in DAY],
        F.col("dest").alias("_airport"),
        F.col("src_file").alias("arrival_file"),
        F.col("src_line").alias("arrival_line"),
        came.alias("came"),
        "arr_delay",
        F.col("landed_at").alias("arrival_landed_at"),
        F.col("new").alias("arrival_new"),
    )
    departures = lines.select(
        *DAY,
        F.col("origin").alias("airport"),
        F.col("src_file").alias("departure_file"),
        F.col("src_line").alias("departure_line"),
        left.alias("left"),
        "dep_delay",
        "landed_at",
        "new",
    )
    same = [F.col(c) == F.col(f"_{c}") for c in [*DAY, "airport"]]
    near = F.expr(
        f"(new OR arrival_new) AND landed_at >= arrival_landed_at - INTERVAL {LANDED_APART_DAYS} DAYS"
        f" AND landed_at <= arrival_landed_at + INTERVAL {LANDED_APART_DAYS} DAYS AND left - came BETWEEN 1 AND {LONGEST_MINUTES}"
    )
    for condition in same:
        near = near & condition
    planned = F.col("left") - F.col("came")
    return departures.join(arrivals, near).select(
        "tail_num",
        "airport",
        "arrival_file",
        "arrival_line",
        "departure_file",
        "departure_line",
        planned.alias("planned_minutes"),
        (planned + F.col("dep_delay") - F.col("arr_delay")).alias("actual_minutes"),
    )


def _landed_near(lines: DataFrame, newest_of: DataFrame, days: int) -> DataFrame:
    """The ``lines`` that landed at most so many days before the newest line of ``newest_of`` (all if it has none)."""
    newest = newest_of.agg((F.max("landed_at") - F.expr(f"INTERVAL {days} DAYS")).alias("first"))
    return lines.join(F.broadcast(newest), F.col("first").isNull() | (F.col("landed_at") >= F.col("first"))).drop("first")


def add_batch(batch: DataFrame, batch_id: int, log: BatchLog) -> None:
    """Write and commit what the registered lines of ``batch`` add."""
    spark, folder, before = log.spark, log.new_folder(batch_id), log.latest(before=batch_id)
    earlier = spark.read.schema(LINES_SCHEMA).parquet(f"{before}/open") if before else spark.createDataFrame([], LINES_SCHEMA)
    fresh = _landed_near(batch.select(*earlier.columns), earlier, DELAY_DAYS)
    fresh = dedup_batch(fresh).join(earlier.select(*LINE), LINE, "left_anti")
    fresh.write.parquet(f"{folder}/lines")
    new = spark.read.schema(LINES_SCHEMA).parquet(f"{folder}/lines")
    both = new.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    matches(both).write.parquet(f"{folder}/matches")
    _landed_near(both.drop("new"), both, LANDED_APART_DAYS + DELAY_DAYS).write.parquet(f"{folder}/open")
    log.commit(batch_id, folder)


def start_turnarounds(spark: SparkSession, landing_dir: str, planes: DataFrame, work_dir: str, **trigger) -> list[StreamingQuery]:
    """Start the stream; ``trigger`` is Spark's (``availableNow=True`` by default: work off what has landed, then stop)."""
    log = BatchLog(spark, f"{work_dir}/batches")
    writer = (
        registered_lines(landed_lines(spark, landing_dir), planes)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, log))
    )
    return [writer.start()]


def current_turnarounds(spark: SparkSession, work_dir: str) -> DataFrame:
    """All matches so far, and the departures without any (their arrival and minutes are NULL)."""
    folders = BatchLog(spark, f"{work_dir}/batches").folders()
    if not folders:
        return spark.createDataFrame([], MATCHES_SCHEMA)
    found = spark.read.schema(MATCHES_SCHEMA).parquet(*[f"{f}/matches" for f in folders])
    departures = spark.read.schema(LINES_SCHEMA).parquet(*[f"{f}/lines" for f in folders]).select(
        "tail_num", F.col("origin").alias("airport"), F.col("src_file").alias("departure_file"), F.col("src_line").alias("departure_line")
    )
    alone = departures.join(found, ["departure_file", "departure_line"], "left_anti")
    return found.unionByName(alone, allowMissingColumns=True)
