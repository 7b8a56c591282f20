"""Shared pieces of the jobs: table loading, output folders, the typed-line SQL."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import Column

from flightlens.operators.joins import keep_fresh
from flightlens.schema import FLIGHT_FIELDS, NUMERIC_FIELDS
from flightlens.sinks.reports import one_sorted_partition, write_report_csv
from flightlens.sources import lookups
from flightlens.sources.flights import read_flight_records, type_flights

# Setting that overrides where job outputs are written.
OUTPUT_DIR_CONF = "spark.flightlens.output.dir"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines, read with their known schema (no footer inference)."""
    return read_flight_records(spark, table_path(tables_dir, "flight_records"))


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights: header lines dropped, numbers parsed, repeated lines kept."""
    return type_flights(raw_flights(spark, tables_dir))


def airport_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "airport_rows"))


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per airport code: its last line with valid coordinates."""
    return lookups.airports(airport_rows(spark, tables_dir))


def carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.carriers(spark.read.parquet(table_path(tables_dir, "carrier_rows")))


def plane_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "plane_rows"))


def shared_root(spark: SparkSession) -> str:
    """Root folder for job outputs and stream checkpoints.

    The output setting wins, then the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``).  Only a local-mode session with neither gets
    a fresh folder of its own (and a checkpoint folder inside it); on a
    cluster that is an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    ckpt = sc.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.flightlens.output.dir) to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="flightlens-")
    sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder: the shared one if configured."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    root = shared_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/checkpoints")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (never reused, so nothing is overwritten)."""
    return f"{shared_root(spark)}/flightlens/runs/{job}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_dir(spark: SparkSession, name: str) -> str:
    """Stable folder of a published table (see ``sinks.tables``)."""
    return f"{shared_root(spark)}/flightlens/tables/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Keep a finished result (an aggregate, so small) once it is computed.

    Used for results that are both written and returned: the write computes
    and keeps them, and the caller reads the kept rows instead of scanning
    the flight lines again.  Kept blocks lost with an executor are recomputed
    from the lineage; a rerun recomputes from the current files.
    """
    return keep_fresh(df)


def run_concurrently(tasks: Iterable[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from a few threads; results in task order.

    Many small outputs (one report each) leave executors idle between jobs
    when run one by one; submitting them together lets the scheduler
    overlap them.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda task: task(), list(tasks)))


def written_report(report: DataFrame, path: str, *order: str | Column) -> DataFrame:
    """Write ``report`` in ``order`` as one headed CSV file and return the sorted report.

    The aggregated rows go to one partition and are sorted there, which
    spares the sampling pass of a global sort; the sorted rows are kept for
    the caller.
    """
    done = materialize(one_sorted_partition(report, *order))
    write_report_csv(done, path)
    return done


# --- Reference SQL (DuckDB) shared by the reports' own checks -------------------------

def _duck_whole_number(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') "
        f"THEN TRY_CAST(trim({field}) AS INTEGER) END AS {field}"
    )


TYPED_FLIGHTS_SQL = (
    "SELECT "
    + ", ".join(_duck_whole_number(f) if f in NUMERIC_FIELDS else f for f in FLIGHT_FIELDS)
    + ", src_file, src_line, landed_at FROM flight_records WHERE year IS DISTINCT FROM 'Year'"
)

VALID_AIRPORTS_SQL = """
SELECT iata, airport, city, state, country,
       TRY_CAST(trim(lat) AS DOUBLE) AS lat, TRY_CAST(trim(long) AS DOUBLE) AS long
FROM airport_rows
WHERE regexp_full_match(lat, ' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *')
  AND regexp_full_match(long, ' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *')
  AND isfinite(TRY_CAST(trim(lat) AS DOUBLE)) AND isfinite(TRY_CAST(trim(long) AS DOUBLE))
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY src_line DESC) = 1
"""

SEASON_SQL = """CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
  WHEN month IN (6, 7, 8) THEN 'summer' WHEN month IN (9, 10, 11) THEN 'autumn' END"""


def with_flights(sql: str, ctes: str = "") -> str:
    """Reference SQL over typed flights ``f``, valid airports ``a`` and any extra ``ctes``."""
    extra = f", {ctes}" if ctes else ""
    return f"WITH f AS ({TYPED_FLIGHTS_SQL}), a AS ({VALID_AIRPORTS_SQL}){extra} {sql}"
