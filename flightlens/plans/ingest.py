"""Ingest jobs: type the delivered files and publish clean tables.

Published tables live under the shared output folder; each run writes a new
version and commits it, so a rerun replaces what readers see without
deleting the previous version (see ``sinks.tables``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.parsing import not_header_line
from flightlens.operators.deliveries import delivery_audit as audited_deliveries
from flightlens.operators.landing import landing_lag
from flightlens.operators.quality import dedup_lines_by_month, field_errors
from flightlens.plans.common import (
    airport_rows,
    plane_rows,
    raw_flights,
    run_dir,
    table_dir,
    table_path,
    with_flights,
)
from flightlens.schema import FLIGHT_FIELDS, LINEAGE_FIELDS, NUMERIC_FIELDS, TYPED_FLIGHT_SCHEMA
from flightlens.sinks.tables import publish, read_current
from flightlens.sources import lookups
from flightlens.sources.flights import bind_by_header, bind_by_position, read_flights, type_flights

TYPED_COLUMNS = FLIGHT_FIELDS + LINEAGE_FIELDS


def _typed_table(spark: SparkSession, name: str) -> DataFrame:
    return read_current(spark, table_dir(spark, name), schema=TYPED_FLIGHT_SCHEMA).select(*TYPED_COLUMNS)


def ingest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every non-header line (fields bound by header name) and publish the typed table.

    The table is partitioned by year and month so that reports filtered on
    months read only their folders.  Late lines spread every delivery over
    many months, so writing straight from the scan would leave each task a
    small file in most months; a rebalance on (year, month) lets adaptive
    execution cut each month into files of the advisory size and split a
    month that is much larger than the others.
    """
    typed = type_flights(bind_by_header(raw_flights(spark, tables_dir)))
    publish(typed.hint("rebalance", "year", "month"), table_dir(spark, "flights"), partition_by=["year", "month"])
    return _typed_table(spark, "flights")


def ingest_flights_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every non-header line with fields bound by position 0-28, never by name; publish it."""
    delivered = spark.read.parquet(table_path(tables_dir, "flight_records"))  # the file's own columns, in its order
    typed = type_flights(bind_by_position(delivered))
    publish(typed, table_dir(spark, "flights_positional"))
    return _typed_table(spark, "flights_positional")


def ingest_csv_files(
    spark: SparkSession,
    flights: str | list[str],
    airports: str | list[str],
    carriers: str | list[str],
    planes: str | list[str],
    line_breaks: bool = False,
) -> DataFrame:
    """Load delivered CSV files, publish the four typed tables and return the flights.

    Each file's fields are bound by its own header.  Set ``line_breaks`` if
    quoted fields may hold line breaks (see ``read_flights_csv``).
    """
    typed = read_flights(spark, flights, line_breaks)
    publish(typed.hint("rebalance", "year", "month"), table_dir(spark, "flights"), partition_by=["year", "month"])
    result = _typed_table(spark, "flights").select(*FLIGHT_FIELDS)
    publish(lookups.read_airports(spark, airports, line_breaks), table_dir(spark, "airports"))
    publish(lookups.read_carriers(spark, carriers, line_breaks), table_dir(spark, "carriers"))
    publish(lookups.read_planes(spark, planes, line_breaks), table_dir(spark, "planes"))
    return result


def flight_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table with each delivered line (src_file, src_line) once; publishes it.

    Also writes how many repeated lines were removed, as a one-line JSON
    record beside the run; counting the delivered lines reads one of their columns.
    """
    raw = raw_flights(spark, tables_dir)
    publish(dedup_lines_by_month(type_flights(raw)), table_dir(spark, "flights_dedup"), partition_by=["year", "month"])
    result = _typed_table(spark, "flights_dedup")
    lines, kept = raw.where(not_header_line("year")).count(), result.count()
    stats = json.dumps({"lines": lines, "unique_lines": kept, "repeats_removed": lines - kept})
    spark.createDataFrame([(stats,)], "value string").coalesce(1).write.text(
        f"{run_dir(spark, 'flight_line_dedup')}/stats"
    )
    return result


def flight_field_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric field that is neither a whole number nor ``NA``; published beside the typed table."""
    errors = field_errors(raw_flights(spark, tables_dir))
    publish(errors, table_dir(spark, "flight_field_errors"))
    return read_current(spark, table_dir(spark, "flight_field_errors"))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, repeats, header and bad lines, gaps, and when it landed."""
    return audited_deliveries(raw_flights(spark, tables_dir))


def landing_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month, how many lines landed and how long after their flight date."""
    return landing_lag(type_flights(raw_flights(spark, tables_dir)))


def ingest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports with valid coordinates, last valid line per code; publishes it and the rejects."""
    rows = airport_rows(spark, tables_dir)
    valid, rejected = lookups.split_airports(rows)
    publish(rejected, table_dir(spark, "airport_rejects"))
    table = lookups.last_per_key(valid, "iata", "src_line", ["iata", "airport", "city", "state", "country", "lat", "long"])
    publish(table, table_dir(spark, "airports"))
    return read_current(spark, table_dir(spark, "airports"))


def airport_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport lines rejected because latitude or longitude does not parse, with the reason."""
    return lookups.airport_rejects(airport_rows(spark, tables_dir))


def ingest_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers, last line per code, description kept even when NULL."""
    return lookups.carriers(spark.read.parquet(table_path(tables_dir, "carrier_rows")))


def ingest_planes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aircraft registry as text, every line kept."""
    return lookups.planes(plane_rows(spark, tables_dir)).select(
        "src_line", "tailnum", "type", "manufacturer", "issue_date", "model", "status",
        "aircraft_type", "engine_type", "year",
    )


_TYPED_SELECT = ", ".join(TYPED_COLUMNS)

INGEST_FLIGHTS_SQL = with_flights(f"SELECT {_TYPED_SELECT} FROM f")
INGEST_CSV_FILES_SQL = with_flights(f"SELECT {', '.join(FLIGHT_FIELDS)} FROM f")
INGEST_FLIGHTS_POSITIONAL_SQL = INGEST_FLIGHTS_SQL
FLIGHT_LINE_DEDUP_SQL = with_flights(
    f"SELECT {_TYPED_SELECT} FROM f QUALIFY row_number() OVER (PARTITION BY src_file, src_line) = 1"
)
FLIGHT_FIELD_ERRORS_SQL = with_flights(
    """
    SELECT DISTINCT src_file, src_line, field, value FROM (
      UNPIVOT (SELECT src_file, src_line, {fields} FROM flight_records WHERE year IS DISTINCT FROM 'Year')
      ON {fields} INTO NAME field VALUE value)
    WHERE value <> 'NA' AND NOT regexp_full_match(value, ' *[+-]?[0-9]+ *')
       OR (regexp_full_match(value, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(value) AS INTEGER) IS NULL)
    """.format(fields=", ".join(f for f in FLIGHT_FIELDS if f not in (
        "unique_carrier", "flight_num", "tail_num", "origin", "dest", "cancellation_code")))
)
DELIVERY_AUDIT_SQL = """
WITH lines AS (
  SELECT src_file, src_line, count(*) AS copies, min(landed_at) AS first, max(landed_at) AS last,
         bool_or(year IS NOT DISTINCT FROM 'Year') AS header, bool_or({bad}) AS bad
  FROM flight_records GROUP BY src_file, src_line)
SELECT src_file, count(*) AS lines, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_lines,
       count(*) FILTER (header) AS header_lines, count(*) FILTER (NOT header AND bad) AS bad_lines,
       max(src_line) AS last_line,
       (SELECT count(*) FROM range(2, max(l.src_line) + 1) n WHERE n.range NOT IN
          (SELECT o.src_line FROM lines o WHERE o.src_file = l.src_file)) AS missing_lines,
       min(first) AS first_landed_at, max(last) AS last_landed_at
FROM lines l GROUP BY src_file
""".format(bad=" OR ".join(
    f"coalesce({f} <> 'NA' AND (NOT regexp_full_match({f}, ' *[+-]?[0-9]+ *') OR TRY_CAST(trim({f}) AS INTEGER) IS NULL), false)"
    for f in NUMERIC_FIELDS))
LANDING_LAG_BY_MONTH_SQL = with_flights(
    """
    SELECT landing_month, count(*) AS lines, count(lag_days) AS dated_lines,
           count(*) FILTER (WHERE lag_days > 30) AS late_lines,
           CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days) AS INTEGER) AS median_lag_days,
           CAST(max(lag_days) AS INTEGER) AS max_lag_days
    FROM (SELECT CAST(date_trunc('month', CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS landing_month,
                 datediff('day', try_cast(make_date(year, month, day_of_month) AS DATE),
                          CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS lag_days
          FROM f)
    GROUP BY landing_month
    """
)
INGEST_AIRPORTS_SQL = with_flights("SELECT iata, airport, city, state, country, lat, long FROM a")
AIRPORT_REJECTS_SQL = """
SELECT src_line, iata, lat, long,
       CASE WHEN NOT ok_lat AND NOT ok_long THEN 'bad_lat_long' WHEN NOT ok_lat THEN 'bad_lat' ELSE 'bad_long' END
         AS reason
FROM (SELECT *,
        coalesce(regexp_full_match(lat, ' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(trim(lat) AS DOUBLE)), false) AS ok_lat,
        coalesce(regexp_full_match(long, ' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(trim(long) AS DOUBLE)), false) AS ok_long
      FROM airport_rows)
WHERE NOT (ok_lat AND ok_long)
"""
INGEST_CARRIERS_SQL = """
SELECT code, description FROM carrier_rows
QUALIFY row_number() OVER (PARTITION BY code ORDER BY src_line DESC) = 1
"""
INGEST_PLANES_SQL = """
SELECT src_line, tailnum, type, manufacturer, issue_date, model, status, aircraft_type, engine_type, year
FROM plane_rows
"""
