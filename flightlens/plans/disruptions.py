"""Disruption jobs: cancellations and diversions by flag, month, flight, route, carrier and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import disruptions
from flightlens.plans.common import carriers, flights, run_dir, with_flights, written_report


def disruption_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disrupted flights per (diverted, cancelled) combination."""
    return disruptions.disruption_totals(flights(spark, tables_dir))


def disruptions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disrupted flights per flag combination and month; a headed CSV sorted by month."""
    rep = disruptions.disruptions_by_month(flights(spark, tables_dir))
    path = f"{run_dir(spark, 'disruptions_by_month')}/report"
    return written_report(rep, path, F.col("month").asc_nulls_last(), "diverted", "cancelled")


def cancellations_by_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per flight number; a headed CSV sorted by flight number as text."""
    rep = disruptions.cancellations_by_flight(flights(spark, tables_dir))
    path = f"{run_dir(spark, 'cancellations_by_flight')}/report"
    return written_report(rep, path, F.col("flight_num").asc_nulls_last())


def diversions_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diverted flights per directed route."""
    return disruptions.diversions_by_route(flights(spark, tables_dir))


def cancellations_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per directed route."""
    return disruptions.cancellations_by_route(flights(spark, tables_dir))


def disruptions_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations and diversions per airline with its name."""
    return disruptions.disruptions_by_carrier(flights(spark, tables_dir), carriers(spark, tables_dir))


def carrier_disruption_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each airline's flights cancelled or diverted."""
    return disruptions.carrier_disruption_rates(flights(spark, tables_dir), carriers(spark, tables_dir))


def route_disruption_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each directed route's flights cancelled or diverted."""
    return disruptions.route_disruption_rates(flights(spark, tables_dir))


def disruption_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation share by scheduled departure hour."""
    return disruptions.disruption_rate_by_hour(flights(spark, tables_dir))


def cancellation_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per airline, year, month and cancellation code."""
    return disruptions.cancellation_causes(flights(spark, tables_dir))


_DISRUPTED = "d AS (SELECT * FROM f WHERE cancelled = 1 OR diverted = 1)"
_CARRIERS = """c AS (SELECT code, description FROM carrier_rows
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY src_line DESC) = 1)"""

DISRUPTION_TOTALS_SQL = with_flights(
    "SELECT diverted, cancelled, count(*) AS flight_count FROM d GROUP BY diverted, cancelled", ctes=_DISRUPTED
)
DISRUPTIONS_BY_MONTH_SQL = with_flights(
    "SELECT diverted, cancelled, month, count(*) AS flight_count FROM d GROUP BY diverted, cancelled, month",
    ctes=_DISRUPTED,
)
CANCELLATIONS_BY_FLIGHT_SQL = with_flights(
    "SELECT flight_num, count(*) AS flight_count FROM f WHERE cancelled = 1 GROUP BY flight_num"
)
DIVERSIONS_BY_ROUTE_SQL = with_flights(
    "SELECT origin, dest, count(*) AS flight_count FROM f WHERE diverted = 1 GROUP BY origin, dest"
)
CANCELLATIONS_BY_ROUTE_SQL = with_flights(
    "SELECT origin, dest, count(*) AS flight_count FROM f WHERE cancelled = 1 GROUP BY origin, dest"
)
DISRUPTIONS_BY_CARRIER_SQL = with_flights(
    """
    SELECT k.unique_carrier, c.description, k.cancelled_count, k.diverted_count
    FROM (SELECT unique_carrier, count(*) FILTER (WHERE cancelled = 1) AS cancelled_count,
                 count(*) FILTER (WHERE diverted = 1) AS diverted_count
          FROM d GROUP BY unique_carrier) k
    LEFT JOIN c ON c.code = k.unique_carrier
    """,
    ctes=f"{_DISRUPTED}, {_CARRIERS}",
)
CARRIER_DISRUPTION_RATES_SQL = with_flights(
    """
    SELECT k.unique_carrier, c.description, flights, cancelled_count, diverted_count,
           cancelled_count / flights AS cancel_rate, diverted_count / flights AS divert_rate
    FROM (SELECT unique_carrier, count(*) AS flights,
                 count(*) FILTER (WHERE cancelled = 1) AS cancelled_count,
                 count(*) FILTER (WHERE diverted = 1) AS diverted_count
          FROM f GROUP BY unique_carrier) k
    LEFT JOIN c ON c.code = k.unique_carrier
    """,
    ctes=_CARRIERS,
)
ROUTE_DISRUPTION_RATES_SQL = with_flights(
    """
    SELECT origin, dest, flights, cancelled_count, diverted_count,
           cancelled_count / flights AS cancel_rate, diverted_count / flights AS divert_rate
    FROM (SELECT origin, dest, count(*) AS flights,
                 count(*) FILTER (WHERE cancelled = 1) AS cancelled_count,
                 count(*) FILTER (WHERE diverted = 1) AS diverted_count
          FROM f GROUP BY origin, dest)
    """
)
DISRUPTION_RATE_BY_HOUR_SQL = with_flights(
    """
    SELECT hour, flights, cancelled_count, cancelled_count / flights AS cancel_rate
    FROM (SELECT CAST(((crs_dep_time // 100) % 24 + 24) % 24 AS INTEGER) AS hour, count(*) AS flights,
                 count(*) FILTER (WHERE cancelled = 1) AS cancelled_count
          FROM f WHERE crs_dep_time IS NOT NULL GROUP BY 1)
    """
)
CANCELLATION_CAUSES_SQL = with_flights(
    """
    SELECT unique_carrier, year, month, cancellation_code, count(*) AS flight_count
    FROM f WHERE cancelled = 1 GROUP BY unique_carrier, year, month, cancellation_code
    """
)
