"""Traffic jobs: route and period counts, distance, hours, airports, growth, aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import traffic
from flightlens.plans.common import flights, materialize, plane_rows, run_dir, with_flights, written_report
from flightlens.sources.lookups import latest_planes


def _report(spark: SparkSession, job: str, report: DataFrame, *order) -> DataFrame:
    """Write the report as one headed CSV in ``order`` under a new run folder and return it."""
    return written_report(report, f"{run_dir(spark, job)}/report", *order)


def _route_counts(spark: SparkSession, tables_dir: str, period: str, job: str) -> DataFrame:
    rep = traffic.route_counts(flights(spark, tables_dir), period)
    rep = rep.select(period, "origin", "dest", "flight_count")
    return _report(spark, job, rep, F.col(period).asc_nulls_last(), "origin", "dest")


def route_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per directed route and year; written as a report sorted by year."""
    return _route_counts(spark, tables_dir, "year", "route_counts_by_year")


def route_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per directed route and month (months pooled across years); sorted by month."""
    return _route_counts(spark, tables_dir, "month", "route_counts_by_month")


def route_counts_by_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per directed route and day of month; sorted by day."""
    return _route_counts(spark, tables_dir, "day_of_month", "route_counts_by_day_of_month")


def route_counts_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per directed route and weekday (1 = Monday); sorted by weekday."""
    return _route_counts(spark, tables_dir, "day_of_week", "route_counts_by_weekday")


def _period_counts(spark: SparkSession, tables_dir: str, period: str, job: str) -> DataFrame:
    rep = traffic.period_counts(flights(spark, tables_dir), period)
    return _report(spark, job, rep, F.col("flight_count").desc(), F.col(period).asc_nulls_last())


def flights_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per year, busiest first."""
    return _period_counts(spark, tables_dir, "year", "flights_by_year")


def flights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per month pooled across years, busiest first."""
    return _period_counts(spark, tables_dir, "month", "flights_by_month")


def flights_by_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per day of month pooled across months, busiest first."""
    return _period_counts(spark, tables_dir, "day_of_month", "flights_by_day_of_month")


def route_distance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total distance per directed route and month, largest first (NULL totals last)."""
    rep = traffic.route_distance(flights(spark, tables_dir), "month")
    return _report(
        spark,
        "route_distance_by_month",
        rep,
        F.col("total_distance").desc_nulls_last(),
        F.col("month").asc_nulls_last(),
        "origin",
        "dest",
    )


def route_distance_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total distance per directed route for each year, day of month and weekday; one headed CSV per period."""
    f = materialize(flights(spark, tables_dir).groupBy("year", "day_of_month", "day_of_week", "origin", "dest").agg(
        F.sum(F.col("distance").cast("long")).alias("distance")
    ))
    reports = []
    for period in ("year", "day_of_month", "day_of_week"):
        order = [F.col(c).asc_nulls_last() for c in (period, "origin", "dest")]
        report = traffic.route_distance(f, period)
        report = _report(spark, f"route_distance_by_{period}", report, F.col("total_distance").desc_nulls_last(), *order)
        columns = [F.lit(period).alias("period"), F.col(period).alias("value"), "origin", "dest", "total_distance"]
        reports.append(report.select(*columns))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def carrier_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which airlines dominate which airports: share of the flights out of each origin per year."""
    return traffic.carrier_market_share(flights(spark, tables_dir))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled departures and arrivals per clock hour."""
    return traffic.hourly_traffic(flights(spark, tables_dir)).orderBy("direction", "hour")


def airport_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and movements per airport code."""
    return traffic.airport_traffic_totals(flights(spark, tables_dir))


def busiest_route_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest directed route(s) of each calendar month."""
    return traffic.busiest_route_per_month(flights(spark, tables_dir))


def route_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change in flights per directed route."""
    return traffic.route_year_growth(flights(spark, tables_dir))


def tail_number_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and distance per aircraft with maker and model from the registry."""
    registry = latest_planes(plane_rows(spark, tables_dir))
    return traffic.tail_number_activity(flights(spark, tables_dir), registry)


def aircraft_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and scheduled block minutes per aircraft and month, with the year it was built."""
    registry = latest_planes(plane_rows(spark, tables_dir))
    return traffic.aircraft_utilisation(flights(spark, tables_dir), registry)


def airport_hourly_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled departures and arrivals per airport and clock hour."""
    return traffic.airport_hourly_banks(flights(spark, tables_dir))


def _route_counts_sql(period: str) -> str:
    return with_flights(
        f"SELECT {period}, origin, dest, count(*) AS flight_count FROM f GROUP BY {period}, origin, dest"
    )


ROUTE_COUNTS_BY_YEAR_SQL = _route_counts_sql("year")
ROUTE_COUNTS_BY_MONTH_SQL = _route_counts_sql("month")
ROUTE_COUNTS_BY_DAY_OF_MONTH_SQL = _route_counts_sql("day_of_month")
ROUTE_COUNTS_BY_WEEKDAY_SQL = _route_counts_sql("day_of_week")

FLIGHTS_BY_YEAR_SQL = with_flights("SELECT year, count(*) AS flight_count FROM f GROUP BY year")
FLIGHTS_BY_MONTH_SQL = with_flights("SELECT month, count(*) AS flight_count FROM f GROUP BY month")
FLIGHTS_BY_DAY_OF_MONTH_SQL = with_flights(
    "SELECT day_of_month, count(*) AS flight_count FROM f GROUP BY day_of_month"
)

ROUTE_DISTANCE_BY_MONTH_SQL = with_flights(
    "SELECT month, origin, dest, CAST(sum(distance) AS BIGINT) AS total_distance "
    "FROM f GROUP BY month, origin, dest"
)

HOURLY_TRAFFIC_SQL = with_flights(
    """
    SELECT direction, CAST(((hhmm // 100) % 24 + 24) % 24 AS INTEGER) AS hour, count(*) AS flight_count
    FROM (SELECT 'departure' AS direction, crs_dep_time AS hhmm FROM f
          UNION ALL SELECT 'arrival', crs_arr_time FROM f) e
    WHERE hhmm IS NOT NULL
    GROUP BY ALL
    """
)

AIRPORT_TRAFFIC_TOTALS_SQL = with_flights(
    """
    SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
           CAST(sum(dep) + sum(arr) AS BIGINT) AS movements
    FROM (SELECT origin AS airport, 1 AS dep, 0 AS arr FROM f
          UNION ALL SELECT dest, 0, 1 FROM f) e
    GROUP BY airport
    """
)

BUSIEST_ROUTE_PER_MONTH_SQL = with_flights(
    """
    SELECT year, month, origin, dest, flight_count FROM (
      SELECT year, month, origin, dest, count(*) AS flight_count FROM f GROUP BY ALL
    ) c
    QUALIFY flight_count = max(flight_count) OVER (PARTITION BY year, month)
    """
)

ROUTE_DISTANCE_BY_PERIOD_SQL = with_flights(
    " UNION ALL ".join(
        f"SELECT '{p}' AS period, {p} AS value, origin, dest, CAST(sum(distance) AS BIGINT) AS total_distance "
        f"FROM f GROUP BY {p}, origin, dest"
        for p in ("year", "day_of_month", "day_of_week")
    )
)
CARRIER_MARKET_SHARE_SQL = with_flights(
    """SELECT *, flight_count / origin_flights AS share FROM (
    SELECT year, origin, unique_carrier, count(*) AS flight_count,
           CAST(sum(count(*)) OVER (PARTITION BY year, origin) AS BIGINT) AS origin_flights
    FROM f GROUP BY year, origin, unique_carrier)"""
)
ROUTE_YEAR_GROWTH_SQL = with_flights(
    """
    SELECT c.origin, c.dest, c.year, c.flight_count, coalesce(p.flight_count, 0) AS prev_count,
           CASE WHEN coalesce(p.flight_count, 0) <> 0
                THEN (c.flight_count - p.flight_count) / p.flight_count END AS growth
    FROM c LEFT JOIN c p
      ON p.origin IS NOT DISTINCT FROM c.origin AND p.dest IS NOT DISTINCT FROM c.dest
     AND p.year = c.year - 1
    """,
    ctes="c AS (SELECT origin, dest, year, count(*) AS flight_count FROM f WHERE year IS NOT NULL GROUP BY ALL)",
)

TAIL_NUMBER_ACTIVITY_SQL = with_flights(
    """
    SELECT t.tail_num, t.flight_count, t.total_distance, p.manufacturer, p.model
    FROM t LEFT JOIN p ON p.tailnum = t.tail_num
    """,
    ctes="""p AS (SELECT tailnum, manufacturer, model FROM plane_rows
            QUALIFY row_number() OVER (PARTITION BY tailnum ORDER BY src_line DESC) = 1),
       t AS (SELECT tail_num, count(*) AS flight_count, CAST(sum(distance) AS BIGINT) AS total_distance
             FROM f GROUP BY tail_num)""",
)

AIRCRAFT_UTILISATION_SQL = with_flights(
    """
    SELECT u.tail_num, u.year, u.month, u.flight_count, u.scheduled_block_minutes, p.year AS year_built
    FROM (SELECT tail_num, year, month, count(*) AS flight_count,
                 CAST(sum(crs_elapsed_time) AS BIGINT) AS scheduled_block_minutes
          FROM f GROUP BY tail_num, year, month) u
    LEFT JOIN (SELECT tailnum, year FROM plane_rows
               QUALIFY row_number() OVER (PARTITION BY tailnum ORDER BY src_line DESC) = 1) p
      ON p.tailnum = u.tail_num
    """
)

AIRPORT_HOURLY_BANKS_SQL = with_flights(
    """
    SELECT airport, CAST(((hhmm // 100) % 24 + 24) % 24 AS INTEGER) AS hour,
           count(*) FILTER (WHERE dep = 1) AS departures, count(*) FILTER (WHERE dep = 0) AS arrivals
    FROM (SELECT origin AS airport, crs_dep_time AS hhmm, 1 AS dep FROM f
          UNION ALL SELECT dest, crs_arr_time, 0 FROM f) e
    WHERE hhmm IS NOT NULL
    GROUP BY ALL
    """
)
