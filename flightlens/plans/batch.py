"""Whole report runs: the batch report job, the interactive report set, publishing and round trips.

A run types the flight lines once into a Parquet table partitioned by year
and month, then computes every report from that table, so each report
reads only its own columns (and months) instead of re-parsing the text.
Reports are written as headed CSV files under a new run folder; each
returns a summary row (report, rows, path).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.seasons import SEASON_NAMES
from flightlens.operators import delays, disruptions, documents, geo, seasonal, traffic
from flightlens.plans.common import (
    airport_rows,
    carriers,
    flights,
    materialize,
    plane_rows,
    run_concurrently,
    run_dir,
    with_flights,
)
from flightlens.schema import TYPED_FLIGHT_SCHEMA
from flightlens.sinks.documents import export_bulk, export_snapshot
from flightlens.sinks.reports import one_sorted_partition, read_report, write_report_csv
from flightlens.sources import lookups

SUMMARY_SCHEMA = "report string, rows bigint, path string"


def type_once(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the typed flight lines under ``out`` (partitioned by year, month) and read them back.

    Reports on a season then read only that season's month folders.
    """
    typed = flights(spark, tables_dir).hint("rebalance", "year", "month")
    typed.write.partitionBy("year", "month").parquet(f"{out}/typed_flights")
    return spark.read.schema(TYPED_FLIGHT_SCHEMA).parquet(f"{out}/typed_flights")


Report = tuple[str, DataFrame, list]


def _write_all(spark: SparkSession, out: str, reports: list[Report]) -> DataFrame:
    """Compute each report once, write it sorted as a headed CSV and summarise the run.

    Reports are independent, so their jobs are submitted concurrently.
    """

    def write(name: str, report: DataFrame, order: list):
        def task():
            done = materialize(report.repartition(1).sortWithinPartitions(*order))
            path = f"{out}/reports/{name}"
            write_report_csv(done, path)
            n = done.count()
            done.unpersist()
            return name, n, path

        return task

    summary = run_concurrently(write(*r) for r in reports)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def _by_season(prefix: str, report: Callable[[DataFrame], DataFrame], f: DataFrame, order: list) -> list[Report]:
    return [(f"{prefix}_{s}", report(seasonal.in_season(f, s)), order) for s in SEASON_NAMES]


def _count_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flight_count"))


def batch_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch report job: route, period, carrier-delay and season reports as headed CSVs.

    The lookup files are loaded and written as typed tables beside the
    reports, so the run's folder holds everything a dashboard needs.
    """
    out = run_dir(spark, "batch_reports")
    f = type_once(spark, tables_dir, out)
    run_concurrently(
        [
            lambda: lookups.airports(airport_rows(spark, tables_dir)).write.parquet(f"{out}/airports"),
            lambda: carriers(spark, tables_dir).write.parquet(f"{out}/carriers"),
            lambda: lookups.planes(plane_rows(spark, tables_dir)).write.parquet(f"{out}/planes"),
        ]
    )
    desc = F.col("flight_count").desc()
    reports: list[Report] = []
    for period in ("year", "month", "day_of_month", "day_of_week"):
        reports.append(
            (
                f"route_counts_by_{period}",
                traffic.route_counts(f, period).select(period, "origin", "dest", "flight_count"),
                [F.col(period).asc_nulls_last(), "origin", "dest"],
            )
        )
    reports.append(
        (
            "route_carrier_delay",
            delays.route_carrier_delay(f),
            [F.col("total_carrier_delay").desc_nulls_last(), "origin", "dest"],
        )
    )
    for period in ("year", "month", "day_of_month"):
        reports.append(
            (f"flights_by_{period}", traffic.period_counts(f, period), [desc, F.col(period).asc_nulls_last()])
        )
    reports.append(
        (
            "route_distance_by_month",
            traffic.route_distance(f, "month"),
            [F.col("total_distance").desc_nulls_last(), F.col("month").asc_nulls_last(), "origin", "dest"],
        )
    )
    reports += _by_season("season_year_counts", _count_by("year"), f, [desc, "year"])
    reports += _by_season("season_routes", _count_by("origin", "dest"), f, [desc, "origin", "dest"])
    return _write_all(spark, out, reports)


def _shell_reports(spark: SparkSession, tables_dir: str, f: DataFrame) -> list[Report]:
    airports = lookups.airports(airport_rows(spark, tables_dir))
    desc = F.col("flight_count").desc()
    reports: list[Report] = [
        ("disruption_totals", disruptions.disruption_totals(f), ["diverted", "cancelled"]),
        (
            "disruptions_by_month",
            disruptions.disruptions_by_month(f),
            [F.col("month").asc_nulls_last(), "diverted", "cancelled"],
        ),
        ("cancellations_by_flight", disruptions.cancellations_by_flight(f), ["flight_num"]),
        ("diversions_by_route", disruptions.diversions_by_route(f), [desc, "origin", "dest"]),
        ("cancellations_by_route", disruptions.cancellations_by_route(f), [desc, "origin", "dest"]),
        ("season_totals", seasonal.season_totals(f), ["season_id"]),
    ]
    reports += _by_season("season_destinations", _count_by("dest"), f, [desc, "dest"])
    reports += _by_season("season_origins", _count_by("origin"), f, [desc, "origin"])
    reports += [
        ("arrival_delay_by_flight", delays.arrival_delay_by_flight(f), ["flight_num"]),
        ("departure_delay_by_flight", delays.departure_delay_by_flight(f), ["flight_num"]),
    ]
    served = geo.served_airports(f, airports)
    for name in SEASON_NAMES:
        reports.append((f"served_airports_{name}", served.where(F.col("season") == name).drop("season"), ["iata"]))
    return reports


def interactive_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactive report set: disruption, season, destination, origin, delay and served-airport reports."""
    out = run_dir(spark, "interactive_reports")
    f = type_once(spark, tables_dir, out)
    return _write_all(spark, out, _shell_reports(spark, tables_dir, f))


# Saved report layouts read back by position: (report, columns).
REPORT_LAYOUTS = {
    "route_counts_by_month": "month int, origin string, dest string, flight_count bigint",
    "route_counts_by_day_of_week": "day_of_week int, origin string, dest string, flight_count bigint",
    "disruption_totals": "diverted int, cancelled int, flight_count bigint",
    "disruptions_by_month": "diverted int, cancelled int, month int, flight_count bigint",
    "diversions_by_route": "origin string, dest string, flight_count bigint",
    "cancellations_by_route": "origin string, dest string, flight_count bigint",
    "season_totals": "season_id int, season string, flight_count bigint",
    "season_destinations": "dest string, flight_count bigint",
    "arrival_delay_by_flight": "flight_num string, avg_arr_delay double",
    "departure_delay_by_flight": "flight_num string, avg_dep_delay double",
}


def publish_report_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved reports turned into typed, coordinate-enriched documents, one index per report.

    The reports are written as headed CSVs, read back by position with
    types (malformed rows are set aside and written as rejects), enriched
    with airport coordinates where they name routes, and exported in bulk
    form.  Returns (index, documents, rejected) per index.
    """
    out = run_dir(spark, "publish_report_documents")
    f = type_once(spark, tables_dir, out)
    airports = lookups.airports(airport_rows(spark, tables_dir))
    desc = F.col("flight_count").desc()
    saved = [
        ("route_counts_by_month", traffic.route_counts(f, "month").select("month", "origin", "dest", "flight_count")),
        (
            "route_counts_by_day_of_week",
            traffic.route_counts(f, "day_of_week").select("day_of_week", "origin", "dest", "flight_count"),
        ),
        ("disruption_totals", disruptions.disruption_totals(f)),
        ("disruptions_by_month", disruptions.disruptions_by_month(f)),
        ("diversions_by_route", disruptions.diversions_by_route(f)),
        ("cancellations_by_route", disruptions.cancellations_by_route(f)),
        ("season_totals", seasonal.season_totals(f)),
        ("arrival_delay_by_flight", delays.arrival_delay_by_flight(f)),
        ("departure_delay_by_flight", delays.departure_delay_by_flight(f)),
    ]
    saved = [(name, one_sorted_partition(report)) for name, report in saved]
    for name in SEASON_NAMES:
        per_dest = seasonal.in_season(f, name).groupBy("dest").agg(F.count(F.lit(1)).alias("flight_count"))
        saved.append((f"season_destinations_{name}", one_sorted_partition(per_dest, desc, "dest")))
    run_concurrently(
        (lambda name=name, report=report: write_report_csv(report, f"{out}/reports/{name}")) for name, report in saved
    )

    def back(name: str, layout: str | None = None) -> DataFrame:
        rows, rejects = read_report(spark, f"{out}/reports/{name}", REPORT_LAYOUTS[layout or name])
        rejects.write.parquet(f"{out}/rejects/{name}")
        return rows

    def route_docs(rows: DataFrame, period: str, field: str) -> DataFrame:
        enriched = geo.with_route_coordinates(rows, airports)
        return enriched.select(
            F.col("flight_count").alias("count"),
            F.col(period).alias(field),
            "origin",
            F.col("dest").alias("destination"),
            "origin_coordinates",
            "destination_coordinates",
        )

    def route_counts_docs(rows: DataFrame) -> DataFrame:
        return rows.select("origin", F.col("dest").alias("destination"), F.col("flight_count").alias("count"))

    # index -> (report it is built from, documents)
    bulk = {
        "route_month": ("route_counts_by_month", route_docs(back("route_counts_by_month"), "month", "month")),
        "route_weekday": (
            "route_counts_by_day_of_week",
            route_docs(back("route_counts_by_day_of_week"), "day_of_week", "day"),
        ),
        "disruption_months": (
            "disruptions_by_month",
            back("disruptions_by_month").select("diverted", "cancelled", "month", F.col("flight_count").alias("count")),
        ),
        "route_diversions": ("diversions_by_route", route_counts_docs(back("diversions_by_route"))),
        "route_cancellations": ("cancellations_by_route", route_counts_docs(back("cancellations_by_route"))),
        "arrival_delays": ("arrival_delay_by_flight", documents.delay_docs(back("arrival_delay_by_flight"), "arrival")),
        "departure_delays": (
            "departure_delay_by_flight",
            documents.delay_docs(back("departure_delay_by_flight"), "departure"),
        ),
    }
    for name in SEASON_NAMES:
        report = f"season_destinations_{name}"
        bulk[report] = (
            report,
            back(report, "season_destinations").select(
                F.col("dest").alias("destination"), F.col("flight_count").alias("count")
            ),
        )
    snapshots = {
        "disruption_totals": (
            "disruption_totals",
            back("disruption_totals").select(
                (F.col("cancelled") + 2 * F.col("diverted")).cast("int").alias("id"),
                "diverted",
                "cancelled",
                F.col("flight_count").alias("count"),
            ),
        ),
        "season_totals": (
            "season_totals",
            back("season_totals").select(F.col("season_id").alias("id"), "season", F.col("flight_count").alias("count")),
        ),
    }

    def export(index: str, report: str, docs: DataFrame, snapshot: bool):
        def task():
            done = materialize(docs)
            if snapshot:
                export_snapshot(done, index, f"{out}/exports/{index}", "id")
            else:
                export_bulk(done, index, f"{out}/exports/{index}")
            n = done.count()
            done.unpersist()
            rejected = spark.read.parquet(f"{out}/rejects/{report}").count()
            return index, n, rejected

        return task

    tasks = [export(i, r, d, False) for i, (r, d) in bulk.items()]
    tasks += [export(i, r, d, True) for i, (r, d) in snapshots.items()]
    return spark.createDataFrame(run_concurrently(tasks), "index string, documents bigint, rejected bigint")


ROUNDTRIP_LAYOUT = REPORT_LAYOUTS["route_counts_by_month"]


def report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route counts by month written as one headed CSV, read back by position with types.

    The write fails if the target exists.  Rows whose month or count is not
    a whole number on the way back (the NULL-month group) are rejected and
    written beside the report.
    """
    out = run_dir(spark, "report_csv_roundtrip")
    report = traffic.route_counts(flights(spark, tables_dir), "month").select("month", "origin", "dest", "flight_count")
    write_report_csv(report.orderBy(F.col("month").asc_nulls_last(), "origin", "dest"), f"{out}/report")
    rows, rejects = read_report(spark, f"{out}/report", ROUNDTRIP_LAYOUT)
    rejects.write.parquet(f"{out}/rejects")
    return rows


REPORT_CSV_ROUNDTRIP_SQL = with_flights(
    "SELECT month, origin, dest, count(*) AS flight_count FROM f WHERE month IS NOT NULL GROUP BY month, origin, dest"
)
