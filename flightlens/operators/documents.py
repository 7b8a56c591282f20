"""Index documents built from reports.

Each builder turns a report into typed documents with the field names the
dashboard reads.  Groups that cannot make a valid document (a NULL key where
the index needs a number, or an airport without coordinates) are rejected,
and ``split_documents`` returns them for follow-up instead of dropping them
silently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators import disruptions, seasonal, traffic
from flightlens.operators.geo import unmapped_routes, with_route_coordinates


def split_documents(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects): rows with a NULL in any ``required`` field are rejected."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def route_period_docs(counts: DataFrame, airports: DataFrame, period: str, field: str) -> DataFrame:
    """Route counts per period as map documents with both airports' coordinates.

    Groups with a NULL period are rejected; groups whose origin or dest has
    no valid airport drop out (see ``route_period_unmapped``).
    """
    mapped = with_route_coordinates(counts.where(F.col(period).isNotNull()), airports)
    return mapped.select(
        F.col("flight_count").alias("count"),
        F.col(period).alias(field),
        "origin",
        F.col("dest").alias("destination"),
        "origin_coordinates",
        "destination_coordinates",
    )


def route_period_unmapped(counts: DataFrame, airports: DataFrame, period: str) -> DataFrame:
    """Route-period groups left out of the map documents because an end airport is unknown."""
    return unmapped_routes(counts.where(F.col(period).isNotNull()), airports).select(period, "origin", "dest", "missing", "flight_count")


def route_month_docs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return route_period_docs(traffic.route_counts(flights, "month"), airports, "month", "month")


def route_month_updates(flights: DataFrame, airports: DataFrame, published_at: datetime) -> DataFrame:
    """Route-month documents whose count differs from that of the lines landed before ``published_at``.

    One pass over the lines counts both states, and only groups that changed
    meet the airport table.  ``previous_count`` is NULL for a new document; the
    ``id`` is made of month and route.
    """
    before = F.count_if(F.col("landed_at") < F.lit(published_at)).alias("before")
    counts = flights.groupBy("month", "origin", "dest").agg(F.count(F.lit(1)).alias("count"), before)
    changed = with_route_coordinates(counts.where("month IS NOT NULL AND before <> count"), airports)
    return changed.select(
        F.to_json(F.array(F.col("month").cast("string"), "origin", "dest")).alias("id"),
        "month",
        "origin",
        F.col("dest").alias("destination"),
        "count",
        F.nullif("before", F.lit(0)).alias("previous_count"),
        "origin_coordinates",
        "destination_coordinates",
    )


def route_weekday_docs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return route_period_docs(traffic.route_counts(flights, "day_of_week"), airports, "day_of_week", "day")


def disruption_total_docs(flights: DataFrame) -> DataFrame:
    """Disruption totals with stable ids: id = cancelled + 2 * diverted (1, 2 or 3)."""
    totals, _ = split_documents(disruptions.disruption_totals(flights), ["diverted", "cancelled"])
    return totals.select(
        (F.col("cancelled") + 2 * F.col("diverted")).cast("int").alias("id"),
        "diverted",
        "cancelled",
        F.col("flight_count").alias("count"),
    )


def disruption_month_docs(flights: DataFrame) -> DataFrame:
    """Disrupted lines per (diverted, cancelled, month); groups with a NULL key are rejected."""
    per_month, _ = split_documents(
        disruptions.disruptions_by_month(flights), ["diverted", "cancelled", "month"]
    )
    return per_month.select("diverted", "cancelled", "month", F.col("flight_count").alias("count"))


def _route_flag_docs(report: DataFrame) -> DataFrame:
    return report.select("origin", F.col("dest").alias("destination"), F.col("flight_count").alias("count"))


def route_disruption_docs(report: DataFrame) -> DataFrame:
    """Documents (origin, destination, count) from a per-route diversion or cancellation report."""
    return _route_flag_docs(report)


def route_diversion_docs(flights: DataFrame) -> DataFrame:
    return _route_flag_docs(disruptions.diversions_by_route(flights))


def route_cancellation_docs(flights: DataFrame) -> DataFrame:
    return _route_flag_docs(disruptions.cancellations_by_route(flights))


def season_total_docs(flights: DataFrame) -> DataFrame:
    """The four season totals; the id is the season number (winter = 1 .. autumn = 4)."""
    return seasonal.season_totals(flights).select(
        F.col("season_id").alias("id"), "season", F.col("flight_count").alias("count")
    )


def season_destination_docs(flights: DataFrame) -> DataFrame:
    """Destination counts per season; each season goes to its own index."""
    return seasonal.season_destinations(flights).select(
        "season", F.col("dest").alias("destination"), F.col("flight_count").alias("count")
    )


def delay_docs(report: DataFrame, kind: str) -> DataFrame:
    """Average delay per flight number as documents (``kind`` is 'arrival' or 'departure')."""
    measure = {"arrival": "avg_arr_delay", "departure": "avg_dep_delay"}[kind]
    docs, _ = split_documents(report, [measure])
    return docs.select(F.col(measure).alias(f"average-{kind}-delay"), F.col("flight_num").alias("flight-num"))
