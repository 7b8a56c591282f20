"""Disruption reports: cancelled and diverted flights.

A line is cancelled (diverted) when that field's number is 1, and disrupted
when either is.  Flag values other than 0 and 1 are kept as they are in the
flag-combination reports, so bad data stays visible instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.joins import bounded_broadcast
from flightlens.operators.traffic import clock_hour

def flight_count() -> F.Column:
    """``count(*)`` named ``flight_count``."""
    return F.count(F.lit(1)).alias("flight_count")

def is_cancelled() -> F.Column:
    return F.col("cancelled") == 1


def is_diverted() -> F.Column:
    return F.col("diverted") == 1


def disrupted(flights: DataFrame) -> DataFrame:
    """Lines whose cancelled or diverted number is 1."""
    return flights.where(is_cancelled() | is_diverted())


def disrupted_flights(flights: DataFrame) -> DataFrame:
    """Lines whose cancelled or diverted number is 1 (same as ``disrupted``)."""
    return disrupted(flights)


def flagged_flights(flights: DataFrame, flag: str) -> DataFrame:
    """Lines whose ``flag`` (``cancelled`` or ``diverted``) number is 1 (same as ``flagged``)."""
    return flagged(flights, flag)


def flagged(flights: DataFrame, flag: str) -> DataFrame:
    """Lines whose ``flag`` (``cancelled`` or ``diverted``) number is 1."""
    if flag not in ("cancelled", "diverted"):
        raise ValueError(f"flag must be 'cancelled' or 'diverted', got {flag!r}")
    return flights.where(F.col(flag) == 1)


def disruption_totals(flights: DataFrame) -> DataFrame:
    """Disrupted lines per (diverted, cancelled) combination."""
    return disrupted(flights).groupBy("diverted", "cancelled").agg(flight_count())


def disruptions_by_month(flights: DataFrame) -> DataFrame:
    """Disrupted lines per (diverted, cancelled, month)."""
    return disrupted(flights).groupBy("diverted", "cancelled", "month").agg(flight_count())


def cancellations_by_flight(flights: DataFrame) -> DataFrame:
    """Cancelled lines per flight number (text as written), pooled across carriers."""
    return flagged(flights, "cancelled").groupBy("flight_num").agg(flight_count())


def diversions_by_route(flights: DataFrame) -> DataFrame:
    """Diverted lines per directed route."""
    return flagged(flights, "diverted").groupBy("origin", "dest").agg(flight_count())


def cancellations_by_route(flights: DataFrame) -> DataFrame:
    """Cancelled lines per directed route."""
    return flagged(flights, "cancelled").groupBy("origin", "dest").agg(flight_count())


def _with_description(report: DataFrame, carriers: DataFrame) -> DataFrame:
    names = carriers.select(F.col("code").alias("unique_carrier"), "description")
    return report.join(bounded_broadcast(names), on="unique_carrier", how="left")


def disruptions_by_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Cancelled and diverted lines per airline, with its name (NULL for an unknown code).

    Lines are aggregated per carrier before the name lookup joins in.
    """
    counts = disrupted(flights).groupBy("unique_carrier").agg(
        F.count_if(is_cancelled()).alias("cancelled_count"),
        F.count_if(is_diverted()).alias("diverted_count"),
    )
    return _with_description(counts, carriers).select(
        "unique_carrier", "description", "cancelled_count", "diverted_count"
    )


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumn("cancel_rate", F.col("cancelled_count") / F.col("flights")).withColumn(
        "divert_rate", F.col("diverted_count") / F.col("flights")
    )


def _disruption_counts(flights: DataFrame, *keys: str) -> DataFrame:
    return flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled_count"),
        F.count_if(is_diverted()).alias("diverted_count"),
    )


def carrier_disruption_rates(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Share of each airline's lines that were cancelled or diverted, with its name."""
    counts = _rates(_disruption_counts(flights, "unique_carrier"))
    return _with_description(counts, carriers).select(
        "unique_carrier", "description", "flights", "cancelled_count", "diverted_count",
        "cancel_rate", "divert_rate",
    )


def route_disruption_rates(flights: DataFrame) -> DataFrame:
    """Share of each directed route's lines that were cancelled or diverted."""
    return _rates(_disruption_counts(flights, "origin", "dest")).select(
        "origin", "dest", "flights", "cancelled_count", "diverted_count", "cancel_rate", "divert_rate"
    )


def disruption_rate_by_hour(flights: DataFrame) -> DataFrame:
    """Cancellation share per scheduled departure hour; lines without a scheduled time are left out."""
    timed = flights.where(F.col("crs_dep_time").isNotNull())
    counts = timed.groupBy(clock_hour("crs_dep_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled_count"),
    )
    return counts.withColumn("cancel_rate", F.col("cancelled_count") / F.col("flights"))


def cancellation_causes(flights: DataFrame) -> DataFrame:
    """Cancelled lines per (airline, year, month, cancellation code); codes as written (A carrier,
    B weather, C national air system, D security), a missing code being a group of its own."""
    return flagged(flights, "cancelled").groupBy("unique_carrier", "year", "month", "cancellation_code").agg(
        flight_count()
    )
