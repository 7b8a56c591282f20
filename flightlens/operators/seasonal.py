"""Seasonal reports: where and how much people fly in each season.

All four seasons are computed in one scan with ``season`` as a leading
grouping key, instead of one filtered scan per season.  A month outside
1-12 (or NULL) belongs to no season and drops out of these reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.seasons import SEASONS, months_of, season_of
from flightlens.operators.joins import bounded_broadcast

def flight_count() -> F.Column:
    """``count(*)`` named ``flight_count``."""
    return F.count(F.lit(1)).alias("flight_count")


def with_season(flights: DataFrame) -> DataFrame:
    """Flights with a ``season`` column, keeping only lines whose month falls in a season.

    The filter tests the month directly (every month 1-12 has a season), so
    the parsed month is evaluated once in the filter rather than once per
    season branch.
    """
    return flights.where(F.col("month").isin(*range(1, 13))).withColumn("season", season_of("month"))


def in_season(flights: DataFrame, season: str) -> DataFrame:
    """Lines of one season; the month test is pushed to the scan's filter."""
    return flights.where(F.col("month").isin(*months_of(season)))


def season_total(flights: DataFrame, season: str) -> DataFrame:
    """One row with the number of lines in ``season`` (0 when none)."""
    return in_season(flights, season).agg(F.count(F.lit(1)).alias("flight_count"))


def season_totals(flights: DataFrame) -> DataFrame:
    """Exactly four rows (winter = 1 .. autumn = 4) with each season's line count, 0 when none.

    One global aggregate of four conditional counts, then ``stack`` to rows:
    the four rows exist even for seasons with no lines.
    """
    counts = flights.agg(
        *[
            F.count_if(F.col("month").isin(*months)).alias(name)
            for _, name, months in SEASONS
        ]
    )
    stacked = ", ".join(f"{sid}, '{name}', {name}" for sid, name, _ in SEASONS)
    return counts.selectExpr(f"stack({len(SEASONS)}, {stacked}) as (season_id, season, flight_count)").select(
        F.col("season_id").cast("int"), "season", F.col("flight_count").cast("long")
    )


def season_year_counts(flights: DataFrame) -> DataFrame:
    """Flights per (season, year); December counts in its own year's winter."""
    return with_season(flights).groupBy("season", "year").agg(flight_count())


def season_routes(flights: DataFrame) -> DataFrame:
    """Flights per (season, origin, dest)."""
    return with_season(flights).groupBy("season", "origin", "dest").agg(flight_count())


def season_destinations(flights: DataFrame) -> DataFrame:
    """Flights into each destination per season."""
    return with_season(flights).groupBy("season", "dest").agg(flight_count())


def season_origins(flights: DataFrame) -> DataFrame:
    """Flights out of each origin per season."""
    return with_season(flights).groupBy("season", "origin").agg(flight_count())


def destination_season_share(flights: DataFrame) -> DataFrame:
    """Each destination's share of its season's lines; per season the shares sum to 1.

    Season totals are a four-row aggregate of the per-destination counts,
    joined back by broadcast; the flight lines are scanned once.
    """
    per_dest = season_destinations(flights)
    totals = per_dest.groupBy("season").agg(F.sum("flight_count").alias("season_flights"))
    return (
        per_dest.join(F.broadcast(totals), on="season")
        .withColumn("share", F.col("flight_count") / F.col("season_flights"))
        .select("season", "dest", "flight_count", "season_flights", "share")
    )


def season_destination_shift(flights: DataFrame) -> DataFrame:
    """Each destination's share of winter lines against its share of summer lines.

    Per destination, both season counts are unfolded into (season, n) rows
    and joined to the season totals on ``season`` (at most two rows, so the
    broadcast is bounded by construction), then folded back per destination.
    Those steps keep the partitioning of the per-destination aggregate, so
    they add no shuffle.
    """
    ws = flights.where(F.col("month").isin(*months_of("winter"), *months_of("summer")))
    ws = ws.withColumn("season", season_of("month"))
    per_dest = ws.groupBy("dest").agg(
        F.count_if(F.col("season") == "winter").alias("winter_flights"),
        F.count_if(F.col("season") == "summer").alias("summer_flights"),
    )
    totals = ws.groupBy("season").agg(F.count(F.lit(1)).alias("season_total"))
    unfolded = per_dest.select(
        "dest",
        "winter_flights",
        "summer_flights",
        F.inline(
            F.array(
                F.struct(F.lit("winter").alias("season"), F.col("winter_flights").alias("n")),
                F.struct(F.lit("summer").alias("season"), F.col("summer_flights").alias("n")),
            )
        ),
    )
    shares = unfolded.join(F.broadcast(totals), on="season", how="left").withColumn(
        "share", F.when(F.col("season_total") > 0, F.col("n") / F.col("season_total"))
    )
    folded = shares.groupBy("dest").agg(
        F.first("winter_flights").alias("winter_flights"),
        F.first("summer_flights").alias("summer_flights"),
        F.max(F.when(F.col("season") == "winter", F.col("share"))).alias("winter_share"),
        F.max(F.when(F.col("season") == "summer", F.col("share"))).alias("summer_share"),
    )
    return folded.withColumn("share_shift", F.col("winter_share") - F.col("summer_share"))


def top_destinations_per_season(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest destinations of each season, ties at the boundary kept.

    ``rank`` is 1 + the number of destinations of the season with strictly
    more lines.  The window runs over per-destination counts, so a season
    partition holds one row per destination, not its lines.
    """
    per_dest = season_destinations(flights)
    w = Window.partitionBy("season").orderBy(F.col("flight_count").desc())
    return (
        per_dest.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("season", "dest", "flight_count", "rank")
    )


def season_mean_latitude(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight-weighted mean destination latitude per season, over lines whose dest has a valid airport.

    Lines are counted per (season, dest) first; only those counts meet the
    airport table, so the join is as small as the number of destinations.
    """
    per_dest = season_destinations(flights)
    lat = airports.select(F.col("iata").alias("dest"), "lat")
    joined = per_dest.join(bounded_broadcast(lat), on="dest", how="inner")
    return joined.groupBy("season").agg(
        F.sum("flight_count").alias("mapped_flights"),
        (F.sum(F.col("flight_count") * F.col("lat")) / F.sum("flight_count")).alias("mean_dest_lat"),
    )
