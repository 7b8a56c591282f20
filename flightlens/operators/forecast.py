"""Monthly departures of the coming year, per airport.

Each airport has a level and a season.  The level is its yearly traffic, scaled
up by how much the whole network has grown since, with recent years counting
most.  The season is how its traffic spreads over the months; an airport with
little traffic leans on the spread of the whole network.  Years and months
without departures count as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEARS = 5  # how far back the forecast looks
FADING = 0.5  # weight of a year against the one after it
# Departures of the network's own season that are added to each airport's.
SEASON_WEIGHT = 200


def monthly_departures(flights: DataFrame) -> DataFrame:
    """airport, year, month, departures; lines without an origin or year are left out."""
    known = flights.where(F.col("origin").isNotNull() & F.col("year").isNotNull())
    return known.groupBy(F.col("origin").alias("airport"), "year", "month").agg(F.count(F.lit(1)).alias("departures"))


def network_growth(monthly: DataFrame, last_year: int) -> dict[int, float]:
    """For each of the last YEARS years, traffic expected in the coming year per departure then.

    One number per year comes to the driver.  The coming year is expected to
    grow as the years before it did on average.
    """
    recent = monthly.where(F.col("year").between(last_year - YEARS + 1, last_year))
    totals = {r.year: r.n for r in recent.groupBy("year").agg(F.sum("departures").alias("n")).collect()}
    if last_year not in totals:
        return {year: 1.0 for year in totals}
    first = min(totals)
    growth = (totals[last_year] / totals[first]) ** (1 / (last_year - first)) if first < last_year else 1.0
    return {year: growth * totals[last_year] / n for year, n in totals.items()}


def forecast_departures(monthly: DataFrame, last_year: int) -> DataFrame:
    """airport, month, forecast: departures expected in each month of the year after ``last_year``.

    One row per month for every airport with departures up to ``last_year``;
    later ones have no influence.  An airport without traffic in the last
    YEARS years is expected to have none.
    """
    past = monthly.where(F.col("year") <= last_year)
    growth = network_growth(past, last_year)
    weights = {year: FADING ** (last_year - year) for year in range(last_year - YEARS + 1, last_year + 1)}
    scale = F.lit(0.0)
    for year, factor in growth.items():
        scale = F.when(F.col("year") == year, weights[year] * factor / sum(weights.values())).otherwise(scale)
    recent = F.col("year") > last_year - YEARS
    in_month = [F.sum(F.when(recent & (F.col("month") == m), F.col("departures")).otherwise(0)).alias(f"m{m}") for m in range(1, 13)]
    airports = past.groupBy("airport").agg(F.sum(F.col("departures") * scale).alias("level"), *in_month)
    network = past.where(recent & F.col("month").between(1, 12)).groupBy("month").agg(F.sum("departures").alias("n")).collect()
    total = sum(r.n for r in network)
    season = {r.month: r.n / total for r in network}
    known = sum((F.col(f"m{m}") for m in range(1, 13)), F.lit(0))
    share = lambda m: (F.col(f"m{m}") + SEASON_WEIGHT * season.get(m, 0.0)) / (known + SEASON_WEIGHT)
    months = F.array(*[F.struct(F.lit(m).alias("month"), (F.col("level") * share(m)).alias("forecast")) for m in range(1, 13)])
    return airports.select("airport", F.inline(months))
