"""Traffic reports: flights per route and period, per airport, hour and aircraft.

Counts include cancelled and diverted flights.  Grouping keys are the typed
fields, with NULL as a group of its own.  Every ``groupBy`` runs as a partial
aggregate before the shuffle, so a hub airport that carries a large share of
all lines sends one partial row per task, not its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.joins import bounded_broadcast

PERIODS = ("year", "month", "day_of_month", "day_of_week")

def flight_count() -> F.Column:
    """``count(*)`` named ``flight_count``."""
    return F.count(F.lit(1)).alias("flight_count")


def _check_period(period: str) -> str:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    return period


def route_counts(flights: DataFrame, period: str) -> DataFrame:
    """Flights per (period, origin, dest); routes are directed, periods pool the larger units."""
    p = _check_period(period)
    return flights.groupBy(p, "origin", "dest").agg(flight_count())


def route_counts_by_weekday(flights: DataFrame) -> DataFrame:
    """Flights per (day_of_week, origin, dest); weekdays are 1 = Monday .. 7 = Sunday."""
    return route_counts(flights, "day_of_week")


def period_counts(flights: DataFrame, period: str) -> DataFrame:
    """Flights per year, month or day of month (pooled across larger units)."""
    p = _check_period(period)
    return flights.groupBy(p).agg(flight_count())


def route_distance(flights: DataFrame, period: str) -> DataFrame:
    """Total distance per (period, origin, dest); NULL when every distance is NULL."""
    p = _check_period(period)
    return flights.groupBy(p, "origin", "dest").agg(F.sum(F.col("distance").cast("long")).alias("total_distance"))


def carrier_market_share(flights: DataFrame) -> DataFrame:
    """Each airline's share of the lines out of each origin per year; a NULL key is a group of its own."""
    per_carrier = flights.groupBy("year", "origin", "unique_carrier").agg(F.count(F.lit(1)).alias("flight_count"))
    total = F.sum("flight_count").over(Window.partitionBy("year", "origin"))
    return per_carrier.withColumn("origin_flights", total).withColumn(
        "share", F.col("flight_count") / F.col("origin_flights")
    )


def airport_traffic_totals(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per airport code (NULL is a code of its own).

    Each line contributes one departure and one arrival event; a single
    aggregate over the events avoids joining two separate counts.
    """
    events = flights.select(
        F.inline(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        )
    )
    return (
        events.groupBy("airport")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )


def clock_hour(hhmm: str) -> F.Column:
    """Hour of an hhmm clock time: (hhmm integer-divided by 100) modulo 24, so 2400 is hour 0."""
    return F.pmod(F.floor(F.col(hhmm) / 100), F.lit(24)).cast("int")


def hourly_traffic(flights: DataFrame) -> DataFrame:
    """Scheduled departures and arrivals per clock hour; a NULL time gives no event."""
    events = flights.select(
        F.inline(
            F.array(
                F.struct(F.lit("departure").alias("direction"), F.col("crs_dep_time").alias("hhmm")),
                F.struct(F.lit("arrival").alias("direction"), F.col("crs_arr_time").alias("hhmm")),
            )
        )
    ).where(F.col("hhmm").isNotNull())
    return (
        events.groupBy("direction", clock_hour("hhmm").alias("hour"))
        .agg(flight_count())
    )


def route_year_growth(flights: DataFrame) -> DataFrame:
    """Flights per (origin, dest, year) with the same route's count in the year before.

    ``prev_count`` is 0 when the route has no lines in year - 1, and
    ``growth`` is NULL then.  The window runs over aggregated rows (a route
    has one row per year), so its partitions stay small whatever the traffic.
    """
    counts = flights.where(F.col("year").isNotNull()).groupBy("origin", "dest", "year").agg(flight_count())
    w = Window.partitionBy("origin", "dest").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_n = F.lag("flight_count").over(w)
    prev = F.when(prev_year == F.col("year") - 1, prev_n).otherwise(F.lit(0).cast("long"))
    return (
        counts.withColumn("prev_count", prev)
        .withColumn(
            "growth",
            F.when(
                F.col("prev_count") != 0,
                (F.col("flight_count") - F.col("prev_count")) / F.col("prev_count"),
            ),
        )
        .select("origin", "dest", "year", "flight_count", "prev_count", "growth")
    )


def busiest_route_per_month(flights: DataFrame) -> DataFrame:
    """The directed route(s) with the most lines in each (year, month); ties all kept."""
    counts = flights.groupBy("year", "month", "origin", "dest").agg(flight_count())
    w = Window.partitionBy("year", "month")
    return (
        counts.withColumn("_top", F.max("flight_count").over(w))
        .where(F.col("flight_count") == F.col("_top"))
        .select("year", "month", "origin", "dest", "flight_count")
    )


def tail_number_activity(flights: DataFrame, latest_planes: DataFrame) -> DataFrame:
    """Flights and distance per tail number with maker and model of its last registry line.

    Lines are aggregated per tail number before the registry join, so the
    join sees one row per aircraft and a tail number shared by many lines
    (``NA``, ``0``) does not skew it.
    """
    activity = flights.groupBy("tail_num").agg(
        flight_count(),
        F.sum(F.col("distance").cast("long")).alias("total_distance"),
    )
    registry = latest_planes.select(
        F.col("tailnum").alias("tail_num"), "manufacturer", "model"
    )
    return activity.join(bounded_broadcast(registry), on="tail_num", how="left").select(
        "tail_num", "flight_count", "total_distance", "manufacturer", "model"
    )


def aircraft_utilisation(flights: DataFrame, latest_planes: DataFrame) -> DataFrame:
    """Flights and scheduled block minutes per (tail number, year, month), with the year built.

    ``year_built`` is the registry's text as written for the tail number's
    last registry line (NULL when the aircraft is not registered).  Lines
    are aggregated per aircraft and month before the registry joins in.
    """
    use = flights.groupBy("tail_num", "year", "month").agg(
        flight_count(),
        F.sum(F.col("crs_elapsed_time").cast("long")).alias("scheduled_block_minutes"),
    )
    registry = latest_planes.select(F.col("tailnum").alias("tail_num"), F.col("year").alias("year_built"))
    return use.join(bounded_broadcast(registry), on="tail_num", how="left").select(
        "tail_num", "year", "month", "flight_count", "scheduled_block_minutes", "year_built"
    )


def airport_hourly_banks(flights: DataFrame) -> DataFrame:
    """Per (airport, clock hour): scheduled departures (as origin) and arrivals (as dest) side by side.

    Hubs run banks of arrivals followed by departures; this shows them.  Each
    line gives a departure event at its origin and an arrival event at its
    destination; NULL times give no event, NULL codes are an airport of their own.
    """
    events = flights.select(
        F.inline(
            F.array(
                F.struct(F.col("origin").alias("airport"), F.col("crs_dep_time").alias("hhmm"), F.lit(1).alias("dep")),
                F.struct(F.col("dest").alias("airport"), F.col("crs_arr_time").alias("hhmm"), F.lit(0).alias("dep")),
            )
        )
    ).where(F.col("hhmm").isNotNull())
    return events.groupBy("airport", clock_hour("hhmm").alias("hour")).agg(
        F.count_if(F.col("dep") == 1).alias("departures"),
        F.count_if(F.col("dep") == 0).alias("arrivals"),
    )
