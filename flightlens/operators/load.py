"""When airports are busiest, and when they are largely shut."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import flight_date, minute_of_day, moment
from flightlens.operators.quality import dedup_lines

HOUR, DAY = 3600, 86_400
LINE = ["src_file", "src_line"]


def movements(flights: DataFrame) -> DataFrame:
    """(airport, at, flights): scheduled departures and arrivals per airport and minute, ``at`` in seconds.

    A repeated line counts once.  A flight that arrives at an earlier clock
    time than it leaves arrives the next day.  Lines without a date, a time or
    an airport code take no part on the side that needs it.
    """
    times = minute_of_day("crs_dep_time").alias("left"), minute_of_day("crs_arr_time").alias("came")
    lines = flights.select(*LINE, "origin", "dest", flight_date().alias("date"), *times)
    lines = dedup_lines(lines.where("date IS NOT NULL AND left IS NOT NULL"))
    came = moment("date", "came") + F.when(F.col("came") < F.col("left"), DAY).otherwise(0)
    sides = F.array(
        F.struct(F.col("origin").alias("airport"), moment("date", "left").alias("at")),
        F.struct(F.col("dest").alias("airport"), came.alias("at")),
    )
    events = lines.select(F.inline(sides)).where("airport IS NOT NULL AND at IS NOT NULL")
    return events.groupBy("airport", "at").agg(F.count(F.lit(1)).alias("flights"))


def peak_load(flights: DataFrame) -> DataFrame:
    """airport, year, movements, peak_load, peak_start: the most movements within any 60 minutes of each year.

    Movements are first counted per minute.  An airport's minutes are then
    dealt by date, so a hub is spread over many tasks; each date also gets the
    first hour of the next one, which its last windows reach into.
    """
    counted = movements(flights).withColumn("day", F.floor(F.col("at") / DAY))
    early = F.col("at") % DAY < HOUR
    days = F.when(early, F.array(F.col("day"), F.col("day") - 1)).otherwise(F.array("day"))
    dealt = counted.select("airport", "at", "flights", F.col("day").alias("own"), F.explode(days).alias("day"))
    within = Window.partitionBy("airport", "day").orderBy("at").rangeBetween(0, HOUR - 60)
    loads = dealt.withColumn("load", F.sum("flights").over(within)).where("own = day")
    first = F.max_by("at", F.struct("load", -F.col("at")))
    year = F.year(F.date_from_unix_date(F.col("day").cast("int")))
    return (
        loads.groupBy("airport", year.alias("year"))
        .agg(F.sum("flights").alias("movements"), F.max("load").alias("peak_load"), first.alias("start"))
        .select("airport", "year", "movements", "peak_load", F.timestamp_seconds("start").alias("peak_start"))
    )


def departure_hours(flights: DataFrame) -> DataFrame:
    """(airport, at, departures, cancelled): scheduled departures per airport and clock hour, ``at`` in seconds."""
    lines = flights.select(*LINE, "origin", "cancelled", moment(flight_date(), minute_of_day("crs_dep_time")).alias("left"))
    lines = dedup_lines(lines.where("origin IS NOT NULL AND left IS NOT NULL"))
    return lines.groupBy(F.col("origin").alias("airport"), (F.floor(F.col("left") / HOUR) * HOUR).alias("at")).agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(F.col("cancelled") == 1).alias("cancelled")
    )


def shut_episodes(hours: DataFrame) -> DataFrame:
    """Runs of hours in which at least half of an airport's departures were cancelled.

    A run goes on over hours without departures, up to a day, and ends at the
    first hour in which most flights left.  Takes ``departure_hours``, which
    has at most 24 rows per airport and day however busy the airport is.
    """
    in_order = Window.partitionBy("airport").orderBy("at")
    shut = F.col("cancelled") * 2 >= F.col("departures")
    before = F.lag(F.struct("at", shut.alias("shut"))).over(in_order)
    marked = hours.withColumn("shut", shut).withColumn("before", before)
    goes_on = F.coalesce(F.col("before.shut") & (F.col("at") - F.col("before.at") <= DAY), F.lit(False))
    runs = marked.where("shut").withColumn("run", F.sum(F.when(goes_on, 0).otherwise(1)).over(in_order))
    return (
        runs.groupBy("airport", "run")
        .agg(
            F.timestamp_seconds(F.min("at")).alias("started_at"),
            F.timestamp_seconds(F.max("at")).alias("ended_at"),
            F.count(F.lit(1)).alias("shut_hours"),
            F.sum("departures").alias("departures"),
            F.sum("cancelled").alias("cancelled_flights"),
        )
        .drop("run")
    )
