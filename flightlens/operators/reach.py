"""How early a traveller can be anywhere on the same day, changing planes as the timetable allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import clock_time, flight_date, minute_of_day

CHANGE_MINUTES = 30


def timetable(flights: DataFrame) -> DataFrame:
    """(flight_date, origin, dest, left, came): the earliest arrival for each departure minute, in minutes of the day."""
    legs = flights.select(
        flight_date().alias("flight_date"),
        "origin",
        "dest",
        minute_of_day("crs_dep_time").alias("left"),
        minute_of_day("crs_arr_time").alias("came"),
    )
    legs = legs.where("flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND came > left")
    return legs.groupBy("flight_date", "origin", "dest", "left").agg(F.min("came").alias("came"))


def same_day_reach(flights: DataFrame, hub: str) -> DataFrame:
    """flight_date, airport, arrival_time, direct_arrival_time for every airport that a journey from ``hub`` reaches.

    All dates advance together.  Every round, the airports that were reached
    earlier than known so far offer their later departures, and each airport
    keeps its earliest arrival.  Rounds end when nothing improves, after at
    most as many changes as fit in a day.  What a round keeps is one row per
    date and airport, written to the checkpoint folder.
    """
    legs = timetable(flights).where(F.col("dest") != hub).checkpoint()
    reached = (
        legs.where(F.col("origin") == hub)
        .groupBy("flight_date", F.col("dest").alias("airport"))
        .agg(F.min("came").alias("arrival"))
        .select("flight_date", "airport", "arrival", F.col("arrival").alias("direct"), F.lit(True).alias("earlier"))
        .checkpoint()
    )
    onward = legs.where(F.col("origin") != hub).withColumnRenamed("origin", "airport")
    while not reached.where("earlier").isEmpty():
        offers = reached.where("earlier").join(onward, ["flight_date", "airport"])
        offers = offers.where(F.col("left") >= F.col("arrival") + CHANGE_MINUTES).select(
            "flight_date", F.col("dest").alias("airport"), F.col("came").alias("arrival"), F.lit(None).cast("int").alias("direct"), "earlier"
        )
        known = reached.withColumn("earlier", F.lit(False))  # sorts before an offer of the same time
        best = F.min(F.struct("arrival", "earlier")).alias("best")
        reached = (
            known.unionByName(offers)
            .groupBy("flight_date", "airport")
            .agg(best, F.min("direct").alias("direct"))
            .select("flight_date", "airport", "best.arrival", "direct", "best.earlier")
            .checkpoint()
        )
    times = clock_time("arrival").alias("arrival_time"), clock_time("direct").alias("direct_arrival_time")
    return reached.select("flight_date", "airport", *times)
