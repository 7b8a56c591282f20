"""Which airline and departure hour most reliably arrive on time on each route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.traffic import clock_hour

LATE_MINUTES = 15
PRIOR_FLIGHTS = 20  # flights at the route's own share that every choice starts with


def reliable_choices(flights: DataFrame) -> DataFrame:
    """origin, dest, unique_carrier, hour, flights, on_time, route_share, score: each route's choices, best first.

    A cancelled or diverted flight is not on time.  The score is the share of
    flights on time, drawn towards the whole route's share while a choice has
    few flights.  Lines are counted before the route's window, which has at
    most 24 rows per airline.
    """
    choice = ["origin", "dest", "unique_carrier", "hour"]
    lines = flights.select("origin", "dest", "unique_carrier", clock_hour("crs_dep_time").alias("hour"), "arr_delay")
    counted = lines.dropna(subset=choice).groupBy(*choice).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("arr_delay") < LATE_MINUTES).alias("on_time")
    )
    route = Window.partitionBy("origin", "dest")
    scored = counted.withColumn("route_share", F.sum("on_time").over(route) / F.sum("flights").over(route)).withColumn(
        "score", (F.col("on_time") + PRIOR_FLIGHTS * F.col("route_share")) / (F.col("flights") + PRIOR_FLIGHTS)
    )
    return scored.sortWithinPartitions("origin", "dest", F.desc("score"), "unique_carrier", "hour")
