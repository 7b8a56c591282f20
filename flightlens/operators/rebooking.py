"""What stranded travellers can take instead: the next flight from the same airport or one nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.joins import bounded_broadcast
from flightlens.operators.quality import dedup_lines

EARTH_RADIUS_MILES = 3958.8
NEARBY_MILES = 100
TRANSFER_TIME = 200  # as hhmm: two hours to reach another airport
DAY = ["year", "month", "day_of_month"]


def nearby_airports(airports: DataFrame, miles: float = NEARBY_MILES) -> DataFrame:
    """(iata, near): every two different airports at most ``miles`` apart, both ways.

    Airports are points in space, dealt into cubes as wide as the limit.  The
    straight line between two of them is never longer than the way over
    ground, so partners lie in the same or a neighbouring cube; only those are
    compared, and poles and the date line need no special care.
    """
    lat, long = F.radians("lat"), F.radians("long")
    space = {"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)}
    cubes = {f"{c}_cube": F.floor(v * (EARTH_RADIUS_MILES / miles)) for c, v in space.items()}
    points = airports.select("iata", lat.alias("lat"), long.alias("long"), *[v.alias(c) for c, v in cubes.items()])
    around = points.select(F.col("iata").alias("near"), F.col("lat").alias("lat2"), F.col("long").alias("long2"), *cubes)
    for cube in cubes:
        around = around.withColumn(cube, F.explode(F.array(*[F.col(cube) + step for step in (-1, 0, 1)])))
    half = F.pow(F.sin((F.col("lat") - F.col("lat2")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(
        F.sin((F.col("long") - F.col("long2")) / 2), 2
    )
    distance = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return points.join(around, list(cubes)).where((F.col("iata") != F.col("near")) & (distance <= miles)).select("iata", "near")


def rebooking_options(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """For each cancelled flight, the first later flight of that day that reached its destination.

    It leaves from the same airport, or at least two hours later from one
    nearby.  On ties the same airport wins, then the first delivered line.
    Each cancelled flight asks once per airport it may use.  Questions and
    flights of a day, airport and destination are sorted together by time, and
    each question takes the nearest flight after it, so no flight is paired
    with all the cancelled ones before it.
    """
    lines = flights.select("src_file", "src_line", *DAY, "origin", "dest", "crs_dep_time", "cancelled", "diverted")
    lines = lines.dropna(subset=[*DAY, "origin", "dest", "crs_dep_time"]).withColumn("time", F.col("crs_dep_time").cast("long"))
    stranded = dedup_lines(lines.where("cancelled = 1"))
    asked_for = F.struct("src_file", "src_line", "origin", "dest", "crs_dep_time").alias("asked")
    same = stranded.select(*DAY, "dest", "origin", (F.col("time") + 1).alias("time"), asked_for)
    other = stranded.join(bounded_broadcast(nearby_airports(airports)), F.col("origin") == F.col("iata")).where("near != dest")
    other = other.select(*DAY, "dest", F.col("near").alias("origin"), (F.col("time") + TRANSFER_TIME).alias("time"), asked_for)

    line = F.struct("src_file", "src_line", "origin", "crs_dep_time").alias("flight")
    flown = lines.where("cancelled = 0 AND diverted = 0").select(*DAY, "dest", "origin", "time", line)
    latest_first = [F.desc("time"), F.desc_nulls_last("flight.src_file"), F.desc_nulls_last("flight.src_line")]
    onwards = Window.partitionBy(*DAY, "dest", "origin").orderBy(*latest_first).rowsBetween(Window.unboundedPreceding, 0)
    every = flown.unionByName(same.unionByName(other), allowMissingColumns=True)
    answers = every.withColumn("next", F.last("flight", ignorenulls=True).over(onwards)).where("asked IS NOT NULL")
    rank = F.struct("next.crs_dep_time", F.col("next.origin") != F.col("asked.origin"), "next.src_file", "next.src_line")
    best = answers.groupBy("asked").agg(F.min_by("next", F.when(F.col("next").isNotNull(), rank)).alias("next"))
    return best.select(
        "asked.*",
        F.col("next.src_file").alias("option_file"),
        F.col("next.src_line").alias("option_line"),
        F.col("next.origin").alias("option_origin"),
        F.col("next.crs_dep_time").alias("option_dep_time"),
    )
