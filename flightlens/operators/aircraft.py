"""What one flight of an aircraft does to its next: turnarounds and delays carried over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE_MINUTES = 15
LEG_FIELDS = ["crs_dep_time", "arr_delay", "dep_delay", "origin", "dest", "src_file", "src_line"]


def turnarounds(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Neighbouring legs of one aircraft on one day that meet at an airport: airport, arr_delay, dep_delay.

    Takes flight lines with their (src_file, src_line); a repeated line counts
    once.  Only tail numbers of the registry take part, which also keeps
    placeholders such as ``NA`` from forming one huge group.  Lines are shuffled
    once, by aircraft and day: copies stand next to each other in that order
    and are dropped before the legs are paired.
    """
    day = ["tail_num", "year", "month", "day_of_month"]
    known = planes.select(F.col("tailnum").alias("tail_num")).distinct()
    legs = flights.select(*day, *LEG_FIELDS).dropna(subset=[*day, "crs_dep_time", "dep_delay"])
    in_order = Window.partitionBy(*day).orderBy("crs_dep_time", "src_file", "src_line")
    line = F.struct("src_file", "src_line")
    once = legs.join(known, "tail_num", "left_semi").withColumn("_same", line == F.lag(line).over(in_order))
    once = once.where(~F.coalesce("_same", F.lit(False)))
    came_from = F.lag(F.struct("dest", "arr_delay")).over(in_order)
    paired = once.withColumn("_before", came_from).where(
        (F.col("_before.dest") == F.col("origin")) & F.col("_before.arr_delay").isNotNull()
    )
    return paired.select(F.col("origin").alias("airport"), F.col("_before.arr_delay").alias("arr_delay"), "dep_delay")


def late_carryover(met: DataFrame) -> DataFrame:
    """Per airport: turnarounds, those after a late arrival, and those of them that also left late."""
    late: Column = F.col("arr_delay") >= LATE_MINUTES
    counted = met.groupBy("airport").agg(
        F.count(F.lit(1)).alias("turnarounds"),
        F.count_if(late).alias("late_arrivals"),
        F.count_if(late & (F.col("dep_delay") >= LATE_MINUTES)).alias("carried_over"),
    )
    share = F.when(F.col("late_arrivals") > 0, F.col("carried_over") / F.col("late_arrivals"))
    return counted.withColumn("carry_share", share)
