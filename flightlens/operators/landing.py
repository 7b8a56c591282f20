"""How late lines land: days between a flight's date and the day its line was received.

Lines for a flight can arrive months after it (corrections, late
deliveries).  Knowing the lag per landing month tells how long a streaming
aggregate must keep accepting a group, and how far back a re-run has to
reach.  Dates are UTC calendar days computed from the epoch, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A line counts as late when it lands more than this many days after its flight date.
LATE_AFTER_DAYS = 30


def landed_day(ts: str = "landed_at") -> F.Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def flight_day() -> F.Column:
    """The flight's date from its year, month and day fields; NULL when they do not form a date."""
    ts = F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day_of_month"), F.lit(0), F.lit(0), F.lit(0))
    return F.to_date(ts)


def landing_lag(flights: DataFrame) -> DataFrame:
    """Per UTC landing month: lines, lines with a valid flight date, late lines, median and largest lag in days."""
    lagged = flights.select(
        F.trunc(landed_day(), "month").alias("landing_month"),
        F.datediff(landed_day(), flight_day()).alias("lag_days"),
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)")
    return lagged.groupBy("landing_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("lag_days").alias("dated_lines"),
        F.count_if(F.col("lag_days") > LATE_AFTER_DAYS).alias("late_lines"),
        median.cast("int").alias("median_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )
