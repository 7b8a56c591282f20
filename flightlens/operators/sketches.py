"""Distinct-count estimates with HyperLogLog++ sketches.

``approx_count_distinct`` keeps a fixed-size sketch per group and merges
sketches across tasks, so memory per group stays constant however many
lines or distinct values a group has.  ``rsd`` is the relative standard
deviation of the estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01


def approx_distinct_per(flights: DataFrame, key: str, value: str, alias: str, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` texts per non-NULL ``key``."""
    return (
        flights.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.approx_count_distinct(value, rsd).alias(alias))
    )


def approx_destinations_per_origin(flights: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return approx_distinct_per(flights, "origin", "dest", "approx_destinations", rsd)


def approx_tail_numbers_per_carrier(flights: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return approx_distinct_per(flights, "unique_carrier", "tail_num", "approx_tail_numbers", rsd)
