"""Report orderings: by grouping key, or by measure with ties broken by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by_key(report: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending sort on the grouping keys (numbers as numbers), NULL keys last."""
    return report.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def order_by_measure(report: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Descending sort on ``measure`` with NULLs last, ties broken by the keys ascending."""
    return report.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])
