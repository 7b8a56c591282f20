"""Ad-hoc SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword name and run ``text`` on them.

    >>> sql_over_views(spark, "SELECT dest, count(*) FROM flights GROUP BY dest", flights=f)
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
