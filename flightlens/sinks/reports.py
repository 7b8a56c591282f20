"""Headed CSV reports and reading them back.

A report is written in its sort order as one headed CSV file (or, for very
large reports, one file per task).  Text is written as is: leading and
trailing blanks are kept, quotes are doubled, and NULL is an empty field.
The target path must not exist, so a report is never silently replaced.

Reading a report back binds columns by position, not by header name, types
each numeric column with the strict whole-number rule, and sets aside rows
where a numeric column does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.parsing import whole_number

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def one_sorted_partition(report: DataFrame, *order: str | Column) -> DataFrame:
    """The finished rows of an aggregate in one partition, sorted.

    The exchange before it lets the aggregate itself run in parallel.
    """
    return report.repartition(1).sortWithinPartitions(*(order or report.columns))


def write_report_csv(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``report`` (already sorted) as a headed CSV; fails if ``path`` exists.

    With ``single_file`` the report must come in one sorted partition or none
    (see ``one_sorted_partition``), as report consumers expect one file.
    """
    out = report.coalesce(1) if single_file else report
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_reports_by(report: DataFrame, key: str, path: str) -> None:
    """One headed CSV report per value of ``key`` (``<path>/<key>=<value>/``).

    ``report`` must be partitioned by ``key`` and sorted within partitions
    (key first), so each value's rows come from one task, in order.
    """
    report.write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy(key).csv(path)


_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of a saved report, columns bound by position to ``schema`` (a struct or DDL text).

    Whole-number columns that do not parse send the row to ``rejects``
    (with the raw text and a ``reason``); text columns are kept as written.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(schema.fields))])
    raw = spark.read.schema(text_schema).options(**CSV_OPTIONS).csv(path)
    typed = []
    bad = []
    for i, field in enumerate(schema.fields):
        c = F.col(f"_c{i}")
        if isinstance(field.dataType, _NUMERIC):
            value = whole_number(c, field.dataType.simpleString())
            typed.append(value.alias(field.name))
            bad.append(F.when(value.isNull(), F.lit(field.name)))
        elif isinstance(field.dataType, T.DoubleType):
            typed.append(c.try_cast("double").alias(field.name))
            bad.append(F.when(c.try_cast("double").isNull(), F.lit(field.name)))
        else:
            typed.append(c.alias(field.name))
    reason = F.concat_ws(",", *bad) if bad else F.lit("")
    marked = raw.select(*typed, reason.alias("_bad"), *[F.col(f"_c{i}") for i in range(len(schema.fields))])
    rows = marked.where(F.col("_bad") == "").select(*[f.name for f in schema.fields])
    rejects = marked.where(F.col("_bad") != "").select(
        *[F.col(f"_c{i}").alias(f.name) for i, f in enumerate(schema.fields)],
        F.concat(F.lit("not a number: "), F.col("_bad")).alias("reason"),
    )
    return rows, rejects
