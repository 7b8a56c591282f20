"""Data-quality operators for on-time lines: duplicates and unparseable fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.parsing import not_header_line, whole_number
from flightlens.schema import NUMERIC_FIELDS

MISSING_MARKER = "NA"
# Tasks that one month's lines can be spread over.
MONTH_PARTS = 256
# Lines of a batch that one task sorts to find copies, about.
TASK_LINES = 200_000


def dedup_lines(typed: DataFrame) -> DataFrame:
    """One row per delivered line (src_file, src_line); copies of a line are identical.

    Spark removes copies within each task before the shuffle, so a line
    delivered twice costs one shuffled row per task holding it.
    """
    return typed.dropDuplicates(["src_file", "src_line"])


def dedup_batch(typed: DataFrame) -> DataFrame:
    """``dedup_lines`` for a batch of any size, such as a backlog of landed files.

    Lines are sorted to find copies.  They are first dealt out in parts of
    about ``TASK_LINES``, so a task needs no more memory for a larger batch.
    """
    keys = ["src_file", "src_line"]
    return dedup_lines(typed.repartition(typed.count() // TASK_LINES + 1, *keys))


def dedup_lines_by_month(typed: DataFrame, parts: int = MONTH_PARTS) -> DataFrame:
    """``dedup_lines`` for a table partitioned by year and month, with a single shuffle of the lines.

    Copies of a line are identical, so they share its year, month and part;
    the same shuffle that brings copies together also gathers each month into
    at most ``parts`` tasks for the write.
    """
    keys = ["year", "month", "_part"]
    dealt = typed.withColumn("_part", F.pmod(F.xxhash64("src_file", "src_line"), F.lit(parts))).repartition(*keys)
    return dealt.dropDuplicates(["src_file", "src_line", *keys]).drop("_part")


def field_errors(raw: DataFrame, fields: list[str] = NUMERIC_FIELDS) -> DataFrame:
    """(src_file, src_line, field, value) for every numeric field that is bad.

    A value is bad when it is not NULL, not the missing marker ``NA``, and not
    a whole number.  Each line is unfolded into one (field, value) row per
    numeric field with ``stack`` (a generator that stays in generated code,
    unlike a higher-order filter over an array) and the good values are
    filtered out at once; repeated lines collapse to one row per
    (src_file, src_line, field), combined within each task before the shuffle.
    """
    lines = raw.where(not_header_line("year"))
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    unfolded = lines.selectExpr("src_file", "src_line", f"stack({len(fields)}, {pairs}) AS (field, value)")
    value = F.col("value")
    bad = unfolded.where(value.isNotNull() & (value != F.lit(MISSING_MARKER)) & whole_number(value).isNull())
    return bad.dropDuplicates(["src_file", "src_line", "field"])
