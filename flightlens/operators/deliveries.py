"""Whether delivered files arrived whole and clean."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.parsing import is_header_line, whole_number
from flightlens.schema import NUMERIC_FIELDS

MISSING_MARKER = "NA"


def delivery_audit(raw: DataFrame) -> DataFrame:
    """One row per delivered file of ``raw`` lines: what it holds, what is repeated, bad or missing.

    A file's own header is line 1, so its data should fill the numbers from 2
    to its last line.  The gaps follow from how many of those numbers occur;
    no ordering of the lines is needed.  Every line is judged where it is
    read, and only its marks are shuffled.
    """
    bad = [F.col(f).isNotNull() & (F.col(f) != MISSING_MARKER) & whole_number(f).isNull() for f in NUMERIC_FIELDS]
    marked = raw.select("src_file", "src_line", "landed_at", is_header_line("year").alias("header"), reduce(or_, bad).alias("bad"))
    lines = marked.groupBy("src_file", "src_line").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("header").alias("header"),
        F.max("bad").alias("bad"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    last_line = F.max("src_line")
    return lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeated_lines"),
        F.count_if("header").alias("header_lines"),
        F.count_if(~F.col("header") & F.col("bad")).alias("bad_lines"),
        last_line.alias("last_line"),
        (F.greatest(last_line - 1, F.lit(0)) - F.count_if(F.col("src_line") >= 2)).alias("missing_lines"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )
