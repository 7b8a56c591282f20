"""Strict typing that sets rows aside instead of nulling fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.parsing import finite_decimal, whole_number

_WHOLE = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
_DECIMAL = (T.DoubleType, T.FloatType)


def split_valid(raw: DataFrame, schema: T.StructType | str) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): rows whose numeric fields all parse, typed; and the others, with a reason.

    Columns of ``raw`` are matched to ``schema`` by name.  Whole-number
    fields use the strict whole-number rule, decimal fields must be finite
    decimals; a NULL field counts as not parsing.  Rejected rows keep their
    text as written and carry ``reason`` (the failing fields, comma-separated).
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    typed, failures = [], []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, _WHOLE):
            value = whole_number(c, field.dataType.simpleString())
        elif isinstance(field.dataType, _DECIMAL):
            value = finite_decimal(c).cast(field.dataType)
        else:
            typed.append(c.cast(field.dataType).alias(field.name))
            continue
        typed.append(value.alias(field.name))
        failures.append(F.when(value.isNull(), F.lit(field.name)))
    reason = F.concat_ws(",", *failures) if failures else F.lit("")
    marked = raw.withColumn("_reason", reason)
    ok = F.col("_reason") == ""
    valid = marked.where(ok).select(*typed)
    rejected = marked.where(~ok).withColumnRenamed("_reason", "reason")
    return valid, rejected


def distinct_rows(df: DataFrame) -> DataFrame:
    """``SELECT DISTINCT``: one row per distinct row (copies removed map-side first)."""
    return df.distinct()
