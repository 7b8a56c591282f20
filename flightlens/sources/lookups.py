"""Airports, carriers and aircraft registry: the lookup files.

Each file can carry a code on several lines, an older line first.  The
last line wins, as when the file is loaded into a dictionary line by line;
"last" is the largest ``src_line``.  Airport lines whose coordinates do not
parse are rejected first, so a broken later copy never replaces a good
earlier line.  "Last per key" is a ``max_by`` aggregate, which Spark
combines map-side, so a code repeated on many lines costs no more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.parsing import finite_decimal
from flightlens.schema import AIRPORT_FIELDS, CARRIER_FIELDS, PLANE_FIELDS
from flightlens.sources.csv_text import csv_options


def last_per_key(df: DataFrame, key: str | list[str], order: str, fields: list[str]) -> DataFrame:
    """One row per key: the ``fields`` of the row with the largest ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = [f for f in fields if f not in keys]
    picked = F.max_by(F.struct(*[F.col(f) for f in payload]), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_last.{f}").alias(f) for f in payload])


def airport_coordinates(rows: DataFrame) -> DataFrame:
    """Airport lines with ``lat_value`` and ``long_value`` parsed (NULL when invalid)."""
    return rows.withColumn("lat_value", finite_decimal("lat")).withColumn("long_value", finite_decimal("long"))


def split_airports(rows: DataFrame, order: str = "src_line") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) airport lines.

    Valid lines have both coordinates as finite decimals, typed as doubles.
    Rejected lines keep ``lat`` and ``long`` as written and carry a
    ``reason``: ``bad_lat``, ``bad_long`` or ``bad_lat_long``.
    """
    parsed = airport_coordinates(rows)
    ok_lat = F.col("lat_value").isNotNull()
    ok_long = F.col("long_value").isNotNull()
    valid = parsed.where(ok_lat & ok_long).select(
        order,
        *[F.col(f) for f in AIRPORT_FIELDS if f not in ("lat", "long")],
        F.col("lat_value").alias("lat"),
        F.col("long_value").alias("long"),
    )
    reason = (
        F.when(~ok_lat & ~ok_long, F.lit("bad_lat_long"))
        .when(~ok_lat, F.lit("bad_lat"))
        .otherwise(F.lit("bad_long"))
    )
    rejected = parsed.where(~(ok_lat & ok_long)).select(
        order, "iata", "lat", "long", reason.alias("reason")
    )
    return valid, rejected


def airports(rows: DataFrame, order: str = "src_line") -> DataFrame:
    """One row per iata code (exact text): its last valid line, coordinates as doubles."""
    valid, _ = split_airports(rows, order)
    return last_per_key(valid, "iata", order, AIRPORT_FIELDS)


def airport_rejects(rows: DataFrame) -> DataFrame:
    """Airport lines whose latitude or longitude does not parse, with the reason."""
    return split_airports(rows)[1]


def carriers(rows: DataFrame, order: str = "src_line") -> DataFrame:
    """One row per carrier code (exact text): the description of its last line, even a NULL one."""
    return last_per_key(rows, "code", order, CARRIER_FIELDS)


def planes(rows: DataFrame) -> DataFrame:
    """The aircraft registry as text, one row per line, with whatever fields the file has."""
    fields = [f for f in PLANE_FIELDS if f in rows.columns]
    extra = [c for c in rows.columns if c not in fields and c != "src_line"]
    return rows.select("src_line", *[F.col(c).cast("string") for c in fields + extra])


def latest_planes(rows: DataFrame, order: str = "src_line") -> DataFrame:
    """One row per tail number (exact text): the registry fields of its last line."""
    fields = [f for f in PLANE_FIELDS if f in rows.columns]
    return last_per_key(rows, "tailnum", order, fields)


def read_lookup_csv(spark: SparkSession, path: str | list[str], line_breaks: bool = False) -> DataFrame:
    """A headed lookup CSV as text, with a ``src_order`` key that follows file order.

    Doubled quotes inside quoted fields are unescaped.  ``src_order`` sorts by
    file, then by the offset of the split within the file, then by position
    within the split, so "the last line wins" can be applied without a
    global sort: pass ``order="src_order"`` to the functions above.
    """
    df = spark.read.options(**csv_options(line_breaks)).csv(path)
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return df.withColumn("src_order", order)


def read_airports(spark: SparkSession, path: str | list[str], line_breaks: bool = False) -> DataFrame:
    """Airports from a headed CSV file: valid coordinates only, the last valid line per code."""
    return airports(read_lookup_csv(spark, path, line_breaks), order="src_order")


def read_carriers(spark: SparkSession, path: str | list[str], line_breaks: bool = False) -> DataFrame:
    """Carriers from a headed CSV file (``Code``/``Description`` or ``code``/``description``), last line per code."""
    rows = read_lookup_csv(spark, path, line_breaks)
    rows = rows.select(*[F.col(c).alias(c.lower()) for c in rows.columns])
    return carriers(rows, order="src_order")


def read_planes(spark: SparkSession, path: str | list[str], line_breaks: bool = False) -> DataFrame:
    """The aircraft registry from a headed CSV file, as text with whatever columns its header has."""
    return spark.read.options(**csv_options(line_breaks)).csv(path)
