"""Reading and typing on-time lines.

Raw lines are text in every field.  ``type_flights`` drops header lines that
were concatenated into delivered files and turns the 23 numeric fields into
ints with the strict whole-number rule; the six code fields stay text exactly
as written.  The typed DataFrame is lazy: a report that needs three columns
makes the Parquet scan read only those three (plus ``year`` for the header
test), and filters on typed columns are evaluated right after the scan.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens.functions.parsing import not_header_line, whole_number
from flightlens.schema import (
    FLIGHT_FIELDS,
    HEADER_NAMES,
    LINEAGE_FIELDS,
    NUMERIC_FIELDS,
    RAW_FLIGHT_SCHEMA,
)
from flightlens.sources.csv_text import csv_options


def read_flight_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The raw on-time lines stored as Parquet (all 29 fields text, plus lineage).

    The schema is given, so no file footers are read to infer it.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(RAW_FLIGHT_SCHEMA).parquet(*paths)


def type_flights(raw: DataFrame, keep_lineage: bool = True) -> DataFrame:
    """Typed flights: header lines dropped, numeric fields as int, codes as text.

    Every non-header line is kept, repeated lines included; a field that is
    not a whole number becomes NULL and its line stays.
    """
    cols = [
        whole_number(F.col(f)).alias(f) if f in NUMERIC_FIELDS else F.col(f)
        for f in FLIGHT_FIELDS
    ]
    if keep_lineage:
        cols += [F.col(f) for f in LINEAGE_FIELDS if f in raw.columns]
    return raw.where(not_header_line("year")).select(*cols)


def bind_by_position(raw: DataFrame) -> DataFrame:
    """Name the first 29 fields by their position in the line, ignoring any header names.

    Lineage columns are carried over by name when present.
    """
    if len(raw.columns) < len(FLIGHT_FIELDS):
        raise ValueError(
            f"expected at least {len(FLIGHT_FIELDS)} fields, got {len(raw.columns)}"
        )
    fields = [F.col(raw.columns[i]).cast("string").alias(name) for i, name in enumerate(FLIGHT_FIELDS)]
    extra = [F.col(c) for c in LINEAGE_FIELDS if c in raw.columns[len(FLIGHT_FIELDS):]]
    return raw.select(*fields, *extra)


def bind_by_header(raw: DataFrame) -> DataFrame:
    """Name the 29 fields by header name, accepting the delivered spelling or snake case."""
    lookup = {c.lower(): c for c in raw.columns}
    cols = []
    for name, header in zip(FLIGHT_FIELDS, HEADER_NAMES):
        src = lookup.get(name) or lookup.get(header.lower())
        if src is None:
            raise ValueError(f"missing flight field {header!r} ({name})")
        cols.append(F.col(src).cast("string").alias(name))
    extra = [F.col(lookup[c]) for c in LINEAGE_FIELDS if c in lookup]
    return raw.select(*cols, *extra)


def _csv_lineage(df: DataFrame) -> DataFrame:
    """Adds src_file from the scanned file's name; src_line and landed_at are unknown for CSV."""
    return df.withColumn("src_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1))


def files_by_header(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``paths``, grouped by the names in their first line; empty files are left out.

    The first line is all that is read of each file, in a short job of its own.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path").collect()

    def header(file: str) -> tuple[str, ...] | None:
        line = spark.read.text(file).first()
        return tuple(next(csv.reader([line.value.lstrip("\ufeff")]))) if line else None

    groups: dict[tuple[str, ...], list[str]] = {}
    files = sorted(row.path for row in listed)
    with ThreadPoolExecutor(max_workers=8) as pool:
        for file, names in zip(files, pool.map(header, files)):
            if names:
                groups.setdefault(names, []).append(file)
    return groups


def read_flights_csv(spark: SparkSession, paths: str | Iterable[str], line_breaks: bool = False) -> DataFrame:
    """Raw lines of headed on-time CSV files, each file's fields bound by its own header.

    ``paths`` are files or folders.  Files with the same header are scanned
    together.  Every field is read as text (no inference), so typing stays
    with ``type_flights``.  Header lines repeated inside a file stay in the
    result and are dropped by ``type_flights``.  With ``line_breaks``, quoted
    fields may hold line breaks; each file is then read by one task, however
    large it is.
    """
    groups = files_by_header(spark, [paths] if isinstance(paths, str) else list(paths))
    if not groups:
        raise ValueError("no CSV file with a header line")

    def scan(names: tuple[str, ...], files: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        return bind_by_header(_csv_lineage(spark.read.schema(schema).options(**csv_options(line_breaks)).csv(files)))

    return reduce(DataFrame.unionByName, [scan(names, files) for names, files in groups.items()])


def read_flights_csv_positional(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw lines of on-time CSV files bound by field position 0-28; no header is assumed.

    A header line, wherever it appears, is read as data and later dropped by
    ``type_flights`` because its year field is the text ``Year``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(FLIGHT_FIELDS))])
    df = spark.read.schema(schema).option("header", False).option("escape", '"').csv(paths)
    return bind_by_position(_csv_lineage(df))


def read_flights(spark: SparkSession, paths: str | Iterable[str], line_breaks: bool = False) -> DataFrame:
    """Typed flights from headed on-time CSV files (fields bound by header name)."""
    return type_flights(read_flights_csv(spark, paths, line_breaks))


def read_flights_positional(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Typed flights from on-time CSV files with fields bound by position 0-28."""
    return type_flights(read_flights_csv_positional(spark, paths))


def name_columns(df: DataFrame, names: dict[str | int, str]) -> DataFrame:
    """Select columns by name or by position and give them new names, in the order given."""
    cols = []
    for src, alias in names.items():
        name = df.columns[src] if isinstance(src, int) else src
        cols.append(F.col(name).alias(alias))
    return df.select(*cols)
