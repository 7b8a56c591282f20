"""Helpers for building small flight tables in tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flightlens.schema import FLIGHT_FIELDS, RAW_FLIGHT_SCHEMA

LANDED = dt.datetime(2004, 1, 1, 12, 0, 0)


def raw_lines(spark: SparkSession, rows: list[dict], src_file: str = "otp_test_b000.csv") -> DataFrame:
    """Raw on-time lines: every field text, unspecified fields 'NA', one src_line per row."""
    data = []
    for i, r in enumerate(rows):
        fields = [r.get(f, "NA") for f in FLIGHT_FIELDS]
        data.append(
            tuple(fields)
            + (r.get("src_file", src_file), r.get("src_line", i + 2), r.get("landed_at", LANDED))
        )
    return spark.createDataFrame(data, RAW_FLIGHT_SCHEMA)


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` run by DuckDB over the Parquet tables in ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("flight_records", "airport_rows", "carrier_rows", "plane_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(df: DataFrame, cols: list[str], rows: list[tuple], rel: float = 1e-9) -> None:
    """``df`` has exactly ``cols`` and, ignoring order, ``rows`` (floats compared relatively)."""
    import math

    assert df.columns == cols
    key = lambda t: tuple((x is None, str(type(x).__name__), str(x)) for x in t)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=key)
    want = sorted((tuple(_norm(v) for v in r) for r in rows), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)
