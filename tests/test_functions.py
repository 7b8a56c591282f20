"""Column expressions: strict number parsing, seasons and coordinate text."""

import math

from pyspark.sql import functions as F

from flightlens.functions.coordinates import geo_point
from flightlens.functions.parsing import finite_decimal, is_header_line, not_header_line, whole_number
from flightlens.functions.seasons import months_of, season_id_of, season_of


def values(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_whole_number_is_strict(spark):
    texts = ["12", " 7", "12 ", "+5", "-0", "1.0", "١٢", "12\n", "\t3", "0x1F", "NA", "", None,
             "99999999999", "-2147483648", "2147483648"]
    want = [12, 7, 12, 5, 0, None, None, None, None, None, None, None, None, None, -2147483648, None]
    assert values(spark, texts, whole_number) == want


def test_finite_decimal_rejects_nan_infinity_and_junk(spark):
    texts = ["40.5", " -73.25 ", "1e3", "4O.1", "oops", "", None, "NaN", "Infinity", "1e999", "n/a", "+1.5E-2"]
    got = values(spark, texts, finite_decimal)
    assert got[:3] == [40.5, -73.25, 1000.0]
    assert got[3:11] == [None] * 8
    assert math.isclose(got[11], 0.015)


def test_header_tests_are_null_safe(spark):
    df = spark.createDataFrame([("Year",), ("2004",), (None,), ("Year ",)], "year string")
    got = [(r[0], r[1]) for r in df.select(is_header_line("year"), not_header_line("year")).collect()]
    assert got == [(True, False), (False, True), (False, True), (False, True)]


def test_seasons(spark):
    df = spark.createDataFrame([(m,) for m in [12, 1, 2, 3, 6, 9, 11, 0, 13, None]], "month int")
    got = [r[0] for r in df.select(season_of("month")).collect()]
    assert got == ["winter", "winter", "winter", "spring", "summer", "autumn", "autumn", None, None, None]
    assert months_of("fall") == (9, 10, 11)
    ids = spark.createDataFrame([("winter",), ("autumn",)], "season string").select(season_id_of("season"))
    assert [r[0] for r in ids.collect()] == [1, 4]


def test_geo_point_is_shortest_plain_decimal(spark):
    pts = [(40.5, -73.25), (41.0, -87.0), (0.0005, -0.00012), (25.925123677710925, -81.92492632605898), (1e-7, 0.1)]
    df = spark.createDataFrame(pts, "lat double, long double")
    got = [r[0] for r in df.select(geo_point("lat", "long")).collect()]
    assert got == [
        "40.5, -73.25",
        "41.0, -87.0",
        "0.0005, -0.00012",
        "25.925123677710925, -81.92492632605898",
        "0.0000001, 0.1",
    ]
    for text, (lat, lon) in zip(got, pts):
        a, b = text.split(", ")
        assert float(a) == lat and float(b) == lon
