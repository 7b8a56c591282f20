"""Small building blocks, and sums that must agree across reports."""

import json

from pyspark.sql import functions as F

from flightlens.operators import disruptions, ordering, seasonal
from flightlens.plans.common import flights
from flightlens.sinks.documents import json_documents
from flightlens.sources.flights import name_columns
from flightlens.sources.lookups import read_carriers
from flightlens.sources.validation import distinct_rows, split_valid
from flightlens.sources.views import sql_over_views


def test_split_valid_sets_rows_aside(spark):
    # Made-up report lines, one with a broken count.
    raw = spark.createDataFrame([("7", "AAA", "12"), ("x", "BBB", "3"), ("8", None, "")], "m string, o string, n string")
    valid, rejected = split_valid(raw, "m int, o string, n bigint")
    assert [tuple(r) for r in valid.collect()] == [(7, "AAA", 12)]
    assert sorted(r["reason"] for r in rejected.collect()) == ["m", "n"]


def test_name_columns_by_name_and_position(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    out = name_columns(df, {2: "third", "x": "first"})
    assert out.columns == ["third", "first"] and tuple(out.first()) == (2.0, 1)


def test_sql_over_views_and_distinct(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert sql_over_views(spark, "SELECT sum(k) AS s FROM t", t=df).first()["s"] == 4
    assert distinct_rows(df).count() == 2


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", None), ("d", 5)], "k string, n int")
    assert [r["k"] for r in ordering.order_by_measure(df, "n", ["k"]).collect()] == ["d", "a", "b", "c"]
    assert [r["k"] for r in ordering.order_by_key(df, ["k"]).collect()] == ["a", "b", "c", "d"]


def test_json_documents_keep_nulls_and_utf8(spark):
    df = spark.createDataFrame([("Zürich", None)], "name string, n int")
    assert json.loads(json_documents(df).first()["value"]) == {"name": "Zürich", "n": None}
    assert "Zürich" in json_documents(df).first()["value"]


def test_read_carriers_last_line_wins(spark, tmp_path):
    # Made-up carrier file with a renamed carrier and a quoted comma.
    (tmp_path / "carriers.csv").write_text('Code,Description\nXA,Old Air\nXB,"Bee, Inc."\nXA,New Air\n')
    got = {r["code"]: r["description"] for r in read_carriers(spark, str(tmp_path / "carriers.csv")).collect()}
    assert got == {"XA": "New Air", "XB": "Bee, Inc."}


def test_reports_agree(spark, data_dir):
    f = flights(spark, f"{data_dir}/sf0.01")
    totals = {r["season"]: r["flight_count"] for r in seasonal.season_totals(f).collect()}
    for report in (seasonal.season_destinations(f), seasonal.season_origins(f), seasonal.season_routes(f)):
        sums = {r["season"]: r["n"] for r in report.groupBy("season").agg(F.sum("flight_count").alias("n")).collect()}
        assert sums == {k: v for k, v in totals.items() if v}
    for season, n in totals.items():
        assert seasonal.season_total(f, season).first()["flight_count"] == n
    by_flag = {(r["diverted"], r["cancelled"]): r["flight_count"] for r in disruptions.disruption_totals(f).collect()}
    by_month = {
        (r["diverted"], r["cancelled"]): r["n"]
        for r in disruptions.disruptions_by_month(f).groupBy("diverted", "cancelled").agg(F.sum("flight_count").alias("n")).collect()
    }
    assert by_flag == by_month
    cancelled = sum(v for (d, c), v in by_flag.items() if c == 1)
    diverted = sum(v for (d, c), v in by_flag.items() if d == 1)
    assert disruptions.cancellations_by_route(f).agg(F.sum("flight_count")).first()[0] == cancelled
    assert disruptions.diversions_by_route(f).agg(F.sum("flight_count")).first()[0] == diverted
