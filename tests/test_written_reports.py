"""What single jobs leave on disk, and answers written out by hand."""

from __future__ import annotations

import glob

import pytest

from flightlens.operators import network, traffic
from flightlens.plans import common, documents, ingest
from flightlens.sources.flights import read_flights_csv, type_flights

from .helpers import raw_lines, sorted_rows


@pytest.fixture()
def tables(spark, tmp_path):
    rows = [
        {"year": "2004", "month": m, "flight_num": n, "origin": o, "dest": "BBB", "unique_carrier": c, "cancelled": x,
         "diverted": "0", "arr_delay": "5", "dep_delay": "7", "distance": "10"}
        for m, n, o, c, x in [("10", "9", "AAA", "XX", "1"), ("2", "10", "AAA", "YY", "1"), ("1", "2", "AAA", "XX", "0")]
    ]  # made up for the test
    raw_lines(spark, rows).write.parquet(f"{tmp_path}/flight_records.parquet")
    return str(tmp_path)


def written_lines(monkeypatch, tmp_path, module, job, spark, tables):
    monkeypatch.setattr(module, "run_dir", lambda _spark, name: f"{tmp_path}/{name}")
    getattr(module, job)(spark, tables)
    (part,) = glob.glob(f"{tmp_path}/{job}/report/part-*.csv")
    return open(part).read().splitlines()[1:]


def test_positions_count_whatever_the_columns_are_called(spark, tables, tmp_path):
    raw = spark.read.parquet(f"{tables}/flight_records.parquet")
    renamed = raw.toDF(*[f"_c{i}" for i in range(29)], *raw.columns[29:])
    renamed.write.parquet(f"{tmp_path}/other/flight_records.parquet")
    assert sorted_rows(ingest.ingest_flights_positional(spark, f"{tmp_path}/other")) == sorted_rows(
        type_flights(raw).select(*ingest.TYPED_COLUMNS)
    )


def test_disruption_totals_keep_their_ids_on_a_rerun(spark, tables):
    first = sorted_rows(documents.disruption_total_docs(spark, tables))
    assert sorted_rows(documents.disruption_total_docs(spark, tables)) == first == [(1, 0, 1, 2)]
    versions = glob.glob(f"{common.shared_root(spark)}/flightlens/exports/disruption_totals/**/part-*.txt", recursive=True)
    assert any('"_id"' in open(v).read() for v in versions)


def test_csv_files_are_bound_by_their_own_headers(spark, tables, tmp_path):
    raw = spark.read.parquet(f"{tables}/flight_records.parquet").drop("src_file", "src_line", "landed_at")
    raw.write.option("header", True).csv(f"{tmp_path}/a")
    raw.select(*reversed(raw.columns)).write.option("header", True).csv(f"{tmp_path}/b")
    both = read_flights_csv(spark, [f"{tmp_path}/a", f"{tmp_path}/b"]).select(*raw.columns)
    assert sorted_rows(both) == sorted_rows(raw.union(raw))


def test_unfinished_networks_are_errors(spark):
    codes = [f"A{i:02}" for i in range(12)]
    edges = spark.createDataFrame([(a, b, 1) for a, b in zip(codes, codes[1:])], "src string, dst string, weight long")
    nodes = spark.createDataFrame([(c,) for c in codes], "node string")
    with pytest.raises(RuntimeError):
        network.hops_from(edges, "A00", max_iter=3)
    with pytest.raises(RuntimeError):
        network.pagerank(nodes, edges, max_iter=1)
    assert network.hops_from(edges, "A00").count() == len(codes)


def test_market_share(spark, tables):
    rows = sorted_rows(traffic.carrier_market_share(common.flights(spark, tables)))
    assert [r[:5] for r in rows] == [(2004, "AAA", "XX", 2, 3), (2004, "AAA", "YY", 1, 3)]
    assert [round(r[5], 6) for r in rows] == [0.666667, 0.333333]
