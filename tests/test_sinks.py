"""CSV reports, bulk and snapshot document exports, published tables."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from flightlens.sinks.documents import bulk_actions, export_bulk
from flightlens.sinks.reports import read_report, write_report_csv
from flightlens.sinks.tables import publish, read_current


def test_report_is_one_sorted_headed_file_and_reads_back_by_position(spark, out_dir):
    # Codes with blanks, quotes and a NULL month are made up for the test.
    rows = [(3, "ABC ", 'D"E', 5), (1, "abc", "X,Y", 2), (None, "Q", "R", 1), (2, None, "Z", 7)]
    df = spark.createDataFrame(rows, "month int, origin string, dest string, flight_count bigint")
    path = f"{out_dir}/report"
    write_report_csv(df.orderBy(F.col("month").asc_nulls_last()), path)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "month,origin,dest,flight_count"
    assert [ln.split(",")[0] for ln in lines[1:]] == ["1", "2", "3", ""]
    with pytest.raises(Exception):
        write_report_csv(df, path)
    # Header names are ignored: columns are bound by position.
    back, rejects = read_report(spark, path, "m int, o string, d string, n bigint")
    assert back.columns == ["m", "o", "d", "n"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        [(1, "abc", "X,Y", 2), (2, None, "Z", 7), (3, "ABC ", 'D"E', 5)], key=str
    )
    assert [r["reason"] for r in rejects.collect()] == ["not a number: m"]


def test_bulk_export_appends_pairs_with_mapping(spark, out_dir):
    docs = spark.createDataFrame([(1, "Zürich", None), (2, "B", "1.5, 2.0")], "count bigint, name string, origin_coordinates string")
    path = f"{out_dir}/bulk"
    export_bulk(docs, "things", path)
    export_bulk(docs, "things", path)
    lines = [ln for f in glob.glob(f"{path}/part-*") for ln in open(f, encoding="utf-8").read().splitlines()]
    assert len(lines) == 8
    actions, sources = lines[0::2], lines[1::2]
    assert all(json.loads(a) == {"index": {"_index": "things"}} for a in actions)
    assert sorted(json.loads(s)["name"] for s in sources) == ["B", "B", "Zürich", "Zürich"]
    assert {"count": 1, "name": "Zürich", "origin_coordinates": None} in [json.loads(s) for s in sources]
    mapping = json.loads(open(glob.glob(f"{path}/_mapping/part-*")[0]).read())
    assert mapping["mappings"]["properties"] == {
        "count": {"type": "long"}, "name": {"type": "keyword"}, "origin_coordinates": {"type": "geo_point"}
    }


def test_publish_keeps_old_versions_and_reads_newest(spark, out_dir):
    path = f"{out_dir}/table"
    publish(spark.range(3), path)
    publish(spark.range(5), path)
    assert read_current(spark, path).count() == 5
    assert len([d for d in os.listdir(path) if d.startswith("v_")]) == 2


def test_bulk_actions_with_ids(spark):
    docs = spark.createDataFrame([(3, 1, 1)], "id int, diverted int, cancelled int")
    row = bulk_actions(docs, "disruptions", id_col="id").first()
    assert json.loads(row["action"]) == {"index": {"_index": "disruptions", "_id": "3"}}
    assert json.loads(row["source"]) == {"diverted": 1, "cancelled": 1}
