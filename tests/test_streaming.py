"""Streams stopped and restarted between landings give the batch answer, each line once."""

import datetime as dt

from pyspark.sql import functions as F
from flightlens.streaming import dashboard, ingest, turnarounds

from tests.helpers import raw_lines

T0 = dt.datetime(2004, 1, 31, 23, 0, 0)


def _batches(spark):
    first = [
        {"year": "2004", "month": "1", "origin": "AAA", "dest": "BBB", "cancelled": "1", "diverted": "0", "src_line": 2, "landed_at": T0},
        {"year": "2004", "month": "1", "origin": "AAA", "dest": "BBB", "cancelled": "0", "diverted": "0", "src_line": 3, "landed_at": T0},
        {"year": "Year", "month": "Month", "origin": "Origin", "dest": "Dest", "src_line": 4, "landed_at": T0},
    ]
    second = [
        # The same file line delivered again, in a later batch.
        {"year": "2004", "month": "1", "origin": "AAA", "dest": "BBB", "cancelled": "1", "diverted": "0", "src_line": 2, "landed_at": T0},
        # A line landing months after its flight date.
        {"year": "2004", "month": "2", "origin": "BBB", "dest": "AAA", "cancelled": "0", "diverted": "1",
         "src_file": "otp_200409_b000.csv", "src_line": 2, "landed_at": T0 + dt.timedelta(days=220)},
        {"year": "2004", "month": " 7", "origin": "CCC", "dest": None, "cancelled": "N/A", "diverted": "0",
         "src_file": "otp_200409_b000.csv", "src_line": 3, "landed_at": T0 + dt.timedelta(days=221, hours=2)},
    ]
    return raw_lines(spark, first, "otp_200401_b000.csv"), raw_lines(spark, second, "otp_200401_b000.csv")


def test_incremental_ingest_keeps_each_line_once(spark, tmp_path):
    first, second = _batches(spark)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "flights"), str(tmp_path / "ckpt")
    first.write.parquet(f"{landing}/a")
    ingest.start_ingest(spark, landing, table, ckpt).awaitTermination()
    second.write.parquet(f"{landing}/b")
    ingest.start_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = ingest.ingested_table(spark, table)
    keys = sorted((r["src_file"], r["src_line"]) for r in got.collect())
    assert keys == [("otp_200401_b000.csv", 2), ("otp_200401_b000.csv", 3),
                    ("otp_200409_b000.csv", 2), ("otp_200409_b000.csv", 3)]
    late = got.where((F.col("src_file") == "otp_200409_b000.csv") & (F.col("src_line") == 3)).first()
    assert late["month"] == 7 and late["cancelled"] is None and late["dest"] is None


def _leg(time, arrives, origin, dest, line, landed=T0, **more):
    day = {"year": "2004", "month": "1", "day_of_month": "5", "tail_num": "N1", "cancelled": "0", "diverted": "0"}
    return {**day, "crs_dep_time": time, "crs_arr_time": arrives, "origin": origin, "dest": dest, "src_line": line, "landed_at": landed, **more}


def test_turnarounds_match_over_restarts(spark, tmp_path):
    days = lambda n: T0 + dt.timedelta(days=n)
    first = [
        _leg("800", "900", "A", "B", 2, arr_delay="30"),
        _leg("800", "900", "A", "B", 2, arr_delay="30"),  # the same line once more
        _leg("800", "900", "A", "B", 3, tail_num="N9"),  # not registered
    ]
    second = [
        _leg("800", "900", "A", "B", 2, arr_delay="30"),  # and again, in a later file
        _leg("1000", "1100", "B", "C", 4, days(7), dep_delay="10"),
        _leg("1001", "1100", "B", "C", 5, days(7.1)),  # landed too late
        _leg("1301", "1400", "B", "C", 6, days(7)),  # more than four hours on the ground
    ]
    planes = spark.createDataFrame([("N1",), ("N1",)], "tailnum string")
    for name, rows in [("a", first), ("b", second)]:
        raw_lines(spark, rows, "f").write.parquet(f"{tmp_path}/landing/{name}")
        for query in turnarounds.start_turnarounds(spark, f"{tmp_path}/landing", planes, f"{tmp_path}/work"):
            query.awaitTermination()
    found = turnarounds.current_turnarounds(spark, f"{tmp_path}/work").collect()
    assert sorted((r.departure_line, r.airport, r.arrival_line, r.planned_minutes, r.actual_minutes) for r in found) == [
        (2, "A", None, None, None),
        (4, "B", 2, 60, 40),
        (5, "B", None, None, None),
        (6, "B", None, None, None),
    ]


def test_turnarounds_keep_open_lines_in_files_not_in_stream_state(spark, tmp_path):
    planes = spark.createDataFrame([("N1",)], "tailnum string")
    raw_lines(spark, [_leg("800", "900", "A", "B", 2)], "f").write.parquet(f"{tmp_path}/landing/a")
    for query in turnarounds.start_turnarounds(spark, f"{tmp_path}/landing", planes, f"{tmp_path}/work"):
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]


def test_turnaround_batch_run_again_counts_once(spark, tmp_path):
    log = turnarounds.BatchLog(spark, f"{tmp_path}/work/batches")
    planes = spark.createDataFrame([("N1",)], "tailnum string")
    lines = lambda *rows: turnarounds.registered_lines(raw_lines(spark, list(rows), "f"), planes)
    arrival, departure = lines(_leg("800", "900", "A", "B", 2)), lines(_leg("1000", "1100", "B", "C", 4))
    for batch, batch_id in [(arrival, 0), (departure, 1), (departure, 1)]:
        turnarounds.add_batch(batch, batch_id, log)
    found = turnarounds.current_turnarounds(spark, f"{tmp_path}/work").collect()
    assert sorted((r.departure_line, r.arrival_line) for r in found if r.arrival_line) == [(4, 2)]
    assert sorted(r.departure_line for r in found) == [2, 4]


def test_dashboard_publishes_only_changed_documents(spark, tmp_path):
    airports = spark.createDataFrame([("A", 1.5, 2.5), ("B", 3.5, 4.5)], "iata string, lat double, long double")
    first = [_leg("1", "2", "A", "B", 2), _leg("1", "2", "B", "A", 3, cancelled="1")]
    second = [_leg("1", "2", "A", "B", 2), _leg("1", "2", "A", "B", 4, T0 + dt.timedelta(hours=1)), _leg("1", "2", "A", "?", 5, month="x")]
    for name, rows in [("a", first), ("b", second)]:
        raw_lines(spark, rows, "f").write.parquet(f"{tmp_path}/landing/{name}")
        dashboard.start_dashboard(spark, f"{tmp_path}/landing", airports, f"{tmp_path}/work").awaitTermination()
    found = dashboard.current_documents(spark, f"{tmp_path}/work").collect()
    assert sorted((r.index_name, r.destination or "", r["count"]) for r in found) == [
        ("disruption_month", "", 1), ("route_month", "A", 1), ("route_month", "B", 2), ("winter", "A", 1), ("winter", "B", 2),
    ]
    entries = [r.value for r in spark.read.text(f"{tmp_path}/work/published").where("value LIKE '%_index%'").select("value").collect()]
    changed = [e for e in set(entries) if entries.count(e) == 2]
    assert len(entries) == 7 and len(changed) == 2 and all('\\"B\\"' in e for e in changed)
    routes = spark.read.text(f"{tmp_path}/work/published").where("value LIKE '%1.5, 2.5%3.5, 4.5%'")
    assert routes.count() == 2
