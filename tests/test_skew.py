"""Hot keys: a hub with a third of all lines and one line delivered hundreds of times."""

import contextlib
import io

from pyspark.sql import functions as F

from flightlens.operators import quality, traffic
from flightlens.operators.quality import dedup_batch, dedup_lines, dedup_lines_by_month
from flightlens.sources.flights import type_flights

from tests.helpers import raw_lines


def _lines(spark):
    rows = []
    for i in range(900):
        origin = "HUB" if i % 3 == 0 else f"A{i % 40:02d}"
        rows.append({"year": "2005", "month": str(1 + i % 12), "origin": origin, "dest": f"D{i % 7}", "src_line": i + 2})
    # The same delivered line, repeated 300 times (made-up repeat for the test).
    rows += [{"year": "2005", "month": "3", "origin": "HUB", "dest": "D0", "src_line": 5000}] * 300
    return type_flights(raw_lines(spark, rows).repartition(8))


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_hot_keys_are_combined_before_the_shuffle(spark):
    f = _lines(spark)
    totals = {r["airport"]: r["departures"] for r in traffic.airport_traffic_totals(f).collect()}
    assert totals["HUB"] == 300 + 300
    plan = _plan(traffic.airport_traffic_totals(f))
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "partial_sum" in plan[exchange_at:]

    unique = dedup_lines(f)
    assert unique.count() == 901
    assert unique.where("src_line = 5000").count() == 1
    plan = _plan(unique)
    assert "partial_first" in plan[plan.index("Exchange hashpartitioning"):]


def test_lines_are_shuffled_once_for_a_table_by_month(spark):
    unique = dedup_lines_by_month(_lines(spark).repartition(8))
    assert unique.count() == 901
    assert unique.where("src_line = 5000").count() == 1
    assert _plan(dedup_lines_by_month(type_flights(raw_lines(spark, [{"year": "2005"}])))).count("Exchange") == 1


def test_large_batch_is_deduplicated_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_LINES", 100)
    lines = raw_lines(spark, [{"year": "2005", "src_file": "a", "src_line": i % 900} for i in range(1000)])
    unique = dedup_batch(type_flights(lines))
    parts = [r["count"] for r in unique.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 900 and max(parts) < 200
    # Nothing is sorted before the lines are dealt out.
    assert "Sort" not in _plan(unique).rpartition("Exchange")[2]
