"""A job rerun in the same session sees files that landed since the last run."""

from flightlens.plans import traffic

from tests.helpers import raw_lines


def test_rerun_sees_new_lines(spark, tmp_path):
    tables = str(tmp_path)
    table = f"{tables}/flight_records.parquet"
    first = raw_lines(spark, [{"year": "2004", "month": "1", "origin": "AAA", "dest": "BBB"}])
    first.write.parquet(f"{table}/part=a")
    assert {r["year"]: r["flight_count"] for r in traffic.flights_by_year(spark, tables).collect()} == {2004: 1}
    more = raw_lines(spark, [{"year": "2004", "month": "1", "origin": "AAA", "dest": "BBB"},
                             {"year": "2005", "month": "1", "origin": "AAA", "dest": "BBB"}])
    more.write.parquet(f"{table}/part=b")
    assert {r["year"]: r["flight_count"] for r in traffic.flights_by_year(spark, tables).collect()} == {2004: 2, 2005: 1}
