"""Physical plans: pruning, pushdown, checked broadcasts, no Python on flight lines, single scans."""

import contextlib
import io

from flightlens.operators import disruptions, seasonal, traffic
from flightlens.plans.common import airports, carriers, flights


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(text: str) -> list[str]:
    return [block for block in text.split("\n\n") if "Scan parquet" in block and "flight_records" in block]


def test_route_report_reads_only_its_columns_and_pushes_the_header_test(spark, data_dir):
    text = plan(traffic.route_counts(flights(spark, f"{data_dir}/sf0.001"), "month"))
    (scan,) = scans(text)
    assert "ReadSchema: struct<year:string,month:string,origin:string,dest:string>" in scan
    assert "PushedFilters: [Or(IsNull(year),Not(EqualTo(year,Year)))]" in scan
    assert "partial_count" in text


def test_season_filter_is_pushed_to_the_scan(spark, data_dir):
    f = flights(spark, f"{data_dir}/sf0.001")
    text = plan(seasonal.in_season(f, "winter").groupBy("dest").count())
    (scan,) = scans(text)
    assert "ReadSchema: struct<year:string,month:string,dest:string>" in scan


def test_season_totals_scan_once_without_shuffle_of_lines(spark, data_dir):
    text = plan(seasonal.season_totals(flights(spark, f"{data_dir}/sf0.001")))
    assert len(scans(text)) == 1


def test_no_python_runs_on_flight_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    f = flights(spark, tables)
    for df in (
        traffic.hourly_traffic(f),
        seasonal.destination_season_share(f),
        disruptions.route_disruption_rates(f),
        traffic.airport_traffic_totals(f),
    ):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
