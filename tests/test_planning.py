"""Planning jobs on small hand-written tables, and the forecast against last year's traffic."""

from __future__ import annotations

import datetime as dt

import pytest

from flightlens.operators import aircraft, choices, deliveries, forecast, load, reach, rebooking
from flightlens.operators.documents import route_month_updates
from flightlens.sources.flights import type_flights

from tests.helpers import LANDED, raw_lines, sorted_rows


def leg(time, origin, dest, arr, dep, tail="N1", **more):
    day = {"year": "2004", "month": "1", "day_of_month": "5", "tail_num": tail}
    return {**day, "crs_dep_time": time, "origin": origin, "dest": dest, "arr_delay": arr, "dep_delay": dep, **more}


def test_late_aircraft(spark):
    rows = [
        leg("800", "AAA", "BBB", "20", "0"),
        leg("1000", "BBB", "CCC", "15", "15"),  # late again
        leg("1000", "BBB", "CCC", "15", "15", src_line=3),  # the same line once more
        leg("1200", "CCC", "BBB", "14", "3"),  # made up for it
        leg("1400", "BBB", "AAA", "NA", "40"),  # came in on time
        leg("1500", "AAA", "BBB", "0", "0"),  # the leg before never arrived
        leg("1600", "DDD", "AAA", "99", "0"),  # does not meet the leg before
        leg("1800", "AAA", "BBB", "0", "99", day_of_month="6"),  # another day
        leg("800", "AAA", "BBB", "50", "50", tail="NA"),  # no aircraft of the registry
        leg("900", "BBB", "AAA", "50", "50", tail="NA"),
    ]
    planes = spark.createDataFrame([("N1",), ("N1",), ("N2",)], "tailnum string")
    found = aircraft.late_carryover(aircraft.turnarounds(type_flights(raw_lines(spark, rows)), planes))
    assert sorted_rows(found) == [("BBB", 2, 1, 1, 1.0), ("CCC", 1, 1, 0, 0.0)]


def test_delivered_file_with_gaps_copies_and_headers(spark):
    good = {f: "1" for f in ("year", "month")}
    rows = [
        {**good, "src_line": 2},
        {**good, "src_line": 2},
        {**good, "src_line": 5, "arr_delay": "1.0"},
        {**good, "src_line": 6, "arr_delay": "", "dep_delay": None},
        {"year": "Year", "month": "Month", "src_line": 9},
        {**good, "src_line": 1, "src_file": "other.csv"},
    ]
    found = {r.src_file: tuple(r)[1:] for r in deliveries.delivery_audit(raw_lines(spark, rows)).collect()}
    assert found["otp_test_b000.csv"] == (4, 1, 1, 2, 9, 4, LANDED, LANDED)
    assert found["other.csv"] == (1, 0, 0, 0, 1, 0, LANDED, LANDED)


def test_only_changed_documents_are_published(spark):
    later = LANDED.replace(year=2005)
    line = lambda month, dest, landed: {"year": "2004", "month": month, "origin": "A", "dest": dest, "landed_at": landed}
    rows = [line("1", "B", LANDED), line("1", "B", later), line("2", "B", LANDED), line("3", "B", later), line("1", "?", later), line("x", "B", later)]
    airports = spark.createDataFrame([("A", 1.5, 2.5), ("B", 3.5, 4.5)], "iata string, lat double, long double")
    found = route_month_updates(type_flights(raw_lines(spark, rows)), airports, LANDED.replace(month=6)).collect()
    assert sorted((r["id"], r["count"], r["previous_count"], r["destination_coordinates"]) for r in found) == [
        ('["1","A","B"]', 2, 1, "3.5, 4.5"),
        ('["3","A","B"]', 1, None, "3.5, 4.5"),
    ]


def test_forecast_of_a_steady_airport(spark):
    counts = [("A", year, month, 10 * month * (year - 2000)) for year in (2001, 2002, 2004) for month in range(1, 13)]
    counts += [("B", 1999, 5, 3), ("C", 2005, 1, 9), ("A", 2005, 1, 10**6), ("A", 2004, None, 5)]
    monthly = spark.createDataFrame(counts, "airport string, year int, month int, departures long")
    found = {(r.airport, r.month): r.forecast for r in forecast.forecast_departures(monthly, 2004).collect()}
    assert len(found) == 24
    assert found["A", 12] / found["A", 6] == pytest.approx(2)
    assert found["A", 12] > 0 and found["B", 5] == 0


def flight(time, origin, dest, came="NA", cancelled="0", day="5", **more):
    date = {"year": "2004", "month": "12", "day_of_month": day}
    return {**date, "crs_dep_time": time, "crs_arr_time": came, "origin": origin, "dest": dest, "cancelled": cancelled, "diverted": "0", **more}


def test_peak_load_reaches_over_midnight_and_new_year(spark):
    rows = [
        flight("2330", "A", "B", "15", day="31"),  # arrives at B in the new year
        flight("2400", "A", "C", day="31"),  # leaves in the new year
        flight("2400", "A", "C", day="31", src_line=3),  # the same line once more
        flight("29", "A", "C", year="2005", month="1", day="1"),
        flight("30", "A", "C", year="2005", month="1", day="1"),  # 60 minutes after the first
        flight("100", "A", "C", day="32"),
        flight("160", "A", "C"),
    ]
    found = {(r.airport, r.year): tuple(r)[2:] for r in load.peak_load(type_flights(raw_lines(spark, rows))).collect()}
    assert found == {
        ("A", 2004): (1, 3, dt.datetime(2004, 12, 31, 23, 30)),
        ("A", 2005): (3, 3, dt.datetime(2005, 1, 1)),
        ("B", 2005): (1, 1, dt.datetime(2005, 1, 1, 0, 15)),
    }


def test_shut_hours_form_episodes(spark):
    rows = [
        flight("800", "A", "B", cancelled="1"),
        flight("830", "A", "B"),
        flight("1100", "A", "B", cancelled="1"),  # hours without departures lie between
        flight("1200", "A", "B"),  # open again
        flight("1300", "A", "B", cancelled="1"),
        flight("1359", "A", "B", cancelled="1", day="6"),  # 24 hours later
        flight("1400", "A", "B", cancelled="1", day="7"),  # 25 hours later
    ]
    found = load.shut_episodes(load.departure_hours(type_flights(raw_lines(spark, rows))))
    at = lambda day, hour: dt.datetime(2004, 12, day, hour)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", at(5, 8), at(5, 11), 2, 3, 2),
        ("A", at(5, 13), at(6, 13), 2, 2, 2),
        ("A", at(7, 14), at(7, 14), 1, 1, 1),
    ]


def test_nearby_airports_across_cells_poles_and_the_date_line(spark):
    places = [("A", 10.0, 179.5), ("B", 10.0, -179.5), ("C", 10.0, -178.0), ("N", 89.5, 0.0), ("P", 89.5, 180.0), ("S", 10.0, 179.5)]
    found = rebooking.nearby_airports(spark.createDataFrame(places, "iata string, lat double, long double"))
    assert sorted(a + b for a, b in found.collect()) == ["AB", "AS", "BA", "BS", "NP", "PN", "SA", "SB"]
    # C is 102 miles from B, and N and P face each other over the pole.


def test_next_flight_for_stranded_travellers(spark):
    rows = [
        flight("800", "A", "X", cancelled="1"),
        flight("800", "A", "X"),  # not later
        flight("959", "B", "X"),  # too early for a transfer
        flight("1000", "A", "X", diverted="1"),
        flight("1100", "B", "X"),
        flight("1100", "A", "X"),  # the same airport wins the tie
        flight("1100", "A", "X", cancelled="1"),
        flight("1300", "B", "X"),
        flight("1400", "A", "X", day="6"),
        flight("1300", "B", "X", cancelled="1"),
        flight("900", "A", "B", cancelled="1"),  # B itself is no way to B
        flight("1200", "B", "B"),
    ]
    airports = spark.createDataFrame([("A", 40.0, -70.0), ("B", 40.5, -70.0)], "iata string, lat double, long double")
    found = rebooking.rebooking_options(type_flights(raw_lines(spark, rows)), airports).collect()
    assert {r.src_line: (r.option_line, r.option_origin, r.option_dep_time) for r in found} == {
        2: (7, "A", 1100),
        8: (9, "B", 1300),
        11: (None, None, None),
        12: (None, None, None),
    }


def test_earliest_arrival_with_changes(spark):
    rows = [
        flight("800", "H", "A", "900"),
        flight("700", "H", "A", "1000"),
        flight("929", "A", "B", "1000"),  # missed by a minute
        flight("930", "A", "B", "1100"),
        flight("1130", "B", "C", "2400"),
        flight("600", "H", "C", "2330"),
        flight("1200", "C", "D", "1300"),  # nobody is there yet
        flight("1130", "B", "H", "1200"),
        flight("2300", "H", "E", "100"),  # arrives the next day
        flight("1200", "B", "E", "1300", day="6"),
    ]
    found = reach.same_day_reach(type_flights(raw_lines(spark, rows)), "H").collect()
    assert sorted(tuple(r)[1:] for r in found) == [("A", 900, 900), ("B", 1100, None), ("C", 2330, 2330)]


def test_few_lucky_flights_do_not_win(spark):
    rows = [flight("800", "A", "B", unique_carrier="X", arr_delay="0")] * 1
    rows += [flight("2400", "A", "B", unique_carrier="Y", arr_delay=d) for d in ["14"] * 60 + ["15", "NA"]]
    rows += [flight("900", "A", "B", unique_carrier="Z", cancelled="1")] * 37 + [flight("NA", "A", "B", unique_carrier="X")]
    found = choices.reliable_choices(type_flights(raw_lines(spark, rows))).collect()
    assert [(r.unique_carrier, r.hour, r.flights, r.on_time) for r in found] == [("Y", 0, 62, 60), ("X", 8, 1, 1), ("Z", 9, 37, 0)]
    assert found[1].route_share == pytest.approx(0.61) and found[1].score == pytest.approx((1 + 20 * 0.61) / 21)
