"""Hand-written flights and airports whose answers are known exactly."""

import pytest

from flightlens.operators import disruptions, seasonal
from flightlens.sources import lookups
from flightlens.sources.flights import type_flights

from tests.helpers import raw_lines

COLS = ["year", "month", "unique_carrier", "flight_num", "arr_delay", "dep_delay", "origin", "dest",
        "cancelled", "diverted", "carrier_delay"]
LINES = [
    "2002,1,XA,10,10,0,AAA,BBB,0,0,4",
    "2002,12,XA,10,-4,6,AAA,BBB,0,0,0",
    "2002,2,XB,10,0,-2,BBB,AAA,0,0,NA",
    "Year,Month,UniqueCarrier,FlightNum,ArrDelay,DepDelay,Origin,Dest,Cancelled,Diverted,CarrierDelay",
    "2003,1,XB,2,NA,NA,AAA,BBB,1,0,NA",
    "2003,10,XB,2,NA,9,AAA,ZZZ,0,1,NA",
    "2003,2,XA,2,NA,NA,BBB,AAA,1,0,NA",
    "2003,7,XB,7,0,0,BBB,CCC,0,0,0",
    "2003,7,XB,10,30,20,BBB,CCC,0,0,12",
]

# Airport lines, including a broken later copy and a code without a position (made up for the test).
AIRPORTS = [
    ("AAA", "Old Field", "Alpha", "AA", "USA", "1.5", "-1.5", 2),
    ("AAA", "New Field", "Alpha", "AA", "USA", "40.5", "-73.25", 3),
    ("BBB", 'The "Bay", North', "Beta", "BB", "USA", "33.75", "-118.5", 4),
    ("BBB", "Bad Copy", "Beta", "BB", "USA", "oops", "-1.0", 5),
    ("CCC", "No Position", "Gamma", "CC", "USA", "NA", "NA", 6),
]


@pytest.fixture(scope="module")
def flights(spark):
    rows = [dict(zip(COLS, line.split(","))) for line in LINES]
    return type_flights(raw_lines(spark, rows)).cache()


@pytest.fixture(scope="module")
def airport_rows(spark):
    return spark.createDataFrame(
        AIRPORTS, "iata string, airport string, city string, state string, country string, "
        "lat string, long string, src_line bigint"
    )


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_header_line_dropped(flights):
    assert flights.count() == 8


def test_airports_last_valid_line_wins(airport_rows):
    a = {r["iata"]: (r["lat"], r["long"], r["airport"]) for r in lookups.airports(airport_rows).collect()}
    assert a == {"AAA": (40.5, -73.25, "New Field"), "BBB": (33.75, -118.5, 'The "Bay", North')}
    rejects = {r["src_line"]: r["reason"] for r in lookups.airport_rejects(airport_rows).collect()}
    assert rejects == {5: "bad_lat", 6: "bad_lat_long"}


def test_season_totals_keep_empty_season(flights):
    got = {(r["season_id"], r["season"]): r["flight_count"] for r in seasonal.season_totals(flights).collect()}
    assert got == {(1, "winter"): 5, (2, "spring"): 0, (3, "summer"): 2, (4, "autumn"): 1}


def test_winter_year_counts_keep_december_in_its_year(flights):
    rep = seasonal.season_year_counts(flights).where("season = 'winter'")
    assert as_dict(rep, "year", "flight_count") == {2002: 3, 2003: 2}


def test_disruption_totals_and_months(flights):
    tot = {(r["diverted"], r["cancelled"]): r["flight_count"] for r in disruptions.disruption_totals(flights).collect()}
    assert tot == {(0, 1): 2, (1, 0): 1}
    months = [r["month"] for r in disruptions.disruptions_by_month(flights).orderBy("month").collect()]
    assert months == [1, 2, 10]


def test_cancellations_pool_flight_numbers(flights):
    assert as_dict(disruptions.cancellations_by_flight(flights), "flight_num", "flight_count") == {"2": 2}


def test_winter_destinations_count_cancelled(flights):
    rep = seasonal.season_destinations(flights).where("season = 'winter'")
    assert as_dict(rep, "dest", "flight_count") == {"BBB": 3, "AAA": 2}
