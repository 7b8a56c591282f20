"""Reading delivered CSV files by header name and by position, and lookup CSVs."""

from flightlens.schema import FLIGHT_FIELDS, HEADER_NAMES
from flightlens.sources import lookups
from flightlens.sources.flights import read_flights_csv, read_flights_csv_positional, type_flights


def _line(values: dict) -> str:
    return ",".join(values.get(f, "NA") for f in FLIGHT_FIELDS)


def test_header_and_positional_reads_agree(spark, tmp_path):
    rows = [
        {"year": "2003", "month": "7", "origin": "AAA", "dest": "BBB", "arr_delay": " 12", "flight_num": "0042"},
        {"year": "2003", "month": "1.0", "origin": "abc ", "dest": "CCC", "arr_delay": "?"},
    ]
    header = ",".join(HEADER_NAMES)
    # Two deliveries concatenated: the second header line sits mid-file.
    text = "\n".join([header, _line(rows[0]), header, _line(rows[1])]) + "\n"
    (tmp_path / "otp_200307_b000.csv").write_text(text)
    by_name = type_flights(read_flights_csv(spark, str(tmp_path)))
    by_pos = type_flights(read_flights_csv_positional(spark, str(tmp_path)))
    cols = ["year", "month", "origin", "dest", "arr_delay", "flight_num", "src_file"]
    a = sorted((tuple(r) for r in by_name.select(*cols).collect()), key=str)
    b = sorted((tuple(r) for r in by_pos.select(*cols).collect()), key=str)
    assert a == b
    assert a == sorted([
        (2003, 7, "AAA", "BBB", 12, "0042", "otp_200307_b000.csv"),
        (2003, None, "abc ", "CCC", None, "NA", "otp_200307_b000.csv"),
    ], key=str)


def test_lookup_csv_last_line_wins_and_doubled_quotes(spark, tmp_path):
    text = (
        "iata,airport,city,state,country,lat,long\n"
        "AAA,Old Field,Alpha,AA,USA,1.5,-1.5\n"
        "AAA,New Field,Alpha,AA,USA,40.5,-73.25\n"
        'BBB,"The ""Bay"", North",Beta,BB,USA,33.75,-118.5\n'
        "BBB,Bad Copy,Beta,BB,USA,oops,-1.0\n"
    )
    (tmp_path / "airports.csv").write_text(text)
    rows = lookups.read_lookup_csv(spark, str(tmp_path / "airports.csv"))
    got = {r["iata"]: (r["airport"], r["lat"]) for r in lookups.airports(rows, order="src_order").collect()}
    assert got == {"AAA": ("New Field", 40.5), "BBB": ('The "Bay", North', 33.75)}


def test_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    lines = [_line({"year": "2003", "flight_num": str(i)}) for i in range(2000)]
    (tmp_path / "otp_200307.csv").write_text("\n".join([",".join(HEADER_NAMES), *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_flights_csv(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 1
        assert sorted(int(r.flight_num) for r in found.collect()) == list(range(2000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_with_different_headers_and_line_breaks(spark, tmp_path):
    # Made up: fields with line breaks, quotes, commas and blanks; one file has its columns the other way round.
    codes = ['two\nlines', 'a "b", c', " ABC ", "ñ", "", None]
    for name, order in (("a.csv", HEADER_NAMES), ("b.csv", HEADER_NAMES[::-1]), ("more/c.csv", HEADER_NAMES)):
        rows = [{"Year": "2003", "Distance": str(i), "Origin": code} for i, code in enumerate(codes)]
        quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
        lines = [",".join(order), *(",".join(quoted(r.get(c)) for c in order) for r in rows), ",".join(order)]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "empty.csv").write_text("")
    found = type_flights(read_flights_csv(spark, str(tmp_path), line_breaks=True)).collect()
    assert sorted((r.src_file, r.distance, r.year) for r in found) == [(f, i, 2003) for f in ("a.csv", "b.csv", "c.csv") for i in range(6)]
    assert {(r.distance, r.origin) for r in found} == set(enumerate(codes))
