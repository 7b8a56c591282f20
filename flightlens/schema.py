"""Field names and types of the on-time lines and the typed flight table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 fields of an on-time line, in file order (position 0 to 28).
FLIGHT_FIELDS = [
    "year", "month", "day_of_month", "day_of_week",
    "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num",
    "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay", "dep_delay",
    "origin", "dest", "distance", "taxi_in", "taxi_out",
    "cancelled", "cancellation_code", "diverted",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]

# Header names of the same 29 fields as the delivered files spell them, in file order.
HEADER_NAMES = [
    "Year", "Month", "DayofMonth", "DayOfWeek",
    "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut",
    "Cancelled", "CancellationCode", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Fields that stay text exactly as written (codes and identifiers).
TEXT_FIELDS = ["unique_carrier", "flight_num", "tail_num", "origin", "dest", "cancellation_code"]

# Fields that are typed as whole numbers.
NUMERIC_FIELDS = [f for f in FLIGHT_FIELDS if f not in TEXT_FIELDS]

# Delay minutes by cause, reported from 2003 on.
DELAY_CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]

# Delivery metadata carried by every landed line.
LINEAGE_FIELDS = ["src_file", "src_line", "landed_at"]

# The year field of a header line repeated inside a delivered file.
HEADER_YEAR = "Year"

RAW_FLIGHT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in FLIGHT_FIELDS]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

TYPED_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(f, T.StringType() if f in TEXT_FIELDS else T.IntegerType())
        for f in FLIGHT_FIELDS
    ]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

AIRPORT_FIELDS = ["iata", "airport", "city", "state", "country", "lat", "long"]
CARRIER_FIELDS = ["code", "description"]
PLANE_FIELDS = [
    "tailnum", "type", "manufacturer", "issue_date", "model",
    "status", "aircraft_type", "engine_type", "year",
]
