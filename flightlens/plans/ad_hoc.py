"""Any SQL question of the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.parsing import whole_number
from flightlens.plans.common import airports, carriers, flights, plane_rows, with_flights
from flightlens.sources.lookups import latest_planes
from flightlens.sources.views import sql_over_views

# Do older aircraft arrive later?
DELAY_BY_AGE = """
SELECT CAST(f.year AS BIGINT) - p.year AS age, count(*) AS flights, avg(f.arr_delay) AS avg_arr_delay,
       avg(CASE WHEN f.arr_delay >= 15 THEN 1.0D ELSE 0.0D END) AS late_share
FROM flights f JOIN planes p ON f.tail_num = p.tailnum
WHERE f.year IS NOT NULL AND p.year IS NOT NULL AND f.arr_delay IS NOT NULL
GROUP BY 1
"""


def answer(spark: SparkSession, tables_dir: str, text: str) -> DataFrame:
    """Run the SQL query ``text`` over the views ``flights``, ``airports``, ``carriers`` and ``planes``.

    Flights are typed as in every report; the lookups have the last valid line
    of each code, with coordinates and the year built as numbers.
    """
    planes = latest_planes(plane_rows(spark, tables_dir)).withColumn("year", whole_number("year"))
    tables = {"flights": flights, "airports": airports, "carriers": carriers}
    return sql_over_views(spark, text, planes=planes, **{name: read(spark, tables_dir) for name, read in tables.items()})


def delay_by_aircraft_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay and share of late flights by the age of the aircraft."""
    return answer(spark, tables_dir, DELAY_BY_AGE)


DELAY_BY_AIRCRAFT_AGE_SQL = with_flights(
    """
    SELECT CAST(f.year AS BIGINT) - built AS age, count(*) AS flights, avg(arr_delay) AS avg_arr_delay,
           count(*) FILTER (arr_delay >= 15) / count(*) AS late_share
    FROM f JOIN p ON tail_num = tailnum WHERE f.year - built IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1
    """,
    """p AS (SELECT tailnum, CASE WHEN regexp_full_match(year, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(year) AS INTEGER) END AS built
             FROM plane_rows QUALIFY row_number() OVER (PARTITION BY tailnum ORDER BY src_line DESC) = 1)""",
)
