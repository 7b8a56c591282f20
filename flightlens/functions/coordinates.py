"""Coordinate text for map documents: ``"<lat>, <long>"``.

Each number is written as the shortest plain decimal that reads back as the
same double (no exponent, at least one fractional digit: ``40.5``,
``-73.25``, ``41.0``, ``0.0005``).  The JVM's double-to-text conversion on
Java 17 is not always the shortest and switches to exponent notation below
0.001, so the text is produced by NumPy's shortest round-trip formatter in a
vectorised pandas UDF.  It is applied to the airport table (one row per
airport), never to flight lines, so its cost does not grow with traffic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(x: float) -> str | None:
    if x is None or pd.isna(x):
        return None
    return np.format_float_positional(float(x), unique=True, trim="0")


@F.pandas_udf(T.StringType())
def plain_decimal(values: pd.Series) -> pd.Series:
    """Shortest plain decimal text of each double; NULL stays NULL."""
    return values.map(_plain)


def geo_point(lat: str | Column = "lat", long: str | Column = "long") -> Column:
    """``"<lat>, <long>"`` text: latitude, a comma and a space, then longitude."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    long = F.col(long) if isinstance(long, str) else long
    return F.concat(plain_decimal(lat), F.lit(", "), plain_decimal(long))
