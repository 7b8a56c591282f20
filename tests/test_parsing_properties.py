"""The strict parsers agree with a plain statement of the rule on arbitrary text."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlens.functions.parsing import finite_decimal, whole_number

# Characters that exercise the rule: ASCII digits and signs, spaces and other
# whitespace, decimal points, exponents, letters, and digits of other scripts.
ALPHABET = " +-0123456789.eEaNA\t\n٣ "

texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=300)


def whole_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def decimal_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsers_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(whole_number(F.col("s")).alias("w"), finite_decimal(F.col("s")).alias("d")).collect()
    for v, row in zip(values, got):
        assert row["w"] == whole_rule(v), v
        assert row["d"] == decimal_rule(v), v
