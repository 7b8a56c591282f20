"""Strict text-to-number parsing, as native Spark column expressions.

Flight fields arrive as text.  A field is a number only when it is a whole
number written with ASCII digits: optional surrounding ASCII spaces, an
optional sign, then digits that fit an int.  Anything else (``NA``, junk,
decimals, other whitespace, non-ASCII digits) reads as NULL and the line is
kept.  Spark's own cast is more lenient (it trims tabs and newlines), so the
text is checked with a regular expression first and only then cast; both
steps run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.schema import HEADER_YEAR

# ASCII spaces, optional sign, ASCII digits, ASCII spaces; \z so a trailing newline fails.
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# ASCII spaces, optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"

INFINITY = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column, dtype: str = "int") -> Column:
    """The text as a whole number of type ``dtype``; NULL unless it is one."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast(dtype))


def finite_decimal(c: str | Column) -> Column:
    """The text as a finite double; NULL for NaN, infinity, empty or other text."""
    c = _col(c)
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(d) != F.lit(INFINITY)), d)


def is_header_line(year: str | Column = "year") -> Column:
    """True for a header line repeated inside a delivered file (NULL-safe)."""
    return F.coalesce(_col(year) == F.lit(HEADER_YEAR), F.lit(False))


def not_header_line(year: str | Column = "year") -> Column:
    """True for every line that is not a repeated header line (NULL-safe)."""
    y = _col(year)
    return y.isNull() | (y != F.lit(HEADER_YEAR))
