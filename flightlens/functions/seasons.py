"""Seasons of the year by month number.

Winter is December, January and February of the same calendar year, so a
December flight belongs to the winter of its own year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (season_id, season, months): the four seasons in calendar order.
SEASONS = [
    (1, "winter", (12, 1, 2)),
    (2, "spring", (3, 4, 5)),
    (3, "summer", (6, 7, 8)),
    (4, "autumn", (9, 10, 11)),
]

SEASON_NAMES = [name for _, name, _ in SEASONS]

# Older spelling accepted for the fourth season.
SEASON_ALIASES = {"fall": "autumn"}


def months_of(season: str) -> tuple[int, ...]:
    """Month numbers of a season given by name."""
    name = SEASON_ALIASES.get(season.lower(), season.lower())
    for _, s, months in SEASONS:
        if s == name:
            return months
    raise ValueError(f"unknown season {season!r}; expected one of {SEASON_NAMES}")


def season_of(month: str | Column = "month") -> Column:
    """Season name of a month number; NULL for a NULL or out-of-range month."""
    m = F.col(month) if isinstance(month, str) else month
    expr = None
    for _, name, months in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_id_of(season: str | Column = "season") -> Column:
    """Season number 1 to 4 (winter first) of a season name."""
    s = F.col(season) if isinstance(season, str) else season
    expr = None
    for sid, name, _ in SEASONS:
        cond = s == F.lit(name)
        expr = F.when(cond, F.lit(sid)) if expr is None else expr.when(cond, F.lit(sid))
    return expr
