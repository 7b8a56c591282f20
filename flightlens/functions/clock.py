"""Calendar dates and scheduled clock times (hhmm) of typed flight lines, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 1900, 2100


def flight_date() -> Column:
    """The date in year, month and day_of_month; NULL unless the calendar has it, between FIRST_YEAR and LAST_YEAR."""
    text = F.format_string("%04d-%02d-%02d", "year", "month", "day_of_month")
    in_range = (
        F.col("year").between(FIRST_YEAR, LAST_YEAR) & F.col("month").between(1, 12) & F.col("day_of_month").between(1, 31)
    )
    return F.when(in_range, text.try_cast("date"))


def minute_of_day(hhmm: str) -> Column:
    """Minutes after midnight of a clock time from 0 to 2400 (the next midnight); NULL for any other number."""
    time = F.col(hhmm)
    hours, minutes = F.floor(time / 100).cast("int"), time % 100
    return F.when(time.between(0, 2400) & (minutes < 60), hours * 60 + minutes)


def clock_time(minute: str | Column) -> Column:
    """The clock time (hhmm) of a minute of the day."""
    minute = F.col(minute) if isinstance(minute, str) else minute
    return (F.floor(minute / 60) * 100 + minute % 60).cast("int")


def moment(date: str | Column, minute: str | Column) -> Column:
    """Seconds from 1970 to a minute of a date, both on the local clock, which has no time zone."""
    minute = F.col(minute) if isinstance(minute, str) else minute
    return F.unix_date(date).cast("long") * 86_400 + minute * 60
