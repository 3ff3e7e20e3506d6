"""Date column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import col_of

# A day at the start of a time string, after leading white space.
DAY_PREFIX = r"^\s*(\d{4}-\d{2}-\d{2})"
# A whole time string yyyy-MM-dd HH:mm:ss.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def to_day(c: Column | str) -> Column:
    """The calendar day a time string starts with; NULL when missing or not a valid yyyy-MM-dd.

    ``"2016-04-26 19:49:16, 2016-08-30 ..."`` gives 2016-04-26, ``"2016"`` and ``"2021-02-30"``
    give NULL. Only the leading date is read, so the time part never matters.
    """
    return F.regexp_extract(col_of(c), DAY_PREFIX, 1).try_cast("date")


def to_time(c: Column | str) -> Column:
    """The wall-clock time (``TIMESTAMP_NTZ``) of a trimmed ``yyyy-MM-dd HH:mm:ss`` string; NULL
    for anything else. Times carry no zone, so hours and days never shift with the session zone."""
    s = F.trim(col_of(c))
    return F.when(s.rlike(TIME_PATTERN), s.try_cast("timestamp_ntz"))


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(col_of(c))


def iso_year(c: Column | str) -> Column:
    """ISO-8601 week-numbering year (2021-01-01 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), col_of(c)).cast("int")


def calendar_year(c: Column | str) -> Column:
    return F.year(col_of(c))


def month_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")
