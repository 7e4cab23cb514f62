"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first text: one or two digit month and day, four-digit year, nothing else.
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MONTH_FIRST_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_first_date(text: str | Column) -> Column:
    """Month-first 'M/d/yyyy' text to a date; NULL for anything else, never an error.

    Padding is optional ('5/4/2021' and '05/04/2021' agree). Impossible dates such as
    '2/30/2021', ISO text, two-digit years, words, blanks and surrounding spaces give NULL,
    whether or not ANSI mode is on.
    """
    c = _col(text)
    return F.when(c.rlike(MONTH_FIRST_PATTERN), F.try_to_date(c, MONTH_FIRST_FORMAT))


def date_key(date: str | Column) -> Column:
    """A date as the integer yyyyMMdd; NULL for a NULL date."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_parts(date: str | Column) -> list[Column]:
    """date_value, year, quarter, month, month_name (full English name) and day of a date."""
    d = _col(date)
    return [
        d.alias("date_value"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
    ]
