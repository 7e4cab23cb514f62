"""Rounding, averages, period change, rating bands and top-N flags."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating bands, first match wins; anything below the last threshold, NULL included, is 'low'.
RATING_BANDS: list[tuple[float, str]] = [(4.5, "excellent"), (3.5, "good"), (2.5, "average")]
LOWEST_RATING_BAND = "low"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value: str | Column, places: int = 2) -> Column:
    """Round half away from zero (Spark's round, not banker's bround)."""
    return F.round(_col(value), places)


def exact_mean(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """total / count rounded half away from zero, computed in whole units of the last place.

    Neither avg nor the division of decimals will do: both first round to a fixed number of places,
    which can lift a value lying just below a half to the half itself.
    """
    count = _col(count).cast("decimal(20,0)")
    twice = F.abs(_col(total)) * F.lit(2 * 10**places) + count
    units = F.call_function("div", twice.cast("decimal(38,6)"), (count * 2).cast("decimal(38,6)"))
    mean = F.signum(_col(total)).cast("decimal(1,0)") * units.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when(count != 0, mean)


def average_ticket(total: str | Column, rows: str | Column, places: int = 2) -> Column:
    """Revenue per sale row; a zero row count is treated as one."""
    return exact_mean(total, F.greatest(_col(rows), F.lit(1)), places)


def period_delta(current: str | Column, previous: str | Column) -> Column:
    """Current value minus the previous one, a missing previous value counting as 0."""
    return _col(current) - F.coalesce(_col(previous), F.lit(0))


def rating_band(rating: str | Column) -> Column:
    """Band label of a rating: the first threshold it reaches, else the lowest band."""
    r = _col(rating)
    expr = None
    for threshold, label in RATING_BANDS:
        cond = r >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(LOWEST_RATING_BAND)


def top_n_flag(rank: str | Column, n: int) -> Column:
    """True when a rank is at most n; ties can flag more than n rows."""
    return F.coalesce(_col(rank) <= F.lit(n), F.lit(False))
