"""Aggregates whose plain Spark forms are unsafe or approximate by default."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairs where both are non-NULL; NULL, never an error,
    for fewer than two pairs or a constant coordinate (plain corr divides by zero
    under ANSI mode)."""
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    return F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))


def row_count() -> Column:
    """Number of rows of a group, NULLs included."""
    return F.count(F.lit(1))
