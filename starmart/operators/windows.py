"""Group totals repeated on member rows, and previous-period values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_null_safe


def with_group_total(
    df: DataFrame, group: Sequence[str], measure: str | Column, out: str, dtype: str | None = None
) -> DataFrame:
    """Adds the sum of measure over each group (NULL is a group value) to every member row.

    Computed as a partial aggregation joined back on the group key rather than a window
    partitioned by it: a group holding a third of the rows then costs one pre-aggregated
    row per map task instead of one task that buffers the whole group.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    total = F.sum(m)
    if dtype:
        total = total.cast(dtype)
    totals = df.groupBy(*group).agg(total.alias(out))
    return join_null_safe(df, totals, list(group))


def with_group_count(df: DataFrame, group: Sequence[str], out: str) -> DataFrame:
    """Adds the number of rows of each group (NULL is a group value) to every member row."""
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias(out))
    return join_null_safe(df, counts, list(group))


def with_previous(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    measure: str,
    out: str,
) -> DataFrame:
    """Adds the measure of the preceding row in order within the partition (NULL for the first).

    Meant for rows already aggregated to one per period, so each partition holds at most one
    row per calendar period and stays small however skewed the raw data was.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(out, F.lag(measure).over(w))
