"""Differences between two versions of a table, by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of rows that differ, with change ('added', 'removed' or 'changed') and changed_columns in column order.

    Both tables have the same columns and one row per key. NULL equals NULL, in keys as in values.
    """
    pair = lambda df, side: df.select(*[F.col(k).alias(f"{side}_{k}") for k in keys], F.struct(*df.columns).alias(side))
    same_key = reduce(lambda a, b: a & b, [F.col(f"before_{k}").eqNullSafe(F.col(f"after_{k}")) for k in keys])
    both = pair(before, "before").join(pair(after, "after"), same_key, "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in before.columns if c not in keys]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size(differing) > 0, "changed")
    columns = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), differing).otherwise(F.expr("cast(array() as array<string>)"))
    found = both.select(
        *[F.when(F.col("after").isNull(), F.col(f"before_{k}")).otherwise(F.col(f"after_{k}")).alias(k) for k in keys],
        change.alias("change"), columns.alias("changed_columns"),
    )
    return found.where(F.col("change").isNotNull())
