"""Deterministic one-row-per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first_by_key(
    df: DataFrame,
    key: str,
    order_first: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """One whole row per key: the row that is smallest on order_first, then on columns.

    NULL sorts before every value. The survivor depends only on the rows' values, never on
    partitioning or arrival order, so reruns and repartitioned inputs give the same table.

    This is a min over a struct, which Spark aggregates partially on the map side: a key
    holding a third of all rows still shuffles one candidate per map task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_first]
    order_names = [f"_order{i}" for i in range(len(order_cols))]
    candidate = F.struct(
        *[c.alias(n) for c, n in zip(order_cols, order_names)],
        *[F.col(c) for c in columns],
    )
    return df.groupBy(key).agg(F.min(candidate).alias("_first")).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in columns]
    )
