"""Aggregates within a bounded error: distinct counts, quantiles and heavy hitters.

Partial results (distinct pairs, a Greenwald-Khanna summary or a running sum) are combined
map-side, so a hot group is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary accuracy: the returned value's rank is within n / QUANTILE_ACCURACY of the target.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """group and its number of distinct non-NULL values (NULL group included).

    Exact at every size: the pairs are shuffled by group and value together, so a hot group is
    counted by many tasks.
    """
    return df.groupBy(group).agg(F.count_distinct(value).alias("_distinct"))


def quantiles_by(df: DataFrame, group: str, value: str, names=("p50", "p90", "p99")) -> DataFrame:
    """group, its non-NULL value count and approximate quantiles taken from its values."""
    q = F.percentile_approx(value, list(QUANTILES), QUANTILE_ACCURACY)
    vtype = df.schema[value].dataType.simpleString()
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(group, "rows", *[F.col("_q")[i].cast(vtype).alias(n) for i, n in enumerate(names)])
    )


def heavy_hitters(df: DataFrame, key: str, weight: str, share: float) -> DataFrame:
    """Keys whose summed weight is at least share of the total weight, with that sum.

    Sums are combined map-side, so the shuffle carries one partial sum per key and task. The
    total is a global aggregate, exactly one value, attached as a literal.
    """
    total = df.agg(F.sum(weight).cast("bigint")).first()[0] or 0
    per_key = df.groupBy(key).agg(F.sum(weight).cast("bigint").alias("_units"))
    return per_key.where(F.col("_units") >= F.lit(share) * F.lit(total)).select(key, "_units")
