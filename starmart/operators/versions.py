"""Histories of keyed rows: every version of a row's attributes, with the refreshes in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_versions(rows: DataFrame, key: str, refresh: int) -> DataFrame:
    """A history that starts with these rows: the key, version, valid_from, valid_to and the attributes."""
    attributes = [c for c in rows.columns if c != key]
    return rows.select(key, F.lit(1).alias("version"), F.lit(refresh).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"), *attributes)


def next_versions(history: DataFrame, rows: DataFrame, key: str, refresh: int) -> DataFrame:
    """The history after a refresh in which these rows hold, one per key.

    A version ends when its key is gone or any attribute differs (NULL equals NULL); the new
    attributes, or a key that is new or has come back, start the key's next version.
    """
    attributes = [c for c in rows.columns if c != key]
    now = rows.select(key, F.struct(*attributes).alias("_now"))
    is_open = F.col("valid_to").isNull()
    ends = is_open & ~F.col("_now").eqNullSafe(F.struct(*attributes))
    kept = history.join(now, key, "left").withColumn("valid_to", F.when(ends, F.lit(refresh)).otherwise(F.col("valid_to"))).select(history.columns)
    held = history.groupBy(key).agg(F.max("version").alias("_last"), F.max(F.when(is_open, F.struct(*attributes))).alias("_held"))
    started = now.join(held, key, "left").where(~F.col("_now").eqNullSafe(F.col("_held")))
    version = (F.coalesce("_last", F.lit(0)) + 1).alias("version")
    return kept.unionByName(started.select(key, version, F.lit(refresh).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"), "_now.*"))
