"""Checks of the delivered files against their manifest and of sale rows against the rules
the reports rely on, plus a reproducible per-file sample for previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import parse_month_first_date

LATE_AFTER_DAYS = 90


def utc_date(ts: str | Column, session_time_zone: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, session_time_zone))


def late_sales_by_delivery(sales: DataFrame, deliveries: DataFrame, session_time_zone: str) -> DataFrame:
    """Per delivered file: rows, rows dated more than 90 days before the file first arrived,
    and the largest lag in days.

    Sale rows are first reduced to (file, date, rows) with a map-side partial aggregation, so
    the shuffle carries one row per file and date rather than one per sale.
    """
    per_day = sales.groupBy("source_file", parse_month_first_date("sale_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first = deliveries.groupBy(F.col("file_name").alias("source_file")).agg(
        F.min("delivered_at").alias("first_delivered_at")
    )
    lag = F.datediff(utc_date("first_delivered_at", session_time_zone), F.col("d"))
    return (
        per_day.join(first, "source_file")
        .groupBy("source_file", "first_delivered_at")
        .agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(lag > LATE_AFTER_DAYS, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def manifest_reconciliation(deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per file named by the manifest or by the sale rows, with the manifest's latest
    declared row count, the rows that arrived and a status."""
    announced = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by("declared_rows", F.struct("delivered_at", "delivery_id")).alias("declared_rows"),
    )
    arrived = sales.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("actual_rows"))
    both = announced.join(arrived, "file_name", "full")
    deliveries_n = F.coalesce(F.col("deliveries"), F.lit(0))
    actual = F.coalesce(F.col("actual_rows"), F.lit(0))
    status = (
        F.when(deliveries_n == 0, "unannounced")
        .when(actual == 0, "missing")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != actual, "count_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "file_name",
        deliveries_n.cast("bigint").alias("deliveries"),
        F.col("declared_rows").cast("int").alias("declared_rows"),
        actual.cast("bigint").alias("actual_rows"),
        status.alias("status"),
    )


def invalid_reason() -> Column:
    """The first rule a sale row fails, or NULL for a valid row: an id, a readable sale date,
    a positive quantity and a stored total are required."""
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(parse_month_first_date("sale_date").isNull(), "bad_sale_date")
        .when(F.col("sale_quantity").isNull() | (F.col("sale_quantity") < 1), "bad_quantity")
        .when(F.col("sale_total_price").isNull(), "null_total")
    )


def split_invalid(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their reason); together they are exactly the input rows."""
    flagged = sales.withColumn("_reason", invalid_reason())
    valid = flagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantined


def bernoulli_sample(scan: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keeps each row of a file scan independently with probability fraction.

    The draw hashes the seed with the row's stored position (file and row index), so the same
    seed keeps the same rows whatever the partitioning, task count or cluster layout; Spark's
    sample() instead depends on how rows fall into partitions.
    """
    h = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return scan.where(unit < F.lit(fraction))
