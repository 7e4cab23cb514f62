"""Delivery checks: late sales per file, manifest against arrivals, quarantine of invalid
rows and a reproducible per-file preview sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import mock_sales, sale_files
from starmart.jobs.refresh import typed_raw
from starmart.jobs.star import month_first_sql
from starmart.plans import delivery
from starmart.sources.tables import Warehouse, read_source

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def late_sales_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file, its sales dated more than 90 days before the file first arrived."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return delivery.late_sales_by_delivery(mock_sales(spark, source_dir), sale_files(spark, source_dir), tz)


def manifest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest against arrivals: missing, unannounced and miscounted files."""
    return delivery.manifest_reconciliation(sale_files(spark, source_dir), mock_sales(spark, source_dir))


def quarantine_invalid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes valid rows to raw.mock_data and the rest to raw.quarantined_sales with their
    reason; returns the quarantined rows (file, id, sale date text, reason)."""
    valid, quarantined = delivery.split_invalid(mock_sales(spark, source_dir))
    wh = Warehouse(spark)
    wh.write(typed_raw(valid), "raw", "mock_data")
    wh.write(quarantined, "raw", "quarantined_sales")
    return wh.table("raw", "quarantined_sales").select("source_file", "id", "sale_date", "reason")


def sampled_sales_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of the sale rows of every file."""
    return delivery.bernoulli_sample(read_source(spark, source_dir, "mock_sales"), SAMPLE_FRACTION, SAMPLE_SEED)


# Reference SQL (DuckDB, over the delivered tables as views) stating what the delivery checks return.

LATE_SALES_BY_DELIVERY_SQL = (
    "WITH first AS (SELECT file_name AS source_file, min(delivered_at) AS first_delivered_at FROM sale_files GROUP BY 1), "
    f"s AS (SELECT source_file, {month_first_sql('sale_date')} AS d FROM mock_sales) "
    "SELECT source_file, first_delivered_at, count(*) AS rows, "
    "count(*) FILTER (WHERE date_diff('day', d, CAST(timezone('UTC', first_delivered_at) AS DATE)) > 90) AS late_rows, "
    "CAST(max(date_diff('day', d, CAST(timezone('UTC', first_delivered_at) AS DATE))) AS INTEGER) AS max_lag_days "
    "FROM s JOIN first USING (source_file) GROUP BY source_file, first_delivered_at"
)

MANIFEST_RECONCILIATION_SQL = (
    "WITH a AS (SELECT file_name, count(*) AS deliveries, arg_max(declared_rows, (delivered_at, delivery_id)) AS declared_rows "
    "FROM sale_files GROUP BY file_name), "
    "b AS (SELECT source_file AS file_name, count(*) AS actual_rows FROM mock_sales GROUP BY 1), "
    "j AS (SELECT file_name, coalesce(deliveries, 0) AS deliveries, CAST(declared_rows AS INTEGER) AS declared_rows, "
    "coalesce(actual_rows, 0) AS actual_rows FROM a FULL JOIN b USING (file_name)) "
    "SELECT *, CASE WHEN deliveries = 0 THEN 'unannounced' WHEN actual_rows = 0 THEN 'missing' "
    "WHEN declared_rows IS NULL THEN 'undeclared' WHEN declared_rows <> actual_rows THEN 'count_mismatch' "
    "ELSE 'ok' END AS status FROM j"
)

QUARANTINE_INVALID_SALES_SQL = (
    "SELECT source_file, id, sale_date, CASE WHEN id IS NULL THEN 'null_id' "
    f"WHEN {month_first_sql('sale_date')} IS NULL THEN 'bad_sale_date' "
    "WHEN sale_quantity IS NULL OR sale_quantity < 1 THEN 'bad_quantity' "
    "WHEN sale_total_price IS NULL THEN 'null_total' END AS reason FROM mock_sales "
    "WHERE reason IS NOT NULL"
)
