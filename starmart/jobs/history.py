"""Refreshes against each other: going back to an earlier one, and what changed between two."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import mock_sales
from starmart.jobs.refresh import REFRESH_TABLES, refresh, typed_raw
from starmart.operators.audit import content_digests
from starmart.operators.changes import changed_rows
from starmart.plans.outputs import REPORTS
from starmart.sources.history import RefreshHistory
from starmart.sources.tables import Warehouse, read_source

REPORT_KEYS = {
    "product_sales_report": ["product_key"],
    "customer_sales_report": ["customer_key"],
    "time_sales_report": ["year", "month"],
    "store_sales_report": ["store_key"],
    "supplier_sales_report": ["supplier_key"],
    "product_quality_report": ["product_key"],
}


def resent_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of the sales files that were sent again with corrections."""
    return read_source(spark, source_dir, "resent_sales").drop("record_id")


def corrected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered sales, with all rows of a file that was sent again replaced by its new ones."""
    resent = resent_sales(spark, source_dir)
    # One short name a file, so that the sales are not shuffled.
    kept = mock_sales(spark, source_dir).join(F.broadcast(resent.select("source_file").distinct()), "source_file", "left_anti")
    return kept.unionByName(resent)


def recorded_refresh(spark: SparkSession, sales: DataFrame, history: RefreshHistory) -> str:
    """Refreshes every table from flat sales rows and records the outcome; returns the refresh's id."""
    refresh(spark, typed_raw(sales), history.wh)
    return history.record(REFRESH_TABLES)


def refresh_changes(history: RefreshHistory, first: str, second: str) -> DataFrame:
    """Rows of the six reports that differ between two refreshes: report, row_key, change, changed_columns."""
    parts = []
    for report in REPORTS:
        keys = REPORT_KEYS[report]
        name = f"analytics.{report}"
        rows = changed_rows(history.table(first, name), history.table(second, name), keys)
        key = F.format_string("%04d-%02d", *keys) if len(keys) == 2 else F.col(keys[0])
        parts.append(rows.select(F.lit(report).alias("report"), key.alias("row_key"), "change", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)


def restore_earlier_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes from the delivered and then from the corrected sales, goes back to the first, and compares every table."""
    history = RefreshHistory(Warehouse(spark))
    first = recorded_refresh(spark, mock_sales(spark, source_dir), history)
    second = recorded_refresh(spark, corrected_sales(spark, source_dir), history)
    history.restore(first)
    now = content_digests({t: history.wh.table(*t.split(".")) for t in REFRESH_TABLES})
    rows = lambda entries, suffix: entries.select("table_name", F.col("rows_count").alias(f"rows_{suffix}"), F.col("digest").alias(f"digest_{suffix}"))
    compared = rows(history.entries(first), "first").join(rows(history.entries(second), "second"), "table_name").join(rows(now, "restored"), "table_name")
    return compared.select("table_name", "rows_first", "rows_second", "rows_restored", (F.col("digest_restored") == F.col("digest_first")).alias("restored"))


def report_refresh_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the corrected sales files change in the six reports, row by row."""
    history = RefreshHistory(Warehouse(spark))
    first = recorded_refresh(spark, mock_sales(spark, source_dir), history)
    return refresh_changes(history, first, recorded_refresh(spark, corrected_sales(spark, source_dir), history))
