"""Loading delivered CSV sales files into the raw layer.

The CSV reader binds the fixed 50-field schema (never inferred), types the three dates
month-first and tags each row with its file; the result replaces raw.mock_data whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import csv
from starmart.sources.tables import Warehouse

RAW_TABLE = "mock_data"

log = logging.getLogger("starmart")


def load_raw_sales_from(spark: SparkSession, scan: DataFrame, warehouse: Warehouse | None = None) -> int:
    """Replaces raw.mock_data with the typed rows of a CSV scan; returns the rows loaded."""
    wh = warehouse or Warehouse(spark)
    return wh.write(csv.raw_sales(scan), "raw", RAW_TABLE)


def load_latest_deliveries(spark: SparkSession, landing: str, deliveries: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Loads the latest delivery of every file name of a landing folder into raw.mock_data
    and returns the loaded table."""
    wh = warehouse or Warehouse(spark)
    rows = load_raw_sales_from(spark, csv.scan_latest(spark, landing, deliveries), wh)
    log.info("loaded %d rows into raw.%s", rows, RAW_TABLE)
    return wh.table("raw", RAW_TABLE)
