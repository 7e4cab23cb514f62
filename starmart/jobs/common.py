"""Shared inputs of the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.star import Star, build_star, with_sale_keys
from starmart.sources.tables import read_source

log = logging.getLogger("starmart")


def mock_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered flat sales rows (50 fields with dates as text, plus source_file)."""
    return read_source(spark, source_dir, "mock_sales")


def sale_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery manifest of the flat sales files."""
    return read_source(spark, source_dir, "sale_files")


def csv_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CSV deliveries: one row per delivered file with its whole text."""
    return read_source(spark, source_dir, "csv_drops")


def keyed_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_sale_keys(mock_sales(spark, source_dir))


def star_from_source(spark: SparkSession, source_dir: str) -> Star:
    """The star schema of the delivered sales, as lazy DataFrames."""
    return build_star(keyed_sales(spark, source_dir))
