"""Approximate sales aggregates: distinct customers per store, sale-total quantiles per
category and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import keyed_sales, mock_sales, star_from_source
from starmart.jobs.star import with_star
from starmart.plans import approximate

HEAVY_HITTER_SHARE = 0.01


def approx_distinct_customers_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per store name; the fact is reduced to its pairs of store and customer before the join."""
    star = star_from_source(spark, source_dir)
    rows = star.fact_sales.select("store_key", "customer_key").distinct().join(
        star.dim_store.select("store_key", "store_name"), "store_key"
    )
    return approximate.distinct_by(rows, "store_name", "customer_key").withColumnRenamed("_distinct", "approx_customers")


def approx_sale_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale totals per product category."""
    return approximate.quantiles_by(mock_sales(spark, source_dir), "product_category", "sale_total_price")


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file products holding at least one percent of all units sold."""
    sold = keyed_sales(spark, source_dir).where(F.col("sale_quantity") > 0)
    return approximate.heavy_hitters(sold, "product_key", "sale_quantity", HEAVY_HITTER_SHARE).withColumnRenamed(
        "_units", "approx_units"
    )


# Reference SQL for the heavy hitters, whose sums this job computes exactly.
APPROX_TOP_PRODUCTS_SQL = with_star(
    "SELECT product_key, CAST(sum(sale_quantity) AS BIGINT) AS approx_units FROM keyed WHERE sale_quantity > 0 "
    "GROUP BY product_key HAVING sum(sale_quantity) >= 0.01 * (SELECT sum(sale_quantity) FROM keyed WHERE sale_quantity > 0)"
)
