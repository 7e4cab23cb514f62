"""Every version of a product's attributes, kept when corrected sales files change them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import mock_sales
from starmart.jobs.history import corrected_sales
from starmart.operators.versions import first_versions, next_versions
from starmart.plans.star import build_star, with_sale_keys
from starmart.sources.tables import Warehouse

TABLE = "product_versions"


def record_products(wh: Warehouse, products: DataFrame, refresh: int) -> None:
    """Extends dwh.product_versions by the products of a refresh; refreshes are numbered upwards.

    A refresh up to the latest one in the table is taken as recorded before, and changes nothing.
    """
    history = wh.table("dwh", TABLE)
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest is None or refresh > latest:
        wh.write(next_versions(history, products, "product_key", refresh), "dwh", TABLE)


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts the history with the products of the delivered sales and extends it by those of the corrected ones."""
    wh = Warehouse(spark)
    products = lambda sales: build_star(with_sale_keys(sales)).dim_product
    wh.write(first_versions(products(mock_sales(spark, source_dir)), "product_key", 1), "dwh", TABLE)
    record_products(wh, products(corrected_sales(spark, source_dir)), 2)
    return wh.table("dwh", TABLE)
