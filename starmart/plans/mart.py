"""The denormalised sales mart and the dated fact the reports roll up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast
from starmart.plans.outputs import conform_to
from starmart.plans.star import Star


def dated_fact(star: Star) -> DataFrame:
    """Fact rows with a date; undated sales are left out of every report.

    dim_date has a row for every date_key of the fact, so the key alone tells, without a join.
    """
    return star.fact_sales.where(F.col("date_key").isNotNull())


def sales_mart(star: Star) -> DataFrame:
    """Dated fact rows with product, customer, store, supplier and calendar attributes (no seller).

    Attributes come from each key's surviving dimension row, not the sale row's own values.
    The entity joins are many-to-one equi-joins on hash keys; adaptive execution broadcasts the
    dimensions that turn out small and splits skewed keys of the fact side. Every key of the fact has
    its dimension row, so the joins are outer ones, which Spark leaves out where no column is read.
    """
    product = star.dim_product.select(
        "product_key",
        "product_name",
        "product_category",
        "product_brand",
        "product_price",
        "product_rating",
        "product_reviews",
    )
    customer = star.dim_customer.select("customer_key", "customer_full_name", "customer_email", "customer_country")
    store = star.dim_store.select("store_key", "store_name", "store_city", "store_country")
    supplier = star.dim_supplier.select("supplier_key", "supplier_name", "supplier_country")
    dates = star.dim_date.select("date_key", "year", "month", "month_name").where(F.col("date_key").isNotNull())
    # As bytes, the keys of a sale, most of its size, are half as long while the joins shuffle it.
    keys = ["sale_key", "product_key", "customer_key", "store_key", "supplier_key"]
    text = lambda key: F.lower(F.hex(key))
    mart = star.fact_sales.drop("seller_key").withColumns({k: F.unhex(k) for k in keys}).join(bounded_broadcast(dates), "date_key")
    for key, dimension in (("product_key", product), ("customer_key", customer), ("store_key", store), ("supplier_key", supplier)):
        mart = mart.join(dimension.withColumnRenamed(key, "_key"), text(key) == F.col("_key"), "left").drop("_key")
    mart = mart.withColumns({k: text(k) for k in keys})
    return conform_to(mart, "sales_mart")
