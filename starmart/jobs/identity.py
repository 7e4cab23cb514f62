"""Persons across files: customer identity resolution and spend per person."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import keyed_sales, star_from_source
from starmart.plans import identity
from starmart.plans.mart import sales_mart
from starmart.plans.star import Star
from starmart.session import checkpoint_root, stored
from starmart.sources.tables import Warehouse


def star_with_customers(spark: SparkSession, source_dir: str) -> Star:
    """The star of the delivered sales with its customers stored, since persons are found and described from them."""
    star = star_from_source(spark, source_dir)
    columns = ["customer_key", "customer_full_name", "customer_age", "customer_email", "customer_country", "customer_postal_code", "source_file"]
    return replace(star, dim_customer=stored(star.dim_customer.select(columns)))


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer key with the person (connected component of linked keys) it belongs to."""
    return identity.resolve_persons(star_with_customers(spark, source_dir).dim_customer)


def person_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per person across files, ranked."""
    star = star_with_customers(spark, source_dir)
    persons = identity.resolve_persons(star.dim_customer)
    return identity.person_sales_summary(sales_mart(star), star.dim_customer, persons)


def customer_purchase_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive months in which a person bought something."""
    star = star_with_customers(spark, source_dir)
    return identity.purchase_streaks(star, identity.resolve_persons(star.dim_customer))


def person_master_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One contact record per person across all files."""
    persons = identity.resolve_persons(star_with_customers(spark, source_dir).dim_customer)
    return identity.master_records(keyed_sales(spark, source_dir), persons)


def anonymised_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the sales for outside analysts as analytics.anonymised_sales: no buyer is alone with what is shown of them."""
    checkpoint_root(spark)
    star, wh = star_with_customers(spark, source_dir), Warehouse(spark)
    persons = identity.resolve_persons(star.dim_customer)
    wh.write(identity.anonymised_sales(star, sales_mart(star), persons), "analytics", "anonymised_sales")
    return wh.table("analytics", "anonymised_sales")
