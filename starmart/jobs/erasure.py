"""Erasing the personal data of customers who ask for it, in every table and stored version that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import hash_key
from starmart.jobs.loading import RAW_TABLE
from starmart.jobs.refresh import build_star_job, publish_reports_job
from starmart.operators.joins import split_by_possible_match
from starmart.plans.star import KEY_PARTS
from starmart.session import stored
from starmart.sources.tables import Warehouse

KEPT = "customer_country"
CUSTOMER_KEY_PARTS = KEY_PARTS["customer_key"]


def plain_email(email: Column) -> Column:
    """An e-mail address without surrounding spaces, in lower case."""
    return F.lower(F.trim(email))


def requested_customers(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """(customer_key) of every customer with a requested address (column email) in any of their rows."""
    wanted = requests.select(plain_email(F.col("email")).alias("_email")).distinct()
    rows = raw.select(hash_key(*CUSTOMER_KEY_PARTS).alias("customer_key"), plain_email(F.col("customer_email")).alias("_email"))
    return rows.join(wanted, "_email", "left_semi").select("customer_key").distinct()


def without_personal_data(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """raw with NULL in all customer_ columns but the country in the rows of the given customers; no row is dropped.

    Rows that surely belong to other customers stay where they are read; only the rest is joined.
    """
    key = hash_key(*CUSTOMER_KEY_PARTS)
    affected, others = split_by_possible_match(raw, key, F.col("customer_key"), customers)
    erased = customers.select("customer_key", F.lit(True).alias("_erased"))
    joined = affected.withColumn("customer_key", key).join(erased, "customer_key", "left")
    personal = [c for c in raw.columns if c.startswith("customer_") and c != KEPT]
    return joined.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in personal}).select(raw.columns).unionByName(others)


def erase_customers(spark: SparkSession, requests: DataFrame, wh: Warehouse) -> DataFrame:
    """Erases requested customers from the raw table, then rebuilds the star and the reports from it.

    Returns (customer_key) of the erased customers. Versions that wh itself wrote and that still hold the data are
    deleted. Versions of earlier sessions are not this job's to delete: they go when their retention ends.
    """
    raw = wh.table("raw", RAW_TABLE)
    customers = stored(requested_customers(raw, requests))
    wh.write(without_personal_data(raw, customers), "raw", RAW_TABLE)
    build_star_job(spark, wh)
    publish_reports_job(spark, wh)
    for layer, name in (("raw", RAW_TABLE), ("dwh", "dim_customer"), ("analytics", "customer_sales_report")):
        wh.delete_replaced(layer, name)
    return customers
