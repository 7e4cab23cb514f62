"""Data-quality views of the delivered sales: unreadable dates, repeated ids, conflicting
entity attributes, totals that disagree with price times quantity, the star's invariants, and
products sold on or after their expiry date.

Every check is a grouping or an anti join that Spark aggregates partially on the map side, so
a file, store or key holding a large share of the rows costs one pre-aggregated row per map
task, never one task holding the whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import parse_month_first_date
from starmart.operators.aggregates import row_count
from starmart.operators.joins import bounded_broadcast
from starmart.plans.mart import dated_fact
from starmart.plans.star import ENTITY_KEYS, Star, dimension_columns, typed_sale_date, with_sale_keys


def parse_sale_dates(raw: DataFrame) -> DataFrame:
    """One row per distinct sale_date text (NULL included): its date read month-first, and its rows."""
    return (
        raw.groupBy("sale_date")
        .agg(row_count().alias("rows"))
        .select("sale_date", parse_month_first_date("sale_date").alias("sale_date_value"), "rows")
    )


def undated_sales_by_file(raw: DataFrame) -> DataFrame:
    """Per file with undated rows: those rows, their summed total and all rows of the file."""
    undated = typed_sale_date(raw).isNull()
    return (
        raw.groupBy("source_file")
        .agg(
            F.count(F.when(undated, F.lit(1))).alias("undated_rows"),
            F.sum(F.when(undated, F.col("sale_total_price"))).alias("undated_revenue"),
            row_count().alias("total_rows"),
        )
        .where(F.col("undated_rows") > 0)
    )


def price_total_mismatch(raw: DataFrame) -> DataFrame:
    """Per file: rows with price, quantity and total; those whose total is not price times quantity,
    and the summed difference."""
    priced = raw.where(
        F.col("product_price").isNotNull() & F.col("sale_quantity").isNotNull() & F.col("sale_total_price").isNotNull()
    )
    difference = F.col("sale_total_price") - F.col("product_price") * F.col("sale_quantity")
    return priced.groupBy("source_file").agg(
        row_count().alias("checked_rows"),
        F.count(F.when(difference != 0, F.lit(1))).alias("mismatched_rows"),
        F.coalesce(F.sum(F.when(difference != 0, difference)), F.lit(0)).cast("decimal(38,2)").alias("total_difference"),
    )


def duplicate_sale_ids(raw: DataFrame) -> DataFrame:
    """Non-NULL ids used by more than one row of a file: their rows and distinct row versions.

    The repeated (file, id) pairs are found first from two narrow columns; only their rows are
    then compared whole, so the wide distinct runs on the small repeated share of the data.
    """
    with_id = raw.where(F.col("id").isNotNull())
    repeated = with_id.groupBy("source_file", "id").agg(row_count().alias("_n")).where(F.col("_n") > 1)
    candidates = with_id.join(repeated.select("source_file", "id"), ["source_file", "id"], "left_semi")
    versions = candidates.groupBy(*raw.columns).agg(row_count().alias("_copies"))
    return versions.groupBy("source_file", "id").agg(
        F.sum("_copies").alias("rows"), row_count().alias("versions")
    )


def dimension_conflicts(raw: DataFrame) -> DataFrame:
    """Entity keys whose rows carry more than one distinct tuple of stored dimension attributes."""
    keyed = with_sale_keys(raw)
    parts = []
    for key in ENTITY_KEYS:
        entity = key.removesuffix("_key")
        attrs = [
            expr.alias(name)
            for name, expr in dimension_columns(entity, keyed)
            if name != "source_file" and not name.endswith("_full_name")
        ]
        tuples = keyed.groupBy(F.col(key).alias("entity_key"), *attrs).agg(row_count().alias("_copies"))
        parts.append(
            tuples.groupBy("entity_key")
            .agg(F.sum("_copies").alias("rows"), row_count().alias("versions"))
            .where(F.col("versions") > 1)
            .select(F.lit(entity).alias("entity"), "entity_key", "rows", "versions")
        )
    return reduce(DataFrame.unionByName, parts)


def star_integrity_check(raw: DataFrame, star: Star) -> DataFrame:
    """Violation counts of the star's invariants, one row per check.

    fact_rows_minus_raw_rows, duplicate_keys_<dim> and unresolved_<key> must be 0;
    undated_fact_rows is informative.
    """

    def check(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("bigint").alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    fact = star.fact_sales
    # Each fact row counts +1 and each raw row -1, so the sum is fact rows minus raw rows.
    signed = fact.select(F.lit(1).alias("d")).unionByName(raw.select(F.lit(-1).alias("d")))
    parts = [check("fact_rows_minus_raw_rows", signed, F.coalesce(F.sum("d"), F.lit(0)))]
    dims = {
        "dim_customer": "customer_key",
        "dim_seller": "seller_key",
        "dim_product": "product_key",
        "dim_store": "store_key",
        "dim_supplier": "supplier_key",
        "dim_date": "date_key",
    }
    for dim, key in dims.items():
        per_key = getattr(star, dim).groupBy(key).agg(row_count().alias("_n"))
        parts.append(check(f"duplicate_keys_{dim}", per_key, F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))))
    for dim, key in dims.items():
        keys = getattr(star, dim).select(key).where(F.col(key).isNotNull())
        unresolved = fact.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
        parts.append(check(f"unresolved_{key}", unresolved, row_count()))
    parts.append(check("undated_fact_rows", fact.where(F.col("date_key").isNull()), row_count()))
    return reduce(DataFrame.unionByName, parts)


def product_expiry_risk(star: Star) -> DataFrame:
    """Per file and product: the dated sales made on or after the product's expiry date, with their
    rows, units and revenue, the first and last such sale date and the most days past expiry.

    The fact rolls up to one row per file, product and day on the map side before it meets the
    calendar (a broadcast of at most one row per day) and the product dimension, so the filter on
    expiry compares far fewer rows than there are sales; products without an expiry date never match.
    """
    per_day = dated_fact(star).groupBy("source_file", "product_key", "date_key").agg(
        row_count().alias("rows"),
        F.sum("sale_quantity").alias("quantity"),
        F.sum("sale_total_price").alias("revenue"),
    )
    days = bounded_broadcast(star.dim_date.where(F.col("date_key").isNotNull()).select("date_key", "date_value"))
    expiry = star.dim_product.where(F.col("product_expiry_date").isNotNull()).select(
        "product_key", "product_name", "product_expiry_date"
    )
    expired = (
        per_day.join(days, "date_key")
        .join(expiry, "product_key")
        .where(F.col("date_value") >= F.col("product_expiry_date"))
    )
    rows = expired.groupBy("source_file", "product_key", "product_name", "product_expiry_date").agg(
        F.sum("rows").alias("expired_sales"),
        F.sum("quantity").alias("expired_quantity"),
        F.sum("revenue").cast("decimal(24,2)").alias("expired_revenue"),
        F.min("date_value").alias("first_expired_sale_date"),
        F.max("date_value").alias("last_expired_sale_date"),
    )
    return rows.withColumn(
        "max_days_past_expiry", F.datediff("last_expired_sale_date", "product_expiry_date").cast("int")
    )
