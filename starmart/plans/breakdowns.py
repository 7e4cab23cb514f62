"""Further breakdowns of the dated sales: per seller, country, brand, product name, store and day,
category and month, store and month, quarter, customer activity span, rating band, each store's
monthly revenue rank and customer retention by first-purchase month.

Like the published reports, each breakdown first rolls the dated fact up on the narrowest key it
needs (an entity key, a date key or both), which Spark aggregates partially on the map side, and
only then looks attributes up on the much smaller rolled-up rows. Period-over-period windows run
on rows already reduced to one per group and calendar month, so a partition holds at most one row
per month however skewed the sales are; whole-table rankings use the distributed global rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exact_mean, parse_month_first_date, period_delta, rating_band, top_n_flag
from starmart.operators.aggregates import row_count
from starmart.operators.joins import bounded_broadcast
from starmart.operators.ranking import add_global_rank, asc, desc
from starmart.operators.windows import with_group_total, with_previous
from starmart.plans.mart import dated_fact
from starmart.plans.star import Star


def _measures(*extra) -> list:
    return [
        row_count().alias("orders_count"),
        F.sum("sale_quantity").alias("sold_quantity"),
        F.sum("sale_total_price").alias("total_revenue"),
        *extra,
    ]


def _rolled() -> list:
    """Re-aggregation of rows already rolled up with _measures."""
    return [
        F.sum("orders_count").alias("orders_count"),
        F.sum("sold_quantity").alias("sold_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
    ]


def _calendar(star: Star, *parts: str) -> DataFrame:
    """date_key and calendar parts of dim_date; at most one row per calendar day, so broadcast."""
    return bounded_broadcast(star.dim_date.where(F.col("date_key").isNotNull()).select("date_key", *parts))


def seller_sales_report(star: Star) -> DataFrame:
    """Per seller with dated sales: rows, units, revenue, a revenue rank and a top-10 flag."""
    dated = star.fact_sales.where(F.col("date_key").isNotNull())
    per_seller = dated.groupBy("seller_key").agg(*_measures())
    attrs = star.dim_seller.select("seller_key", "seller_full_name", "seller_country")
    rows = per_seller.join(attrs, "seller_key")
    rows = add_global_rank(rows, [desc("total_revenue"), desc("orders_count")], "seller_revenue_rank")
    return rows.select(
        "seller_key",
        "seller_full_name",
        "seller_country",
        "orders_count",
        "sold_quantity",
        F.col("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
        "seller_revenue_rank",
        top_n_flag("seller_revenue_rank", 10).alias("is_top_10_by_revenue"),
    )


def country_sales_summary(star: Star) -> DataFrame:
    """Per customer country: distinct customers, rows, revenue and a revenue rank of countries."""
    per_customer = dated_fact(star).groupBy("customer_key").agg(*_measures())
    countries = star.dim_customer.select("customer_key", "customer_country")
    rows = (
        per_customer.join(countries, "customer_key")
        .groupBy("customer_country")
        .agg(
            row_count().alias("customers"),
            F.sum("orders_count").alias("orders_count"),
            F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
        )
    )
    rows = add_global_rank(rows, [desc("total_revenue")], "country_revenue_rank")
    return rows.select("customer_country", "customers", "orders_count", "total_revenue", "country_revenue_rank")


def _per_product(star: Star) -> DataFrame:
    return dated_fact(star).groupBy("product_key").agg(*_measures())


def brand_sales_report(star: Star) -> DataFrame:
    """Per product brand: products, units, revenue, mean rating over sale rows and a revenue rank."""
    attrs = star.dim_product.select("product_key", "product_brand", "product_rating")
    rated_rows = F.when(F.col("product_rating").isNotNull(), F.col("orders_count"))
    rows = (
        _per_product(star)
        .join(attrs, "product_key")
        .groupBy("product_brand")
        .agg(
            row_count().alias("products"),
            F.sum("sold_quantity").alias("sold_quantity"),
            F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
            F.sum(F.col("product_rating") * F.col("orders_count")).alias("_rating_total"),
            F.sum(rated_rows).alias("_rated_rows"),
        )
    )
    rows = add_global_rank(rows, [desc("total_revenue")], "brand_revenue_rank")
    return rows.select(
        "product_brand",
        "products",
        "sold_quantity",
        "total_revenue",
        exact_mean("_rating_total", "_rated_rows").cast("decimal(5,2)").alias("avg_rating"),
        "brand_revenue_rank",
    )


def product_sales_by_name(star: Star) -> DataFrame:
    """Per product name as stored, across files: product keys, rows, units, revenue and a quantity rank."""
    names = star.dim_product.select("product_key", "product_name")
    rows = (
        _per_product(star)
        .join(names, "product_key")
        .groupBy("product_name")
        .agg(row_count().alias("product_keys"), *_rolled())
        .withColumn("total_revenue", F.col("total_revenue").cast("decimal(24,2)"))
    )
    rows = add_global_rank(rows, [desc("sold_quantity"), desc("total_revenue")], "name_sales_rank")
    return rows.select("product_name", "product_keys", "orders_count", "sold_quantity", "total_revenue", "name_sales_rank")


def store_daily_sales_by_name(raw: DataFrame) -> DataFrame:
    """Per store name (as on the sale rows) and readable sale date: rows, units and revenue.

    One store holds about a tenth of all sales; the grouping is aggregated partially on the map
    side, so its rows reach the shuffle as one partial row per (day, map task).
    """
    dated = raw.select(
        "store_name",
        parse_month_first_date("sale_date").alias("sale_date"),
        "sale_quantity",
        "sale_total_price",
    ).where(F.col("sale_date").isNotNull())
    return dated.groupBy("store_name", "sale_date").agg(*_measures()).select(
        "store_name",
        "sale_date",
        "orders_count",
        "sold_quantity",
        F.col("total_revenue").cast("decimal(24,2)").alias("total_revenue"),
    )


def _monthly_change(rows: DataFrame, partition: list[str]) -> DataFrame:
    rows = with_previous(rows, partition, ["year", "month"], "total_revenue", "_previous")
    return rows.withColumns(
        {
            "previous_month_revenue": F.coalesce(F.col("_previous"), F.lit(0)).cast("decimal(24,2)"),
            "month_revenue_delta": period_delta("total_revenue", "_previous").cast("decimal(25,2)"),
        }
    )


def category_monthly_revenue(star: Star) -> DataFrame:
    """Per product category and month with sales: rows, revenue and change from the category's previous month."""
    per_pair = dated_fact(star).groupBy("product_key", "date_key").agg(
        row_count().alias("orders_count"), F.sum("sale_total_price").alias("total_revenue")
    )
    categories = star.dim_product.select("product_key", "product_category")
    rows = (
        per_pair.join(categories, "product_key")
        .join(_calendar(star, "year", "month"), "date_key")
        .groupBy("product_category", "year", "month")
        .agg(F.sum("orders_count").alias("orders_count"), F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"))
    )
    rows = _monthly_change(rows, ["product_category"])
    return rows.select(
        "product_category", "year", "month", "orders_count", "total_revenue", "previous_month_revenue", "month_revenue_delta"
    )


def store_monthly_trend(star: Star) -> DataFrame:
    """Per store and month with sales: rows, revenue and change from the store's previous month with sales."""
    per_day = dated_fact(star).groupBy("store_key", "date_key").agg(
        row_count().alias("orders_count"), F.sum("sale_total_price").alias("total_revenue")
    )
    rows = (
        per_day.join(_calendar(star, "year", "month"), "date_key")
        .groupBy("store_key", "year", "month")
        .agg(F.sum("orders_count").alias("orders_count"), F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"))
    )
    rows = _monthly_change(rows, ["store_key"])
    names = star.dim_store.select("store_key", "store_name")
    return rows.join(names, "store_key").select(
        "store_key", "store_name", "year", "month", "orders_count", "total_revenue", "previous_month_revenue", "month_revenue_delta"
    )


def quarterly_sales_report(star: Star) -> DataFrame:
    """Per year and quarter with sales: rows, units, revenue and the quarter's share of its year's revenue."""
    per_day = dated_fact(star).groupBy("date_key").agg(*_measures())
    rows = (
        per_day.join(_calendar(star, "year", "quarter"), "date_key")
        .groupBy("year", "quarter")
        .agg(*_rolled())
        .withColumn("total_revenue", F.col("total_revenue").cast("decimal(24,2)"))
    )
    rows = with_group_total(rows, ["year"], "total_revenue", "year_total_revenue", "decimal(34,2)")
    share = F.try_divide(F.col("total_revenue").cast("double"), F.col("year_total_revenue").cast("double"))
    return rows.select(
        "year",
        "quarter",
        "orders_count",
        "sold_quantity",
        "total_revenue",
        "year_total_revenue",
        F.when(F.col("year_total_revenue") != 0, share).alias("revenue_share"),
    )


def customer_purchase_span(star: Star) -> DataFrame:
    """Per customer: first and last sale date, distinct active months, rows and days between first and last."""
    per_day = dated_fact(star).groupBy("customer_key", "date_key").agg(row_count().alias("orders_count"))
    rows = (
        per_day.join(_calendar(star, "date_value", "year", "month"), "date_key")
        .groupBy("customer_key")
        .agg(
            F.min("date_value").alias("first_sale_date"),
            F.max("date_value").alias("last_sale_date"),
            F.count_distinct("year", "month").alias("active_months"),
            F.sum("orders_count").alias("orders_count"),
        )
    )
    return rows.withColumn("span_days", F.datediff("last_sale_date", "first_sale_date").cast("int"))


def rating_band_summary(products: DataFrame) -> DataFrame:
    """Per rating band and product category: products, rows, units and revenue.

    products is the per-product rollup shared by the product reports (one row per product with
    dated sales, its avg_rating and its sales measures).
    """
    return (
        products.withColumn("rating_group", rating_band("avg_rating"))
        .groupBy("rating_group", "product_category")
        .agg(
            row_count().alias("products"),
            F.sum("orders_count").alias("orders_count"),
            F.sum("sold_quantity").alias("sold_quantity"),
            F.sum("total_revenue").cast("decimal(35,2)").alias("total_revenue"),
        )
    )


def store_rank_history(star: Star) -> DataFrame:
    """Per store and month with sales: revenue, its rank among the stores selling that month, and the
    change from the store's rank in its previous month with sales (positive when it moved up).

    All store months are ranked together with the month as leading key, so that the stores of one
    month are dealt over many tasks; a month's own ranks then count from its first. The previous rank
    is a window per store, which holds at most one row per calendar month.
    """
    per_day = dated_fact(star).groupBy("store_key", "date_key").agg(
        row_count().alias("orders_count"), F.sum("sale_total_price").alias("total_revenue")
    )
    rows = (
        per_day.join(_calendar(star, "year", "month"), "date_key")
        .groupBy("store_key", "year", "month")
        .agg(F.sum("orders_count").alias("orders_count"), F.sum("total_revenue").cast("decimal(24,2)").alias("total_revenue"))
    )
    ranked = add_global_rank(rows, [asc("year"), asc("month"), desc("total_revenue"), desc("orders_count")], "_rank")
    months = ranked.groupBy("year", "month").agg(F.min("_rank").alias("_first"), row_count().alias("ranked_stores"))
    rows = ranked.join(bounded_broadcast(months), ["year", "month"])
    rows = rows.withColumn("month_revenue_rank", (F.col("_rank") - F.col("_first") + 1).cast("int"))
    rows = with_previous(rows, ["store_key"], ["year", "month"], "month_revenue_rank", "previous_month_rank")
    names = star.dim_store.select("store_key", "store_name")
    return rows.join(names, "store_key").select(
        "store_key",
        "store_name",
        "year",
        "month",
        "orders_count",
        "total_revenue",
        "month_revenue_rank",
        F.col("ranked_stores").cast("int").alias("ranked_stores"),
        "previous_month_rank",
        (F.col("previous_month_rank") - F.col("month_revenue_rank")).cast("int").alias("rank_change"),
    )


def customer_retention_cohorts(star: Star) -> DataFrame:
    """Per first-purchase month (cohort) and months since it: the cohort's customers who bought in
    that month, the cohort's size and their share of it.

    Each customer's distinct active months are found by a partial aggregation, so a customer with a
    third of all sales shrinks map-side to at most one row per calendar month. The cohort month is
    a window per customer over those rows (bounded by the calendar), and the final counts are a
    cohort-by-offset grid whose size depends on the calendar only, so the cohort size is a window
    over that grid rather than a second pass over the customers.
    """
    month_index = F.col("year") * 12 + F.col("month") - 1
    active = (
        dated_fact(star)
        .select("customer_key", "date_key")
        .join(_calendar(star, "year", "month"), "date_key")
        .select("customer_key", month_index.alias("month_index"))
        .distinct()
    )
    active = active.withColumn("cohort_index", F.min("month_index").over(Window.partitionBy("customer_key")))
    cells = active.groupBy("cohort_index", (F.col("month_index") - F.col("cohort_index")).alias("months_since_first")).agg(
        row_count().alias("active_customers")
    )
    first_month = F.when(F.col("months_since_first") == 0, F.col("active_customers"))
    cells = cells.withColumn("cohort_customers", F.max(first_month).over(Window.partitionBy("cohort_index")))
    share = F.col("active_customers").cast("double") / F.col("cohort_customers").cast("double")
    return cells.select(
        F.floor(F.col("cohort_index") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort_index") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since_first").cast("int").alias("months_since_first"),
        "active_customers",
        "cohort_customers",
        share.alias("retention_share"),
    )
