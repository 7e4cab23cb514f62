"""Jobs that publish the analytic reports and the checks read from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import log, mock_sales, star_from_source
from starmart.jobs.star import with_star
from starmart.operators.audit import counts_table, labelled_counts
from starmart.plans import reports as plans
from starmart.plans.outputs import REPORT_ORDER, REPORTS
from starmart.plans.star import Star, build_star, without_sellers, with_sale_keys
from starmart.session import run_together
from starmart.sources.tables import Warehouse


def publish_reports_from(spark: SparkSession, star: Star, warehouse: Warehouse | None = None) -> dict[str, int]:
    """Replaces the six reports in the analytics layer, each stored in its sort order; returns rows written."""
    return write_reports(plans.store_rollups(star), warehouse or Warehouse(spark))


def write_reports(rollups: plans.Rollups, wh: Warehouse) -> dict[str, int]:
    """Replaces the six reports from stored totals; returns rows written."""

    def publish(name: str, make: Callable[[], DataFrame]) -> int:
        rows = wh.write(make(), "analytics", name, order_by=REPORT_ORDER[name])
        log.info("saved %d rows into analytics.%s", rows, name)
        return rows

    return run_together(wh.spark, {name: partial(publish, name, make) for name, make in rollups.reports().items()})


def _publish_report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    star = star_from_source(spark, source_dir)
    report = getattr(plans, name)(star)
    wh = Warehouse(spark)
    rows = wh.write(report, "analytics", name, order_by=REPORT_ORDER[name])
    log.info("saved %d rows into analytics.%s", rows, name)
    return wh.table("analytics", name)


def product_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product sales report, stored by (product_sales_rank, product_key)."""
    return _publish_report(spark, source_dir, "product_sales_report")


def customer_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer sales report, stored by (customer_spend_rank, customer_key)."""
    return _publish_report(spark, source_dir, "customer_sales_report")


def time_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales report, stored by (year, month)."""
    return _publish_report(spark, source_dir, "time_sales_report")


def store_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-store sales report, stored by (store_revenue_rank, store_key)."""
    return _publish_report(spark, source_dir, "store_sales_report")


def supplier_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-supplier sales report, stored by (supplier_revenue_rank, supplier_key)."""
    return _publish_report(spark, source_dir, "supplier_sales_report")


def product_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating-against-sales report, stored by (high_rating_rank, product_key)."""
    return _publish_report(spark, source_dir, "product_quality_report")


def sorted_report_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces analytics.product_sales_report, stored range-ordered by (product_sales_rank,
    product_key) with NULL keys first, and reads the stored rows back."""
    return _publish_report(spark, source_dir, "product_sales_report")


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the star from the delivered sales and replaces all six reports; one row count per report.

    The columns that decide the reports are persisted once for the whole publish, without the long hash keys.
    """
    kept = without_sellers(mock_sales(spark, source_dir)).persist()
    try:
        counts = publish_reports_from(spark, build_star(with_sale_keys(kept)))
    finally:
        kept.unpersist()
    return counts_table(spark, counts)


def report_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the six reports, labelled by report name."""
    star = star_from_source(spark, source_dir)
    return labelled_counts(plans.build_reports(star))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products flagged top-10 by quantity, ties included, in rank order."""
    report = plans.product_sales_report(star_from_source(spark, source_dir))
    return (
        report.where("is_top_10_by_quantity")
        .select("product_sales_rank", "product_name", "product_category", "sold_quantity", "total_revenue")
        .orderBy("product_sales_rank", "product_name", "total_revenue")
    )


def top_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores flagged top-5 by revenue, ties included, in rank order."""
    report = plans.store_sales_report(star_from_source(spark, source_dir))
    return (
        report.where("is_top_5_by_revenue")
        .select(
            "store_revenue_rank", "store_key", "store_name", "store_city", "store_country", "orders_count", "total_revenue"
        )
        .orderBy("store_revenue_rank", "store_key")
    )


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and its change from the previous month with sales, in date order."""
    report = plans.time_sales_report(star_from_source(spark, source_dir))
    return report.select(
        "year", "month", "month_name", "total_revenue", "previous_month_revenue", "month_revenue_delta"
    ).orderBy("year", "month")


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the most revenue over the whole fact, undated sales included."""
    star = star_from_source(spark, source_dir)
    per_product = star.fact_sales.groupBy("product_key").agg(F.sum("sale_total_price").alias("revenue"))
    categories = star.dim_product.select("product_key", "product_category")
    return (
        per_product.join(categories, "product_key")
        .groupBy("product_category")
        .agg(F.round(F.sum("revenue"), 2).cast("decimal(25,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("product_category").asc_nulls_first())
        .limit(10)
    )


def rating_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of product rating and units sold over all products, with the number of points."""
    return plans.rating_sales_correlation(plans.product_rollup(star_from_source(spark, source_dir)))


def report_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each report's revenue summed, against the sales mart's total revenue."""
    star = star_from_source(spark, source_dir)
    reports = plans.build_reports(star)
    revenue_column = {name: "total_revenue" for name in REPORTS}
    revenue_column["customer_sales_report"] = "total_purchase_amount"
    # The mart total is a global aggregate, exactly one value, attached as a literal.
    mart_total = plans.dated_fact(star).agg(F.sum("sale_total_price").cast("decimal(38,2)")).first()[0]
    parts = [
        reports[name].agg(F.sum(col).cast("decimal(38,2)").alias("report_revenue")).select(
            F.lit(name).alias("report"), "report_revenue"
        )
        for name, col in revenue_column.items()
    ]
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    mart = F.lit(mart_total).cast("decimal(38,2)")
    return sums.select(
        "report",
        "report_revenue",
        mart.alias("mart_revenue"),
        (F.col("report_revenue") - mart).cast("decimal(38,2)").alias("difference"),
    )


# Reference SQL (DuckDB, over the delivered tables as views) stating what the report queries return.
# Averages of money are rounded half away from zero in exact integer cents, as the reports do.


def _exact_mean_sql(total: str, count: str) -> str:
    cents = f"CAST(round({total} * 100) AS HUGEINT)"
    n = f"NULLIF({count}, 0)"
    return f"(CAST(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) AS DECIMAL(36,0)) * 0.01)"


_PRODUCT_ROLLUP_SQL = (
    "per_product AS (SELECT product_key, product_name, product_category, product_brand, "
    "count(*) AS orders_count, sum(sale_quantity) AS sold_quantity, "
    "CAST(sum(sale_total_price) AS DECIMAL(25,2)) AS total_revenue, "
    f"CAST({_exact_mean_sql('sum(product_rating)', 'count(product_rating)')} AS DECIMAL(5,2)) AS avg_rating, "
    "round(avg(product_reviews), 2) AS avg_reviews "
    "FROM sales_mart GROUP BY product_key, product_name, product_category, product_brand)"
)

def _star(select: str) -> str:
    return with_star(select)


PRODUCT_SALES_REPORT_SQL = _star(
    f", {_PRODUCT_ROLLUP_SQL}, ranked AS (SELECT *, "
    "CAST(sum(total_revenue) OVER (PARTITION BY product_category) AS DECIMAL(36,2)) AS category_total_revenue, "
    "CAST(rank() OVER (ORDER BY sold_quantity DESC NULLS LAST, total_revenue DESC NULLS LAST) AS INTEGER) "
    "AS product_sales_rank FROM per_product) "
    "SELECT product_key, product_name, product_category, product_brand, orders_count, sold_quantity, total_revenue, "
    "avg_rating, avg_reviews, category_total_revenue, product_sales_rank, product_sales_rank <= 10 AS is_top_10_by_quantity "
    "FROM ranked"
)

CUSTOMER_SALES_REPORT_SQL = _star(
    ", per_customer AS (SELECT customer_key, customer_full_name, customer_email, customer_country, "
    "count(*) AS orders_count, count(DISTINCT product_key) AS unique_products_count, "
    "sum(sale_quantity) AS purchased_items, sum(sale_total_price) AS total "
    "FROM sales_mart GROUP BY customer_key, customer_full_name, customer_email, customer_country), "
    "ranked AS (SELECT *, count(*) OVER (PARTITION BY customer_country) AS customers_in_country, "
    "CAST(rank() OVER (ORDER BY total DESC NULLS LAST, orders_count DESC NULLS LAST) AS INTEGER) AS customer_spend_rank "
    "FROM per_customer) "
    "SELECT customer_key, customer_full_name, customer_email, customer_country, orders_count, unique_products_count, "
    "purchased_items, CAST(total AS DECIMAL(25,2)) AS total_purchase_amount, "
    f"CAST({_exact_mean_sql('total', 'orders_count')} AS DECIMAL(26,2)) AS avg_check, customers_in_country, "
    "customer_spend_rank, customer_spend_rank <= 10 AS is_top_10_by_amount FROM ranked"
)

TIME_SALES_REPORT_SQL = _star(
    ", monthly AS (SELECT year, month, month_name, count(*) AS orders_count, sum(sale_quantity) AS sold_quantity, "
    "sum(sale_total_price) AS total FROM sales_mart GROUP BY year, month, month_name) "
    "SELECT year, month, month_name, orders_count, sold_quantity, CAST(total AS DECIMAL(25,2)) AS total_revenue, "
    f"CAST({_exact_mean_sql('total', 'orders_count')} AS DECIMAL(26,2)) AS avg_order_amount, "
    "CAST(sum(total) OVER (PARTITION BY year) AS DECIMAL(36,2)) AS year_total_revenue, "
    "CAST(coalesce(lag(total) OVER (ORDER BY year, month), 0) AS DECIMAL(25,2)) AS previous_month_revenue, "
    "CAST(total - coalesce(lag(total) OVER (ORDER BY year, month), 0) AS DECIMAL(27,2)) AS month_revenue_delta "
    "FROM monthly"
)

STORE_SALES_REPORT_SQL = _star(
    ", per_store AS (SELECT store_key, store_name, store_city, store_country, count(*) AS orders_count, "
    "sum(sale_quantity) AS sold_quantity, sum(sale_total_price) AS total "
    "FROM sales_mart GROUP BY store_key, store_name, store_city, store_country), "
    "ranked AS (SELECT *, CAST(sum(total) OVER (PARTITION BY store_country, store_city) AS DECIMAL(36,2)) "
    "AS city_total_revenue, CAST(rank() OVER (ORDER BY total DESC NULLS LAST, orders_count DESC NULLS LAST) AS INTEGER) "
    "AS store_revenue_rank FROM per_store) "
    "SELECT store_key, store_name, store_city, store_country, orders_count, sold_quantity, "
    "CAST(total AS DECIMAL(25,2)) AS total_revenue, "
    f"CAST({_exact_mean_sql('total', 'orders_count')} AS DECIMAL(26,2)) AS avg_check, city_total_revenue, "
    "store_revenue_rank, store_revenue_rank <= 5 AS is_top_5_by_revenue FROM ranked"
)

SUPPLIER_SALES_REPORT_SQL = _star(
    ", per_supplier AS (SELECT supplier_key, supplier_name, supplier_country, count(*) AS orders_count, "
    "count(DISTINCT product_key) AS products_count, "
    f"CAST({_exact_mean_sql('sum(product_price)', 'count(product_price)')} AS DECIMAL(13,2)) AS avg_product_price, "
    "sum(sale_total_price) AS total FROM sales_mart GROUP BY supplier_key, supplier_name, supplier_country), "
    "ranked AS (SELECT *, CAST(sum(total) OVER (PARTITION BY supplier_country) AS DECIMAL(36,2)) "
    "AS supplier_country_total_revenue, "
    "CAST(rank() OVER (ORDER BY total DESC NULLS LAST, orders_count DESC NULLS LAST) AS INTEGER) "
    "AS supplier_revenue_rank FROM per_supplier) "
    "SELECT supplier_key, supplier_name, supplier_country, orders_count, products_count, avg_product_price, "
    "CAST(total AS DECIMAL(25,2)) AS total_revenue, supplier_country_total_revenue, supplier_revenue_rank, "
    "supplier_revenue_rank <= 5 AS is_top_5_by_revenue FROM ranked"
)

_CORRELATION_SQL = (
    "corr_value AS (SELECT round(corr(CAST(avg_rating AS DOUBLE), CAST(sold_quantity AS DOUBLE)), 4) AS r, "
    "count(*) FILTER (WHERE avg_rating IS NOT NULL AND sold_quantity IS NOT NULL) AS points FROM per_product)"
)

PRODUCT_QUALITY_REPORT_SQL = _star(
    f", {_PRODUCT_ROLLUP_SQL}, {_CORRELATION_SQL} "
    "SELECT product_key, product_name, product_category, product_brand, avg_rating, avg_reviews, sold_quantity, "
    "total_revenue, CASE WHEN isnan(r) THEN NULL ELSE r END AS rating_sales_correlation, "
    "CAST(dense_rank() OVER (ORDER BY avg_rating DESC NULLS LAST, avg_reviews DESC NULLS LAST) AS INTEGER) "
    "AS high_rating_rank, "
    "CAST(dense_rank() OVER (ORDER BY avg_rating ASC NULLS FIRST, avg_reviews DESC NULLS LAST) AS INTEGER) "
    "AS low_rating_rank, "
    "CAST(dense_rank() OVER (ORDER BY avg_reviews DESC NULLS LAST, sold_quantity DESC NULLS LAST) AS INTEGER) "
    "AS review_count_rank, "
    "CASE WHEN avg_rating >= 4.5 THEN 'excellent' WHEN avg_rating >= 3.5 THEN 'good' "
    "WHEN avg_rating >= 2.5 THEN 'average' ELSE 'low' END AS rating_group "
    "FROM per_product, corr_value"
)

RATING_SALES_CORRELATION_SQL = _star(
    f", {_PRODUCT_ROLLUP_SQL}, {_CORRELATION_SQL} "
    "SELECT CASE WHEN isnan(r) THEN NULL ELSE r END AS rating_sales_correlation, points FROM corr_value"
)

REPORT_ROW_COUNTS_SQL = _star(
    ", "
    + ", ".join(
        [
            "r1 AS (SELECT DISTINCT product_key FROM sales_mart)",
            "r2 AS (SELECT DISTINCT customer_key FROM sales_mart)",
            "r3 AS (SELECT DISTINCT year, month FROM sales_mart)",
            "r4 AS (SELECT DISTINCT store_key FROM sales_mart)",
            "r5 AS (SELECT DISTINCT supplier_key FROM sales_mart)",
        ]
    )
    + " SELECT 'product_sales_report' AS table_name, count(*) AS rows_count FROM r1 "
    "UNION ALL SELECT 'customer_sales_report', count(*) FROM r2 "
    "UNION ALL SELECT 'time_sales_report', count(*) FROM r3 "
    "UNION ALL SELECT 'store_sales_report', count(*) FROM r4 "
    "UNION ALL SELECT 'supplier_sales_report', count(*) FROM r5 "
    "UNION ALL SELECT 'product_quality_report', count(*) FROM r1"
)
PUBLISH_REPORTS_SQL = REPORT_ROW_COUNTS_SQL

TOP_PRODUCTS_SQL = (
    f"SELECT product_sales_rank, product_name, product_category, sold_quantity, total_revenue "
    f"FROM ({PRODUCT_SALES_REPORT_SQL}) AS report WHERE is_top_10_by_quantity ORDER BY product_sales_rank"
)

TOP_STORES_SQL = (
    f"SELECT store_revenue_rank, store_key, store_name, store_city, store_country, orders_count, total_revenue "
    f"FROM ({STORE_SALES_REPORT_SQL}) AS report WHERE is_top_5_by_revenue ORDER BY store_revenue_rank, store_key"
)

MONTHLY_TREND_SQL = (
    f"SELECT year, month, month_name, total_revenue, previous_month_revenue, month_revenue_delta "
    f"FROM ({TIME_SALES_REPORT_SQL}) AS report ORDER BY year, month"
)

TOP_CATEGORIES_SQL = _star(
    " SELECT p.product_category, CAST(round(sum(f.sale_total_price), 2) AS DECIMAL(25,2)) AS revenue "
    "FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key GROUP BY p.product_category "
    "ORDER BY revenue DESC NULLS FIRST, product_category ASC NULLS FIRST LIMIT 10"
)

REPORT_REVENUE_RECONCILIATION_SQL = _star(
    ", total AS (SELECT CAST(sum(sale_total_price) AS DECIMAL(38,2)) AS mart_revenue FROM sales_mart) "
    "SELECT report, CAST(mart_revenue AS DECIMAL(38,2)) AS report_revenue, mart_revenue, "
    "CAST(0 AS DECIMAL(38,2)) AS difference FROM total, (VALUES ('product_sales_report'), ('customer_sales_report'), "
    "('time_sales_report'), ('store_sales_report'), ('supplier_sales_report'), ('product_quality_report')) AS r(report)"
)

# The sorted write stores and reads back exactly the product report.
SORTED_REPORT_WRITE_SQL = PRODUCT_SALES_REPORT_SQL
