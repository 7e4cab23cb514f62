"""Jobs computing the further sales breakdowns from the delivered sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import mock_sales, star_from_source
from starmart.jobs.reports import _PRODUCT_ROLLUP_SQL, _exact_mean_sql
from starmart.jobs.star import month_first_sql, with_star
from starmart.plans import breakdowns
from starmart.plans.reports import product_rollup


def seller_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller sales with a revenue rank and a top-10 flag."""
    return breakdowns.seller_sales_report(star_from_source(spark, source_dir))


def country_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer country: customers, orders, revenue and a revenue rank."""
    return breakdowns.country_sales_summary(star_from_source(spark, source_dir))


def brand_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product brand: products, units, revenue, mean rating over sales and a revenue rank."""
    return breakdowns.brand_sales_report(star_from_source(spark, source_dir))


def product_sales_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product name across all files, with a quantity rank."""
    return breakdowns.product_sales_by_name(star_from_source(spark, source_dir))


def store_daily_sales_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per store name across all files."""
    return breakdowns.store_daily_sales_by_name(mock_sales(spark, source_dir))


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per product category with the change from its previous month with sales."""
    return breakdowns.category_monthly_revenue(star_from_source(spark, source_dir))


def store_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per store with the change from its previous month with sales."""
    return breakdowns.store_monthly_trend(star_from_source(spark, source_dir))


def quarterly_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly sales with each quarter's share of its year's revenue."""
    return breakdowns.quarterly_sales_report(star_from_source(spark, source_dir))


def customer_purchase_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last purchase date, active months, orders and span in days."""
    return breakdowns.customer_purchase_span(star_from_source(spark, source_dir))


def rating_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, orders, units and revenue per rating band and product category."""
    return breakdowns.rating_band_summary(product_rollup(star_from_source(spark, source_dir)))


def store_rank_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's revenue rank within every month with sales, and its change from the store's previous ranked month."""
    return breakdowns.store_rank_history(star_from_source(spark, source_dir))


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first-purchase month, the share of its customers who buy again in each later month."""
    return breakdowns.customer_retention_cohorts(star_from_source(spark, source_dir))


# Reference SQL (DuckDB, over the delivered tables as views) stating what the breakdown jobs return.

_RANK = "CAST(rank() OVER (ORDER BY {order}) AS INTEGER)"

SELLER_SALES_REPORT_SQL = with_star(
    ", per_seller AS (SELECT f.seller_key, s.seller_full_name, s.seller_country, count(*) AS orders_count, "
    "sum(sale_quantity) AS sold_quantity, CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue "
    "FROM fact_sales f JOIN dim_seller s ON s.seller_key = f.seller_key WHERE f.date_key IS NOT NULL "
    "GROUP BY f.seller_key, s.seller_full_name, s.seller_country), "
    "ranked AS (SELECT *, "
    + _RANK.format(order="total_revenue DESC NULLS LAST, orders_count DESC NULLS LAST")
    + " AS seller_revenue_rank FROM per_seller) "
    "SELECT *, seller_revenue_rank <= 10 AS is_top_10_by_revenue FROM ranked"
)

COUNTRY_SALES_SUMMARY_SQL = with_star(
    ", per_country AS (SELECT customer_country, count(DISTINCT customer_key) AS customers, count(*) AS orders_count, "
    "CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue FROM sales_mart GROUP BY customer_country) "
    "SELECT *, " + _RANK.format(order="total_revenue DESC NULLS LAST") + " AS country_revenue_rank FROM per_country"
)

BRAND_SALES_REPORT_SQL = with_star(
    ", per_brand AS (SELECT product_brand, count(DISTINCT product_key) AS products, sum(sale_quantity) AS sold_quantity, "
    "CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue, "
    f"CAST({_exact_mean_sql('sum(product_rating)', 'count(product_rating)')} AS DECIMAL(5,2)) AS avg_rating "
    "FROM sales_mart GROUP BY product_brand) "
    "SELECT product_brand, products, sold_quantity, total_revenue, avg_rating, "
    + _RANK.format(order="total_revenue DESC NULLS LAST")
    + " AS brand_revenue_rank FROM per_brand"
)

PRODUCT_SALES_BY_NAME_SQL = with_star(
    ", per_name AS (SELECT product_name, count(DISTINCT product_key) AS product_keys, count(*) AS orders_count, "
    "sum(sale_quantity) AS sold_quantity, CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue "
    "FROM sales_mart GROUP BY product_name) "
    "SELECT *, "
    + _RANK.format(order="sold_quantity DESC NULLS LAST, total_revenue DESC NULLS LAST")
    + " AS name_sales_rank FROM per_name"
)

STORE_DAILY_SALES_BY_NAME_SQL = (
    "SELECT store_name, d AS sale_date, count(*) AS orders_count, sum(sale_quantity) AS sold_quantity, "
    "CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue "
    f"FROM (SELECT *, {month_first_sql('sale_date')} AS d FROM mock_sales) AS t WHERE d IS NOT NULL "
    "GROUP BY store_name, d"
)

_CHANGE = (
    "CAST(coalesce(lag(total_revenue) OVER (PARTITION BY {p} ORDER BY year, month), 0) AS DECIMAL(24,2)) "
    "AS previous_month_revenue, "
    "CAST(total_revenue - coalesce(lag(total_revenue) OVER (PARTITION BY {p} ORDER BY year, month), 0) "
    "AS DECIMAL(25,2)) AS month_revenue_delta"
)

CATEGORY_MONTHLY_REVENUE_SQL = with_star(
    ", per_month AS (SELECT product_category, year, month, count(*) AS orders_count, "
    "CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue FROM sales_mart "
    "GROUP BY product_category, year, month) "
    "SELECT product_category, year, month, orders_count, total_revenue, "
    + _CHANGE.format(p="product_category")
    + " FROM per_month"
)

STORE_MONTHLY_TREND_SQL = with_star(
    ", per_month AS (SELECT store_key, store_name, year, month, count(*) AS orders_count, "
    "CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue FROM sales_mart "
    "GROUP BY store_key, store_name, year, month) "
    "SELECT store_key, store_name, year, month, orders_count, total_revenue, "
    + _CHANGE.format(p="store_key")
    + " FROM per_month"
)

QUARTERLY_SALES_REPORT_SQL = with_star(
    ", per_quarter AS (SELECT d.year, d.quarter, count(*) AS orders_count, sum(m.sale_quantity) AS sold_quantity, "
    "CAST(sum(m.sale_total_price) AS DECIMAL(24,2)) AS total_revenue FROM sales_mart m "
    "JOIN dim_date d ON d.date_key = m.date_key GROUP BY d.year, d.quarter), "
    "with_year AS (SELECT *, CAST(sum(total_revenue) OVER (PARTITION BY year) AS DECIMAL(34,2)) AS year_total_revenue "
    "FROM per_quarter) "
    "SELECT *, CASE WHEN year_total_revenue <> 0 THEN CAST(total_revenue AS DOUBLE) / CAST(year_total_revenue AS DOUBLE) "
    "END AS revenue_share FROM with_year"
)

CUSTOMER_PURCHASE_SPAN_SQL = with_star(
    " SELECT m.customer_key, min(d.date_value) AS first_sale_date, max(d.date_value) AS last_sale_date, "
    "count(DISTINCT (d.year, d.month)) AS active_months, count(*) AS orders_count, "
    "CAST(max(d.date_value) - min(d.date_value) AS INTEGER) AS span_days "
    "FROM sales_mart m JOIN dim_date d ON d.date_key = m.date_key GROUP BY m.customer_key"
)

RATING_BAND_SUMMARY_SQL = with_star(
    f", {_PRODUCT_ROLLUP_SQL} "
    "SELECT CASE WHEN avg_rating >= 4.5 THEN 'excellent' WHEN avg_rating >= 3.5 THEN 'good' "
    "WHEN avg_rating >= 2.5 THEN 'average' ELSE 'low' END AS rating_group, product_category, "
    "count(*) AS products, sum(orders_count) AS orders_count, sum(sold_quantity) AS sold_quantity, "
    "CAST(sum(total_revenue) AS DECIMAL(35,2)) AS total_revenue FROM per_product GROUP BY ALL"
)

STORE_RANK_HISTORY_SQL = with_star(
    ", per_month AS (SELECT store_key, store_name, year, month, count(*) AS orders_count, "
    "CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue FROM sales_mart "
    "GROUP BY store_key, store_name, year, month), "
    "ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY total_revenue DESC NULLS LAST, "
    "orders_count DESC) AS INTEGER) AS month_revenue_rank, "
    "CAST(count(*) OVER (PARTITION BY year, month) AS INTEGER) AS ranked_stores FROM per_month), "
    "with_previous AS (SELECT *, lag(month_revenue_rank) OVER (PARTITION BY store_key ORDER BY year, month) "
    "AS previous_month_rank FROM ranked) "
    "SELECT store_key, store_name, year, month, orders_count, total_revenue, month_revenue_rank, ranked_stores, "
    "previous_month_rank, CAST(previous_month_rank - month_revenue_rank AS INTEGER) AS rank_change FROM with_previous"
)

CUSTOMER_RETENTION_COHORTS_SQL = with_star(
    ", active AS (SELECT DISTINCT customer_key, year * 12 + month - 1 AS month_index FROM sales_mart), "
    "with_cohort AS (SELECT *, min(month_index) OVER (PARTITION BY customer_key) AS cohort_index FROM active), "
    "cells AS (SELECT cohort_index, month_index - cohort_index AS months_since_first, count(*) AS active_customers "
    "FROM with_cohort GROUP BY ALL) "
    "SELECT CAST(cohort_index // 12 AS INTEGER) AS cohort_year, CAST(cohort_index % 12 + 1 AS INTEGER) AS cohort_month, "
    "CAST(months_since_first AS INTEGER) AS months_since_first, active_customers, "
    "max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_index) AS cohort_customers, "
    "CAST(active_customers AS DOUBLE) / max(CASE WHEN months_since_first = 0 THEN active_customers END) "
    "OVER (PARTITION BY cohort_index) AS retention_share FROM cells"
)
