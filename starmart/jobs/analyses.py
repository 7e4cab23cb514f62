"""Jobs for analyses over the delivered sales: subtotals, products bought together, prices over time, restated months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import mock_sales, sale_files, star_from_source
from starmart.jobs.star import month_first_sql, with_star
from starmart.operators.profile import profile_columns
from starmart.plans import analyses
from starmart.schema import RAW_SCHEMA


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by store country, product category and year, with all subtotals."""
    return analyses.sales_cube(star_from_source(spark, source_dir))


def also_bought_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product name, the five others that most of its buyers also bought."""
    return analyses.also_bought_products(star_from_source(spark, source_dir))


def previous_price_of_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated sale with the last earlier price of its product name."""
    return analyses.previous_price_of_sale(star_from_source(spark, source_dir))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each sales month's revenue grew as its files arrived."""
    return analyses.revenue_restatement(mock_sales(spark, source_dir), sale_files(spark, source_dir))


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, distinct, extreme and most frequent values of every raw sales column."""
    return profile_columns(mock_sales(spark, source_dir))


# Reference SQL (DuckDB, over the delivered tables as views) stating what the analyses return.

SALES_CUBE_SQL = with_star(
    "SELECT store_country, product_category, year, grouping(store_country) = 1 AS all_countries, "
    "grouping(product_category) = 1 AS all_categories, grouping(year) = 1 AS all_years, count(*) AS orders_count, "
    "count(DISTINCT customer_key) AS customers, sum(sale_quantity) AS sold_quantity, "
    "CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS total_revenue FROM sales_mart GROUP BY CUBE (store_country, product_category, year)"
)

ALSO_BOUGHT_PRODUCTS_SQL = with_star(
    ", b AS (SELECT DISTINCT customer_key, product_name FROM sales_mart WHERE product_name IS NOT NULL), "
    "n AS (SELECT product_name, count(*) AS buyers FROM b GROUP BY 1), "
    "p AS (SELECT x.product_name, y.product_name AS also_bought, count(*) AS common_customers FROM b x JOIN b y USING (customer_key) "
    "WHERE x.product_name <> y.product_name GROUP BY 1, 2), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_name ORDER BY common_customers DESC, also_bought) AS INTEGER) AS also_bought_rank FROM p) "
    "SELECT product_name, also_bought, also_bought_rank, common_customers, common_customers / buyers AS customer_share "
    "FROM r JOIN n USING (product_name) WHERE also_bought_rank <= 5"
)

PREVIOUS_PRICE_OF_SALE_SQL = with_star(
    ", s AS (SELECT sale_key, date_key, product_name, product_price FROM sales_mart WHERE product_name IS NOT NULL AND product_price IS NOT NULL), "
    "d AS (SELECT DISTINCT product_name, date_key FROM s), "
    "e AS (SELECT d.product_name, d.date_key, max(s.date_key) AS previous_date_key FROM d JOIN s ON s.product_name = d.product_name AND s.date_key < d.date_key GROUP BY 1, 2), "
    "p AS (SELECT e.*, max(s.product_price) AS previous_price FROM e JOIN s ON s.product_name = e.product_name AND s.date_key = e.previous_date_key GROUP BY ALL) "
    "SELECT s.sale_key, s.date_key, s.product_name, s.product_price, p.previous_date_key, p.previous_price, "
    "s.product_price - p.previous_price AS price_change FROM s LEFT JOIN p ON p.product_name = s.product_name AND p.date_key = s.date_key"
)

REVENUE_RESTATEMENT_SQL = (
    "WITH a AS (SELECT file_name AS source_file, CAST(date_trunc('month', timezone('UTC', min(delivered_at))) AS DATE) AS arrival_month FROM sale_files GROUP BY 1), "
    f"s AS (SELECT source_file, sale_total_price, {month_first_sql('sale_date')} AS d FROM mock_sales), "
    "g AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, arrival_month, count(*) AS orders_count, "
    "CAST(sum(sale_total_price) AS DECIMAL(24,2)) AS revenue_added FROM s JOIN a USING (source_file) WHERE d IS NOT NULL GROUP BY 1, 2, 3), "
    "t AS (SELECT *, CAST(sum(revenue_added) OVER (PARTITION BY year, month ORDER BY arrival_month) AS DECIMAL(34,2)) AS revenue_to_date, "
    "sum(revenue_added) OVER (PARTITION BY year, month) AS final FROM g) "
    "SELECT year, month, arrival_month, orders_count, revenue_added, revenue_to_date, "
    "CAST(revenue_to_date AS DOUBLE) / CAST(nullif(final, 0) AS DOUBLE) AS share_of_final FROM t"
)

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, {i} AS position, count(*) - count({f.name}) AS null_rows, count(DISTINCT {f.name}) AS distinct_values, "
    f"CAST(min({f.name}) AS VARCHAR) AS min_value, CAST(max({f.name}) AS VARCHAR) AS max_value, "
    f"(SELECT CAST({f.name} AS VARCHAR) FROM mock_sales WHERE {f.name} IS NOT NULL GROUP BY {f.name} ORDER BY count(*) DESC, {f.name} LIMIT 1) AS top_value, "
    f"coalesce((SELECT count(*) FROM mock_sales WHERE {f.name} IS NOT NULL GROUP BY {f.name} ORDER BY count(*) DESC LIMIT 1), 0) AS top_rows FROM mock_sales"
    for i, f in enumerate(RAW_SCHEMA.fields, 1)
)
