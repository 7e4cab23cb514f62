"""Data-quality jobs over the delivered sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import mock_sales, star_from_source
from starmart.jobs.star import DIMENSION_SQL_COLUMNS, month_first_sql, with_star
from starmart.plans import quality
from starmart.plans.star import build_star, with_sale_keys


def parse_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct sale-date text with the date it reads as month-first (or NULL) and its row count."""
    return quality.parse_sale_dates(mock_sales(spark, source_dir))


def undated_sales_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, the rows whose sale date cannot be read, which every report leaves out."""
    return quality.undated_sales_by_file(mock_sales(spark, source_dir))


def price_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, rows whose stored total differs from unit price times quantity, and by how much."""
    return quality.price_total_mismatch(mock_sales(spark, source_dir))


def duplicate_sale_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids used more than once within a file, with their rows and distinct versions."""
    return quality.duplicate_sale_ids(mock_sales(spark, source_dir))


def dimension_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity keys whose rows disagree on attributes the dimension stores once."""
    return quality.dimension_conflicts(mock_sales(spark, source_dir))


def star_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the star schema's invariants."""
    raw = mock_sales(spark, source_dir)
    return quality.star_integrity_check(raw, build_star(with_sale_keys(raw)))


def product_expiry_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file, products sold on or after their expiry date, with the rows, units and revenue involved."""
    return quality.product_expiry_risk(star_from_source(spark, source_dir))


# Reference SQL (DuckDB, over the delivered tables as views) stating what the quality jobs return.

PARSE_SALE_DATES_SQL = (
    f"SELECT sale_date, {month_first_sql('sale_date')} AS sale_date_value, count(*) AS rows "
    "FROM mock_sales GROUP BY sale_date"
)

UNDATED_SALES_BY_FILE_SQL = (
    "SELECT source_file, count(*) FILTER (WHERE d IS NULL) AS undated_rows, "
    "CAST(sum(sale_total_price) FILTER (WHERE d IS NULL) AS DECIMAL(24,2)) AS undated_revenue, "
    "count(*) AS total_rows "
    f"FROM (SELECT *, {month_first_sql('sale_date')} AS d FROM mock_sales) AS t "
    "GROUP BY source_file HAVING count(*) FILTER (WHERE d IS NULL) > 0"
)

PRICE_TOTAL_MISMATCH_SQL = (
    "SELECT source_file, count(*) AS checked_rows, count(*) FILTER (WHERE diff <> 0) AS mismatched_rows, "
    "CAST(coalesce(sum(diff) FILTER (WHERE diff <> 0), 0) AS DECIMAL(38,2)) AS total_difference "
    "FROM (SELECT source_file, sale_total_price - product_price * sale_quantity AS diff FROM mock_sales "
    "WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL) AS t "
    "GROUP BY source_file"
)

DUPLICATE_SALE_IDS_SQL = (
    "SELECT source_file, id, sum(copies) AS rows, count(*) AS versions FROM ("
    "SELECT *, count(*) AS copies FROM mock_sales WHERE id IS NOT NULL GROUP BY ALL) AS v "
    "GROUP BY source_file, id HAVING sum(copies) > 1"
)


def _conflicts_sql(entity: str) -> str:
    attrs = [
        expr
        for name, expr in DIMENSION_SQL_COLUMNS[entity]
        if name != "source_file" and not name.endswith("_full_name")
    ]
    cols = ", ".join(f"{e} AS a{i}" for i, e in enumerate(attrs))
    group = ", ".join(f"a{i}" for i in range(len(attrs)))
    return (
        f"SELECT '{entity}' AS entity, entity_key, sum(copies) AS rows, count(*) AS versions FROM ("
        f"SELECT entity_key, count(*) AS copies FROM (SELECT {entity}_key AS entity_key, {cols} FROM keyed) AS p "
        f"GROUP BY entity_key, {group}) AS v GROUP BY entity_key HAVING count(*) > 1"
    )


DIMENSION_CONFLICTS_SQL = with_star(
    " UNION ALL ".join(_conflicts_sql(e) for e in ("customer", "seller", "product", "store", "supplier"))
)

_DIMS = {
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_product": "product_key",
    "dim_store": "store_key",
    "dim_supplier": "supplier_key",
    "dim_date": "date_key",
}

STAR_INTEGRITY_CHECK_SQL = with_star(
    " UNION ALL ".join(
        ["SELECT 'fact_rows_minus_raw_rows' AS check_name, (SELECT count(*) FROM fact_sales) - "
         "(SELECT count(*) FROM mock_sales) AS violations"]
        + [
            f"SELECT 'duplicate_keys_{d}', (SELECT count(*) FROM {d}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {d}))"
            for d, k in _DIMS.items()
        ]
        + [
            f"SELECT 'unresolved_{k}', (SELECT count(*) FROM fact_sales f WHERE f.{k} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {d} x WHERE x.{k} = f.{k}))"
            for d, k in _DIMS.items()
        ]
        + ["SELECT 'undated_fact_rows', (SELECT count(*) FROM fact_sales WHERE date_key IS NULL)"]
    )
)

PRODUCT_EXPIRY_RISK_SQL = with_star(
    " SELECT f.source_file, f.product_key, p.product_name, p.product_expiry_date, count(*) AS expired_sales, "
    "sum(f.sale_quantity) AS expired_quantity, CAST(sum(f.sale_total_price) AS DECIMAL(24,2)) AS expired_revenue, "
    "min(d.date_value) AS first_expired_sale_date, max(d.date_value) AS last_expired_sale_date, "
    "CAST(max(d.date_value) - p.product_expiry_date AS INTEGER) AS max_days_past_expiry "
    "FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_product p ON p.product_key = f.product_key "
    "WHERE d.date_value >= p.product_expiry_date "
    "GROUP BY f.source_file, f.product_key, p.product_name, p.product_expiry_date"
)
