"""Jobs that build and publish the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import keyed_sales, log, mock_sales, star_from_source
from starmart.operators.audit import counts_table, labelled_counts
from starmart.plans import mart as mart_plan
from starmart.plans.outputs import conform_to
from starmart.plans.star import STAR_TABLES, Star, build_star, with_sale_keys
from starmart.session import run_together
from starmart.sources.tables import Warehouse


def publish_star(spark: SparkSession, raw: DataFrame, warehouse: Warehouse | None = None) -> dict[str, int]:
    """Replaces the seven star tables in the dwh layer from raw rows; returns rows written.

    Each table reads the columns it needs from raw and makes only its own hash keys. From a stored table that
    costs less than keeping all columns of all rows, which soon outgrow the memory.
    """
    wh = warehouse or Warehouse(spark)
    tables = build_star(with_sale_keys(raw)).tables()
    counts = run_together(spark, {f"dwh.{n}": partial(wh.write, conform_to(df, n), "dwh", n) for n, df in tables.items()})
    for name, rows in counts.items():
        log.info("saved %d rows into %s", rows, name)
    return counts


def read_star(warehouse: Warehouse) -> Star:
    return Star(**{name: warehouse.table("dwh", name) for name in STAR_TABLES})


def _publish_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    star = star_from_source(spark, source_dir)
    wh = Warehouse(spark)
    rows = wh.write(conform_to(getattr(star, name), name), "dwh", name)
    log.info("saved %d rows into dwh.%s", rows, name)
    return wh.table("dwh", name)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one row per (file, customer id), replaced in dwh.dim_customer."""
    return _publish_one(spark, source_dir, "dim_customer")


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension: one row per (file, seller id), replaced in dwh.dim_seller."""
    return _publish_one(spark, source_dir, "dim_seller")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: one row per (file, product id), replaced in dwh.dim_product."""
    return _publish_one(spark, source_dir, "dim_product")


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension: one row per (file, name, e-mail, phone), replaced in dwh.dim_store."""
    return _publish_one(spark, source_dir, "dim_store")


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension: one row per (file, name, e-mail, phone), replaced in dwh.dim_supplier."""
    return _publish_one(spark, source_dir, "dim_supplier")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension of the sale dates that occur, replaced in dwh.dim_date."""
    return _publish_one(spark, source_dir, "dim_date")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact, one row per raw row, replaced in dwh.fact_sales."""
    return _publish_one(spark, source_dir, "fact_sales")


def sale_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw sale row with its file, id and the star's surrogate keys."""
    return keyed_sales(spark, source_dir).select(
        "source_file",
        "id",
        "sale_key",
        "customer_key",
        "seller_key",
        "product_key",
        "store_key",
        "supplier_key",
        "date_key",
    )


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated fact rows with their dimension attributes."""
    return mart_plan.sales_mart(star_from_source(spark, source_dir))


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces the seven star tables from one read of the raw rows and reports their row counts."""
    kept = mock_sales(spark, source_dir).persist()
    try:
        return counts_table(spark, publish_star(spark, kept))
    finally:
        kept.unpersist()


def star_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven star tables, labelled dwh.<table>."""
    star = star_from_source(spark, source_dir)
    return labelled_counts({f"dwh.{n}": df for n, df in star.tables().items()})


def raw_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw sales table, repeated and invalid rows included."""
    return mock_sales(spark, source_dir).agg(F.count(F.lit(1)).alias("raw_rows"))


# Reference SQL (DuckDB, over the delivered tables as views) stating what the star queries return.
# Used by the tests to check the Spark jobs; the jobs never run it.

MONTH_FIRST_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)


def month_first_sql(column: str) -> str:
    """DuckDB expression reading month-first M/d/yyyy text as a date, NULL otherwise."""
    return MONTH_FIRST_SQL.format(c=column)


KEYED_SALES_SQL = f"""keyed AS (
  SELECT *,
    sha256(concat_ws('|', source_file, CAST(id AS VARCHAR))) AS sale_key,
    sha256(concat_ws('|', source_file, CAST(sale_customer_id AS VARCHAR))) AS customer_key,
    sha256(concat_ws('|', source_file, CAST(sale_seller_id AS VARCHAR))) AS seller_key,
    sha256(concat_ws('|', source_file, CAST(sale_product_id AS VARCHAR))) AS product_key,
    sha256(concat_ws('|', source_file, store_name, store_email, store_phone)) AS store_key,
    sha256(concat_ws('|', source_file, supplier_name, supplier_email, supplier_phone)) AS supplier_key,
    CAST(strftime(sale_day, '%Y%m%d') AS INTEGER) AS date_key
  FROM (SELECT *, {month_first_sql('sale_date')} AS sale_day FROM mock_sales) AS typed
)"""

# Dimension columns after the key: (output name, DuckDB expression over keyed rows).
DIMENSION_SQL_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "customer": [
        ("customer_source_id", "sale_customer_id"),
        ("customer_first_name", "customer_first_name"),
        ("customer_last_name", "customer_last_name"),
        ("customer_full_name", "concat_ws(' ', customer_first_name, customer_last_name)"),
        ("customer_age", "customer_age"),
        ("customer_email", "customer_email"),
        ("customer_country", "customer_country"),
        ("customer_postal_code", "customer_postal_code"),
        ("customer_pet_type", "customer_pet_type"),
        ("customer_pet_name", "customer_pet_name"),
        ("customer_pet_breed", "customer_pet_breed"),
        ("source_file", "source_file"),
    ],
    "seller": [
        ("seller_source_id", "sale_seller_id"),
        ("seller_first_name", "seller_first_name"),
        ("seller_last_name", "seller_last_name"),
        ("seller_full_name", "concat_ws(' ', seller_first_name, seller_last_name)"),
        ("seller_email", "seller_email"),
        ("seller_country", "seller_country"),
        ("seller_postal_code", "seller_postal_code"),
        ("source_file", "source_file"),
    ],
    "product": [
        ("product_source_id", "sale_product_id"),
        ("product_name", "product_name"),
        ("product_category", "product_category"),
        ("pet_category", "pet_category"),
        ("product_price", "product_price"),
        ("product_stock_quantity", "product_quantity"),
        ("product_weight", "product_weight"),
        ("product_color", "product_color"),
        ("product_size", "product_size"),
        ("product_brand", "product_brand"),
        ("product_material", "product_material"),
        ("product_description", "product_description"),
        ("product_rating", "product_rating"),
        ("product_reviews", "product_reviews"),
        ("product_release_date", month_first_sql("product_release_date")),
        ("product_expiry_date", month_first_sql("product_expiry_date")),
        ("source_file", "source_file"),
    ],
    "store": [
        (n, n)
        for n in [
            "store_name",
            "store_location",
            "store_city",
            "store_state",
            "store_country",
            "store_phone",
            "store_email",
            "source_file",
        ]
    ],
    "supplier": [
        (n, n)
        for n in [
            "supplier_name",
            "supplier_contact",
            "supplier_email",
            "supplier_phone",
            "supplier_address",
            "supplier_city",
            "supplier_country",
            "source_file",
        ]
    ],
}


def dimension_sql(entity: str) -> str:
    """DuckDB CTE of an entity dimension: the smallest row per key by id, then by output columns."""
    key = f"{entity}_key"
    cols = DIMENSION_SQL_COLUMNS[entity]
    projected = ", ".join(f"{expr} AS {name}" for name, expr in cols)
    names = ", ".join(name for name, _ in cols)
    order = ", ".join(["row_id NULLS FIRST"] + [f"{name} NULLS FIRST" for name, _ in cols])
    return (
        f"dim_{entity} AS (SELECT {key}, {names} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM ("
        f"SELECT {key}, id AS row_id, {projected} FROM keyed) AS p) AS r WHERE rn = 1)"
    )


STAR_SQL_CTES = ",\n".join(
    [KEYED_SALES_SQL]
    + [dimension_sql(e) for e in ("customer", "seller", "product", "store", "supplier")]
    + [
        "dim_date AS (SELECT DISTINCT date_key, sale_day AS date_value, CAST(year(sale_day) AS INTEGER) AS year, "
        "CAST(quarter(sale_day) AS INTEGER) AS quarter, CAST(month(sale_day) AS INTEGER) AS month, "
        "strftime(sale_day, '%B') AS month_name, CAST(day(sale_day) AS INTEGER) AS day FROM keyed)",
        "fact_sales AS (SELECT sale_key, date_key, customer_key, seller_key, product_key, store_key, supplier_key, "
        "id AS source_row_id, sale_quantity, sale_total_price, source_file FROM keyed)",
        "sales_mart AS (SELECT f.sale_key, f.date_key, f.product_key, f.customer_key, f.store_key, f.supplier_key, "
        "f.sale_quantity, f.sale_total_price, p.product_name, p.product_category, p.product_brand, p.product_price, "
        "p.product_rating, p.product_reviews, c.customer_full_name, c.customer_email, c.customer_country, "
        "s.store_name, s.store_city, s.store_country, su.supplier_name, su.supplier_country, d.year, d.month, "
        "d.month_name FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key "
        "JOIN dim_customer c ON c.customer_key = f.customer_key JOIN dim_store s ON s.store_key = f.store_key "
        "JOIN dim_supplier su ON su.supplier_key = f.supplier_key JOIN dim_date d ON d.date_key = f.date_key)",
    ]
)


def with_star(select: str) -> str:
    """A full DuckDB query: the star CTEs followed by a final SELECT."""
    return f"WITH {STAR_SQL_CTES}\n{select}"


SALE_KEYS_SQL = with_star(
    "SELECT source_file, id, sale_key, customer_key, seller_key, product_key, store_key, supplier_key, date_key FROM keyed"
)
DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
DIM_SELLER_SQL = with_star("SELECT * FROM dim_seller")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
DIM_STORE_SQL = with_star("SELECT * FROM dim_store")
DIM_SUPPLIER_SQL = with_star("SELECT * FROM dim_supplier")
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")
SALES_MART_SQL = with_star("SELECT * FROM sales_mart")
STAR_ROW_COUNTS_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT 'dwh.{t}' AS table_name, count(*) AS rows_count FROM {t}"
        for t in ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date", "fact_sales"]
    )
)
BUILD_STAR_SCHEMA_SQL = STAR_ROW_COUNTS_SQL
RAW_ROW_COUNT_SQL = "SELECT count(*) AS raw_rows FROM mock_sales"
