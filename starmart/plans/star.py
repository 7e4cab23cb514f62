"""Star schema: surrogate keys, five entity dimensions, the date dimension and the sales fact.

Identity is per file: every entity key includes the file name, so the same source id in two
files is two entities. Dimensions keep one whole source row per key, chosen by value (smallest
id, then smallest output columns, NULL smallest), so they never depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar_parts, date_key, full_name, hash_key, parse_month_first_date
from starmart.operators.dedup import keep_first_by_key

# Parts of each surrogate key, in hashing order.
KEY_PARTS: dict[str, list[str]] = {
    "sale_key": ["source_file", "id"],
    "customer_key": ["source_file", "sale_customer_id"],
    "seller_key": ["source_file", "sale_seller_id"],
    "product_key": ["source_file", "sale_product_id"],
    "store_key": ["source_file", "store_name", "store_email", "store_phone"],
    "supplier_key": ["source_file", "supplier_name", "supplier_email", "supplier_phone"],
}

ENTITY_KEYS = ["customer_key", "seller_key", "product_key", "store_key", "supplier_key"]

STAR_TABLES = ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date", "fact_sales"]


def typed_sale_date(raw: DataFrame) -> F.Column:
    """The sale date as a date, whether the raw rows carry it as text or already typed."""
    if raw.schema["sale_date"].dataType.simpleString() == "date":
        return F.col("sale_date")
    return parse_month_first_date("sale_date")


def _typed_date(raw: DataFrame, name: str) -> F.Column:
    if raw.schema[name].dataType.simpleString() == "date":
        return F.col(name)
    return parse_month_first_date(name)


def with_sale_keys(raw: DataFrame) -> DataFrame:
    """Adds the six hash keys and date_key to every sale row; no row is dropped or merged."""
    keys = {name: hash_key(*parts) for name, parts in KEY_PARTS.items()}
    keys["date_key"] = date_key(typed_sale_date(raw))
    return raw.withColumns(keys)


# Dimension column lists, in output order: (output name, source expression).
def _customer_columns():
    return [
        ("customer_source_id", F.col("sale_customer_id")),
        ("customer_first_name", F.col("customer_first_name")),
        ("customer_last_name", F.col("customer_last_name")),
        ("customer_full_name", full_name("customer_first_name", "customer_last_name")),
        ("customer_age", F.col("customer_age")),
        ("customer_email", F.col("customer_email")),
        ("customer_country", F.col("customer_country")),
        ("customer_postal_code", F.col("customer_postal_code")),
        ("customer_pet_type", F.col("customer_pet_type")),
        ("customer_pet_name", F.col("customer_pet_name")),
        ("customer_pet_breed", F.col("customer_pet_breed")),
        ("source_file", F.col("source_file")),
    ]


def _seller_columns():
    return [
        ("seller_source_id", F.col("sale_seller_id")),
        ("seller_first_name", F.col("seller_first_name")),
        ("seller_last_name", F.col("seller_last_name")),
        ("seller_full_name", full_name("seller_first_name", "seller_last_name")),
        ("seller_email", F.col("seller_email")),
        ("seller_country", F.col("seller_country")),
        ("seller_postal_code", F.col("seller_postal_code")),
        ("source_file", F.col("source_file")),
    ]


def _product_columns(raw: DataFrame):
    return [
        ("product_source_id", F.col("sale_product_id")),
        ("product_name", F.col("product_name")),
        ("product_category", F.col("product_category")),
        ("pet_category", F.col("pet_category")),
        ("product_price", F.col("product_price")),
        ("product_stock_quantity", F.col("product_quantity")),
        ("product_weight", F.col("product_weight")),
        ("product_color", F.col("product_color")),
        ("product_size", F.col("product_size")),
        ("product_brand", F.col("product_brand")),
        ("product_material", F.col("product_material")),
        ("product_description", F.col("product_description")),
        ("product_rating", F.col("product_rating")),
        ("product_reviews", F.col("product_reviews")),
        ("product_release_date", _typed_date(raw, "product_release_date")),
        ("product_expiry_date", _typed_date(raw, "product_expiry_date")),
        ("source_file", F.col("source_file")),
    ]


def _store_columns():
    names = ["store_name", "store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"]
    return [(n, F.col(n)) for n in names] + [("source_file", F.col("source_file"))]


def _supplier_columns():
    names = [
        "supplier_name",
        "supplier_contact",
        "supplier_email",
        "supplier_phone",
        "supplier_address",
        "supplier_city",
        "supplier_country",
    ]
    return [(n, F.col(n)) for n in names] + [("source_file", F.col("source_file"))]


def dimension_columns(entity: str, raw: DataFrame) -> list[tuple[str, F.Column]]:
    """Output columns (after the key) of an entity dimension, with their source expressions."""
    if entity == "customer":
        return _customer_columns()
    if entity == "seller":
        return _seller_columns()
    if entity == "product":
        return _product_columns(raw)
    if entity == "store":
        return _store_columns()
    if entity == "supplier":
        return _supplier_columns()
    raise ValueError(f"unknown entity {entity!r}")


def entity_dimension(keyed: DataFrame, entity: str) -> DataFrame:
    """One row per entity key: the source row with the smallest id, then smallest attributes."""
    key = f"{entity}_key"
    cols = dimension_columns(entity, keyed)
    projected = keyed.select(key, F.col("id").alias("_id"), *[expr.alias(name) for name, expr in cols])
    return keep_first_by_key(projected, key, ["_id"], [name for name, _ in cols])


def dim_date(keyed: DataFrame) -> DataFrame:
    """Calendar attributes of every sale date that occurs; undated sales add one all-NULL row."""
    dates = keyed.select(typed_sale_date(keyed).alias("d")).distinct()
    return dates.select(date_key("d").alias("date_key"), *calendar_parts("d"))


def fact_sales(keyed: DataFrame) -> DataFrame:
    """One row per raw row, keys and measures only; no filtering or deduplication."""
    return keyed.select(
        "sale_key",
        "date_key",
        "customer_key",
        "seller_key",
        "product_key",
        "store_key",
        "supplier_key",
        F.col("id").alias("source_row_id"),
        "sale_quantity",
        "sale_total_price",
        "source_file",
    )


@dataclass
class Star:
    """The seven star tables."""

    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def without_sellers(raw: DataFrame) -> DataFrame:
    """raw with NULL for all that describes sellers, whom no report shows, so that it is never read."""
    sellers = {n: F.lit(None).cast(t) for n, t in raw.dtypes if n.startswith("seller_")}
    return raw.withColumns(sellers)


def build_star(keyed: DataFrame) -> Star:
    """All seven star tables from keyed raw rows (see with_sale_keys)."""
    return Star(
        dim_customer=entity_dimension(keyed, "customer"),
        dim_seller=entity_dimension(keyed, "seller"),
        dim_product=entity_dimension(keyed, "product"),
        dim_store=entity_dimension(keyed, "store"),
        dim_supplier=entity_dimension(keyed, "supplier"),
        dim_date=dim_date(keyed),
        fact_sales=fact_sales(keyed),
    )
