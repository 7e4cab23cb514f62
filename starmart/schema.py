"""Schemas of the sales record, the raw table and the star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 fields of a delivered sales file, in file order, with their loaded types.
# The three date fields are month-first text in the file.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", T.DecimalType(12, 2)),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.StringType()),
    ("sale_customer_id", T.IntegerType()),
    ("sale_seller_id", T.IntegerType()),
    ("sale_product_id", T.IntegerType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", T.DecimalType(14, 2)),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", T.DecimalType(12, 2)),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.DecimalType(4, 2)),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.StringType()),
    ("product_expiry_date", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

DATE_FIELDS = ("sale_date", "product_release_date", "product_expiry_date")

SALES_COLUMNS = [name for name, _ in SALES_FIELDS]

# The sales record as delivered: 50 fields with dates still text.
SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_FIELDS])

# A flat sales row with its lineage, as the delivered files are kept (dates as text).
FLAT_SALES_SCHEMA = T.StructType(SALES_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])

# The raw table: the flat row with its three dates typed.
RAW_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name in DATE_FIELDS else f.dataType, True)
        for f in FLAT_SALES_SCHEMA.fields
    ]
)


def ddl(schema: T.StructType) -> str:
    """DDL text of a schema, for readers that take a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
