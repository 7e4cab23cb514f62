"""Column names and types of the published tables, in output order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUT_SCHEMAS: dict[str, str] = {
    "dim_customer": (
        "customer_key string, customer_source_id int, customer_first_name string, customer_last_name string, "
        "customer_full_name string, customer_age int, customer_email string, customer_country string, "
        "customer_postal_code string, customer_pet_type string, customer_pet_name string, "
        "customer_pet_breed string, source_file string"
    ),
    "dim_seller": (
        "seller_key string, seller_source_id int, seller_first_name string, seller_last_name string, "
        "seller_full_name string, seller_email string, seller_country string, seller_postal_code string, "
        "source_file string"
    ),
    "dim_product": (
        "product_key string, product_source_id int, product_name string, product_category string, "
        "pet_category string, product_price decimal(12,2), product_stock_quantity int, "
        "product_weight decimal(12,2), product_color string, product_size string, product_brand string, "
        "product_material string, product_description string, product_rating decimal(4,2), "
        "product_reviews int, product_release_date date, product_expiry_date date, source_file string"
    ),
    "dim_store": (
        "store_key string, store_name string, store_location string, store_city string, store_state string, "
        "store_country string, store_phone string, store_email string, source_file string"
    ),
    "dim_supplier": (
        "supplier_key string, supplier_name string, supplier_contact string, supplier_email string, "
        "supplier_phone string, supplier_address string, supplier_city string, supplier_country string, "
        "source_file string"
    ),
    "dim_date": "date_key int, date_value date, year int, quarter int, month int, month_name string, day int",
    "fact_sales": (
        "sale_key string, date_key int, customer_key string, seller_key string, product_key string, "
        "store_key string, supplier_key string, source_row_id int, sale_quantity int, "
        "sale_total_price decimal(14,2), source_file string"
    ),
    "sales_mart": (
        "sale_key string, date_key int, product_key string, customer_key string, store_key string, "
        "supplier_key string, sale_quantity int, sale_total_price decimal(14,2), product_name string, "
        "product_category string, product_brand string, product_price decimal(12,2), "
        "product_rating decimal(4,2), product_reviews int, customer_full_name string, customer_email string, "
        "customer_country string, store_name string, store_city string, store_country string, "
        "supplier_name string, supplier_country string, year int, month int, month_name string"
    ),
    "product_sales_report": (
        "product_key string, product_name string, product_category string, product_brand string, "
        "orders_count bigint, sold_quantity bigint, total_revenue decimal(25,2), avg_rating decimal(5,2), "
        "avg_reviews double, category_total_revenue decimal(36,2), product_sales_rank int, "
        "is_top_10_by_quantity boolean"
    ),
    "customer_sales_report": (
        "customer_key string, customer_full_name string, customer_email string, customer_country string, "
        "orders_count bigint, unique_products_count bigint, purchased_items bigint, "
        "total_purchase_amount decimal(25,2), avg_check decimal(26,2), customers_in_country bigint, "
        "customer_spend_rank int, is_top_10_by_amount boolean"
    ),
    "time_sales_report": (
        "year int, month int, month_name string, orders_count bigint, sold_quantity bigint, "
        "total_revenue decimal(25,2), avg_order_amount decimal(26,2), year_total_revenue decimal(36,2), "
        "previous_month_revenue decimal(25,2), month_revenue_delta decimal(27,2)"
    ),
    "store_sales_report": (
        "store_key string, store_name string, store_city string, store_country string, orders_count bigint, "
        "sold_quantity bigint, total_revenue decimal(25,2), avg_check decimal(26,2), "
        "city_total_revenue decimal(36,2), store_revenue_rank int, is_top_5_by_revenue boolean"
    ),
    "supplier_sales_report": (
        "supplier_key string, supplier_name string, supplier_country string, orders_count bigint, "
        "products_count bigint, avg_product_price decimal(13,2), total_revenue decimal(25,2), "
        "supplier_country_total_revenue decimal(36,2), supplier_revenue_rank int, is_top_5_by_revenue boolean"
    ),
    "product_quality_report": (
        "product_key string, product_name string, product_category string, product_brand string, "
        "avg_rating decimal(5,2), avg_reviews double, sold_quantity bigint, total_revenue decimal(25,2), "
        "rating_sales_correlation double, high_rating_rank int, low_rating_rank int, review_count_rank int, "
        "rating_group string"
    ),
}

# Storage order of each report.
REPORT_ORDER: dict[str, list[str]] = {
    "product_sales_report": ["product_sales_rank", "product_key"],
    "customer_sales_report": ["customer_spend_rank", "customer_key"],
    "time_sales_report": ["year", "month"],
    "store_sales_report": ["store_revenue_rank", "store_key"],
    "supplier_sales_report": ["supplier_revenue_rank", "supplier_key"],
    "product_quality_report": ["high_rating_rank", "product_key"],
}

REPORTS = list(REPORT_ORDER)


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """'a int, b decimal(5,2)' -> [('a', 'int'), ('b', 'decimal(5,2)')] (commas inside types kept)."""
    out, depth, token = [], 0, ""
    for ch in spec + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            name, dtype = token.strip().split(" ", 1)
            out.append((name, dtype.strip()))
            token = ""
        else:
            token += ch
    return out


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Selects the columns of spec in its order, cast to its types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in parse_columns(spec)])


def conform_to(df: DataFrame, table: str) -> DataFrame:
    return conform(df, OUTPUT_SCHEMAS[table])
