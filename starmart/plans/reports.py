"""The six analytic reports over the sales mart.

Each report is defined over sales-mart rows: dated fact rows carrying the attributes of their
dimension rows. Every mart attribute is a function of its entity key, so a report grouped by an
entity is computed by first rolling the dated fact up per key (partial aggregation, no join of
the full fact) and then looking the attributes up on the much smaller per-entity rows. The
result is the same as aggregating the joined mart, at a fraction of the shuffle.

Ranks over whole reports use the distributed global rank; group totals are partial
aggregations joined back; only the monthly report, which has one row per calendar month, uses
a single ordered window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import average_ticket, exact_mean, period_delta, rating_band, round_half_up, top_n_flag
from starmart.operators.aggregates import row_count, safe_corr
from starmart.operators.joins import bounded_broadcast
from starmart.operators.ranking import add_global_rank, asc, desc
from starmart.operators.windows import with_group_count, with_group_total, with_previous
from starmart.plans.mart import dated_fact
from starmart.plans.outputs import conform_to
from starmart.plans.star import Star
from starmart.session import run_together, stored


def _sales_measures(prefix_total: str = "total_revenue", quantity: str = "sold_quantity") -> list:
    return [
        row_count().alias("orders_count"),
        F.sum("sale_quantity").alias(quantity),
        F.sum("sale_total_price").alias(prefix_total),
    ]


def product_rollup(star: Star) -> DataFrame:
    """Per product with dated sales: name, category, brand, rating, reviews and sales measures.

    avg_rating and avg_reviews are means over the product's mart rows; all of those rows carry
    the product's single dimension rating and review count, so the means equal them.
    """
    per_product = dated_fact(star).groupBy("product_key").agg(*_sales_measures())
    attrs = star.dim_product.select(
        "product_key", "product_name", "product_category", "product_brand", "product_rating", "product_reviews"
    )
    return per_product.join(attrs, "product_key").select(
        "product_key",
        "product_name",
        "product_category",
        "product_brand",
        "orders_count",
        "sold_quantity",
        round_half_up("total_revenue", 2).cast("decimal(25,2)").alias("total_revenue"),
        round_half_up("product_rating", 2).cast("decimal(5,2)").alias("avg_rating"),
        round_half_up(F.col("product_reviews").cast("double"), 2).alias("avg_reviews"),
    )


def rank_products(products: DataFrame) -> DataFrame:
    """The product sales report from a stored per-product rollup: category totals, a quantity rank and a top-10 flag."""
    rows = with_group_total(products, ["product_category"], "total_revenue", "category_total_revenue", "decimal(36,2)")
    rows = add_global_rank(rows, [desc("sold_quantity"), desc("total_revenue")], "product_sales_rank", source=products)
    rows = rows.withColumn("is_top_10_by_quantity", top_n_flag("product_sales_rank", 10))
    return conform_to(rows, "product_sales_report")


def product_sales_report(star: Star) -> DataFrame:
    """Per-product sales report."""
    return rank_products(stored(product_rollup(star)))


def customer_rollup(star: Star) -> DataFrame:
    """Per customer with dated sales: name, contact, orders, product variety, units, spend and average ticket."""
    per_customer = (
        dated_fact(star)
        .groupBy("customer_key")
        .agg(
            row_count().alias("orders_count"),
            F.count_distinct("product_key").alias("unique_products_count"),
            F.sum("sale_quantity").alias("purchased_items"),
            F.sum("sale_total_price").alias("total_purchase_amount"),
        )
    )
    attrs = star.dim_customer.select("customer_key", "customer_full_name", "customer_email", "customer_country")
    return per_customer.join(attrs, "customer_key").withColumns(
        {
            "total_purchase_amount": round_half_up("total_purchase_amount", 2).cast("decimal(25,2)"),
            "avg_check": average_ticket("total_purchase_amount", "orders_count").cast("decimal(26,2)"),
        }
    )


def rank_customers(customers: DataFrame) -> DataFrame:
    """The customer sales report from a stored per-customer rollup: customers per country, spend rank and top-10 flag."""
    rows = with_group_count(customers, ["customer_country"], "customers_in_country")
    rows = add_global_rank(rows, [desc("total_purchase_amount"), desc("orders_count")], "customer_spend_rank", source=customers)
    rows = rows.withColumn("is_top_10_by_amount", top_n_flag("customer_spend_rank", 10))
    return conform_to(rows, "customer_sales_report")


def customer_sales_report(star: Star) -> DataFrame:
    """Per-customer sales report."""
    return rank_customers(stored(customer_rollup(star)))


def monthly_rollup(star: Star) -> DataFrame:
    """Per (year, month, month_name) with dated sales: rows, units and revenue.

    The fact is first rolled up per date_key (at most one row per calendar day), then joined to
    the broadcast calendar.
    """
    per_day = dated_fact(star).groupBy("date_key").agg(*_sales_measures())
    calendar = star.dim_date.select("date_key", "year", "month", "month_name").where(F.col("date_key").isNotNull())
    return (
        per_day.join(bounded_broadcast(calendar), "date_key")
        .groupBy("year", "month", "month_name")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            F.sum("sold_quantity").alias("sold_quantity"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def compare_months(months: DataFrame) -> DataFrame:
    """The time report from a stored monthly rollup: yearly total and change from the previous month that had sales."""
    rows = months.withColumns(
        {
            "total_revenue": round_half_up("total_revenue", 2).cast("decimal(25,2)"),
            "avg_order_amount": average_ticket("total_revenue", "orders_count").cast("decimal(26,2)"),
        }
    )
    rows = with_group_total(rows, ["year"], "total_revenue", "year_total_revenue", "decimal(36,2)")
    # One row per calendar month: the ordered window is bounded by the calendar, not the data.
    rows = with_previous(rows, [], ["year", "month"], "total_revenue", "_previous")
    rows = rows.withColumns(
        {
            "previous_month_revenue": F.coalesce(F.col("_previous"), F.lit(0)).cast("decimal(25,2)"),
            "month_revenue_delta": period_delta("total_revenue", "_previous").cast("decimal(27,2)"),
        }
    )
    return conform_to(rows, "time_sales_report")


def time_sales_report(star: Star) -> DataFrame:
    """Monthly sales report."""
    return compare_months(stored(monthly_rollup(star)))


def store_rollup(star: Star) -> DataFrame:
    """Per store with dated sales: name, place, orders, units, revenue and average ticket."""
    per_store = dated_fact(star).groupBy("store_key").agg(*_sales_measures())
    attrs = star.dim_store.select("store_key", "store_name", "store_city", "store_country")
    return per_store.join(attrs, "store_key").withColumns(
        {
            "total_revenue": round_half_up("total_revenue", 2).cast("decimal(25,2)"),
            "avg_check": average_ticket("total_revenue", "orders_count").cast("decimal(26,2)"),
        }
    )


def rank_stores(stores: DataFrame) -> DataFrame:
    """The store sales report from a stored per-store rollup: city totals, revenue rank and top-5 flag."""
    rows = with_group_total(stores, ["store_country", "store_city"], "total_revenue", "city_total_revenue", "decimal(36,2)")
    rows = add_global_rank(rows, [desc("total_revenue"), desc("orders_count")], "store_revenue_rank", source=stores)
    rows = rows.withColumn("is_top_5_by_revenue", top_n_flag("store_revenue_rank", 5))
    return conform_to(rows, "store_sales_report")


def store_sales_report(star: Star) -> DataFrame:
    """Per-store sales report."""
    return rank_stores(stored(store_rollup(star)))


def supplier_rollup(star: Star) -> DataFrame:
    """Per supplier with dated sales: orders, product variety, row-weighted mean product price and revenue.

    The mean price needs each mart row's product price, so the fact is rolled up per
    (supplier, product) pair, the pairs take their price from dim_product, and the pairs are
    rolled up per supplier with each price weighted by its rows.
    """
    pairs = dated_fact(star).groupBy("supplier_key", "product_key").agg(
        row_count().alias("rows"), F.sum("sale_total_price").alias("revenue")
    )
    prices = star.dim_product.select("product_key", "product_price")
    per_supplier = (
        pairs.join(prices, "product_key")
        .groupBy("supplier_key")
        .agg(
            F.sum("rows").alias("orders_count"),
            row_count().alias("products_count"),
            F.sum(F.col("product_price") * F.col("rows")).alias("_price_total"),
            F.sum(F.when(F.col("product_price").isNotNull(), F.col("rows"))).alias("_priced_rows"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    attrs = star.dim_supplier.select("supplier_key", "supplier_name", "supplier_country")
    return per_supplier.join(attrs, "supplier_key").withColumns(
        {
            "avg_product_price": exact_mean("_price_total", "_priced_rows").cast("decimal(13,2)"),
            "total_revenue": round_half_up("total_revenue", 2).cast("decimal(25,2)"),
        }
    )


def rank_suppliers(suppliers: DataFrame) -> DataFrame:
    """The supplier sales report from a stored per-supplier rollup: country totals, revenue rank and top-5 flag."""
    rows = with_group_total(suppliers, ["supplier_country"], "total_revenue", "supplier_country_total_revenue", "decimal(36,2)")
    rows = add_global_rank(rows, [desc("total_revenue"), desc("orders_count")], "supplier_revenue_rank", source=suppliers)
    rows = rows.withColumn("is_top_5_by_revenue", top_n_flag("supplier_revenue_rank", 5))
    return conform_to(rows, "supplier_sales_report")


def supplier_sales_report(star: Star) -> DataFrame:
    """Per-supplier sales report."""
    return rank_suppliers(stored(supplier_rollup(star)))


def rating_sales_correlation(products: DataFrame) -> DataFrame:
    """One row: correlation of avg_rating and sold_quantity over products with both, and the point count."""
    both = F.col("avg_rating").isNotNull() & F.col("sold_quantity").isNotNull()
    return products.agg(
        round_half_up(safe_corr("avg_rating", "sold_quantity"), 4).alias("rating_sales_correlation"),
        F.count(F.when(both, F.lit(1))).alias("points"),
    )


def rate_products(products: DataFrame) -> DataFrame:
    """The product quality report from a stored per-product rollup: rating against sales, three dense ranks and a rating band."""
    # A global aggregate is exactly one row: its single value is attached as a literal.
    corr = rating_sales_correlation(products).first()["rating_sales_correlation"]
    rows = products.withColumn("rating_sales_correlation", F.lit(corr).cast("double"))
    for out, keys in {
        "high_rating_rank": [desc("avg_rating"), desc("avg_reviews")],
        "low_rating_rank": [asc("avg_rating", nulls_first=True), desc("avg_reviews")],
        "review_count_rank": [desc("avg_reviews"), desc("sold_quantity")],
    }.items():
        rows = add_global_rank(rows, keys, out, dense=True, source=products)
    rows = rows.withColumn("rating_group", rating_band("avg_rating"))
    return conform_to(rows, "product_quality_report")


def product_quality_report(star: Star) -> DataFrame:
    """Rating-against-sales report per product."""
    return rate_products(stored(product_rollup(star)))


@dataclass
class Rollups:
    """Stored totals per product, customer, month, store and supplier: all that the six reports are made from."""

    products: DataFrame
    customers: DataFrame
    months: DataFrame
    stores: DataFrame
    suppliers: DataFrame

    def reports(self) -> dict[str, Callable[[], DataFrame]]:
        """What makes each report; a report takes Spark jobs of its own for its ranks."""
        return {
            "product_sales_report": lambda: rank_products(self.products),
            "customer_sales_report": lambda: rank_customers(self.customers),
            "time_sales_report": lambda: compare_months(self.months),
            "store_sales_report": lambda: rank_stores(self.stores),
            "supplier_sales_report": lambda: rank_suppliers(self.suppliers),
            "product_quality_report": lambda: rate_products(self.products),
        }


def store_rollups(star: Star) -> Rollups:
    """The star's totals, each stored once; the two product reports share one."""
    rollups = {
        "products": product_rollup, "customers": customer_rollup, "months": monthly_rollup, "stores": store_rollup, "suppliers": supplier_rollup,
    }
    return Rollups(**run_together(star.fact_sales.sparkSession, {name: partial(lambda rollup: stored(rollup(star)), rollup) for name, rollup in rollups.items()}))


def build_reports(star: Star) -> dict[str, DataFrame]:
    """All six reports."""
    return run_together(star.fact_sales.sparkSession, store_rollups(star).reports())
