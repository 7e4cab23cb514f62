"""Analyses over the sales mart's rows: subtotals of every combination, products bought together, earlier prices, restated months."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import date_key
from starmart.operators.aggregates import row_count
from starmart.plans.mart import dated_fact
from starmart.plans.star import Star, typed_sale_date

ALSO_BOUGHT = 5


def sales_cube(star: Star) -> DataFrame:
    """Sales by store country, product category and year with every subtotal and the grand total.

    Sales are first summed per customer and combination. Each customer then adds one to every total they are part of,
    so distinct customers are exact, and all totals are sums that are combined before they are shuffled.
    """
    rows = (
        dated_fact(star)
        .join(star.dim_store.select("store_key", "store_country"), "store_key")
        .join(star.dim_product.select("product_key", "product_category"), "product_key")
        .withColumn("year", F.expr("date_key div 10000").cast("int"))
    )
    parts = ["store_country", "product_category", "year"]
    flags = ["all_countries", "all_categories", "all_years"]
    sums = rows.groupBy("customer_key", *parts).agg(row_count().alias("orders"), F.sum("sale_quantity").alias("quantity"), F.sum("sale_total_price").alias("revenue"))
    subset = lambda hidden: F.struct(
        *(F.when(F.lit(not h), F.col(c)).alias(c) for c, h in zip(parts, hidden, strict=True)), *(F.lit(h).alias(f) for f, h in zip(flags, hidden, strict=True))
    )
    subsets = F.explode(F.array(*map(subset, product([False, True], repeat=3)))).alias("part")
    # The grouping by customer below needs no further shuffle: customers already stand together.
    per_customer = sums.repartition("customer_key").select("customer_key", subsets, "orders", "quantity", "revenue").groupBy("customer_key", "part").agg(
        F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
    )
    return per_customer.select("part.*", "orders", "quantity", "revenue").groupBy(*parts, *flags).agg(
        F.sum("orders").alias("orders_count"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("quantity").alias("sold_quantity"),
        F.sum("revenue").cast("decimal(24,2)").alias("total_revenue"),
    )


def also_bought_products(star: Star) -> DataFrame:
    """Per product name, the names that most of its buyers also bought.

    Names are paired within each customer's own list, so the work follows what customers bought, not how many bought a
    popular product; pairs are counted map-side before they are shuffled. Each pair is made once and read both ways.
    """
    names = star.dim_product.where("product_name is not null").select("product_key", "product_name")
    bought = dated_fact(star).select("customer_key", "product_key").distinct().join(names, "product_key")
    bought = bought.select("customer_key", "product_name").distinct()
    other = bought.withColumnRenamed("product_name", "also_bought")
    pairs = bought.join(other, "customer_key").where(F.col("product_name") < F.col("also_bought"))
    pairs = pairs.groupBy("product_name", "also_bought").agg(row_count().alias("common_customers"))
    both_ways = pairs.select(
        F.explode(F.array(F.struct("product_name", "also_bought"), F.struct(F.col("also_bought").alias("product_name"), F.col("product_name").alias("also_bought")))).alias("pair"),
        "common_customers",
    ).select("pair.*", "common_customers")
    best = Window.partitionBy("product_name").orderBy(F.desc("common_customers"), "also_bought")
    ranked = both_ways.withColumn("also_bought_rank", F.row_number().over(best)).where(F.col("also_bought_rank") <= ALSO_BOUGHT)
    buyers = bought.groupBy("product_name").agg(row_count().alias("buyers"))
    return ranked.join(buyers, "product_name").select(
        "product_name", "also_bought", "also_bought_rank", "common_customers", (F.col("common_customers") / F.col("buyers")).alias("customer_share")
    )


def previous_price_of_sale(star: Star) -> DataFrame:
    """Every dated sale of a named and priced product with the price of that name on its last earlier day with sales.

    Sales are first reduced to one price per name and day, so a name's window holds at most one row per calendar day.
    """
    products = star.dim_product.where("product_name is not null and product_price is not null")
    priced = dated_fact(star).select("sale_key", "date_key", "product_key").join(
        products.select("product_key", "product_name", "product_price"), "product_key"
    )
    daily = priced.groupBy("product_name", "date_key").agg(F.max("product_price").alias("price"))
    before = Window.partitionBy("product_name").orderBy("date_key")
    earlier = daily.select(
        "product_name", "date_key", F.lag("date_key").over(before).alias("previous_date_key"), F.lag("price").over(before).alias("previous_price")
    )
    return priced.join(earlier, ["product_name", "date_key"]).select(
        "sale_key", "date_key", "product_name", "product_price", "previous_date_key", "previous_price",
        (F.col("product_price") - F.col("previous_price")).alias("price_change"),
    )


def revenue_restatement(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Revenue of every sales month as it was known after each month in which files arrived.

    Sales are rolled up per file and month before they meet the deliveries; a sales month then has one row per arrival month.
    """
    arrived = F.trunc(F.to_utc_timestamp(F.min("delivered_at"), F.current_timezone()), "month")
    arrivals = deliveries.groupBy(F.col("file_name").alias("source_file")).agg(arrived.alias("arrival_month"))
    months = sales.withColumn("_month", (date_key(typed_sale_date(sales)) / 100).cast("int"))
    per_file = months.where("_month is not null").groupBy("source_file", "_month").agg(
        row_count().alias("orders_count"), F.sum("sale_total_price").alias("revenue")
    )
    added = per_file.join(arrivals, "source_file").groupBy("_month", "arrival_month").agg(
        F.sum("orders_count").alias("orders_count"), F.sum("revenue").cast("decimal(24,2)").alias("revenue_added")
    )
    month = Window.partitionBy("_month")
    so_far = month.orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, 0)
    to_date, final = F.sum("revenue_added").over(so_far), F.sum("revenue_added").over(month)
    return added.select(
        F.expr("_month div 100").cast("int").alias("year"), (F.col("_month") % 100).cast("int").alias("month"), "arrival_month", "orders_count",
        "revenue_added", to_date.cast("decimal(34,2)").alias("revenue_to_date"), F.try_divide(to_date.cast("double"), final.cast("double")).alias("share_of_final"),
    )
