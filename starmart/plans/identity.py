"""Linking per-file customer keys into persons, and spend per person.

Customer identity is per file, so one shopper who appears in two files is two customer keys.
Keys are linked when their normalised e-mail matches, or their normalised full name and postal
code match; a person is a connected component of those links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.components import min_label_components, with_component_size
from starmart.operators.ranking import add_global_rank, desc
from starmart.plans.mart import dated_fact
from starmart.plans.star import Star
from starmart.session import stored

# Unicode white space at either end, for Java regular expressions.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalised(c: str | Column) -> Column:
    """Text with surrounding (Unicode) white space removed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, EDGE_SPACE, ""))


def customer_links(dim_customer: DataFrame) -> DataFrame:
    """(node, group) memberships: one group per non-empty e-mail, one per (name, postal code)."""
    email = normalised("customer_email")
    name = normalised("customer_full_name")
    postal = F.col("customer_postal_code")
    by_email = dim_customer.where(email != "").select(
        F.col("customer_key").alias("node"), F.concat(F.lit("e\u0000"), email).alias("group")
    )
    by_name = dim_customer.where((name != "") & (postal != "")).select(
        F.col("customer_key").alias("node"), F.concat(F.lit("n\u0000"), name, F.lit("\u0000"), postal).alias("group")
    )
    return by_email.unionByName(by_name)


def resolve_persons(dim_customer: DataFrame) -> DataFrame:
    """(customer_key, person_key, person_size) for every customer key."""
    # As bytes, keys have half the size and the same order.
    customers = dim_customer.select(F.unhex("customer_key").alias("customer_key"), "customer_email", "customer_full_name", "customer_postal_code")
    nodes = customers.select(F.col("customer_key").alias("node")).distinct()
    links = stored(customer_links(customers))
    # A group of one key links nothing, so keys without shared groups are persons of their own.
    shared = links.groupBy("group").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    links = stored(links.join(shared, "group", "left_semi"))
    labels = nodes.join(min_label_components(links.select("node"), links), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    text = lambda c: F.lower(F.hex(c))
    sized = with_component_size(labels)
    return stored(sized.select(text("node").alias("customer_key"), text("label").alias("person_key"), F.col("size").alias("person_size")))


def person_sales_summary(mart: DataFrame, dim_customer: DataFrame, persons: DataFrame) -> DataFrame:
    """Per person with sales: customer keys, orders, spend, files and a spend rank."""
    # Sales are summed per customer key first, so only one row per key meets the persons.
    per_key = mart.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_orders"), F.sum("sale_total_price").alias("_spend"))
    known = per_key.join(persons.select("customer_key", "person_key"), "customer_key").join(dim_customer.select("customer_key", "source_file"), "customer_key", "left")
    per_file = known.groupBy("person_key", "source_file").agg(
        F.count(F.lit(1)).alias("_keys"), F.sum("_orders").alias("_orders"), F.sum("_spend").alias("_spend")
    )
    people = per_file.groupBy("person_key").agg(
        F.sum("_keys").alias("customer_keys"),
        F.sum("_orders").alias("orders_count"),
        F.sum("_spend").cast("decimal(24,2)").alias("total_purchase_amount"),
        F.count("source_file").alias("files"),
    )
    return add_global_rank(people, [desc("total_purchase_amount"), desc("orders_count")], "person_spend_rank")


def purchase_streaks(star: Star, persons: DataFrame) -> DataFrame:
    """Per person, the runs of consecutive months with purchases, and the months without any before each run.

    Sales are first rolled up per person and month, so a person's window holds at most one row per calendar month.
    """
    month = F.expr("date_key div 10000 * 12 + date_key div 100 % 100 - 1").cast("int")
    per_key = dated_fact(star).groupBy("customer_key", month.alias("month")).agg(F.count(F.lit(1)).alias("orders"), F.sum("sale_total_price").alias("revenue"))
    active = per_key.join(persons.select("customer_key", "person_key"), "customer_key").groupBy("person_key", "month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # Consecutive months keep the same distance from their place among the person's months.
    run = F.col("month") - F.row_number().over(Window.partitionBy("person_key").orderBy("month"))
    streaks = active.withColumn("run", run).groupBy("person_key", "run").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.sum("orders").alias("orders_count"), F.sum("revenue").cast("decimal(24,2)").alias("total_revenue")
    )
    before = F.lag("last").over(Window.partitionBy("person_key").orderBy("first"))
    day = lambda m: F.make_date(F.floor(F.col(m) / 12).cast("int"), F.col(m) % 12 + 1, F.lit(1))
    return streaks.select(
        "person_key", day("first").alias("streak_start"), day("last").alias("streak_end"), (F.col("last") - F.col("first") + 1).alias("months"),
        "orders_count", "total_revenue", (F.col("first") - before - 1).alias("gap_months"),
    )


CONTACT_TEXTS = [
    "customer_first_name", "customer_last_name", "customer_email", "customer_country", "customer_postal_code",
    "customer_pet_type", "customer_pet_name", "customer_pet_breed",
]


def master_records(keyed: DataFrame, persons: DataFrame) -> DataFrame:
    """One contact record per person, each field with the value of the latest sale that has one.

    Of several values on that date the most frequent one is taken, then the smallest. Equal sales of a day are counted
    before a customer's rows meet, and only the latest day of each customer's field goes on to the person.
    """
    text = lambda c: F.lower(F.trim(c)) if c == "customer_email" else F.trim(c)
    entry = lambda name, number, value: F.struct(F.lit(name).alias("field"), number.cast("int").alias("number"), value.cast("string").alias("value"))
    nothing = F.lit(None)
    # The entry "sale" stands for the row itself, and so for the person's latest sale.
    entries = [entry("sale", F.lit(0), nothing), entry("customer_age", F.col("customer_age"), nothing)] + [entry(c, nothing, F.col(c)) for c in CONTACT_TEXTS]
    sales = keyed.select(
        F.unhex("customer_key").alias("customer_key"), F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day"),
        "customer_age", *(text(c).alias(c) for c in CONTACT_TEXTS),
    )
    alike = sales.groupBy(sales.columns).agg(F.count(F.lit(1)).alias("n")).repartition("customer_key")
    rows = alike.select("customer_key", "day", "n", F.explode(F.array(*entries)).alias("entry")).select("customer_key", "day", "n", "entry.*")
    latest = F.max("day").over(Window.partitionBy("customer_key", "field"))
    rows = rows.where("number is not null or value != ''").withColumn("latest", latest).where("day <=> latest")
    per_key = rows.groupBy("customer_key", "field", "number", "value", "day").agg(F.sum("n").alias("n"))
    known = persons.select(F.unhex("customer_key").alias("customer_key"), "person_key", "person_size")
    counted = per_key.join(known, "customer_key").groupBy("person_key", "person_size", "field", "number", "value", "day").agg(F.sum("n").alias("n"))
    # Smallest first: dated before undated, the latest day, the most rows, the smallest value.
    order = F.struct(F.col("day").isNull().alias("undated"), (-F.unix_date("day")).alias("age"), (-F.col("n")).alias("few"), "number", "value", "day")
    best = lambda field: F.min(F.when(F.col("field") == field, order))
    fields = ["sale", "customer_age", *CONTACT_TEXTS]
    found = counted.groupBy("person_key", "person_size").agg(*(best(c).alias(c) for c in fields))
    texts = {c: F.col(f"{c}.value").alias(c) for c in CONTACT_TEXTS}
    return found.select(
        "person_key", F.col("person_size").cast("bigint").alias("customer_keys"), F.col("sale.day").alias("last_sale_date"),
        *(texts[c] for c in CONTACT_TEXTS[:3]), F.col("customer_age.number").alias("customer_age"), *(texts[c] for c in CONTACT_TEXTS[3:]),
    )


def release_levels(buyers: DataFrame, levels: list[list[str]], least: int) -> DataFrame:
    """customer_key, level and the columns of the first level, for buyers who share what is shown with enough persons.

    Each level shows the columns it names. Buyers whose group at a level has at least that many different
    persons are released there, with the other columns NULL; the rest go on to the next level.
    """
    released = []
    for number, shown in enumerate(levels, 1):
        rows = buyers.withColumn("_group", F.struct(F.lit(number).alias("level"), *shown))
        large = rows.groupBy("_group").agg(F.count_distinct("person_key").alias("_persons")).where(F.col("_persons") >= least)
        rows = rows.join(large, "_group", "left").checkpoint()
        values = [(F.col(c) if c in shown else F.lit(None).cast(buyers.schema[c].dataType)).alias(c) for c in levels[0]]
        released.append(rows.where("_persons is not null").select("customer_key", F.lit(number).alias("level"), *values))
        buyers = rows.where("_persons is null").select(buyers.columns)
    return reduce(DataFrame.unionByName, released)


def anonymised_sales(star: Star, mart: DataFrame, persons: DataFrame, least: int = 5) -> DataFrame:
    """Mart rows without names and keys; every shown country, postal area and age covers at least that many persons."""
    area, age = F.substring("customer_postal_code", 1, 2), (F.floor(F.col("customer_age") / 10) * 10).cast("int")
    customers = star.dim_customer.select("customer_key", "customer_country", area.alias("postal_area"), age.alias("age_from"))
    buyers = customers.join(dated_fact(star).select("customer_key").distinct(), "customer_key").join(persons.select("customer_key", "person_key"), "customer_key")
    shown = release_levels(buyers, [["customer_country", "postal_area", "age_from"], ["customer_country", "age_from"], ["customer_country"], []], least)
    return mart.drop("customer_country").join(shown, "customer_key").select(
        "level", "customer_country", "postal_area", "age_from", "product_name", "product_category", "year", "month", "sale_quantity", "sale_total_price"
    )
