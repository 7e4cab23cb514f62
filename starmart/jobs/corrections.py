"""Bringing the warehouse up to date after sales files were corrected, without building it from all sales again.

Every entity key holds its file's name, so a corrected file changes only its own rows of the raw table, the fact and the
dimensions, and only its own entities' totals. Those are replaced; all others are taken over as stored. Group totals and
ranks are then made anew from the totals. Months are shared by files: those that a corrected file touches, before or
after, are added up again from the stored fact, of which that reads the date, quantity and total.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_parts
from starmart.jobs.common import mock_sales
from starmart.jobs.history import REPORT_KEYS, resent_sales
from starmart.jobs.loading import RAW_TABLE
from starmart.jobs.refresh import refresh, typed_raw
from starmart.jobs.reports import write_reports
from starmart.jobs.star import read_star
from starmart.plans import reports as plans
from starmart.plans.outputs import REPORTS, conform_to
from starmart.plans.star import Star, build_star, with_sale_keys
from starmart.session import run_together, stored
from starmart.sources.tables import Warehouse

# Revenue and rank column of each report.
REPORT_FIGURES = {
    "product_sales_report": ("total_revenue", "product_sales_rank"),
    "customer_sales_report": ("total_purchase_amount", "customer_spend_rank"),
    "time_sales_report": ("total_revenue", None),
    "store_sales_report": ("total_revenue", "store_revenue_rank"),
    "supplier_sales_report": ("total_revenue", "supplier_revenue_rank"),
    "product_quality_report": ("total_revenue", "high_rating_rank"),
}


def _by_file(table: DataFrame, files: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given files, or with left_anti all others. One short name a file is sent, so that no row of table is shuffled."""
    return table.join(F.broadcast(files), "source_file", how)


def _replaced(table: DataFrame, rows: DataFrame, files: DataFrame) -> DataFrame:
    """table with the rows of the given files (source_file) replaced."""
    return _by_file(table, files, "left_anti").select(table.columns).unionByName(rows.select(table.columns))


def _occurring_dates(fact: DataFrame) -> DataFrame:
    """dim_date of the dates that the fact has."""
    days = fact.select("date_key").distinct().withColumn("d", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
    return days.select("date_key", *calendar_parts("d"))


def _months(date_key: str = "date_key"):
    return (F.col(date_key) / 100).cast("int").alias("_month")


def apply_corrected_files(spark: SparkSession, rows: DataFrame, wh: Warehouse) -> None:
    """Replaces the files that occur in rows (raw-table rows) in the raw and star tables and updates the six reports.

    Files new to the warehouse are added. Applying the same files again changes nothing.
    """
    rows = stored(rows)
    files = stored(rows.select("source_file").distinct())
    before, new = read_star(wh), build_star(with_sale_keys(rows))
    old_keys = {e: stored(_by_file(getattr(before, f"dim_{e}"), files).select(f"{e}_key")) for e in ("product", "customer", "store", "supplier")}
    touched = _by_file(before.fact_sales, files).select(_months()).unionByName(new.fact_sales.select(_months()))
    touched = stored(touched.where("_month is not null").distinct())

    after = {n: _replaced(df, conform_to(getattr(new, n), n), files) for n, df in before.tables().items() if n != "dim_date"}
    after["dim_date"] = _occurring_dates(after["fact_sales"])
    jobs = {n: partial(wh.write, conform_to(df, n), "dwh", n) for n, df in after.items()}
    run_together(spark, jobs | {RAW_TABLE: partial(wh.write, _replaced(wh.table("raw", RAW_TABLE), rows, files), "raw", RAW_TABLE)})
    write_reports(_updated_rollups(wh, new, old_keys, touched), wh)


def _updated_rollups(wh: Warehouse, new: Star, old_keys: dict[str, DataFrame], touched: DataFrame) -> plans.Rollups:
    """The stored reports' totals, with those of the corrected files' entities and months made anew."""

    def entities(entity: str, report: str, rollup) -> DataFrame:
        fresh = rollup(new)
        kept = wh.table("analytics", report).join(old_keys[entity], f"{entity}_key", "left_anti")
        totals = [c for c in fresh.columns if c in kept.columns]
        return stored(kept.select(totals).unionByName(fresh.select(totals)))

    def months() -> DataFrame:
        star = read_star(wh)
        fact = star.fact_sales.withColumn("_month", _months()).join(F.broadcast(touched), "_month", "left_semi")
        fresh = plans.monthly_rollup(Star(**{**star.tables(), "fact_sales": fact.drop("_month")}))
        kept = wh.table("analytics", "time_sales_report").withColumn("_month", F.col("year") * 100 + F.col("month")).join(F.broadcast(touched), "_month", "left_anti")
        return stored(kept.select(fresh.columns).unionByName(fresh))

    made = {
        "products": partial(entities, "product", "product_sales_report", plans.product_rollup),
        "customers": partial(entities, "customer", "customer_sales_report", plans.customer_rollup),
        "months": months,
        "stores": partial(entities, "store", "store_sales_report", plans.store_rollup),
        "suppliers": partial(entities, "supplier", "supplier_sales_report", plans.supplier_rollup),
    }
    return plans.Rollups(**run_together(wh.spark, made))


def report_figures(wh: Warehouse) -> DataFrame:
    """Revenue and rank of every row of the six stored reports."""
    parts = []
    for report in REPORTS:
        keys, (revenue, rank) = REPORT_KEYS[report], REPORT_FIGURES[report]
        key = F.format_string("%04d-%02d", *keys) if len(keys) == 2 else F.col(keys[0])
        place = F.col(rank) if rank else F.lit(None)
        parts.append(
            wh.table("analytics", report).select(
                F.lit(report).alias("report"), key.alias("row_key"), F.col(revenue).cast("decimal(25,2)").alias("revenue"), place.cast("int").alias("report_rank")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def report_delta_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the warehouse from the delivered sales, then applies the files that were sent again with corrections."""
    wh = Warehouse(spark)
    refresh(spark, typed_raw(mock_sales(spark, source_dir)), wh)
    apply_corrected_files(spark, typed_raw(resent_sales(spark, source_dir)), wh)
    return report_figures(wh)
