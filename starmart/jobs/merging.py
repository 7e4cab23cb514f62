"""Applying CSV deliveries by file name: a later delivery of a file replaces all rows of the
earlier one, resumable and idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.loading import RAW_TABLE
from starmart.schema import RAW_SCHEMA
from starmart.sources import csv
from starmart.sources.tables import Warehouse
from starmart.session import checkpoint_root
from starmart.sources.upserts import FileReplacedTable

MERGED_TABLE = f"{RAW_TABLE}_by_file"


def merged_raw_table(wh: Warehouse, name: str = MERGED_TABLE) -> FileReplacedTable:
    table = FileReplacedTable(wh, "raw", name, RAW_SCHEMA)
    table.create()
    return table


def apply_csv_drops(spark: SparkSession, table: FileReplacedTable, landing: str, drops: DataFrame) -> int:
    """Applies the drops (drop_id, file_name, delivered_at) of a landing folder that the table's
    ledger does not hold yet, in delivered_at order (ties: drop_id); returns drops loaded.

    Applying drops in order leaves each name with its latest drop, so only that drop's file is
    read, and none if a later one was applied before; the others are recorded as replaced.
    """
    # Checkpointed, not cached: the ledger this reads is appended below, and a recomputation
    # after that append must not see a different set of pending drops.
    checkpoint_root(spark)
    applied = table.applied().select(F.col("delivery_id").alias("drop_id"), "file_name", "delivered_at").checkpoint()
    pending = drops.select("drop_id", "file_name", "delivered_at").join(applied, "drop_id", "left_anti").checkpoint()
    latest = csv.latest_deliveries(pending.unionByName(applied)).join(pending.select("drop_id"), "drop_id", "left_semi")
    ids = sorted(r.drop_id for r in latest.select("drop_id").collect())
    if not ids:
        table.record(pending.select(F.col("drop_id").alias("delivery_id"), "file_name", "delivered_at", F.lit(None).cast("bigint").alias("records")))
        return 0
    scan = csv.scan_sales_csv(spark, csv.drop_paths(landing, ids), landing)
    drop_id = F.col("drop_id").cast("bigint").alias("drop_id")
    raw = csv.raw_sales(scan, drop_id).join(latest.select("drop_id", "file_name"), "drop_id")
    counts = scan.groupBy(F.col("drop_id").cast("bigint").alias("drop_id")).agg(F.count(F.lit(1)).alias("records"))
    summary = latest.join(counts, "drop_id", "left").withColumn("records", F.coalesce("records", F.lit(0)))
    emptied = [r.file_name for r in summary.where(F.col("records") == 0).select("file_name").collect()]
    table.replace(raw, emptied)
    ledger = pending.join(summary.select("drop_id", "records"), "drop_id", "left").withColumnRenamed("drop_id", "delivery_id")
    table.record(ledger)
    return len(ids)


def csv_merge_summary(table: FileReplacedTable) -> DataFrame:
    """Per file name: its last applied drop, that drop's records and the drops it replaced."""
    return table.applied().groupBy("file_name").agg(
        F.max_by(F.struct("delivery_id", "delivered_at", "records"), F.struct("delivered_at", "delivery_id")).alias("last"),
        (F.count(F.lit(1)) - 1).alias("replaced_drops"),
    ).select(
        "file_name",
        F.col("last.delivery_id").alias("drop_id"),
        F.col("last.delivered_at").alias("delivered_at"),
        F.col("last.records").cast("bigint").alias("records"),
        F.col("replaced_drops").cast("bigint").alias("replaced_drops"),
    )
