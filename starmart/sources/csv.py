"""Delivered CSV sales files: the typed scan, file lineage and malformed-record report.

Files are read with the fixed 50-field schema and never inferred. Fields bind by position
(header names are ignored), quoted fields may span lines and hold doubled quotes, and a value
that does not fit its column becomes NULL while the rest of the record is kept. A multi-line
CSV file cannot be split, so each file is read by one task; many files are read in parallel.

Deliveries land in a folder with one Hive-style subfolder per delivery,
``<landing>/drop_id=<id>/<file name>``, so a file keeps the name its sender gave it (the name
feeds the star's keys) and the delivery id comes back as a partition column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import parse_month_first_date
from starmart.schema import DATE_FIELDS, SALES_COLUMNS, SALES_FIELDS, SALES_SCHEMA

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

CORRUPT_COLUMN = "_corrupt_record"

# A base name ending in lower-case '.csv'; other names give an empty lineage tag.
CSV_NAME_PATTERN = r"([^/]+\.csv)$"


def scan_sales_csv(spark: SparkSession, paths: str | list[str], landing: str | None = None) -> DataFrame:
    """The 50 typed fields of every record of the CSV files at paths, plus the reader's columns
    (_metadata, and drop_id when reading a landing folder or, given landing, some of its drops)."""
    reader = spark.read.options(**CSV_OPTIONS).schema(SALES_SCHEMA)
    if landing is not None:
        reader = reader.option("basePath", landing)
    return reader.csv(paths)


def drop_paths(landing: str, drop_ids: list[int]) -> list[str]:
    """Folders of the given deliveries in a landing folder."""
    return [f"{landing.rstrip('/')}/drop_id={d}" for d in drop_ids]


def latest_drop_ids(deliveries: DataFrame) -> list[int]:
    """Ids of the latest delivery of every file name.

    This is file-level metadata (one id per delivered file, as many as the file listing the
    scan makes anyway), so it is brought to the driver to name the folders to scan; the
    records themselves are never collected.
    """
    return sorted(r.drop_id for r in latest_deliveries(deliveries).select("drop_id").collect())


def scan_latest(spark: SparkSession, landing: str, deliveries: DataFrame) -> DataFrame:
    """The typed scan of the latest delivery of every file name, with drop_id and _metadata."""
    ids = latest_drop_ids(deliveries)
    if not ids:
        empty = spark.createDataFrame([], T.StructType([*SALES_SCHEMA.fields, T.StructField("drop_id", T.LongType())]))
        return empty.withColumn("_metadata", F.struct(F.lit("").alias("file_name"), F.lit("").alias("file_path")))
    return scan_sales_csv(spark, drop_paths(landing, ids), landing)


def lineage_tag() -> Column:
    """Base name of the file a record was read from, as the scan reports it (URI-encoded),
    or '' unless it ends in lower-case '.csv'."""
    return F.regexp_extract(F.col("_metadata.file_name"), CSV_NAME_PATTERN, 1)


def sales_records(scan: DataFrame) -> DataFrame:
    """The 50 fields of each scanned record, dates still text."""
    return scan.select(*SALES_COLUMNS)


def raw_sales(scan: DataFrame, *keep: str | Column) -> DataFrame:
    """Raw-table rows: the 50 fields with the three dates typed month-first, and source_file
    (followed by any columns in keep)."""
    return scan.select(
        *[parse_month_first_date(c).alias(c) if c in DATE_FIELDS else F.col(c) for c in SALES_COLUMNS],
        lineage_tag().alias("source_file"),
        *keep,
    )


def latest_deliveries(drops: DataFrame) -> DataFrame:
    """The latest delivery of every file name (latest delivered_at, then larger drop_id)."""
    latest = drops.groupBy("file_name").agg(F.max(F.struct("delivered_at", "drop_id")).alias("_latest"))
    return drops.join(latest.select(F.col("_latest.drop_id").alias("drop_id")), "drop_id", "left_semi")


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """One row per file of a landing folder: drop_id and its lineage tag (file contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .load(landing)
        .select(F.col("drop_id").cast("bigint").alias("drop_id"), lineage_tag().alias("source_file"))
    )


def record_counts(scan: DataFrame) -> DataFrame:
    """drop_id and the number of CSV records after the header, per delivery with any record."""
    return scan.groupBy(F.col("drop_id").cast("bigint").alias("drop_id")).agg(F.count(F.lit(1)).alias("records"))


def file_lineage(spark: SparkSession, landing: str, deliveries: DataFrame) -> DataFrame:
    """One row per latest delivered file: the name it was delivered under, the lineage tag of its
    records and its record count (0 for a header-only file).

    deliveries maps drop_id to the delivered file_name, one row per delivery.
    """
    latest = latest_deliveries(deliveries).select("drop_id", "file_name")
    records = record_counts(scan_latest(spark, landing, deliveries))
    return (
        landed_files(spark, landing)
        .join(latest, "drop_id")
        .join(records, "drop_id", "left")
        .select("file_name", "source_file", F.coalesce(F.col("records"), F.lit(0)).alias("records"))
    )


def loaded_value(name: str, dtype: T.DataType) -> Column:
    """The int or decimal that the typed scan loads for the text of a field, NULL if none.

    Blanks are never part of a number. Decimals may have thousands separators and exponents and are
    rounded half up to their scale; values too wide for the column do not fit.
    """
    text = F.col(name)
    if isinstance(dtype, T.DecimalType):
        return F.when(~text.rlike(r"[\x00-\x20]"), F.replace(text, F.lit(","), F.lit("")).try_cast(dtype))
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(dtype))


def _string_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(n, T.StringType(), True) for n in SALES_COLUMNS]
        + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
    )


def malformed_records(spark: SparkSession, landing: str, deliveries: DataFrame) -> DataFrame:
    """Records with the wrong number of fields, or a non-empty value that does not fit its int or
    decimal column, over every delivery in a landing folder.

    Each record is read as 50 text fields; the reader flags a record whose field count is not 50
    in the corrupt-record column. Otherwise the first field that the typed scan loads as NULL
    although it has text is reported.
    Records are numbered from 1 in file order: a file is read whole by one task, so the reader's
    row ids within a file are consecutive and the first record's id is the file's minimum.
    """
    text = (
        spark.read.options(**CSV_OPTIONS, columnNameOfCorruptRecord=CORRUPT_COLUMN)
        .schema(_string_schema())
        .csv(landing)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    first = text.groupBy("_path").agg(F.min("_row_id").alias("_first_id"))
    typed = [(i + 1, name, dtype) for i, (name, dtype) in enumerate(SALES_FIELDS) if not isinstance(dtype, T.StringType)]
    bad = [
        F.when(F.col(name).isNotNull() & loaded_value(name, dtype).isNull(), F.lit(pos))
        for pos, name, dtype in typed
    ]
    first_bad = reduce(lambda a, b: F.coalesce(a, b), bad)
    flagged = text.select(
        "drop_id",
        "_path",
        "_row_id",
        F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("field_count")).when(first_bad.isNotNull(), F.lit("bad_value")).alias("problem"),
        F.when(F.col(CORRUPT_COLUMN).isNull(), first_bad).cast("int").alias("field_position"),
    ).where(F.col("problem").isNotNull())
    return (
        flagged.join(first, "_path")
        .withColumn("drop_id", F.col("drop_id").cast("bigint"))
        .join(deliveries.select("drop_id", "file_name"), "drop_id")
        .select(
            "drop_id",
            "file_name",
            (F.col("_row_id") - F.col("_first_id") + 1).alias("record_number"),
            "problem",
            "field_position",
        )
    )
