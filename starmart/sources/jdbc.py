"""Reading and writing whole tables of a relational database over JDBC.

Reads are split into parallel range queries on a numeric or date column when one is given, so a
large table is not pulled through one connection; writes are batched and, on overwrite, can
truncate instead of dropping the table so its declared types and grants survive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The whole table. With partition_column, its min and max are read first and the table is
    read as num_partitions range queries between them (every row lands in exactly one)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", DEFAULT_FETCH_SIZE)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.load()
    bounds = (
        reader.option("dbtable", f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}) b")
        .load()
        .select(F.col("lo").cast("string"), F.col("hi").cast("string"))
        .first()
    )
    if bounds is None or bounds[0] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", bounds[0])
        .option("upperBound", bounds[1])
        .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        .load()
    )


def write_table(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str], mode: str = "overwrite", truncate: bool = False
) -> None:
    """Writes df to the table in the given save mode, in batches; overwrite replaces every row."""
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", DEFAULT_BATCH_SIZE)
        .option("truncate", str(truncate).lower())
    )
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
