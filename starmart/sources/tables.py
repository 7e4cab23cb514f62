"""The layered warehouse: raw, dwh and analytics layers of Parquet tables, addressed as layer.name.

Layers are catalog databases and tables are external Parquet tables under one root folder, so
a table survives the session. A table is replaced by writing a new version to a folder of its own
and then pointing the catalog at it: readers of an earlier version keep their files, and a write that
fails leaves the table as it was. Old versions stay until they are cleaned up by age. Sorted tables are range
partitioned and sorted within partitions on their key before writing, so the files read in
order yield non-decreasing keys and Parquet statistics let later scans skip row groups. Files are compressed
with zstd, since most of a star table is hash keys, which lighter codecs leave as long as they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import warehouse_root

LAYERS = ("raw", "dwh", "analytics")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A delivered table stored as Parquet at <source_dir>/<name>.parquet."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def sorted_for_storage(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range partitioned and sorted within partitions on order_by (ascending, NULL first)."""
    cols = [F.col(c).asc_nulls_first() for c in order_by]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def write_parquet_counted(df: DataFrame, path: str, order_by: Sequence[str] | None = None, mode: str = "overwrite") -> int:
    """Writes df as Parquet at path and returns the rows written, counted during the write."""
    if order_by:
        df = sorted_for_storage(df, order_by)
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


class Warehouse:
    """Tables of the three layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._made: dict[str, list[str]] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def create_layers(self) -> None:
        """Creates any missing layer; an existing one is left as it is."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def write(self, df: DataFrame, layer: str, name: str, order_by: Sequence[str] | None = None) -> int:
        """Replaces layer.name with df (stored in order_by order when given); returns rows written."""
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        self.create_layers()
        if order_by:
            df = sorted_for_storage(df, order_by)
        obs = Observation(f"{layer}.{name}")
        path = f"{self.path(layer, name)}/version-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("parquet").option("compression", "zstd").save(path)
        self.point(f"{layer}.{name}", path)
        self._made.setdefault(f"{layer}.{name}", []).append(path)
        return int(obs.get["rows"])

    def location(self, layer: str, name: str) -> str:
        """Folder of the version that layer.name stands for at present."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{name}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def delete_replaced(self, layer: str, name: str) -> None:
        """Deletes the versions of layer.name that this object wrote and has since replaced; earlier ones stay."""
        made = self._made.get(f"{layer}.{name}", [])
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in made[:-1]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        del made[:-1]

    def point(self, table: str, path: str) -> None:
        """Makes the catalog table stand for the Parquet files at path, also when another job does the same."""
        schema = self.spark.read.parquet(path).schema
        for attempt in range(10):
            try:
                if self.spark.catalog.tableExists(table) and self.spark.table(table).schema == schema:
                    self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                    self.spark.catalog.refreshTable(table)
                else:
                    self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                    self.spark.catalog.createTable(table, path, "parquet", schema)
                return
            except AnalysisException as error:
                if attempt == 9 or error.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"):
                    raise

    def create_table(self, layer: str, name: str, schema: T.StructType) -> None:
        """Creates an empty typed table unless layer.name exists; an existing one is left as it is.

        The empty table is a version of its own, so files that another session stored under this name stay.
        """
        if not self.exists(layer, name):
            self.write(self.spark.createDataFrame([], schema), layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{layer}.{name}")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def listing(self, names: Sequence[str] | None = None) -> DataFrame:
        """One row per table of the three layers (or per given layer.name): layer, table_name,
        column_count, rows_count."""
        rows = []
        for layer in LAYERS:
            if not self.spark.catalog.databaseExists(layer):
                continue
            for t in self.spark.catalog.listTables(layer):
                if names is not None and f"{layer}.{t.name}" not in names:
                    continue
                df = self.table(layer, t.name)
                rows.append(
                    df.agg(F.count(F.lit(1)).alias("rows_count")).select(
                        F.lit(layer).alias("layer"),
                        F.lit(t.name).alias("table_name"),
                        F.lit(len(df.columns)).cast("int").alias("column_count"),
                        "rows_count",
                    )
                )
        if not rows:
            return self.spark.createDataFrame([], "layer string, table_name string, column_count int, rows_count bigint")
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out
