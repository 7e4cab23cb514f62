"""A profile of every column of a table, from one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: missing and distinct values, smallest and largest value, and the most frequent one.

    df has text, whole-number and decimal columns. Every row becomes one (column, value) row per column; equal values
    are counted map-side before they are shuffled, so a common value is one row per task. Numbers are ordered by value
    and text by its bytes; of equally frequent values the smallest is taken. An empty table still has a row per column.
    """
    widest = max([f.dataType.precision - f.dataType.scale for f in df.schema if isinstance(f.dataType, T.DecimalType)] + [19])
    deepest = max([f.dataType.scale for f in df.schema if isinstance(f.dataType, T.DecimalType)] + [0])
    number = f"decimal({widest + deepest},{deepest})"

    def value(field: T.StructField):
        column = F.col(f"`{field.name}`")
        order = F.lit(None) if isinstance(field.dataType, T.StringType) else column
        return F.struct(order.cast(number).alias("number"), column.cast("string").alias("text"))

    values = df.select(*[value(f).alias(f.name) for f in df.schema]).unpivot([], df.columns, "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    present = F.col("value.text").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("rows")).alias("rows"), F.col("value"))))
    profile = counts.groupBy("column_name").agg(
        F.sum(F.when(~present, F.col("rows"))).alias("null_rows"), F.count(F.when(present, 1)).alias("distinct_values"),
        F.min(F.when(present, F.col("value"))).alias("least"), F.max(F.when(present, F.col("value"))).alias("most"), top.alias("top"),
    )
    columns = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(df.columns, 1)], "column_name string, position int")
    none = F.lit(0).cast("long")
    return columns.join(profile, "column_name", "left").select(
        "column_name", "position", F.coalesce("null_rows", none).alias("null_rows"), F.coalesce("distinct_values", none).alias("distinct_values"),
        F.col("least.text").alias("min_value"), F.col("most.text").alias("max_value"), F.col("top.value.text").alias("top_value"),
        F.coalesce(-F.col("top.rows"), none).alias("top_rows"),
    )
