"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the table that tells which rows may have a wanted key; its size bounds what every task holds.
KEY_CELLS = 1 << 26


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on keys where NULL matches NULL, keeping one copy of each key column.

    Spark plans the null-safe equality as an ordinary hash or sort-merge join key, so this
    shuffles (or, when adaptive execution finds one side small at run time, broadcasts)
    like any equi-join. Skewed keys on the larger side are split by adaptive skew handling.
    """
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_jk{i}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_jk{i}"]) for i, k in enumerate(keys)])
    return left.join(renamed, cond, how).drop(*[f"_jk{i}" for i in range(len(keys))])


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (one row, or one per calendar day).

    Callers use this only for inputs with a proven bound; data-sized sides are left to
    adaptive execution, which broadcasts them only after measuring them.
    """
    return F.broadcast(df)


def split_by_possible_match(df: DataFrame, key: Column, wanted: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """df in two parts: rows whose key may be among keys (column expression wanted), and rows whose key is surely not.

    Only the first part then needs a join, so wide rows without a match are never shuffled. Keys are folded to a fixed
    number of cells, 63 to a row of a broadcast table; rows of other keys in the same cells come with the first part.
    """
    cell = lambda c: F.pmod(F.xxhash64(c), F.lit(KEY_CELLS))
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("bigint"), (cell(c) % 63).cast("int"))
    table = keys.groupBy(F.floor(cell(wanted) / 63).alias("_word")).agg(F.bit_or(bit(wanted)).alias("_bits"))
    marked = df.join(F.broadcast(table), F.floor(cell(key) / 63) == F.col("_word"), "left")
    possible = F.coalesce(F.col("_bits").bitwiseAND(bit(key)) != 0, F.lit(False))
    return marked.where(possible).select(df.columns), marked.where(~possible).select(df.columns)
