"""Global rank and dense rank that never send an unbounded table to one task.

A plain ``rank().over(Window.orderBy(...))`` moves every row into a single partition. Here the
ranking is computed over the distinct sort-key tuples instead, with their multiplicities:

1. Collapse ties: one row per distinct sort-key tuple with its row count (a partial
   aggregation, so a tuple shared by a third of all rows is one row after the map side).
2. Spark's range partitioning deals the tuples out in sort order; a checkpoint fixes which
   partition holds which tuple. Each partition is ranked on its own, and a broadcast table of
   per-partition counts (one row per partition) supplies its offset.
3. Ranks are joined back to the input rows on the sort keys, NULL matching NULL.

``rank`` is 1 + the rows that sort strictly before; ``dense`` is 1 + the distinct tuples that
sort strictly before. Ties are one tuple, so they are never split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast, join_null_safe
from starmart.session import stored


@dataclass(frozen=True)
class SortKey:
    """One sort column: direction and where NULL goes (Spark's defaults when unset)."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        # Spark: NULL first when ascending, last when descending.
        return (not self.descending) if self.nulls_first is None else self.nulls_first

    def order(self, name: str | None = None) -> Column:
        c = F.col(name or self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, True, nulls_first)


def asc(column: str, nulls_first: bool = True) -> SortKey:
    return SortKey(column, False, nulls_first)


def add_global_rank(
    df: DataFrame, keys: Sequence[SortKey], out: str, dense: bool = False, source: DataFrame | None = None
) -> DataFrame:
    """Adds an int column ``out`` with the rank (or dense rank) of each row over the whole table.

    The sort keys are read twice (tie counts, then the join back). source is a stored table with the same
    rows and sort keys as df, when df only adds columns to one; otherwise df is stored first, so that
    neither read recomputes it.
    """
    names = [k.column for k in keys]
    order = [k.order() for k in keys]
    if source is None:
        df = source = stored(df)
    ties = source.groupBy(*names).agg(F.count(F.lit(1)).alias("_ties"))
    dealt = stored(ties.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    w = Window.partitionBy("_range").orderBy(*order)
    rows_before = F.coalesce(F.sum("_ties").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    local = dealt.select(*names, "_range", (F.row_number().over(w) if dense else rows_before + 1).alias("_local"))
    # One row per partition, so this window and the broadcast are small.
    sizes = dealt.groupBy("_range").agg((F.count(F.lit(1)) if dense else F.sum("_ties")).alias("_size"))
    cw = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(cw), F.lit(0)).alias("_offset"))
    ranked = local.join(bounded_broadcast(offsets), "_range")
    ranked = ranked.select(*names, (F.col("_offset") + F.col("_local")).cast("int").alias(out))
    return join_null_safe(df, ranked, names)
