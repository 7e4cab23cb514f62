"""Merkle manifest of a table: one digest for all rows, and for every row the digests that tie it to that one.

Rows are leaves. Each group of rows (such as a source) has a tree whose nodes join FAN_OUT children; the groups' roots,
in order, are the leaves of one more tree. On every level, windows over runs of siblings read the digests at fixed offsets
before and after a node; the run's bounds mask offsets beyond its first and last node. First children hash their parents.

Places come from range partitioning and one count per partition, so a group with most of the rows is spread over tasks.
Levels are written to the shared checkpoint folder: a level is a sixteenth of the one below, and none is computed twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast, join_null_safe
from starmart.session import scratch_dir

FAN_OUT = 16


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values. Each follows its length in bytes, NULL is a dash, so different rows are written differently."""
    text = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]))


def proof_digest(steps: Column) -> Column:
    """Digest of all sibling digests on a row's way to the root, level by level, left to right."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""))


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(steps, leaf, lambda below, s: digest(F.concat(s["left"], below, s["right"])))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(nodes: DataFrame, group: str, order: Sequence[str], folder: str) -> DataFrame:
    """nodes with their tree (numbered in order of group, NULL first), their place in it and its size."""
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    dealt = _stored(dealt, folder)
    part = F.shiftright("_id", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough for one window and a broadcast.
    offsets = dealt.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    offsets = offsets.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.col("_id").bitwiseAND((1 << 33) - 1)
    numbered = dealt.join(bounded_broadcast(offsets), part == F.col("_part")).withColumn("_nth", F.col("_before") + within)
    trees = numbered.groupBy(group).agg(F.min("_nth").alias("tree"), F.count("*").alias("size"))
    placed = join_null_safe(numbered, trees, [group]).withColumn("place", F.col("_nth") - F.col("tree"))
    return placed.drop("_id", "_part", "_before", "_nth", group)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """nodes with their run and the digests left and right of them in it, joined in order."""
    run = Window.partitionBy("tree", "run").orderBy("place")
    offsets = range(1, FAN_OUT)
    return nodes.withColumn("run", F.expr(f"place div {FAN_OUT}")).withColumns(
        {
            "left": F.concat_ws("", *[F.lag("digest", k).over(run) for k in reversed(offsets)]),
            "right": F.concat_ws("", *[F.lead("digest", k).over(run) for k in offsets]),
        }
    )


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of every level, leaves first; a tree's last node has size 1."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        first_children = _with_siblings(levels[-1].where("size > 1").select("tree", "place", "size", "digest")).where(f"place % {FAN_OUT} = 0")
        parents = first_children.select(
            "tree", F.col("run").alias("place"), F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
            digest(F.concat("digest", "right")).alias("digest"),
        )
        levels.append(_stored(parents, f"{folder}/{len(levels)}"))
        largest = -(-largest // FAN_OUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of every tree's last node."""
    tops = [level.where("size = 1").select("tree", "digest") for level in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def _with_steps(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the siblings on their way up (steps); tops gives the steps and the root digest above each tree."""
    above = None
    for level in reversed(levels):
        ended = level.where("size = 1").join(tops, "tree")
        if above is not None:
            parents = above.select("tree", F.col("place").alias("run"), F.col("steps").alias("_above"), "subroot")
            own = F.array(F.struct("left", "right"))
            inner = _with_siblings(level.where("size > 1")).join(parents, ["tree", "run"])
            inner = inner.withColumn("steps", F.concat(own, "_above")).select(ended.columns)
            ended = ended.unionByName(inner)
        above = ended
    return above


def merkle_manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, received: Mapping[str, str] | None = None) -> DataFrame:
    """rows' order column with leaf, subroot, root, steps, and whether the received values lead to the same root.

    A leaf covers the given columns. Trees are built per value of group over rows ascending by order, NULL first; rows of
    equal order follow their digests, so that repeated rows give the same root in any order. received names, for some of
    the columns, the column that holds the value as it arrived; the root folded from these is folded_root.

    A row alone in its table has no steps, and its leaf is the root. An empty table gives no rows. A NULL value differs from
    an empty text. Texts of any length are hashed whole. Other columns are neither read nor returned.
    """
    spark, folder = rows.sparkSession, scratch_dir(rows.sparkSession, "merkle")
    arrived = [F.col((received or {}).get(c, c)) for c in columns]
    leaves = rows.select(
        F.col(order).alias("_order"), F.col(group).alias("_group"), leaf_digest([F.col(c) for c in columns]).alias("digest"),
        leaf_digest(arrived).alias("received"),
    )
    leaves = _stored(leaves, f"{folder}/leaves")
    levels = _levels(_placed(leaves, "_group", ["_order", "digest"], f"{folder}/dealt"), f"{folder}/levels")
    subroots = _tops(levels).withColumn("_table", F.lit(0))
    groups = _levels(_placed(subroots.withColumn("_tree", F.col("tree")).drop("tree"), "_table", ["_tree"], f"{folder}/groups"), f"{folder}/group-levels")
    top = _tops(groups).first()
    root = F.lit(top["digest"] if top else None).cast("string")
    none = spark.range(1).select(F.lit(0).cast("long").alias("tree"), F.lit(None).cast("string").alias("subroot"), F.expr("array()").cast("array<struct<left:string,right:string>>").alias("steps"))
    above = _with_steps(groups, none).select(F.col("_tree").alias("tree"), "steps", F.col("digest").alias("subroot"))
    found = _with_steps(levels, _stored(above, f"{folder}/subroots"))
    folded = folded_root(F.col("received"), F.col("steps"))
    return found.select(F.col("_order").alias(order), F.col("digest").alias("leaf"), "subroot", root.alias("root"), "steps", folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
