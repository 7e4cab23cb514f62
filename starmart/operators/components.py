"""Connected components of nodes linked through shared groups, by iterative min-label propagation.

Input is a membership table (node, group): every node of a group is linked to every other, but
the links are never materialised as pairs. Each round, every group takes the smallest label of
its members and every node takes the smallest label of its groups; a pointer-jumping step then
replaces each label by the one its own node had, shortening chains. Rounds repeat until no label changes, and
every round is checkpointed to the shared checkpoint folder, cutting lineage and surviving the
loss of executors. Group and node reductions are map-side combinable min() aggregations, so a
group holding a large share of all nodes is reduced in parallel before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root, release_shuffles


def min_label_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(node, label) for every node, label being the smallest node of its component.

    nodes has one column `node`; memberships has columns `node` and `group`. Labels only ever
    fall, so the rounds end by themselves when none changes.
    """
    checkpoint_root(nodes.sparkSession)
    links = memberships.select("node", "group").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        stepped = _lowered(links, labels)
        # The files of a finished round would otherwise stay on disk while the next ones add theirs.
        release_shuffles(nodes.sparkSession)
        labels = stepped.select("node", "label")
        if stepped.where("label != before").isEmpty():
            return labels


def _lowered(links: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, before, label): labels after one more round, and before it."""
    group_min = links.join(labels, "node").groupBy("group").agg(F.min("label").alias("group_label"))
    via_groups = links.join(group_min, "group").groupBy("node").agg(F.min("group_label").alias("candidate"))
    lower = labels.join(via_groups, "node", "left").select("node", F.col("label").alias("before"), F.least("label", "candidate").alias("via"))
    # The label that the new label's own node had: shorter than joining this round's result with itself.
    jumped = lower.join(labels.select(F.col("node").alias("via"), "label"), "via", "left").select("node", "before", F.least("via", "label").alias("label"))
    return jumped.checkpoint()


def with_component_size(labels: DataFrame) -> DataFrame:
    """(node, label, size): size is the number of nodes sharing the label."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", "label", "size")
