"""Connected components of a bipartite membership graph.

Nodes (e.g. districts) are linked when they share a group (e.g. an area that
straddles their boundary). No pair of nodes within a group is ever emitted: each
round takes the smallest label within every group. A label is itself a node, and all nodes
that carry it move on together to the smallest label that any of them has met; then
every node takes over the label of its label. So the stretch that labels travel multiplies
with each round, and rounds grow with the logarithm of the longest chain. Lineage is cut with a
checkpoint every round, so nothing is lost when an executor dies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.session import checkpoint


def membership_components(edges: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component, size)``: the smallest node of each connected component.

    ``edges`` holds ``(node, group)`` rows; nulls in either column are ignored
    as links, but a non-null node with a null group still forms its own
    component. Labels compare by code point, so the component name is the
    smallest node text.
    """
    nodes = edges.where(F.col(node).isNotNull()).select(node).distinct()
    links = edges.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(node, group).distinct()
    links = checkpoint(links)
    labels = checkpoint(nodes.withColumn("label", F.col(node)))
    while True:
        lowest = links.join(labels, node).groupBy(group).agg(F.min("label").alias("_met"))
        met = links.join(lowest, group).join(labels, node).groupBy("label").agg(F.min("_met").alias("_met"))
        moved = checkpoint(labels.join(met, "label", "left").select(
            node, F.least("label", "_met").alias("label"), (F.col("_met") < F.col("label")).alias("_changed")))
        if moved.where("_changed").isEmpty():
            break
        onward = moved.select(F.col(node).alias("label"), F.col("label").alias("_next"))
        labels = checkpoint(moved.join(onward, "label").select(node, F.col("_next").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component"), "size")
