"""Connected components of a large graph by union-find in tasks and contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.session import checkpoint


def union_find(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The smallest connected node for every node that occurs in the pairs."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        parent.setdefault(node, node)
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in pairs:
        left, right = root(left), root(right)
        if left != right:
            parent[max(left, right)] = min(left, right)
    return {node: root(node) for node in parent}


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(a, b)``; a component is named by its smallest node.

    Each task joins the links it holds into trees. A node that got different
    roots in different tasks links those roots, and these links are grouped in
    the same way, until none are left. Every level has fewer nodes than the one before.
    """

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = union_find(pair for batch in batches for pair in zip(batch["a"].tolist(), batch["b"].tolist()))
        yield pd.DataFrame({"node": list(found.keys()), "root": list(found.values())}, dtype="int64")

    levels, links = [], links.select("a", "b").where("a <> b")
    while True:
        rooted = checkpoint(links.mapInPandas(trees, "node long, root long"))
        lowest = checkpoint(rooted.groupBy("node").agg(F.min("root").alias("root")))
        levels.append(lowest)
        links = (rooted.join(lowest.withColumnRenamed("root", "low"), "node").where("root <> low")
                 .select(F.col("root").alias("a"), F.col("low").alias("b")).distinct())
        links = checkpoint(links)
        if links.isEmpty():
            break
    named = levels.pop()
    while levels:
        above = named.select(F.col("node").alias("root"), F.col("root").alias("top"))
        named = levels.pop().join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return named.withColumnRenamed("root", "component")
