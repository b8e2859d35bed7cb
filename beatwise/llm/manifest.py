"""A Merkle manifest of a table: one digest that vouches for every row, and proofs for single rows.

Leaves are digests of rows. Up to eight neighbouring nodes have a common
parent, whose digest covers theirs, until one node remains; each language has
its own tree, and the trees' roots are the leaves of one more.

The nodes of a tree are kept in append logs in the order they are completed
(postorder). Aligned builders each take 8^4 consecutive leaves and write their
log from front to back without knowing any other, as a subtree's nodes lie
together in postorder. Their roots are the leaves of the next tier of builders. The
place of a node in its log follows from the sizes of the complete subtrees
before it (:func:`position`), so proofs read siblings straight from the log. Each tier
proves the roots of the tier below, so a row's proof needs its own builder's log and
one short path from above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from beatwise.session import checkpoint

FAN = 8      # nodes with a common parent
LEVELS = 4   # levels of nodes that one builder adds, at most
HEX = 64     # characters of a digest

# The way from a leaf to the root: for each level the node's place among its siblings, and their digests.
PATH = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))


def position(level: int, index: int, leaves: int) -> int:
    """Where the ``index``-th node of a level lies in the postorder log of a tree with so many leaves.

    Before its last leaf come all earlier leaves and the nodes they complete; the
    nodes from that leaf up to this one follow it directly.
    """
    last = min((index + 1) * FAN ** level, leaves) - 1
    before, size = last, FAN
    while size <= last:
        before += last // size
        size *= FAN
    return before + level


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while FAN ** levels < leaves:
        levels += 1
    return levels


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build_log(leaves: list[str], levels: int) -> str:
    """The nodes over ``leaves``, so many levels high, in the order they are completed."""
    log, waiting = [], [[] for _ in range(levels)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        for children in waiting:
            children.append(node)
            if len(children) < FAN and i < len(leaves):
                break
            node = _digest("".join(children))
            children.clear()
            log.append(node)
    return "".join(log)


def read_paths(log: str, leaves: int, levels: int) -> list[list[dict]]:
    """For each leaf its siblings on the way to the builder's root, read from the log."""
    steps = []  # of every node, level by level
    for level in range(levels):
        places = [position(level, i, leaves) * HEX for i in range(-(-leaves // FAN ** level))]
        nodes = [log[at:at + HEX] for at in places]
        steps.append([{"place": i % FAN, "siblings": "".join(nodes[i - i % FAN:i] + nodes[i + 1:i - i % FAN + FAN])}
                      for i in range(len(nodes))])
    return [[steps[level][i // FAN ** level] for level in range(levels)] for i in range(leaves)]


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each after its length in bytes, so no two rows read the same; a null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
                             for value in values]), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its siblings lead to."""
    def parent(node: Column, step: Column) -> Column:
        before, siblings = step["place"] * HEX, step["siblings"]
        return F.sha2(F.concat(F.left(siblings, before), node, F.substring(siblings, before + 1, F.length(siblings))), 256)

    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``(tree, size, place, leaf, row)``: the size of each leaf's tree and its place in it, by ``key`` and ``leaf``, from 0.

    The table is sorted into ranges. The sizes of a tree's parts in earlier
    ranges give each range its first number, so no task sees a whole tree.
    """
    ranges = checkpoint(leaves.orderBy("tree", "key", "leaf").withColumn("number", F.monotonically_increasing_id())
                        .withColumn("range", F.shiftright("number", 33)))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    parts = (ranges.groupBy("tree", "range").agg(F.min("number").alias("least"), F.count("*").alias("rows"))
             .select(F.col("tree").alias("same_tree"), F.col("range").alias("same_range"), F.sum("rows").over(tree).alias("size"),
                     (F.coalesce(before, F.lit(0)) - F.col("least")).alias("shift")))
    same = F.col("tree").eqNullSafe(F.col("same_tree")) & (F.col("range") == F.col("same_range"))
    return ranges.join(parts, same).select("tree", "size", (F.col("number") + F.col("shift")).alias("place"), "leaf", "row")


def _levels(size: int) -> int:
    return LEVELS if size > FAN ** LEVELS else height(size)


def _write_logs(nodes: DataFrame) -> DataFrame:
    """The log of every builder, next to its leaves and what they bring along, and the digest of its root.

    ``nodes`` holds ``(tree, size, place, leaf, row)``.
    """
    builders = nodes.groupBy("tree", "size", F.expr(f"place div {FAN ** LEVELS}").alias("builder")).agg(
        F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("leaves"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [build_log(leaves.values.field("leaf").to_pylist(), _levels(size.as_py()))
                    for size, leaves in zip(batch.column("size"), batch.column("leaves"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.string())], [*batch.schema.names, "log"])

    logs = builders.mapInArrow(run, StructType([*builders.schema, StructField("log", StringType())]))
    return checkpoint(logs.withColumn("root", F.right("log", F.lit(HEX))))


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all builders: those over the leaves, those over the roots of these, and so on to one root for each tree."""
    tiers = [_write_logs(leaves)]
    while not tiers[-1].where(F.col("size") > FAN ** LEVELS).isEmpty():
        tiers.append(_write_logs(tiers[-1].select(
            "tree", F.ceil(F.col("size") / FAN ** LEVELS).alias("size"), F.col("builder").alias("place"),
            F.col("root").alias("leaf"), F.struct(F.lit(0)).alias("row"))))
    return tiers


def _read_paths(logs: DataFrame, above: DataFrame) -> DataFrame:
    """``(tree, subroot, place, leaf, row, path)`` of every leaf; ``above`` holds the paths of the builders' roots."""
    above = above.select(F.col("tree").alias("same_tree"), F.col("place").alias("same_place"), "subroot",
                         F.col("path").alias("above"))
    same = F.col("tree").eqNullSafe(F.col("same_tree")) & (F.col("builder") == F.col("same_place"))
    joined = logs.join(above, same).select("tree", "subroot", "size", "log", "above", "leaves")
    leaf = joined.schema["leaves"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (size, log, above) in enumerate(zip(*(batch.column(k).to_pylist() for k in ("size", "log", "above")))):
                leaves = batch.column("leaves")[i].values
                paths = [path + above for path in read_paths(log, len(leaves), _levels(size))]
                same = pa.array([i] * len(leaves))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("tree").take(same), batch.column("subroot").take(same), *leaves.flatten(),
                     pa.array(paths, PATH)], ["tree", "subroot", *leaf.names, "path"])

    path = StructField("path", joined.schema["above"].dataType)
    return joined.mapInArrow(run, StructType([*joined.schema[:2], *leaf, path]))


def _proved(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The path of every leaf, from those of the trees' roots downwards."""
    for logs in reversed(tiers):
        roots = _read_paths(logs, roots)
    return roots


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the proof that the row is part of the table.

    ``leaves`` holds ``tree`` (its values may be null), ``key``, which orders a
    tree's leaves (nulls first, equal keys by digest), ``leaf``, a digest, and any other
    columns, none of them named as the new ones. An empty table has no root and no rows.
    """
    row = F.struct(*[name for name in leaves.columns if name != "tree"]).alias("row")
    trees = _tiers(_numbered(checkpoint(leaves.select("tree", "key", "leaf", row))))
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"))
    forest = _tiers(_numbered(subroots.select("*", F.struct("key").alias("row"))))
    start = forest[-1].select("tree", F.lit(0).alias("place"), F.lit("").alias("subroot"),
                              F.expr("cast(array() as array<struct<place: int, siblings: string>>)").alias("path"))
    tops = checkpoint(_proved(forest, start).select(
        F.col("row.key").alias("tree"), F.lit(0).alias("place"), F.col("leaf").alias("subroot"), "path"))
    root = forest[-1].select("root").first()
    return _proved(trees, tops).select("tree", "row.*", "subroot", F.lit(root and root[0]).alias("root"), "path")


def audit(documents: DataFrame) -> DataFrame:
    """Whether the received text of each document is the one that the manifest vouches for.

    ``documents`` holds the columns doc_id, source, lang, n_chars and text, and
    ``received``, the text as it arrived somewhere else. The manifest is built
    over the first five, a tree for each language. Nulls are values, also in ``lang`` and
    ``doc_id``, and repeated rows are leaves of their own. ``folded_root`` is the root that
    the received row and its proof lead to, and ``verified`` whether that is the table's.
    """
    others = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), row_digest(*others, "text").alias("leaf"),
                              row_digest(*others, "received").alias("claimed"))
    found = prove(leaves).withColumn("folded_root", folded("claimed", "path"))
    siblings = F.array_join(F.transform("path", lambda step: step["siblings"]), "")
    return found.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
