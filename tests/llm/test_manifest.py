"""Merkle proofs against trees built node by node, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from beatwise.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree, leaves first."""
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def siblings(tree: list[list[str]], place: int) -> str:
    found = ""
    for nodes in tree[:-1]:
        first = place - place % 8
        found += "".join(nodes[first:place] + nodes[place + 1:first + 8])
        place //= 8
    return found


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 100, 513])
def test_places_in_the_log(leaves):
    tree = levels([digest(str(i)) for i in range(leaves)])
    log = manifest.build_log(tree[0], len(tree) - 1)
    assert len(log) == 64 * sum(map(len, tree))
    for level, nodes in enumerate(tree):
        for i, node in enumerate(nodes):
            at = 64 * manifest.position(level, i, leaves)
            assert log[at:at + 64] == node


def test_proofs_of_trees_of_many_sizes(spark):
    sizes = {None: 1, "": 8, "a": 9, "b": 5000, "z": 70, "é": 4096}  # in the order of their bytes
    rows = [(tree, key, digest(f"{tree}{key}"), key) for tree, size in sizes.items() for key in range(size)]
    frame = spark.createDataFrame(rows, "tree string, key long, leaf string, size long").repartition(7)
    found = manifest.prove(frame).withColumn("folded", manifest.folded("leaf", "path"))
    found = {(row.tree, row.key): row for row in found.collect()}
    trees = {tree: levels([digest(f"{tree}{key}") for key in range(size)]) for tree, size in sizes.items()}
    top = levels([tree[-1][0] for tree in trees.values()])
    assert len(found) == len(rows)
    for number, (name, tree) in enumerate(trees.items()):
        for key in range(sizes[name]):
            row = found[name, key]
            assert (row.subroot, row.root, row.folded, row.size) == (tree[-1][0], top[-1][0], top[-1][0], key)
            assert "".join(step.siblings for step in row.path) == siblings(tree, key) + siblings(top, number)


def test_altered_rows_are_found(spark):
    rows = [(1, "web", "en", 3, "One", "One"), (2, "web", "en", 3, "Two", "two"), (3, None, None, None, None, None),
            (4, "web", "en", 0, "", None), (5, "web", "de", 1, "x", "x"), (5, "web", "de", 1, "x", "x"), (None, "a", "en", 1, "y", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    found = manifest.audit(frame).collect()
    assert sorted((row.doc_id or 0, row.verified) for row in found) == [
        (0, True), (1, True), (2, False), (3, True), (4, False), (5, True), (5, True)]
    one = next(row for row in found if row.doc_id == 1)
    assert one.leaf == digest("1:13:web2:en1:33:One")
    shifted = frame.select(manifest.row_digest(F.lit("a"), F.lit("1:b")).alias("one"), manifest.row_digest(F.lit("a1:b"), F.lit("")).alias("two"))
    assert all(row.one != row.two for row in shifted.collect())


def test_a_single_row_and_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, received string"
    (row,) = manifest.audit(spark.createDataFrame([(1, "a", "en", 1, "x", "x")], schema)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")
    assert manifest.audit(spark.createDataFrame([], schema)).count() == 0
