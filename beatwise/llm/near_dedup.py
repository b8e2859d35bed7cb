"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union-find.

A document is the set of its distinct five-word shingles. SuperMinHash gives
every shingle one random rank per signature slot, but the ranks of a shingle are
a permutation, which lowers the variance against independent hash functions; a
document stops drawing ranks as soon as none can improve its signature.

Documents with equal sets form one class and are compared once. Classes that
share a band of their signatures are candidates. In every bucket all classes are
first compared with the one that has most company, so a bucket of near copies
costs one comparison each. Classes that this leaves in different components are
compared where a shingle that the centre lacks, or their closeness to it, still
allows a link. Links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.llm import words as W
from beatwise.llm.grouping import components
from beatwise.session import checkpoint

SHINGLE = 5
ROWS, BANDS = 6, 48  # a pair at the threshold of 0.75 shares a band with probability 0.9999
SLOTS = ROWS * BANDS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
TRACED = 8           # rounds whose swaps are followed back instead of keeping whole permutations
HELD = 1 << 14       # shingles whose permutations are in memory together; a larger set is taken alone


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = W.split_words(data, offsets)
    hashes, first = W.word_hashes(words, lower=True), words.first
    starts = W.window_starts(first, SHINGLE)
    shingles = W.span_hashes(hashes, starts, starts + SHINGLE)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(np.diff(first) - SHINGLE + 1, 0))])
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    sets = [np.unique(shingles[low:high]) for low, high in zip(bounds, bounds[1:])]
    for text, shingle in zip(short, W.span_hashes(hashes, first[short], first[short + 1])):
        sets[text] = np.array([shingle])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values per set. A value holds the drawing round above and a random number below."""
    sizes = np.array([len(one) for one in sets], np.int64)
    best = np.full((len(sets), SLOTS), EMPTY)
    flat = best.reshape(-1)
    shingle = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    swaps, order = [], None
    for turn in range(SLOTS):
        draw = W.mix(shingle + np.uint64((turn * 0x9E3779B97F4A7C15 + 1) & 0xFFFFFFFFFFFFFFFF))
        other = turn + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS - turn)).astype(np.int64)
        if turn < TRACED:  # what the permutation holds at ``other`` after the swaps so far
            slot = other.copy()
            for earlier in range(turn - 1, -1, -1):
                slot = np.where(slot == swaps[earlier], earlier, np.where(slot == earlier, swaps[earlier], slot))
            swaps.append(other)
        else:
            if order is None:
                order = np.tile(np.arange(SLOTS, dtype=np.int16), (len(shingle), 1))
                rows = np.arange(len(shingle))
                for earlier, swap in enumerate(swaps):
                    order[rows, earlier], order[rows, swap] = order[rows, swap], order[rows, earlier].copy()
            rows = np.arange(len(shingle))
            slot = order[rows, other].astype(np.int64)
            order[rows, other] = order[rows, turn]
            order[rows, turn] = slot
        np.minimum.at(flat, owner * SLOTS + slot, np.uint64(turn << 32) | (draw >> np.uint64(32)))
        open_sets = best.max(axis=1) >= np.uint64((turn + 1) << 32)
        alive = open_sets[owner]
        if not alive.all():
            shingle, owner = shingle[alive], owner[alive]
            swaps = [swap[alive] for swap in swaps]
            order = order[alive] if order is not None else None
        if not len(shingle):
            break
    return best


def signatures_in_parts(sets: list[np.ndarray]) -> np.ndarray:
    """``signatures`` of a few sets at a time, so that memory does not grow with their number."""
    part = np.cumsum([len(one) for one in sets]) // HELD
    cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(sets)]
    return np.concatenate([signatures(sets[low:high]) for low, high in zip(cuts, cuts[1:])])


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A hash of every band of every signature."""
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = W.mix(keys ^ signature[:, row::ROWS])
    return keys


def fingerprints(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, node, bands)`` per row; ``node`` is the same for equal sets, null for empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in W.text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets)
                keys = band_keys(signatures_in_parts(sets)).view(np.int64)
                nodes = [_node(one) if len(one) else None for one in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(sets)), pa.array([len(one) for one in sets], pa.int64()),
                     pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(
                         pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1)))],
                    ["doc_id", "n_shingles", "node", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, bands array<long>")


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, shingles)`` for the documents ``wanted(doc_id, node)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, data, offsets in W.text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets)
                nodes = batch.column(0).slice(low, len(sets)).to_pylist()
                same = [i for i, one in enumerate(sets) if len(one) and _node(one) == nodes[i]]  # ids can repeat
                yield pa.RecordBatch.from_arrays(
                    [pa.array([nodes[i] for i in same], pa.int64()),
                     pa.array([sets[i].tobytes() for i in same], pa.binary())], ["node", "shingles"])

    texts = documents.select("doc_id", "text").join(wanted, documents["doc_id"].eqNullSafe(wanted["doc_id"]))
    return texts.select("node", "text").mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of nodes ``(a, b)`` with both set sizes and the number of shared shingles."""

    @F.pandas_udf("int")
    def shared(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            both = np.sort(np.frombuffer(a + b, np.uint64))
            found.append(int((both[1:] == both[:-1]).sum()))
        return pd.Series(found, dtype="int32")

    size = lambda name: (F.length(name) / 8).cast("int")
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", size("left").alias("size_a"), size("right").alias("size_b"),
                    shared("left", "right").alias("shared")))


LINKED = "100 * shared >= 75 * (size_a + size_b - shared)"


def _own_shingles(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """``stars(a, b, ...)`` with one row for each shingle that ``b`` has and its centre ``a`` lacks."""

    @F.pandas_udf("array<bigint>")
    def own(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([np.setdiff1d(np.frombuffer(b, np.int64), np.frombuffer(a, np.int64), assume_unique=True)
                          for a, b in zip(left, right)])

    return (stars.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .select(*stars.columns, F.explode(own("left", "right")).alias("shingle")))


def _across(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs around one centre that may still link although they are in different components.

    Let x and y share i shingles, enough for a link. Either one of these is
    missing in the centre c, so a shingle of their own leads x to y. Or c has
    all of them; then x shares at least i shingles with c, and so does y.
    The second case is only open when x or y is smaller than c, for otherwise both
    would be linked to c.

    In the first case it is enough to look at the start of each set. Order the
    shingles around c alike for all sets: those that no other component has, the
    other ones that c lacks from rare to common, then those of c. Linked sets share three
    quarters of either, so the first shingle they share lies in the first quarter
    of both, or right after it, and enough must follow it.
    """
    own = checkpoint(_own_shingles(stars.select("a", "b", "component", "size_b", "shared"), sets))
    spread = own.groupBy("a", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.count(F.lit(1)).alias("n"))
    own = own.join(spread.where("low <> high").select("a", "shingle", "n"), ["a", "shingle"])
    one_set = Window.partitionBy("a", "b")
    alone = F.col("size_b") - F.col("shared") - F.count(F.lit(1)).over(one_set)
    place = alone + F.row_number().over(one_set.orderBy("n", "shingle"))
    own = checkpoint(own.select("a", "b", "component", "shingle", "size_b", (F.col("size_b") - place + 1).alias("left"))
                     .where("4 * left >= 3 * size_b"))
    enough = 7 * F.least("l.left", "r.left") >= 3 * (F.col("l.size_b") + F.col("r.size_b"))
    outside = own.alias("l").join(own.alias("r"), (F.col("l.a") == F.col("r.a")) & enough
                                  & (F.col("l.component") < F.col("r.component"))
                                  & (F.col("l.shingle") == F.col("r.shingle")))
    close = stars.where("4 * shared >= 3 * size_b")  # what a link needs at least
    needed = 3 * (F.col("l.size_b") + F.col("r.size_b"))  # seven times the shingles that these two need
    inside = close.where("size_b < size_a").alias("l").join(
        close.alias("r"), (F.col("l.a") == F.col("r.a")) & (F.col("l.component") != F.col("r.component"))
        & (7 * F.least("l.shared", "r.shared") >= needed))
    pair = [F.least("l.b", "r.b").alias("a"), F.greatest("l.b", "r.b").alias("b")]
    return outside.select(*pair).unionByName(inside.select(*pair)).distinct()


def group(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Words are lower-cased (A-Z) runs without white space. A document without
    words has no shingles and stands alone. ``component_id`` is the smallest id
    of the documents linked directly or through others; null ids are larger than
    all others, and rows with equal texts are linked whatever their ids.
    """
    prints = checkpoint(fingerprints(documents))
    classes = prints.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    buckets = classes.select("node", F.explode("bands").alias("band"))
    crowd = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = checkpoint(buckets.join(crowd, "band"))
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))  # the class with most company is the centre
    centres = shared.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", "node"))["node"].alias("a"))
    pairs = checkpoint(shared.join(centres, "band").where("node <> a").select("a", F.col("node").alias("b")).distinct())
    ids = prints.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sets = checkpoint(_sets_of(documents, ids.join(weight.select("node"), "node")))
    stars = checkpoint(_compared(pairs, sets))
    links = stars.where(LINKED).select("a", "b")
    named = checkpoint(components(links))
    stars = stars.join(named.withColumnRenamed("node", "b"), "b", "left").withColumn(
        "component", F.coalesce("component", "b"))
    mixed = stars.groupBy("a").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    more = _compared(_across(checkpoint(stars.join(mixed.select("a"), "a")), sets), sets).where(LINKED)
    # Compared before they are grouped: a task that does both holds two Python workers, which then stay alive.
    named = components(links.unionByName(checkpoint(more.select("a", "b"))))
    nodes = prints.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = nodes.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return nodes.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("smallest", "doc_id")).alias("kept"))


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return group(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
