"""The highest inner products of whole-number vectors, by exhaustive term-at-a-time scoring.

A vector is a sparse row: its non-zero components are terms with a weight. Queries and
candidates are dealt into blocks, and every pair of blocks is one group of work, so a
task holds two blocks of fixed size however large the tables are. Within a group the
candidates become an inverted index. A query walks through its terms and adds each
term's weighted postings to an array with one score per candidate; a partition
selection takes the best, and the best of all groups are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.session import checkpoint

CANDIDATES = 4096   # vectors in a block of candidates, about
QUERIES = 1024      # vectors in a block of queries, about
MOST_TASKS = 8192   # tasks that the pairs of blocks are dealt to


def _terms(weights: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, term, weight)`` of all non-zero components."""
    rows = weights.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    values = rows.flatten().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    term = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    held = np.flatnonzero(values)
    return row[held], term[held], values[held]


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the first ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[:k - len(above)])


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, vec_id, score)``: the best candidates of a block for each query, other than itself."""
    candidates = candidates.sort_by("vec_id")
    ids, asking = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    slot, term, weight = _terms(candidates["weights"])
    order = np.argsort(term, kind="stable")
    slot, weight = slot[order], weight[order]
    bounds = np.append(0, np.cumsum(np.bincount(term))).tolist()
    row, asked, factor = _terms(queries["weights"])
    known = asked < len(bounds) - 1
    row, asked, factor = row[known], asked[known].tolist(), factor[known].tolist()
    first = np.searchsorted(row, np.arange(len(asking) + 1)).tolist()
    found = []
    for i, own in enumerate(asking):
        scores = np.zeros(len(ids), np.int64)
        for j in range(first[i], first[i + 1]):
            postings = slice(bounds[asked[j]], bounds[asked[j] + 1])
            scores[slot[postings]] += factor[j] * weight[postings]
        others = np.flatnonzero(ids != own)
        best = others[_highest(scores[others], k)]
        found.append((np.full(len(best), own), ids[best], scores[best]))
    return tuple(map(np.concatenate, zip(*found)))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products with vectors of other ids.

    Both inputs hold ``(vec_id, weights)`` with whole-number weights; a vector may be
    shorter than others, as if it ended in zeros. Scores are exact as long as
    they fit in 64 bits. Ties go to the smaller id. Rows without an id or weights take no
    part, and rows repeated with the same id and weights count once.
    """
    def dealt(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        rows = checkpoint(rows.where("vec_id is not null and weights is not null").select("vec_id", "weights").distinct())
        blocks = max(1, -(-rows.count() // size))
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id", "weights"), F.lit(blocks)).cast("int")), blocks

    candidates, blocks = dealt(vectors, CANDIDATES, "block")
    asked, query_blocks = dealt(queries, QUERIES, "query_block")
    pair = ["query_block", "block"]
    tasks = min(blocks * query_blocks, MOST_TASKS)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = asked.withColumn("block", every(blocks)).repartition(tasks, *pair)
    candidates = candidates.withColumn("query_block", every(query_blocks)).repartition(tasks, *pair)

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = search_block(queries, candidates, k) if len(queries) and len(candidates) else [np.zeros(0, np.int64)] * 3
        return pa.table([*map(pa.array, found)], ["query_id", "vec_id", "score"])

    found = asked.groupBy(*pair).cogroup(candidates.groupBy(*pair)).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """``(vec_id, weights)``: components in whole steps, rounded down; vectors with a null or non-finite one are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * steps)).alias("weights"))


def highest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products of every fiftieth quantised embedding with all others."""
    vectors = quantised(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return search(vectors, vectors.where("vec_id % 50 = 0"))
