"""Nearest vectors by cosine, from one-bit codes and exact reranking.

Vectors are dealt into cells around centroids. Within a cell each vector is
stored as the signs of its randomly rotated offset from the centroid, with two
correction scalars. A query looks up the packed bits in a table of its own to
estimate its inner products with the vectors of all cells, and the known error of
the estimate bounds each one from both sides: only vectors whose upper bound
reaches the best lower bounds are compared exactly, in double precision.

Equal vectors are searched once and keep their smallest ids, so a vector with
very many copies costs no more than another. Queries go to every task in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.session import checkpoint

SAMPLE = 65_536      # vectors that the centroids are fitted on, at most
MOST_CELLS = 2048
PART = 8192          # vectors searched by one task, at least
QUERIES = 16_384     # queries sent to the tasks together
BOUND = 3.0          # width of the error bounds, in deviations of the estimate


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centroids of a sample of unit vectors (spherical k-means)."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], first)
        norms = np.linalg.norm(sums, axis=1)
        centres[used[norms > 0]] = sums[norms > 0] / norms[norms > 0, None]
    return centres


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray, centres: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(packed signs, offset length, inner product of the offset's direction with its code)`` of unit vectors."""
    offset = vectors - centres
    length = np.linalg.norm(offset, axis=1)
    turned = (offset / np.maximum(length, 1e-12)[:, None]) @ turn
    signs = turned > 0
    aligned = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return np.packbits(signs, axis=1), length, np.maximum(aligned, 1e-6)


def estimate(query: np.ndarray, centres: np.ndarray, cell: np.ndarray, codes: np.ndarray, length: np.ndarray,
             aligned: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of a unit query with vectors of any cells, and the half-width of their bounds."""
    size = len(query)
    turned = np.zeros(codes.shape[1] * 8)
    turned[:size] = query @ turn
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
    table = signs @ turned.reshape(-1, 8).T  # sum of the query's parts where a byte of a code has ones
    ones = table[codes, np.arange(codes.shape[1])].sum(axis=1)
    along_code = (2 * ones - turned.sum()) / np.sqrt(size)
    error = np.sqrt(np.maximum(1 - aligned ** 2, 0)) / aligned / np.sqrt(max(size - 1, 1))
    return (centres @ query)[cell] + length * along_code / aligned, BOUND * length * error + 1e-9


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest vectors other than itself.

    Both inputs hold ``(vec_id, embedding)``, and every query is one of the
    vectors. Null, zero and non-finite vectors, vectors without an id and those
    of another length than most take no part. Ties go to the smaller id, and
    rows repeated with the same id and vector count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    valid = vectors.where(usable).select("vec_id", "embedding").distinct()
    size = valid.agg(F.mode(F.size("embedding"))).first()[0]
    first_ids = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    groups = checkpoint(valid.where(F.size("embedding") == (size or 0)).withColumn("place", first_ids)
                        .where(F.col("place") <= k + 1).groupBy("embedding")
                        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("key", F.col("ids")[0]))
    count = groups.count()
    cells = max(1, min(MOST_CELLS, round(count ** 0.5 / 2)))
    sample = groups.orderBy(F.xxhash64("key"), "key").limit(min(SAMPLE, 64 * cells)).select("embedding").toPandas()
    session = vectors.sparkSession
    centres = (fit_cells(unit(np.array(sample["embedding"].tolist(), float)), cells) if count else np.zeros((1, 1)))
    shared = session.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres = shared.value
        for batch in batches:
            if len(batch):
                vectors = unit(np.array(batch["embedding"].tolist(), float))
                cell = np.argmax(vectors @ centres.T, axis=1)
                codes, length, aligned = encode(vectors, centres[cell], rotation(vectors.shape[1]))
                yield batch.assign(cell=cell, code=[code.tobytes() for code in codes], length=length, aligned=aligned)

    indexed = checkpoint(groups.select("key", "embedding").mapInPandas(
        deal, "key long, embedding array<float>, cell int, code binary, length double, aligned double"))
    asked = queries.where(usable).select("vec_id", "embedding").distinct().join(
        groups.select("embedding", "key"), "embedding").select(F.col("vec_id").alias("query_id"), "key")
    asked = checkpoint(asked)
    wanted = checkpoint(groups.join(asked.select("key").distinct(), "key", "left_semi").select("key", "embedding"))
    blocks = max(1, -(-wanted.count() // QUERIES))

    def searched(block: int) -> DataFrame:
        """The nearest vectors that each task finds for a block of queries."""
        own = wanted.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toPandas()
        sent = session.sparkContext.broadcast((own["key"].to_numpy(np.int64), np.array(own["embedding"].tolist(), np.float32)))

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            centres, (keys, asking) = shared.value, sent.value
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(keys)  # of each query so far
            for batch in batches:
                if not len(batch):
                    continue
                raw = np.array(batch["embedding"].tolist(), float)
                norms = np.linalg.norm(raw, axis=1)
                ids, cell = batch["key"].to_numpy(), batch["cell"].to_numpy()
                codes = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(len(batch), -1)
                length, aligned, turn = batch["length"].to_numpy(), batch["aligned"].to_numpy(), rotation(raw.shape[1])
                for i, query in enumerate(asking.astype(float)):
                    norm = np.linalg.norm(query)
                    middle, width = estimate(query / norm, centres, cell, codes, length, aligned, turn)
                    near, score = best[i]
                    least = score[k] if len(score) > k else -np.inf
                    if len(middle) > k:
                        least = max(least, np.partition(middle - width, -(k + 1))[-(k + 1)])
                    chosen = np.flatnonzero(middle + width >= least)
                    near = np.append(near, ids[chosen])
                    score = np.append(score, (raw[chosen] * query).sum(axis=1) / (norms[chosen] * norm))
                    order = np.lexsort((near, -score))[:k + 1]
                    best[i] = near[order], score[order]
            if best:
                yield pd.DataFrame({"key": np.repeat(keys, [len(near) for near, _ in best]),
                                    "near": np.concatenate([near for near, _ in best]),
                                    "score": np.concatenate([score for _, score in best])})

        return indexed.coalesce(max(1, -(-count // PART))).mapInPandas(compare, "key long, near long, score double")

    near = reduce(DataFrame.unionByName, map(searched, range(blocks)))
    best = Window.partitionBy("key").orderBy(F.desc("score"), "near")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = near.join(groups.select(F.col("key").alias("near"), "ids"), "near").select(
        "key", "score", F.explode("ids").alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.join(named, "key").where(F.col("vec_id") != F.col("query_id")).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return search(vectors, vectors.where("vec_id % 50 = 0"))
