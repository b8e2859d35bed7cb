"""Exact inner products against brute force, on vectors made up for the tests."""

from __future__ import annotations

import random

from beatwise.llm import exact_search


def brute_force(vectors: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    found = []
    for query in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], vector)), i) for i, vector in vectors.items() if i != query)
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return found


def test_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATES", 100)  # several blocks of each kind
    monkeypatch.setattr(exact_search, "QUERIES", 10)
    rng = random.Random(2)
    vectors = {i: [rng.choice((0, 0, 0, 0, 3, -2, 1 << 20)) for _ in range(rng.choice((0, 5, 30)))] for i in range(600)}
    vectors |= {i: vectors[0] for i in range(50, 200)}  # many copies, so many ties
    rows = [*vectors.items(), (7, vectors[7]), (7, vectors[7]), (None, [1]), (900, None)]
    frame = spark.createDataFrame(rows, "vec_id long, weights array<long>").repartition(5)
    found = exact_search.search(frame, frame.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    assert list(map(tuple, found)) == brute_force(vectors, range(0, 600, 20), 5)


def test_few_vectors(spark):
    rows = [(1, [1, 2]), (2, [3]), (3, [])]
    frame = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    found = exact_search.search(frame, frame).orderBy("query_id", "rank").collect()
    assert list(map(tuple, found)) == brute_force(dict(rows), [1, 2, 3], 5)
    assert exact_search.search(frame.limit(0), frame.limit(0)).count() == 0
    assert exact_search.search(frame, frame.limit(0)).count() == 0


def test_quantised(spark):
    rows = [(1, [0.5, -0.001, 0.0]), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")]), (5, None), (6, [0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, exact_search.quantised(frame).collect())) == [(1, [128, -1, 0]), (6, [0])]
