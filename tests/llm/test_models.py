"""Language-model scores and vector search against brute force, on data made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from beatwise.llm import ngram_model, vector_search


def test_scores(spark):
    rng = random.Random(5)
    line = lambda: " ".join(f"{a} {a}x" for a in (f"w{int(rng.expovariate(0.05))}" for _ in range(30)))  # pairs go together
    texts = [line() for _ in range(300)] + ["", None, "New NEW new", "unseen words only"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_model.score(frame, frame.where("doc_id < 250")).collect()
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(token for own in tokens[:250] for token in own)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for row in found:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[token] > 0 for token in own))
        assert row.base_score == pytest.approx(base)
    held_out = [row for row in found if 250 <= row.doc_id < 300]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_rare_words_count_in_a_large_corpus(spark):
    common = spark.range(60).selectExpr("id as doc_id", "repeat('a b ', 50000) as text")  # six million tokens
    training = common.unionByName(spark.createDataFrame([(100, "seldom heard")], "doc_id long, text string"))
    asked = spark.createDataFrame([(1, "seldom"), (2, "never"), (3, "seldom heard"), (4, "heard seldom")], "doc_id long, text string")
    whole, parts = ({row.doc_id: row.score for row in ngram_model.score(asked, training, size).collect()}
                    for size in (ngram_model.SEGMENT_BYTES, 16))
    assert whole[1] > whole[2] + 0.5
    assert whole[3] > whole[4] + 0.5
    assert parts == whole  # also if the model goes to the tasks in many segments


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 32)).astype("float32")
    vectors[1:200] = vectors[0]  # one vector with very many copies
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [None] + [1.0] * 31), (None, [1.0] * 32)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.search(frame, frame.where("vec_id % 50 = 0")).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        best = np.lexsort((np.arange(3000), -score))[:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], score[own["vec_id"]])
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.99 * 5 * 60
    assert set(found["query_id"]) == set(range(0, 3000, 50))


def test_neighbours_in_other_cells(spark):
    rng = np.random.default_rng(8)
    ends = np.repeat(np.eye(16)[:2], [3, 9], axis=0) + rng.normal(0, 0.05, (12, 16))  # a small group far from a larger one
    frame = spark.createDataFrame([(i, end.tolist()) for i, end in enumerate(ends)], "vec_id long, embedding array<float>")
    found = vector_search.search(frame, frame).groupBy("query_id").count().collect()
    assert {row.query_id: row["count"] for row in found} == dict.fromkeys(range(12), 5)


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_search.search(empty, empty).count() == 0
