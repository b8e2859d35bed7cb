"""Periodic runs against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from beatwise.llm import periodic_runs


def brute_force(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def repetitive(rng: random.Random) -> list[str]:
    words = [rng.choice("abc"[:rng.choice((2, 3))]) for _ in range(rng.randrange(60))]
    return words[:7] + words * rng.randrange(4) + words[:rng.randrange(9)]


@pytest.mark.parametrize("shortest", [2, 5, 12, 24])
def test_runs_equal_brute_force(shortest):
    rng = random.Random(shortest)
    values = dict(zip("abc", np.random.default_rng(1).integers(0, 1 << 62, 3).astype(np.uint64)))
    texts = [repetitive(rng) for _ in range(300)]
    texts += [[*word * 2] for word in ("abababa", "aababababa", "aaaaaab", "abaababaab")]  # periods inside periods
    first = np.cumsum([0, *map(len, texts)])
    runs = periodic_runs.find_runs(np.array([values[word] for text in texts for word in text]), first, shortest)
    found = [[] for _ in texts]
    for text, *run in zip(np.searchsorted(first, runs.starts, "right") - 1, *runs):
        found[text].append((int(run[0] - first[text]), int(run[1]), int(run[2])))
    assert found == [brute_force(text, shortest) for text in texts]


def test_collapsed_documents(spark):
    rng = random.Random(7)
    texts = [" \n".join(repetitive(rng)) for _ in range(60)] + ["é ü " * 30, "same " * 40_000, "one two", " \t", "", "", None]
    rows = [(i, text, 5) for i, text in enumerate(texts)] + [(None, "a b " * 9, 5)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int")  # a column named as a new one
    found = periodic_runs.collapse(frame)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        words = (row.text or "").split()
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else brute_force(words, 12)
        assert ([tuple(run) for run in row.runs], row.n_words) == (runs, len(words))
        assert row.collapsed == collapsed(words, runs)


def test_summary(spark):
    text = "x " + "a b c " * 6 + "y " + "d e " * 9
    frame = spark.createDataFrame([(1, text), (2, "nothing here"), (3, None)], "doc_id long, text string")
    digest = lambda value: sha256(value.encode()).hexdigest()
    assert [tuple(row) for row in periodic_runs.summary(frame).orderBy("doc_id").collect()] == [
        (1, 2, 1, 18, 3, 6000, digest("1,18,3\n20,18,2\n"), digest("x a b c y d e")),
        (2, 0, None, None, None, None, digest(""), digest("nothing here")),
        (3, 0, None, None, None, None, digest(""), digest(""))]


def test_empty_table(spark):
    assert periodic_runs.summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
