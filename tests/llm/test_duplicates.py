"""Near-duplicate groups and repeated passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from beatwise.llm import near_dedup, substring_dedup
from beatwise.llm.grouping import components, union_find

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node string, spans int"  # with columns named as inner ones


def corpus() -> list[tuple]:
    """Copies with more and more changed words, shared passages, and odd texts."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, passage, texts = words(150), words(70), []
    for changes in range(40):
        copy = list(base)
        for _ in range(changes // 3):
            copy[rng.randrange(len(copy))] = words(1)[0]
        texts.append(" ".join(copy))
    texts += [" ".join(words(60) + passage + words(rng.randrange(60))) for _ in range(15)]
    texts += [texts[0], texts[0].upper(), "same word " * 200, "same word " * 150, "", None, " \n", "one two", "One  two", "é ü"]
    rng.shuffle(texts)
    return [(i, text, "x", i) for i, text in enumerate(texts)]


def test_sets_are_compared_before_links_are_grouped(spark, monkeypatch):
    """A task that compares sets and groups links holds two Python workers at once."""
    plans = []

    def recorded(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)

    monkeypatch.setattr(near_dedup, "components", recorded)
    near_dedup.group(spark.createDataFrame(corpus(), SCHEMA))
    assert len(plans) == 2
    assert not any("Python" in plan for plan in plans)


def test_groups_equal_brute_force(spark):
    rows = corpus()
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = union_find(links)
    found = near_dedup.group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group.get(i, i), group.get(i, i) == i) for i in sorted(sets)]


def test_no_link_around_a_centre_is_lost(spark):
    rng = random.Random(5)
    centre, sets = set(range(200)), {}
    for family in range(6):  # each has more and more shingles that the centre lacks
        core = set(rng.sample(range(200), 160 - 25 * family)) | set(range(1000 * family + 1000, 1000 * family + 1040 + 25 * family))
        for _ in range(12):
            lost = set(rng.sample(sorted(core), rng.randrange(30)))
            sets[len(sets) + 1] = core - lost | {rng.randrange(10**6, 10**9) for _ in range(rng.randrange(25))}
    linked = lambda one, two: 100 * len(one & two) >= 75 * len(one | two)
    sets = {node: one for node, one in sets.items() if not linked(one, centre)}
    links = {(a, b) for a in sets for b in sets if a < b and linked(sets[a], sets[b])}
    stars = spark.createDataFrame([(0, node, 200, len(one), len(one & centre), node) for node, one in sets.items()],
                                  "a long, b long, size_a int, size_b int, shared int, component long")
    stored = spark.createDataFrame([(node, bytearray(np.array(sorted(one), np.uint64).tobytes()))
                                    for node, one in [(0, centre), *sets.items()]], "node long, shingles binary")
    found = {tuple(row) for row in near_dedup._across(stars, stored).collect()}
    assert len(links) > 100 and links <= found


def test_signature_agreement_estimates_similarity():
    shared, left, right = (np.arange(a, b, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for a, b in
                           ((0, 600), (600, 700), (700, 800)))
    first, second = near_dedup.signatures([np.concatenate([shared, left]), np.concatenate([shared, right])])
    assert abs((first == second).mean() - 0.75) < 0.1


def test_removed_passages_equal_brute_force(spark):
    rows = corpus()
    seen, expected = set(), {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        kept = text if not gone else " ".join(word for k, word in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), kept)
    found = substring_dedup.deduplicate(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "node", "spans", "n_words", "n_removed", "kept_text"]
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in found.collect()} == expected


def test_null_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(None, text, "", 0), (5, text, "", 0), (5, text, "", 0), (5, "something else", "", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    removed = Counter((row.doc_id, row.n_removed) for row in substring_dedup.deduplicate(frame).collect())
    assert removed == {(None, 80): 1, (5, 0): 3}
    assert Counter((row.doc_id, row.component_id, row.kept) for row in near_dedup.group(frame).collect()) == {
        (None, 5, False): 1, (5, 5, True): 3}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_dedup.group(empty).count() == 0
    assert substring_dedup.deduplicate(empty).count() == 0


def test_signatures_do_not_depend_on_how_sets_are_dealt(monkeypatch):
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 60, n).astype(np.uint64)) for n in (0, 3, 40, 500, 0, 7)]
    whole = near_dedup.signatures(sets)
    for held in (1, 45, 1 << 16):
        monkeypatch.setattr(near_dedup, "HELD", held)
        assert (near_dedup.signatures_in_parts(sets) == whole).all()
