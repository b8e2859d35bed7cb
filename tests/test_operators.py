"""Custom operators checked against brute-force versions on small built inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from beatwise.functions.columns import EARTH_RADIUS_KM
from beatwise.operators.graph import membership_components
from beatwise.operators.relational import lookup_join
from beatwise.operators.statistics import average_ranks, correlation_matrix, least_squares


def _pandas_corr(pdf: pd.DataFrame, cols, method: str) -> dict:
    if method == "spearman":
        pdf = pdf[cols].rank(method="average")
    out = {}
    for a in cols:
        for b in cols:
            x, y = pdf[a].astype(float), pdf[b].astype(float)
            if a == b:
                out[(a, b)] = 1.0
            elif len(x) < 2 or x.std() == 0 or y.std() == 0:
                out[(a, b)] = None
            else:
                out[(a, b)] = float(np.corrcoef(x, y)[0, 1])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_correlation_matrix_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(f"k{i}", rng.randint(0, 4), rng.randint(0, 9), rng.choice([0, 0, 0, 1, 7]))
            for i in range(60)]
    df = spark.createDataFrame(rows, "key string, a long, b long, c long")
    pdf = pd.DataFrame(rows, columns=["key", "a", "b", "c"])
    for key in (None, "key"):
        got = {(r["method"], r["col_x"], r["col_y"]): r["coefficient"]
               for r in correlation_matrix(df, ["a", "b", "c"], key=key).collect()}
        for method in ("pearson", "spearman"):
            want = _pandas_corr(pdf, ["a", "b", "c"], method)
            for (x, y), v in want.items():
                assert got[(method, x, y)] == pytest.approx(v, abs=1e-9)


def test_average_ranks_by_group_matches_pandas(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["g1", "g2", "g3"]), float(rng.randint(0, 40))) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    ranks = average_ranks(df, ["v"], by=["g"])
    got = {(r["g"], r["value"]): r["rank"] for r in ranks.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    pdf["r"] = pdf.groupby("g")["v"].rank(method="average")
    for g, v, r in pdf[["g", "v", "r"]].drop_duplicates().itertuples(index=False):
        assert got[(g, v)] == pytest.approx(r)


def test_least_squares_matches_numpy(spark):
    xs = [1.0, 2.0, 4.0, 7.0, 8.0]
    ys = [2.0, 3.5, 4.0, 9.0, 8.5]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    row = least_squares(df, "x", "y").first()
    slope, intercept = np.polyfit(xs, ys, 1)
    assert row["slope"] == pytest.approx(slope)
    assert row["intercept"] == pytest.approx(intercept)
    assert row["r2"] == pytest.approx(np.corrcoef(xs, ys)[0, 1] ** 2)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert least_squares(flat, "x", "y").first()["slope"] is None


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


def test_components_match_union_find(spark):
    edges = [("A", "x"), ("B", "x"), ("B", "y"), ("C", "y"), ("D", "z"), ("E", None),
             ("F", "w"), ("G", "w"), ("D", "v"), ("H", "v"), ("C", "u"), ("I", "u")]
    df = spark.createDataFrame(edges, "district string, lsoa_name string")
    got = {r["district"]: (r["component"], r["size"])
           for r in membership_components(df, "district", "lsoa_name").collect()}
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a
    groups = {}
    for node, group in edges:
        find(node)
        if group is not None:
            groups.setdefault(group, []).append(node)
    for members in groups.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in parent}
    sizes = {c: list(comp.values()).count(c) for c in set(comp.values())}
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


def test_lookup_join_keeps_every_row_and_reads_them_once(spark):
    # One hot key holding most rows, null keys, and a key with no lookup row.
    facts = [("hot", i) for i in range(300)] + [(None, i) for i in range(50)] + [("cold", 1),
                                                                                 ("gone", 2)]
    fdf = spark.createDataFrame(facts, "k string, v long")
    labels = {"hot": "H", "cold": "C"}
    ldf = spark.createDataFrame(list(labels.items()), "k string, label string")
    every = [(k, v, labels.get(k)) for k, v in facts]
    left = lookup_join(fdf, ldf, "k")
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(every, key=repr)
    inner = lookup_join(fdf, ldf, "k", "inner").collect()
    assert sorted(map(tuple, inner)) == sorted(row for row in every if row[2])
    assert left._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_latest_outcomes_shuffle_once(spark, data_dir):
    from beatwise import tasks
    plan = tasks.latest_outcomes(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_plans_stay_in_the_jvm_and_push_filters(spark, data_dir):
    from beatwise import tasks
    folder = f"{data_dir}/sf0.001"
    trend = tasks.violent_yearly_trend(spark, folder)
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(crime_type" in plan
    assert "ReadSchema: struct<month:string,crime_type:string>" in plan
    for name in ("weapons_per_head_ranking", "weapons_drugs_correlation", "dedupe_incidents",
                 "nearest_postcode", "latest_outcomes"):
        df = getattr(tasks, name)(spark, folder)
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text, name
        assert "ArrowEvalPython" not in text, name


def test_ranking_window_sits_above_the_district_aggregate(spark, data_dir):
    from beatwise import tasks
    df = tasks.weapons_per_head_ranking(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = text.index("Window")
    assert text.index("Aggregate", window_at) > window_at


WRITING_TASKS = {"claims_report", "incident_fact_table", "dedupe_incidents", "quarantine_incidents",
                 "outcome_upsert"}


def test_no_analysis_runs_python_per_row(spark, data_dir):
    import inspect

    from beatwise import tasks
    folder = f"{data_dir}/sf0.001"
    names = [n for n, f in inspect.getmembers(tasks, inspect.isfunction)
             if f.__module__ == tasks.__name__ and not n.startswith("_") and n not in WRITING_TASKS]
    assert len(names) > 50
    for name in names:
        text = getattr(tasks, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                     "MapInPandas"):
            assert node not in text, (name, node)


def test_correlations_match_mllib_on_tied_data(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation
    rng = random.Random(17)
    rows = [(f"k{i}", float(rng.randint(0, 3)), float(rng.randint(0, 5)), float(rng.randint(0, 2)))
            for i in range(80)]
    df = spark.createDataFrame(rows, "key string, a double, b double, c double")
    vectors = VectorAssembler(inputCols=["a", "b", "c"], outputCol="v").transform(df).select("v")
    got = {(r["method"], r["col_x"], r["col_y"]): r["coefficient"]
           for r in correlation_matrix(df, ["a", "b", "c"], key="key").collect()}
    for method in ("pearson", "spearman"):
        matrix = Correlation.corr(vectors, "v", method).first()[0].toArray()
        for i, x in enumerate("abc"):
            for j, y in enumerate("abc"):
                assert got[(method, x, y)] == pytest.approx(matrix[i][j], abs=1e-9)


def test_pivot_discovers_values_when_none_are_given(spark):
    from beatwise.operators.relational import pivot_sum
    df = spark.createDataFrame([("2014", "Drugs", 2), ("2014", "Robbery", 1), ("2015", "Drugs", 4)],
                               "year string, crime_type string, n long")
    discovered = pivot_sum(df, "year", "crime_type", "n")
    assert discovered.columns == ["year", "Drugs", "Robbery"]
    supplied = pivot_sum(df, "year", "crime_type", "n", ["Arson", "Drugs"])
    assert supplied.columns == ["year", "Arson", "Drugs"]
    assert sorted(tuple(r) for r in supplied.collect()) == [("2014", None, 2), ("2015", None, 4)]


def test_two_step_hotspots_equal_a_single_ranking(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from beatwise.functions.columns import year_prefix
    from beatwise.plans.geography import area_hotspots_by_year
    incidents = spark.read.parquet(f"{data_dir}/odd/incidents.parquet")
    counts = (incidents.where(F.col("month").isNotNull() & F.col("lsoa_code").isNotNull())
              .groupBy(year_prefix("month").alias("year"), "lsoa_code")
              .agg(F.count(F.lit(1)).alias("incidents")))
    ranked = counts.withColumn("rank", F.rank().over(
        Window.partitionBy("year").orderBy(F.desc("incidents"))))
    single = sorted(tuple(r) for r in ranked.where("rank <= 3").collect())
    for buckets in (1, 4, 64):
        got = area_hotspots_by_year(incidents, top=3, buckets=buckets)
        assert sorted(tuple(r) for r in got.collect()) == single


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    from beatwise.operators import graph

    names = [f"{i:04d}" for i in random.Random(2).sample(range(10_000), 300)]
    edges = [(name, str(i + k)) for i, name in enumerate(names) for k in (0, 1)]  # each shares a group with the next
    cuts, checkpoint = [], graph.checkpoint
    monkeypatch.setattr(graph, "checkpoint", lambda df: cuts.append(1) or checkpoint(df))
    found = membership_components(spark.createDataFrame(edges, "n string, g string"), "n", "g").collect()
    assert {(row.component, row.size) for row in found} == {(min(names), 300)} and len(found) == 300
    assert len(cuts) <= 2 * 12  # a label that moves one link at a time would take up to 300 rounds
