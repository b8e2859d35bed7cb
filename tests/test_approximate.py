"""Approximate and sampled queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from beatwise import tasks
from beatwise.functions.columns import year_prefix


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def incidents(spark, folder):
    return spark.read.parquet(f"{folder}/incidents.parquet")


def test_distinct_ids_within_five_percent(spark, folder, incidents):
    rows = incidents.where(F.col("crime_id").isNotNull() & (F.col("crime_id") != "Crime ID")
                           & F.col("falls_within").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in rows.groupBy(
        "falls_within", year_prefix("month").alias("year")).agg(
        F.count_distinct("crime_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in tasks.approx_distinct_crime_ids(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), k


def test_quantiles_within_rank_tolerance(spark, folder, incidents):
    rows = incidents.where(F.col("lsoa_code").isNotNull() & F.col("month").isNotNull())
    per_year = {}
    for r in rows.groupBy(year_prefix("month").alias("year"), "lsoa_code").count().collect():
        per_year.setdefault(r["year"], []).append(r["count"])
    got = tasks.approx_area_count_quantiles(spark, folder).collect()
    assert {(r["year"], r["q"]) for r in got} == {(y, q) for y in per_year for q in (0.5, 0.9, 0.99)}
    for r in got:
        xs = sorted(per_year[r["year"]])
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert ranks and any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks), r


def test_top_locations_conditions(spark, folder, incidents):
    rows = incidents.where(F.col("falls_within").isNotNull() & F.col("location").isNotNull()
                           & (F.col("location") != "No Location"))
    counts = {}
    for r in rows.groupBy("falls_within", "location").count().collect():
        counts.setdefault(r[0], {})[r[1]] = r[2]
    got = {}
    for r in tasks.approx_top_locations(spark, folder).collect():
        got.setdefault(r[0], {})[r[1]] = r[2]
    for force, c in counts.items():
        n = sum(c.values())
        ordered = sorted(c.values(), reverse=True)
        c20 = ordered[min(19, len(ordered) - 1)]
        mine = got.get(force, {})
        assert len(mine) <= 20
        for loc, est in mine.items():
            assert abs(est - c[loc]) <= 0.001 * n
            assert c[loc] >= c20 - 0.002 * n
        for loc, true in c.items():
            if true > c20 + 0.002 * n:
                assert loc in mine


def test_stratified_sample_sizes(spark, folder, incidents):
    sample = tasks.stratified_incident_sample(spark, folder)
    p = 0.01
    n_by = {r[0]: r[1] for r in incidents.groupBy("crime_type").count().collect()}
    k_by = {r[0]: r[1] for r in sample.groupBy("crime_type").count().collect()}
    for stratum, n in n_by.items():
        k = k_by.get(stratum, 0)
        assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1, stratum
    assert sample.exceptAll(incidents).count() == 0


def test_forecast_and_clusters_are_well_formed(spark, folder, incidents):
    forecast = tasks.monthly_forecast(spark, folder)
    rows = forecast.collect()
    forces = {r["falls_within"] for r in rows}
    assert len(rows) == 12 * len(forces)
    assert all(r["forecast"] >= 0 for r in rows)
    assert min(r["month"] for r in rows) == "2018-10"
    clusters = tasks.hotspot_clusters(spark, folder).collect()
    located = incidents.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).count()
    assert len(clusters) == 10
    assert sum(r["incidents"] for r in clusters) == located


def test_forecast_beats_last_year_on_a_held_out_year(spark, incidents):
    from beatwise.functions.categories import VIOLENT
    from beatwise.plans import trends
    violent = incidents.where(F.col("crime_type").isin(list(VIOLENT)))
    forecast = trends.monthly_forecast(incidents, last="2017-09")
    actual = (violent.where((F.col("month") > "2017-09") & (F.col("month") <= "2018-09"))
              .groupBy("falls_within", "month").agg(F.count(F.lit(1)).alias("actual")))
    shifted = F.format_string("%d-%s", F.substring("month", 1, 4).cast("int") + 1,
                              F.substring("month", 6, 2))
    naive = (violent.where((F.col("month") > "2016-09") & (F.col("month") <= "2017-09"))
             .groupBy("falls_within", shifted.alias("month")).agg(F.count(F.lit(1)).alias("naive")))
    scored = (forecast.join(actual, ["falls_within", "month"], "left")
              .join(naive, ["falls_within", "month"], "left").fillna(0, ["actual", "naive"]))
    row = scored.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
                     F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
                     F.avg("actual").alias("mean")).first()
    assert row["mae"] <= 1.1 * row["naive_mae"]
    assert row["mae"] <= 0.5 * row["mean"]


def test_cluster_counts_follow_nearest_centres(spark, folder, incidents):
    import numpy as np
    clusters = tasks.hotspot_clusters(spark, folder).collect()
    lat = np.radians([r["latitude"] for r in clusters])
    lon = np.radians([r["longitude"] for r in clusters])
    centres = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    points = (incidents.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
              .groupBy("longitude", "latitude").count().toPandas())
    plat, plon = np.radians(points["latitude"].to_numpy()), np.radians(points["longitude"].to_numpy())
    vecs = np.stack([np.cos(plat) * np.cos(plon), np.cos(plat) * np.sin(plon), np.sin(plat)], axis=1)
    # Centres are reported projected onto the sphere, so points are assigned here by direction;
    # the model assigned them by distance to the unprojected centre, which differs only for
    # points almost equally far from two centres, hence the small tolerance.
    nearest = np.argmax(vecs @ centres.T, axis=1)
    counts = np.bincount(nearest, weights=points["count"].to_numpy(), minlength=len(clusters))
    got = np.array([r["incidents"] for r in sorted(clusters, key=lambda r: r["cluster"])])
    assert np.abs(counts - got).sum() <= 0.01 * got.sum()


def test_preview_rows_come_from_the_input(spark, folder, incidents):
    preview = tasks.input_preview(spark, folder)
    assert preview.count() == 10
    assert preview.exceptAll(incidents).count() == 0


def test_two_step_top_locations_equal_a_single_ranking(spark, incidents):
    from pyspark.sql import Window

    from beatwise.plans.approximate import approx_top_locations
    rows = incidents.where(F.col("falls_within").isNotNull() & F.col("location").isNotNull()
                           & (F.col("location") != "No Location"))
    counts = rows.groupBy("falls_within", "location").agg(F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("falls_within").orderBy(F.desc("incidents"), F.asc("location"))
    single = counts.withColumn("r", F.row_number().over(w)).where("r <= 20").drop("r")
    for buckets in (1, 3, 64):
        got = approx_top_locations(incidents, buckets=buckets)
        assert sorted(got.collect()) == sorted(single.collect())
