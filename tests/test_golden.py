"""Hand-sized inputs with known answers, pinning the semantics of the three claims.

The rows are made up for the test: a few areas in invented districts, with
repeated rows, a null month, lowercase and null categories, an area split
across two districts, a zero and an unknown population and unmatched areas.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from beatwise.plans import association, profile, rates, trends
from beatwise.sources.schemas import INCIDENT_SCHEMA, POSTCODE_SCHEMA

# (month, lsoa_code, lsoa_name, crime_type, copies)
EDGE_INCIDENTS = [
    ("2011-03", "E1", "Alpha 1", "Public disorder and weapons", 1),
    ("2014-05", "E1", "Alpha 1", "Possession of weapons", 2),
    ("2014-06", "E1", "Alpha 1", "Drugs", 4),
    ("2014-08", "E1", "Alpha 1", "Violence and sexual offences", 3),
    ("2014-09", "E1", "Alpha 1", "Robbery", 1),
    ("2014-09", "E1", "Alpha 1", "drugs", 1),
    ("2014-09", "E1", "Alpha 1", None, 1),
    ("2011-07", "E2", "Alpha 2", "Violent crime", 2),
    ("2014-07", "E2", "Alpha 2", "Drugs", 1),
    (None, "E2", "Alpha 2", "Criminal damage and arson", 1),
    ("2014-01", "E3", "Border 1", "Possession of weapons", 2),
    ("2014-02", "E3", "Border 1", "Drugs", 1),
    ("2015-01", "E4", "Zero 1", "Possession of weapons", 1),
    ("2015-01", "E4", "Zero 1", "Drugs", 1),
    ("2015-02", "E5", "Void 1", "Possession of weapons", 1),
    ("2015-02", "E6", "Lost 1", "Possession of weapons", 1),
    ("2015-02", "E6", "Lost 1", "Drugs", 2),
    ("2015-03", None, None, "Possession of weapons", 1),
    ("2015-03", None, None, "Drugs", 1),
]

# (district, lsoa_name, population)
EDGE_POSTCODES = [
    ("Alpha", "Alpha 1", 60), ("Alpha", "Alpha 1", 40), ("Alpha", "Alpha 1", None),
    ("Alpha", "Alpha 2", 900), ("Beta", "Border 1", 160), ("Gamma", "Border 1", 150),
    ("Zero", "Zero 1", 0), ("Void", "Void 1", None), ("Quiet", "Quiet 1", 500),
]


def incident_rows(rows):
    out = []
    for month, code, name, crime_type, copies in rows:
        out += [(None, month, None, None, None, None, None, code, name, crime_type, None, None)] * copies
    return out


@pytest.fixture(scope="module")
def incidents(spark):
    return spark.createDataFrame(incident_rows(EDGE_INCIDENTS), INCIDENT_SCHEMA)


@pytest.fixture(scope="module")
def postcodes(spark):
    rows = []
    for i, (district, name, population) in enumerate(EDGE_POSTCODES):
        row = [None] * len(POSTCODE_SCHEMA.fields)
        names = POSTCODE_SCHEMA.fieldNames()
        row[names.index("postcode")] = f"P{i}"
        row[names.index("in_use")] = "Yes"
        row[names.index("district")] = district
        row[names.index("lsoa_name")] = name
        row[names.index("population")] = population
        rows.append(tuple(row))
    return spark.createDataFrame(rows, POSTCODE_SCHEMA)


def test_yearly_trend_counts_raw_rows_with_null_year(incidents):
    got = [tuple(r) for r in trends.violent_yearly_trend(incidents).collect()]
    assert got == [(None, 1), ("2011", 3), ("2014", 7), ("2015", 4)]


def test_category_trend_is_wide_zero_filled_and_sums_to_yearly(incidents):
    wide = trends.violent_category_trend(incidents)
    assert wide.columns == ["year", "Criminal damage and arson", "Possession of weapons",
                            "Public disorder and weapons", "Violence and sexual offences",
                            "Violent crime"]
    got = [tuple(r) for r in wide.collect()]
    assert got == [(None, 1, 0, 0, 0, 0), ("2011", 0, 0, 1, 0, 2), ("2014", 0, 4, 0, 3, 0),
                   ("2015", 0, 4, 0, 0, 0)]
    totals = {r[0]: r[1] for r in trends.violent_yearly_trend(incidents).collect()}
    assert {r[0]: sum(r[1:]) for r in got} == totals


def test_per_head_ranking(incidents, postcodes):
    ranking = rates.weapons_per_head_ranking(incidents, postcodes)
    got = {r["district"]: tuple(r)[1:] for r in ranking.collect()}
    assert got == {
        "Alpha": (3, 100, 0.03, 1),
        "Beta": (2, 160, 0.013, 2),
        "Gamma": (2, 150, 0.013, 2),
        "Zero": (1, 0, None, 4),
        "Void": (1, None, None, 4),
        None: (2, None, None, 4),
    }


def test_district_standing_filters_after_ranking(incidents, postcodes):
    ranking = rates.weapons_per_head_ranking(incidents, postcodes)
    assert [tuple(r) for r in rates.district_standing(ranking, "Gamma").collect()] == [
        ("Gamma", 2, 150, 0.013, 2)]
    assert rates.district_standing(ranking, "Quiet").count() == 0


def test_top_districts_orders_by_rate_then_name(incidents, postcodes):
    ranking = rates.weapons_per_head_ranking(incidents, postcodes)
    got = [r["district"] for r in rates.top_districts_by_rate(ranking, 4).collect()]
    assert got == ["Alpha", "Beta", "Gamma", "Void"]


def test_association_pairs_and_coefficients(incidents):
    pairs = association.area_weapons_drugs_pairs(incidents)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        ("E1", 3, 4), ("E3", 2, 1), ("E4", 1, 1), ("E6", 1, 2)]
    cells = {(r["method"], r["col_x"], r["col_y"]): r["coefficient"]
             for r in association.weapons_drugs_correlation(pairs).collect()}
    assert len(cells) == 8
    assert cells[("pearson", "weapons", "drugs")] == pytest.approx(0.738549, abs=1e-6)
    assert cells[("spearman", "weapons", "drugs")] == pytest.approx(0.5, abs=1e-12)
    assert cells[("spearman", "drugs", "weapons")] == cells[("spearman", "weapons", "drugs")]
    assert cells[("pearson", "drugs", "drugs")] == 1.0


def test_year_is_an_unvalidated_prefix(spark):
    rows = [(None, m, *[None] * 10) for m in ("15", "bad-value", None, "2014-01")]
    df = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    got = {r[0] for r in profile.incident_years(df).collect()}
    assert got == {"15", "bad-", None, "2014"}


def test_rate_rounds_half_up(spark):
    totals = spark.createDataFrame([("D", 1001, 2000), ("E", 1, 8)],
                                   "district string, incidents bigint, population bigint")
    got = {r["district"]: r["rate"] for r in rates.with_rate_and_rank(totals).collect()}
    assert got == {"D": 0.501, "E": 0.125}


def test_weapons_drugs_correlation_law_of_monotone_transform(spark):
    pairs = spark.createDataFrame([("a", 1, 5), ("b", 2, 3), ("c", 3, 3), ("d", 10, 1), ("e", 4, 8)],
                                  "lsoa_code string, weapons bigint, drugs bigint")
    squared = pairs.select("lsoa_code", (F.col("weapons") ** 3).cast("bigint").alias("weapons"), "drugs")
    def spearman(df):
        return [r["coefficient"] for r in association.weapons_drugs_correlation(df).collect()
                if r["method"] == "spearman" and r["col_x"] == "weapons" and r["col_y"] == "drugs"][0]
    assert spearman(pairs) == pytest.approx(spearman(squared), abs=1e-12)


@pytest.mark.parametrize("rows", [[], [("a", 1, 2)], [("a", 1, 2), ("b", 1, 5), ("c", 1, 7)]])
def test_degenerate_correlations_do_not_raise(spark, rows):
    pairs = spark.createDataFrame(rows, "lsoa_code string, weapons bigint, drugs bigint")
    cells = association.weapons_drugs_correlation(pairs).collect()
    assert len(cells) == 8
    for r in cells:
        if r["col_x"] == r["col_y"]:
            assert r["coefficient"] == 1.0
        else:
            assert r["coefficient"] is None


def test_invalid_measures_are_skipped(spark):
    pairs = spark.createDataFrame([("a", 1.0, 2.0), ("b", None, 3.0), ("c", float("nan"), 1.0),
                                   ("d", 3.0, 4.0)],
                                  "lsoa_code string, weapons double, drugs double")
    vectors = association.area_feature_vectors(pairs)
    assert sorted((r[0], tuple(r[1])) for r in vectors.collect()) == [
        ("a", (1.0, 2.0)), ("d", (3.0, 4.0))]
    pearson = [r["coefficient"] for r in association.weapons_drugs_correlation(pairs).collect()
               if r["method"] == "pearson" and r["col_x"] != r["col_y"]]
    assert all(math.isclose(c, 1.0) for c in pearson)
