"""Laws the analyses obey whatever the input order, partitioning or scale of a column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beatwise.functions.categories import DRUGS, WEAPONS
from beatwise.plans import association, quality, rates, trends
from beatwise.sources.readers import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    return read_table(spark, folder, "incidents"), read_table(spark, folder, "postcodes")


def _rows(df):
    """Rows sorted on their text with floats rounded, so last-bit differences keep the order."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda r: repr(tuple(round(v, 9) if isinstance(v, float) else v
                                                 for v in r)))


def test_results_ignore_order_and_partitioning(tables):
    incidents, postcodes = tables
    shuffled = incidents.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(4))
    for build in (lambda i: trends.violent_yearly_trend(i),
                  lambda i: rates.weapons_per_head_ranking(i, postcodes),
                  lambda i: association.weapons_drugs_correlation(
                      association.area_weapons_drugs_pairs(i)),
                  lambda i: quality.incident_quality_report(i)):
        a, b = _rows(build(incidents)), _rows(build(shuffled))
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                assert u == pytest.approx(v, rel=1e-12) if isinstance(u, float) else u == v


def test_one_scan_pairs_equal_the_inner_join_of_two_counts(tables):
    incidents, _ = tables
    keyed = incidents.where(F.col("lsoa_code").isNotNull())
    weapons = keyed.where(F.col("crime_type").isin(list(WEAPONS))).groupBy("lsoa_code").agg(
        F.count(F.lit(1)).alias("weapons"))
    drugs = keyed.where(F.col("crime_type").isin(list(DRUGS))).groupBy("lsoa_code").agg(
        F.count(F.lit(1)).alias("drugs"))
    joined = weapons.join(drugs, "lsoa_code", "inner")
    assert _rows(joined) == _rows(association.area_weapons_drugs_pairs(incidents))
    assert _rows(joined) == _rows(association.joined_area_pairs(incidents, incidents))


def test_matrices_are_symmetric(tables):
    incidents, _ = tables
    cells = {(r["method"], r["col_x"], r["col_y"]): r["coefficient"]
             for r in association.category_correlation_matrix(incidents).collect()}
    assert len(cells) == 392
    for (m, x, y), v in cells.items():
        other = cells[(m, y, x)]
        assert (v is None and other is None) or v == pytest.approx(other)


def test_counts_add_up(tables):
    incidents, postcodes = tables
    total = incidents.count()
    assert trends.year_category_counts(incidents).agg(F.sum("incidents")).first()[0] == total
    assert trends.force_month_counts(incidents).agg(F.sum("incidents")).first()[0] == total
    assert quality.dedupe_incidents(incidents).agg(F.sum("copies")).first()[0] == total
    shares = trends.category_share_by_year(incidents).groupBy("year").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares.collect())
    weapons = incidents.where(F.col("crime_type").isin(list(WEAPONS))).count()
    assert rates.area_weapons_counts(incidents).agg(F.sum("incidents")).first()[0] == weapons


def test_rank_is_one_plus_strictly_greater_rates(tables):
    incidents, postcodes = tables
    rows = rates.weapons_per_head_ranking(incidents, postcodes).collect()
    rated = [r["rate"] for r in rows if r["rate"] is not None]
    for r in rows:
        if r["rate"] is None:
            assert r["rank"] == 1 + len(rated)
        else:
            assert r["rank"] == 1 + sum(1 for x in rated if x > r["rate"])
        if r["population"]:
            expected = int(r["incidents"] * 1000 / r["population"] + 0.5) / 1000
            assert r["rate"] == pytest.approx(expected, abs=1e-12) or abs(
                r["incidents"] * 1000 / r["population"] % 1 - 0.5) < 1e-9
        else:
            assert r["rate"] is None
