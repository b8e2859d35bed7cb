"""Estimates without a single right answer, held against simulation, held-out crimes and their laws."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from beatwise import tasks
from beatwise.plans import association, outcomes, rates
from beatwise.sources.readers import read_table


def test_rank_certainty_agrees_with_a_simulation(spark):
    rows = [("a", 30, 1000), ("b", 28, 1000), ("c", 3, 90), ("d", 0, 50), ("e", 300, 20_000), (None, 5, 10), ("f", 5, 0), ("g", 5, None)]
    ranking = spark.createDataFrame(rows, "district string, incidents long, population long")
    found = {row.district: row for row in rates.district_rank_certainty(ranking).collect()}
    assert sorted(found) == list("abcde")
    means, people = (np.array([row[k] for row in rows[:5]], float) for k in (1, 2))
    drawn = np.random.default_rng(1).poisson(means, (50_000, 5)) / people
    ranks = 1 + (drawn[:, None, :] > drawn[:, :, None]).sum(axis=2)
    for i, name in enumerate("abcde"):
        own, row = ranks[:, i], found[name]
        assert row.chance_first == pytest.approx((own == 1).mean(), abs=0.03)
        assert (own < row.rank_low).mean() <= 0.08 and (own <= row.rank_low).mean() >= 0.02
        assert (own < row.rank_high).mean() <= 0.98 and (own <= row.rank_high).mean() >= 0.92
    assert rates.district_rank_certainty(ranking.limit(0)).count() == 0


def test_charge_likelihood_beats_or_equals_the_overall_share(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = tasks.charge_likelihood(spark, folder).toPandas()
    incidents, recorded = (read_table(spark, folder, name) for name in ("incidents", "outcomes"))
    trained = outcomes._charged_crimes(incidents, recorded, "0000-01", "2015-06").toPandas()["charged"]
    loss = lambda chance, charged: -np.where(charged, np.log(chance), np.log1p(-chance)).mean()
    assert len(found) > 1000 and found["crime_id"].is_unique and found["likelihood"].between(0, 1, inclusive="neither").all()
    assert loss(found["likelihood"], found["charged"]) <= 1.05 * loss(np.full(len(found), trained.mean()), found["charged"])


def test_charge_likelihood_without_charges_is_null(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    path = tempfile.mkdtemp(prefix="charges-") + "/model"
    incidents, recorded = (read_table(spark, folder, name) for name in ("incidents", "outcomes"))
    outcomes.train_charge_model(incidents, recorded.limit(0), path)
    found = outcomes.charge_likelihood(incidents, recorded, path).collect()
    assert found and all(row.likelihood is None for row in found)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_backlog_follows_from_the_month_before(spark, data_dir, table_set):
    rows = tasks.investigation_backlog(spark, f"{data_dir}/{table_set}").orderBy("falls_within", "month").collect()
    for last, row in zip([None, *rows], rows):
        before = last.still_open if last and last.falls_within == row.falls_within else 0
        assert row.still_open == before + row.opened - row.closed >= 0


def test_lead_lag_without_incidents_has_every_lag(spark, data_dir):
    nothing = read_table(spark, f"{data_dir}/sf0.001", "incidents").limit(0)
    found = association.drugs_weapons_lead_lag(nothing).collect()
    assert [(row.lag, row.coefficient) for row in found] == [(lag, None) for lag in range(-12, 13)]
    repeats = association.near_repeat_weapons(nothing).collect()
    assert len(repeats) == 78 and all((row.pairs, row.expected, row.ratio) == (0, 0, None) for row in repeats)
