"""Every analysis with a reference SQL statement gives the same rows as DuckDB does.

Runs on the stored sf0.01 tables and on the small table set with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect

import pytest

from beatwise import tasks
from beatwise.plans import (association, geography, outcomes, profile, publish, quality, rates,
                            trends)
from tests.compare import assert_same, duck

MODULES = (trends, rates, association, profile, quality, geography, outcomes, publish)

CASES = []
for _name, _fn in inspect.getmembers(tasks, inspect.isfunction):
    if _fn.__module__ != tasks.__name__ or _name.startswith("_"):
        continue
    for _module in MODULES:
        _sql = getattr(_module, f"{_name.upper()}_SQL", None)
        if _sql is not None:
            CASES.append((_name, _sql))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_cases_found():
    assert len(CASES) >= 55


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, con, name, sql):
    df = getattr(tasks, name)(spark, folder)
    assert_same(df, sql, con)
