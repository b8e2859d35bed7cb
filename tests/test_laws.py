"""Laws of the category handling, checked on generated variants of the published names."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from beatwise.functions.categories import PUBLISHED
from beatwise.functions.columns import canonical_crime_type, strip_unicode

SPACES = [" ", "\t", " ", " ", "　", "\n"]


def _variant(name: str, flips: list[bool], left: list[str], right: list[str]) -> str:
    body = "".join(c.upper() if f else c.lower() for c, f in zip(name, flips + [False] * len(name)))
    return "".join(left) + body + "".join(right)


@settings(max_examples=25, deadline=None)
@given(st.sampled_from(PUBLISHED), st.lists(st.booleans(), max_size=40),
       st.lists(st.sampled_from(SPACES), max_size=3), st.lists(st.sampled_from(SPACES), max_size=3))
def test_case_and_surrounding_space_do_not_change_the_category(spark, name, flips, left, right):
    text = _variant(name, flips, left, right)
    row = spark.createDataFrame([(text,)], "crime_type string").select(
        canonical_crime_type("crime_type").alias("c"), strip_unicode("crime_type").alias("s")).first()
    assert row["c"] == name
    assert row["s"].lower() == name.lower()


def test_unknown_and_inner_changes_have_no_category(spark):
    rows = [("Drug s",), ("Drugz",), ("Crime type",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "crime_type string").select(
        canonical_crime_type("crime_type")).collect()]
    assert got == [None] * len(rows)


@settings(max_examples=20, deadline=None)
@given(st.integers(min_value=1900, max_value=2100), st.integers(min_value=1, max_value=12))
def test_month_number_round_trips(spark, year, month):
    from beatwise.functions.columns import month_index, month_text
    text = f"{year:04d}-{month:02d}"
    row = spark.createDataFrame([(text,)], "month string").select(
        month_index("month").alias("i"), month_text(month_index("month")).alias("t")).first()
    assert row["i"] == year * 12 + month - 1
    assert row["t"] == text
