"""Late files, impossible months and odd coordinates. All rows are made up for the tests."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from beatwise.functions.columns import month_valid
from beatwise.plans import geography, outcomes, trends
from beatwise.sources import load_postcodes
from beatwise.sources.schemas import INCIDENT_SCHEMA, OUTCOME_SCHEMA, POSTCODE_SCHEMA
from beatwise.streaming import jobs


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in given], schema)


def test_late_and_redelivered_files(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()

    def deliver(name, days_old):
        path = source / f"{name}.csv"
        path.write_text(f"{name}\n")
        then = time.time() - days_old * 86400
        os.utime(path, (then, then))

    def load():
        stream = jobs.file_stream(spark, str(source), "name string", fmt="csv", header=False)
        out = stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        jobs.run_until_caught_up(out, str(tmp_path / "checkpoint"))
        return sorted(row[0] for row in spark.read.parquet(str(tmp_path / "out")).collect())

    deliver("january", 60)
    assert load() == ["january"]
    deliver("march", 0)
    assert load() == ["january", "march"]
    deliver("february", 30)
    deliver("january", 0)
    assert load() == ["february", "january", "march"]


def test_impossible_months(spark):
    months = spark.createDataFrame([("2012-01",), ("2011-13",), ("2013-00",), ("2012-01\n",), (None,)], "month string")
    assert [row[0] for row in months.select(month_valid("month")).collect()] == [True, False, False, False, False]
    incidents = rows(spark, INCIDENT_SCHEMA, *({"month": month, "falls_within": "North", "crime_type": "Violent crime"}
                                              for month in ("2012-01", "2011-13", "2021-12")))
    totals = trends.rolling_twelve_month_totals(incidents).select("month", "total_12").collect()
    assert sorted(map(tuple, totals)) == [("2012-01", 1), ("2021-12", 1)]
    assert trends.monthly_forecast(incidents, horizon=1).first()["month"] == "2022-01"


def test_coordinates_that_are_no_number(spark):
    incidents = rows(spark, INCIDENT_SCHEMA, {"longitude": float("nan"), "latitude": 51.0},
                     {"longitude": 0.015, "latitude": 51.59})
    assert [tuple(row) for row in geography.grid_cell_counts(incidents).collect()] == [(5159, 1, 1, 0)]


def test_postcode_times_are_utc(spark, tmp_path):
    place = POSTCODE_SCHEMA.names.index("introduced")
    (tmp_path / "p.csv").write_text(",".join(["x"] * place + ["1999-07-01"]) + "\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        seconds = load_postcodes(spark, str(tmp_path / "p.csv")).select(F.unix_seconds("introduced")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == 930787200


def test_resolution_rates(spark):
    incidents = rows(spark, INCIDENT_SCHEMA, *({"crime_id": key, "crime_type": "Drugs", "falls_within": "North"}
                                              for key in ("a", "a", "b", "c", None, "Crime ID")))
    found = rows(spark, OUTCOME_SCHEMA,
                 {"crime_id": "a", "month": "2012-01", "outcome_type": "Suspect charged"},
                 {"crime_id": "a", "month": "2012-01", "outcome_type": "Local resolution"},
                 {"crime_id": "b", "month": "2012-01", "outcome_type": "Suspect charged"},
                 {"crime_id": "b", "month": "2012-02", "outcome_type": "Local resolution"})
    (row,) = outcomes.outcome_resolution_rates(incidents, found).collect()
    assert tuple(row) == ("Drugs", "North", 3, 1, pytest.approx(1 / 3))
