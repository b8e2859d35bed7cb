"""Streaming jobs on small files made up for the test, arriving in several waves.

Each job is run once per wave with the same checkpoint folder: a stop and a
restart between waves.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from beatwise.sources.schemas import INCIDENT_SCHEMA, OUTCOME_SCHEMA
from beatwise.streaming import jobs


def _incident(crime_id, month, crime_type, lsoa_name="A 1", force="F"):
    return (crime_id, month, force, force, None, None, None, "E1", lsoa_name, crime_type, None, None)


def _outcome(crime_id, month, outcome_type):
    return (crime_id, month, None, None, None, None, None, None, None, outcome_type)


@pytest.fixture()
def dirs():
    base = tempfile.mkdtemp(prefix="stream-")
    return {k: os.path.join(base, k) for k in ("src", "ckpt", "out", "out2")}


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_violent_counts_keep_late_months_and_survive_restart(spark, dirs):
    _arrive(spark, [_incident("a", "2015-01", "Violent crime"),
                    _incident("b", "2015-02", "Drugs")], INCIDENT_SCHEMA, dirs["src"])
    first = jobs.violent_yearly_counts(spark, dirs["src"], dirs["ckpt"], dirs["out"])
    assert {tuple(r) for r in first.collect()} == {("2015", 1)}
    # A month republished late, a repeated row and a null month arrive after the restart.
    _arrive(spark, [_incident("c", "2011-05", "Possession of weapons"),
                    _incident("a", "2015-01", "Violent crime"),
                    _incident("d", None, "Criminal damage and arson")], INCIDENT_SCHEMA, dirs["src"])
    second = jobs.violent_yearly_counts(spark, dirs["src"], dirs["ckpt"], dirs["out"])
    assert {tuple(r) for r in second.collect()} == {("2015", 2), ("2011", 1), (None, 1)}
    third = jobs.violent_yearly_counts(spark, dirs["src"], dirs["ckpt"], dirs["out"])
    assert {tuple(r) for r in third.collect()} == {("2015", 2), ("2011", 1), (None, 1)}


def test_dedupe_writes_each_distinct_row_once_across_batches(spark, dirs):
    row = _incident("a", "2015-01", "Drugs")
    _arrive(spark, [row, row], INCIDENT_SCHEMA, dirs["src"])
    jobs.dedupe_incidents(spark, dirs["src"], dirs["ckpt"], dirs["out"])
    _arrive(spark, [row, _incident("a", "2015-01", "Burglary"), _incident(None, None, None)],
            INCIDENT_SCHEMA, dirs["src"])
    out = jobs.dedupe_incidents(spark, dirs["src"], dirs["ckpt"], dirs["out"])
    rows = out.collect()
    assert len(rows) == 3
    assert sorted((r["crime_id"] or "", r["crime_type"] or "") for r in rows) == [
        ("", ""), ("a", "Burglary"), ("a", "Drugs")]


def test_latest_outcomes_ignore_older_late_rows(spark, dirs):
    _arrive(spark, [_outcome("a", "2016-03", "Charged"), _outcome("b", "2016-01", "Closed")],
            OUTCOME_SCHEMA, dirs["src"])
    jobs.latest_outcomes(spark, dirs["src"], dirs["ckpt"], dirs["out"])
    _arrive(spark, [_outcome("a", "2015-12", "Open"), _outcome("b", "2016-01", "Appealed"),
                    _outcome("Crime ID", "Month", "Outcome type")], OUTCOME_SCHEMA, dirs["src"])
    out = {r["crime_id"]: tuple(r)[1:] for r in
           jobs.latest_outcomes(spark, dirs["src"], dirs["ckpt"], dirs["out"]).collect()}
    assert out == {"a": ("2016-03", "Charged", 2, False), "b": ("2016-01", "Appealed", 2, True)}


def test_quarantine_routes_every_row_once(spark, dirs):
    # Made-up rows: a header line carried as data, a lowercase category, a bad month.
    rows = [_incident("Crime ID", "Month", "Crime type"), _incident("a", "2015-01", "drugs "),
            _incident("b", "2015-13", "Drugs"), _incident("c", "2015-02", "Robbery")]
    _arrive(spark, rows, INCIDENT_SCHEMA, dirs["src"])
    out = jobs.quarantine(spark, dirs["src"], dirs["ckpt"], dirs["out"], dirs["out2"])
    got = {r["crime_id"]: r["reasons"] for r in out.collect()}
    assert got == {"Crime ID": ["crime_type_unknown", "header_line", "month_invalid"],
                   "a": [], "b": ["month_invalid"], "c": []}
    assert spark.read.parquet(dirs["out"] + "/*").count() == 2


def test_incremental_load_takes_new_files_once(spark, dirs):
    os.makedirs(dirs["src"])
    header = ("Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,"
              "LSOA name,Crime type,Last outcome category,Context\n")

    def drop(name, lines):
        with open(os.path.join(dirs["src"], name), "w") as f:
            f.write(header + "".join(lines))

    drop("f-2015-01.csv", ["a,2015-01,F,F,,,,E1,A 1,Drugs,,\n", "a,2015-01,F,F,,,,E1,A 1,Drugs,,\n"])
    drop("f-2015-02.csv", ["b,2015-02,F,F,,,,E1,A 1,Robbery,,\n"])
    first = {os.path.basename(r[0]): r[1] for r in jobs.incremental_load(
        spark, dirs["src"], dirs["out"], dirs["ckpt"]).collect()}
    assert first == {"f-2015-01.csv": 2, "f-2015-02.csv": 1}
    # A new month arrives and an old file is delivered again under the same name.
    drop("f-2015-03.csv", ["c,2015-03,F,F,,,,E1,A 1,Burglary,,\n"])
    drop("f-2015-01.csv", ["z,2015-01,F,F,,,,E1,A 1,Drugs,,\n"])
    second = {os.path.basename(r[0]): r[1] for r in jobs.incremental_load(
        spark, dirs["src"], dirs["out"], dirs["ckpt"]).collect()}
    assert second == {"f-2015-01.csv": 2, "f-2015-02.csv": 1, "f-2015-03.csv": 1}
    table = spark.read.parquet(dirs["out"])
    assert table.where(F.col("crime_id") == "z").count() == 0


def test_snapshots_keep_upserted_counts_exact(spark, dirs):
    from beatwise.plans import trends
    waves = [[_incident("a", "2015-01", "Drugs"), _incident("b", "2015-02", "Drugs")],
             [_incident("c", "2015-01", "Drugs"), _incident("d", "2015-03", None, force=None)],
             [_incident("e", "2015-01", "Robbery")],
             [_incident("f", "2015-02", "Drugs"), _incident("g", "2015-01", "Drugs")]]
    for rows in waves:
        _arrive(spark, rows, INCIDENT_SCHEMA, dirs["src"])
        got = jobs.force_month_counts(spark, dirs["src"], dirs["ckpt"], dirs["out"],
                                      max_files_per_trigger=1, compact_every=2)
    assert any(n.startswith("snapshot=") for n in os.listdir(dirs["out"]))
    every = spark.createDataFrame([r for w in waves for r in w], INCIDENT_SCHEMA)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(
        (tuple(r) for r in trends.force_month_counts(every).collect()), key=repr)


def test_a_replayed_batch_replaces_its_earlier_attempt(spark, dirs):
    from beatwise.streaming.sinks import read_newest, write_batch
    first = spark.createDataFrame([("2015", 1)], "year string, incidents long")
    again = spark.createDataFrame([("2015", 2)], "year string, incidents long")
    write_batch(first, dirs["out"], 3)
    write_batch(again, dirs["out"], 3)
    assert [tuple(r) for r in read_newest(spark, dirs["out"], first.schema).collect()] == [("2015", 2)]
