"""CSV reading edge cases, atomic table replacement and the outcome upsert's laws."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from beatwise.plans import outcomes, publish
from beatwise.sources import ingest, readers, releases
from beatwise.sources.schemas import INCIDENT_SCHEMA, OUTCOME_SCHEMA
from beatwise.sources.writers import replace_table


def _gz(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(text)
    return path


def test_incident_csv_is_permissive_and_positional(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up lines: a header with other names, a short line, a long line,
    # an unparsable number, a quoted comma, empty fields and trailing spaces.
    text = ("Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,"
            "LSOA name,Crime type,Last outcome category\n"
            "c1,2014-01,F,F,-0.5,51.5,On or near X,E1,A 1,Drugs \n"
            "c2,2014-02,F,F,x,51.6,\"On or near Y, Z\",E2,A 2,Burglary,Open,ctx,extra\n"
            ",2014-03,,,,,,,,,,\n")
    _gz(folder, "a.csv.gz", text)
    rows = readers.load_incidents(spark, folder).orderBy("month").collect()
    assert len(rows) == 3
    assert rows[0]["crime_type"] == "Drugs " and rows[0]["last_outcome_category"] is None
    assert rows[0]["longitude"] == -0.5
    assert rows[1]["longitude"] is None and rows[1]["location"] == "On or near Y, Z"
    assert rows[1]["context"] == "ctx"
    assert rows[2]["crime_id"] is None and rows[2]["month"] == "2014-03"


def test_postcode_directory_keeps_its_header_as_a_row(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _gz(folder, "p.csv.gz",
        "Postcode,InUse?,Latitude,Longitude,Easting\n"
        "AB1 0AA,Yes,57.1,-2.1,394251,806376,G,C,D,W,DC,WC,E,CC,K,1980-01-01 00:00:00,,,,12,5,,,A 1,Urban,R,40\n")
    rows = readers.load_postcodes(spark, folder).orderBy("postcode").collect()
    assert [r["postcode"] for r in rows] == ["AB1 0AA", "Postcode"]
    assert rows[1]["latitude"] is None and rows[1]["in_use"] == "InUse?"
    assert rows[0]["population"] == 12 and rows[0]["introduced"] is not None


def test_loader_round_trip_writes_table(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/outcomes.parquet")
    folder = tempfile.mkdtemp(prefix="csv-")
    (table.write.option("header", True).option("compression", "gzip").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{folder}/files"))
    loaded = ingest.load_outcomes_table(spark, f"{folder}/files", f"{folder}/table")
    assert loaded.schema == OUTCOME_SCHEMA
    assert loaded.exceptAll(table).count() == 0 and table.exceptAll(loaded).count() == 0


def test_replace_table_swaps_and_keeps_the_old_table(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    path = f"{folder}/result"
    replace_table(spark.range(3), path)
    run = replace_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    assert spark.read.parquet(f"{folder}/_replaced/{run}/result").count() == 3


def test_claims_report_rerun_gives_identical_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    incidents = spark.read.schema(INCIDENT_SCHEMA).parquet(f"{folder}/incidents.parquet")
    postcodes = readers.read_table(spark, folder, "postcodes")
    out = tempfile.mkdtemp(prefix="claims-")
    first = {r[0]: r[1] for r in publish.claims_report(incidents, postcodes, out).collect()}
    snapshot = {n: releases.read_released(spark, out, n).collect() for n in first}
    second = {r[0]: r[1] for r in publish.claims_report(incidents, postcodes, out).collect()}
    assert first == second and set(first) == set(publish.CLAIMS_RESULTS)
    for name, rows in snapshot.items():
        assert sorted(releases.read_released(spark, out, name).collect(), key=repr) == sorted(rows, key=repr)


def test_outcome_upsert_is_idempotent_and_ignores_older_batches(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    incidents = readers.read_table(spark, folder, "incidents")
    feed = readers.read_table(spark, folder, "outcomes")
    out = tempfile.mkdtemp(prefix="upsert-")
    table, applied = f"{out}/incidents", f"{out}/applied"
    late = F.col("month") >= "2015-01"
    publish.upsert_outcomes(spark, table, applied, incidents, feed.where(~late | F.col("month").isNull()))
    publish.upsert_outcomes(spark, table, applied, incidents, feed.where(late))
    in_batches = sorted(publish.read_incidents_table(spark, table).collect(), key=repr)
    publish.upsert_outcomes(spark, table, applied, incidents, feed)
    publish.upsert_outcomes(spark, table, applied, incidents, feed.where(~late))
    again = sorted(publish.read_incidents_table(spark, table).collect(), key=repr)
    at_once = sorted(outcomes.outcome_upsert(incidents, outcomes.latest_outcomes(feed)).collect(),
                     key=repr)
    assert in_batches == again == at_once
    assert len(at_once) == incidents.count()


def _made_up_incidents(spark, *rows):
    """Made-up incidents ``(crime_id, month)``, all published with the outcome 'Open'."""
    return spark.createDataFrame([(crime, month, *[None] * 8, "Open", None) for crime, month in rows],
                                 INCIDENT_SCHEMA)


def _made_up_outcomes(spark, *rows):
    return spark.createDataFrame([(crime, month, *[None] * 7, kind) for crime, month, kind in rows],
                                 OUTCOME_SCHEMA)


def _outcomes_by_row(table):
    return sorted(((r["crime_id"], r["month"], r["last_outcome_category"]) for r in table.collect()), key=repr)


def test_outcome_upsert_keeps_rows_with_empty_and_null_months(spark):
    out = tempfile.mkdtemp(prefix="upsert-odd-months-")
    paths = f"{out}/incidents", f"{out}/applied"
    base = _made_up_incidents(spark, ("a", ""), ("b", None), ("b", None), (None, None), ("c", "2014-01"))
    publish.upsert_outcomes(spark, *paths, base, _made_up_outcomes(spark, ("c", "2014-02", "Charged")))
    table = publish.upsert_outcomes(spark, *paths, base, _made_up_outcomes(spark, ("a", "2014-03", "Fined")))
    assert _outcomes_by_row(table) == sorted(
        [("a", "", "Fined"), ("b", None, "Open"), ("b", None, "Open"), (None, None, "Open"),
         ("c", "2014-01", "Charged")], key=repr)


def test_outcome_upsert_follows_a_growing_table(spark):
    out = tempfile.mkdtemp(prefix="upsert-growing-")
    paths = f"{out}/incidents", f"{out}/applied"
    first = _made_up_incidents(spark, ("a", "2014-01"), ("b", "2014-02"))
    # The outcome of crime "late" comes before its incident.
    publish.upsert_outcomes(spark, *paths, first, _made_up_outcomes(
        spark, ("a", "2014-02", "Fined"), ("late", "2014-05", "Charged")))
    grown = first.unionByName(_made_up_incidents(spark, ("late", "2014-04"), ("new", "2014-02")))
    table = publish.upsert_outcomes(spark, *paths, grown, _made_up_outcomes(spark, ("a", "2014-03", "Closed")))
    assert _outcomes_by_row(table) == [("a", "2014-01", "Closed"), ("b", "2014-02", "Open"),
                                       ("late", "2014-04", "Charged"), ("new", "2014-02", "Open")]


def test_fact_table_tells_empty_from_null_years(spark, data_dir):
    path = f"{tempfile.mkdtemp(prefix='fact-')}/fact"
    postcodes = readers.read_table(spark, f"{data_dir}/sf0.001", "postcodes")
    base = _made_up_incidents(spark, ("a", ""), ("b", None), ("c", "2014-01"))
    publish.write_incident_fact_table(base, postcodes, path)
    rows = publish.read_incident_fact_table(spark, path).collect()
    assert {r["crime_id"]: r["year"] for r in rows} == {"a": "", "b": None, "c": "2014"}


def test_failed_report_leaves_all_previous_tables(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="claims-fail-")
    old, good = (spark.range(n).withColumnRenamed("id", "n") for n in (7, 4))
    monkeypatch.setattr(publish, "claims_results", lambda i, p: {"first": old, "second": old, "third": old})
    publish.claims_report(old, old, out)
    broken = spark.range(4).select(F.raise_error(F.lit("made-up failure for the test")).alias("n"))
    monkeypatch.setattr(publish, "claims_results",
                        lambda i, p: {"first": good, "second": broken, "third": good})
    try:
        publish.claims_report(good, good, out)
    except Exception:
        pass
    else:
        raise AssertionError("the broken result should fail the run")
    assert [releases.read_released(spark, out, name).count() for name in ("first", "second", "third")] == [7, 7, 7]


def test_other_delimiters_bind_by_position(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _gz(folder, "s.csv.gz", "a;b;c\nx;2014-01;F;F;1.5;50.1;On or near Q;E1;A 1;Drugs;;\n")
    row = readers.csv_scan(spark, folder, INCIDENT_SCHEMA, delimiter=";").first()
    assert (row["crime_id"], row["month"], row["longitude"], row["crime_type"]) == (
        "x", "2014-01", 1.5, "Drugs")


def test_command_line_writes_an_analysis(spark, data_dir):
    from beatwise.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["run", "violent_yearly_trend", "--tables", f"{data_dir}/sf0.001",
                 "--out", f"{out}/trend"]) == 0
    written = spark.read.parquet(f"{out}/trend")
    assert written.columns == ["year", "incidents"] and written.count() > 0


def test_loader_can_partition_by_month(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/incidents.parquet")
    folder = tempfile.mkdtemp(prefix="csv-")
    (table.write.option("header", True).option("compression", "gzip").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{folder}/files"))
    loaded = ingest.load_incidents_table(spark, f"{folder}/files", f"{folder}/table", "month")
    assert loaded.schema == INCIDENT_SCHEMA
    assert loaded.exceptAll(table).count() == 0 and table.exceptAll(loaded).count() == 0
    assert any(name.startswith("month=") for name in os.listdir(f"{folder}/table"))


def test_report_results_equal_the_row_level_analyses(spark, data_dir):
    from beatwise.plans import association, rates, trends
    for table_set in ("odd", "sf0.01"):
        folder = f"{data_dir}/{table_set}"
        incidents = readers.read_table(spark, folder, "incidents")
        postcodes = readers.read_table(spark, folder, "postcodes")
        results = publish.claims_results(incidents, postcodes)
        expected = {
            "violent_yearly_trend": trends.violent_yearly_trend(incidents),
            "violent_category_trend": trends.violent_category_trend(incidents),
            "weapons_per_head_ranking": rates.weapons_per_head_ranking(incidents, postcodes),
            "weapons_drugs_correlation": association.weapons_drugs_correlation(
                association.area_weapons_drugs_pairs(incidents)),
        }
        for name, df in expected.items():
            got, want = results[name], df
            assert got.columns == want.columns, name
            assert got.schema == want.schema, name
            g = sorted((tuple(r) for r in got.collect()), key=repr)
            w = sorted((tuple(r) for r in want.collect()), key=repr)
            assert len(g) == len(w), name
            for a, b in zip(g, w):
                for u, v in zip(a, b):
                    assert u == pytest.approx(v, rel=1e-12) if isinstance(u, float) else u == v


def test_outcome_batch_rewrites_only_the_months_it_names(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    incidents = readers.read_table(spark, folder, "incidents")
    feed = readers.read_table(spark, folder, "outcomes")
    out = tempfile.mkdtemp(prefix="upsert-months-")
    table, applied = f"{out}/incidents", f"{out}/applied"
    publish.upsert_outcomes(spark, table, applied, incidents, feed)
    crime = feed.join(incidents, "crime_id", "left_semi").select("crime_id").first()[0]
    months = {r[0] for r in incidents.where(F.col("crime_id") == crime).select("month").collect()}
    # A made-up later outcome for one crime.
    one = spark.createDataFrame([(crime, "2019-01", None, None, None, None, None, None, None,
                                  "Made-up outcome")], OUTCOME_SCHEMA)
    publish.upsert_outcomes(spark, table, applied, incidents, one)
    replaced = os.path.join(table, "_replaced")
    moved = {name for run in os.listdir(replaced) for name in os.listdir(os.path.join(replaced, run))}
    assert moved == {f"crime_month={m}" for m in months}
    refreshed = publish.read_incidents_table(spark, table)
    assert {r[0] for r in refreshed.where(F.col("crime_id") == crime)
            .select("last_outcome_category").collect()} == {"Made-up outcome"}
    assert refreshed.count() == incidents.count()


def test_command_line_loads_csv_into_a_partitioned_table(spark):
    from beatwise.__main__ import main
    folder = tempfile.mkdtemp(prefix="cli-load-")
    # Made-up published lines for two months.
    _gz(folder, "a.csv.gz", "h\nc1,2014-01,F,F,,,,E1,A 1,Drugs,,\nc2,2014-02,F,F,,,,E1,A 1,Robbery,,\n")
    assert main(["load", "incidents", "--source", f"{folder}/a.csv.gz", "--out", f"{folder}/t",
                 "--partition-by", "month"]) == 0
    assert {"month=2014-01", "month=2014-02"} <= set(os.listdir(f"{folder}/t"))
    loaded = spark.read.schema(INCIDENT_SCHEMA).parquet(f"{folder}/t")
    assert sorted(r["crime_id"] for r in loaded.collect()) == ["c1", "c2"]
