"""Loads that replace republished months and refresh all tables together. The rows are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from beatwise.plans import outcomes, publish, quality, refresh
from beatwise.sources import readers, releases
from beatwise.sources.schemas import INCIDENT_SCHEMA, POSTCODE_SCHEMA


def edition(spark, force, month, number, delivery, *ids):
    """Rows of one edition, as it is delivered."""
    rows = [(crime, month, None, force, *[None] * 5, "Burglary", None, None) for crime in ids]
    return spark.createDataFrame(rows, INCIDENT_SCHEMA).withColumn("edition", F.lit(number)).withColumn("delivery", F.lit(delivery))


def ids(table) -> list:
    return sorted(((row.falls_within, row.month, row.crime_id) for row in table.collect()), key=repr)


def together(frames):
    first, *others = frames
    for frame in others:
        first = first.unionByName(frame)
    return first


def test_newest_edition_stands_whatever_the_order(spark):
    files = [("A", "2014-01", 1, ["a", "b"]), ("A", "2014-01", 2, ["b", "b"]), ("A", "2014-01", 3, ["c"]),
             ("A", None, 1, ["n"]), ("A", "", 2, ["e"]), (None, "2014-01", 1, ["x"]), ("B", "2014-01", 5, ["z", "z"])]
    expected = sorted([("A", "2014-01", "c"), ("A", None, "n"), ("A", "", "e"), (None, "2014-01", "x"),
                       ("B", "2014-01", "z"), ("B", "2014-01", "z")], key=repr)
    rng = random.Random(3)
    for _ in range(3):
        order = rng.sample(files, len(files)) + rng.sample(files, 3)  # some arrive again
        root = tempfile.mkdtemp(prefix="editions-")
        cut = rng.randrange(1, len(order))
        for number, run in enumerate((order[:cut], order[cut:])):
            delivered = [edition(spark, force, month, version, f"{number}-{i}", *crimes)
                         for i, (force, month, version, crimes) in enumerate(run)]
            refresh.load_editions(spark, root, together(delivered))
        assert ids(refresh.read_editions(spark, root)) == expected


def test_months_loaded_together_share_their_files(spark):
    root = tempfile.mkdtemp(prefix="editions-many-")
    months = [f"{year}-{month:02}" for year in range(2011, 2016) for month in range(1, 13)]
    rows = [(f"{month}-{i}", month, None, "A", *[None] * 5, "Burglary", None, None) for month in months for i in range(2)]
    first = spark.createDataFrame(rows, INCIDENT_SCHEMA).coalesce(2).withColumn("edition", F.lit(1)).withColumn("delivery", F.lit("x"))
    table = refresh.load_editions(spark, root, first)
    assert len(table.inputFiles()) <= 2
    table = refresh.load_editions(spark, root, edition(spark, "A", "2012-05", 2, "y", "new").coalesce(1))
    assert len(table.inputFiles()) <= 3
    expected = [("A", month, crime) for crime, month, *_ in rows if month != "2012-05"] + [("A", "2012-05", "new")]
    assert ids(table) == sorted(expected, key=repr)


def test_table_with_a_folder_for_each_month_is_still_read(spark):
    root = tempfile.mkdtemp(prefix="editions-folders-")
    old = edition(spark, "A", "2014-01", 1, "x", "a").unionByName(edition(spark, "A", "2014-02", 1, "x", "b"))
    folders = releases.write_parts(old.select("*", releases.part_of("falls_within", "month")).drop("edition", "delivery"), f"{root}/old")
    entries = {part: {"edition": 1, "folder": folder} for part, folder in folders.items()}
    releases.release(spark, root, releases.latest(spark, root) | {"editions": entries})
    assert ids(refresh.read_editions(spark, root)) == [("A", "2014-01", "a"), ("A", "2014-02", "b")]
    table = refresh.load_editions(spark, root, edition(spark, "A", "2014-02", 2, "y", "c"))
    assert ids(table) == [("A", "2014-01", "a"), ("A", "2014-02", "c")]


def test_stopped_load_changes_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="editions-stop-")
    refresh.load_editions(spark, root, edition(spark, "A", "2014-01", 1, "x", "a"))
    newer = edition(spark, "A", "2014-01", 2, "y", "b", "c")
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(releases, "release", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        refresh.load_editions(spark, root, newer)
    assert ids(refresh.read_editions(spark, root)) == [("A", "2014-01", "a")]
    assert len(ids(refresh.load_editions(spark, root, newer))) == 2


def test_two_runs_cannot_release_the_same_number(spark):
    root = tempfile.mkdtemp(prefix="releases-")
    start = releases.latest(spark, root)
    releases.release(spark, root, start | {"table": "one"})
    with pytest.raises(RuntimeError):
        releases.release(spark, root, start | {"table": "two"})
    assert releases.latest(spark, root) == {"number": 1, "table": "one"}


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return {name: readers.read_table(spark, folder, name) for name in ("incidents", "outcomes", "postcodes")}


def deliver(feeds, base, table, chosen):
    (feeds[table].where(chosen).write.mode("append").option("header", True).option("compression", "gzip")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{base}/{table}"))


def run(spark, feeds, base):
    return {row.result: row.rows for row in refresh.monthly_refresh(
        spark, f"{base}/tables", f"{base}/incidents", f"{base}/outcomes", feeds["postcodes"]).collect()}


def tables(spark, base) -> dict[str, list]:
    record = releases.latest(spark, f"{base}/tables")
    folders = {name: list(record["incidents"].values()) if name == "incidents" else record[name]
               for name in ("incidents", "quarantine", *publish.CLAIMS_RESULTS)}
    return {name: sorted(map(tuple, spark.read.parquet(*([paths] if isinstance(paths, str) else paths)).collect()), key=repr)
            for name, paths in folders.items()}


def test_refresh_in_any_split_equals_one_pass(spark, feeds, monkeypatch):
    late = F.coalesce(F.col("month") > "2014-06", F.lit(True))
    base = tempfile.mkdtemp(prefix="refresh-")
    deliver(feeds, base, "incidents", late)
    deliver(feeds, base, "outcomes", ~late)  # before their incidents
    run(spark, feeds, base)
    first = tables(spark, base)
    deliver(feeds, base, "incidents", ~late)
    deliver(feeds, base, "outcomes", late)
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(releases, "release", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        run(spark, feeds, base)
    assert tables(spark, base) == first  # a stop leaves every table as it was
    sizes = run(spark, feeds, base)
    found = tables(spark, base)
    assert run(spark, feeds, base) == sizes and releases.latest(spark, f"{base}/tables")["number"] == 2

    checked = quality.quarantine_incidents(feeds["incidents"])
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    updated = outcomes.outcome_upsert(clean, outcomes.latest_outcomes(feeds["outcomes"]))
    claims = publish.claims_results(updated, feeds["postcodes"])
    expected = {"incidents": updated, "quarantine": checked.where(F.size("reasons") > 0), **claims}
    for name, table in expected.items():
        rows = sorted(map(tuple, table.collect()), key=repr)
        assert sizes[name] == len(rows)
        if name != "weapons_drugs_correlation":  # its sums may differ in the last digit
            assert found[name] == rows, name


def test_refresh_without_any_rows(spark, feeds):
    base = tempfile.mkdtemp(prefix="refresh-empty-")
    for table in ("incidents", "outcomes"):
        deliver(feeds, base, table, F.lit(False))
    assert run(spark, feeds, base)["incidents"] == 0


def test_directory_editions_in_any_order(spark):
    rows = {2011: {"a": 1, "b": 1, "c": 5}, 2012: {"a": 1, "b": 2}, 2013: {"a": 1, "b": 1, "c": 5}, 2015: {"a": 7, "b": 1}}
    expected = {("a", 1, 2011, 2013), ("a", 7, 2015, 2015), ("b", 1, 2011, 2011), ("b", 2, 2012, 2012), ("b", 1, 2013, 2015),
                ("c", 5, 2011, 2011), ("c", 5, 2013, 2013)}
    nulls = [field.name for field in POSTCODE_SCHEMA if field.name not in ("postcode", "population")]
    for order in ([2011, 2012, 2013, 2015], [2013, 2011, 2013, 2015, 2012]):
        root = tempfile.mkdtemp(prefix="directory-")
        for year in order:
            edition = spark.createDataFrame([*rows[year].items()], "postcode string, population int")
            edition = edition.withColumns({name: F.lit(None).cast(POSTCODE_SCHEMA[name].dataType) for name in nulls})
            refresh.load_directory(spark, root, year, edition)
        found = refresh.directory_history(spark, root).select("postcode", "population", "first_edition", "last_edition")
        assert sorted(map(tuple, found.collect())) == sorted(expected)
        for year, held in rows.items():
            assert {row.postcode: row.population for row in refresh.read_directory(spark, root, year).collect()} == held
