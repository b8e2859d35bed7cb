"""Loads that keep tables up to date from files as the source publishes them.

Both loads end with one release record (:mod:`beatwise.sources.releases`), so a run
counts as a whole or not at all, and a run that was stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from beatwise.plans import outcomes, publish, quality
from beatwise.sources import readers, releases
from beatwise.sources.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA, OUTCOME_SCHEMA, POSTCODE_COLUMNS


def load_editions(spark: SparkSession, root: str, delivered: DataFrame) -> DataFrame:
    """Replace each force's months that ``delivered`` holds in a newer edition; returns the table.

    ``delivered`` holds incident rows with ``edition``, a number that grows each time
    the source publishes a month of a force (``falls_within``) again, and ``delivery``, which tells
    apart copies of an edition that arrive together; one of them is taken. A month is
    replaced whole. Editions that are older than the one held, or the same, change nothing.

    The rows taken in one run are written as they arrive, into one folder. The release record names the
    run that holds each month, and readers pass over the months that a later run replaced. So neither
    loading nor reading takes longer for each month. What the driver holds is one entry for each force and month.
    """
    record = releases.latest(spark, root)
    held = record.get("editions", {})
    rows = delivered.withColumn(releases.PART, releases.part_of("falls_within", "month"))
    newest = rows.groupBy(releases.PART).agg(F.min(F.struct((-F.col("edition")).alias("e"), "delivery")).alias("b"))
    wanted = [(row.part, -row.b.e, row.b.delivery) for row in newest.collect()
              if -row.b.e > held.get(row.part, {"edition": float("-inf")})["edition"]]
    if wanted:
        run = releases.new_run(root)
        chosen = F.broadcast(spark.createDataFrame(wanted, f"{releases.PART} string, edition long, delivery string"))
        taken = rows.join(chosen, [releases.PART, "edition", "delivery"], "left_semi")
        taken.select(*INCIDENT_COLUMNS, releases.PART, F.lit(run).alias("run")).write.parquet(run)
        new = {part: {"edition": edition, "run": run} for part, edition, _ in wanted}
        releases.release(spark, root, record | {"editions": held | new})
    return read_editions(spark, root)


def read_editions(spark: SparkSession, root: str) -> DataFrame:
    """The incidents table that :func:`load_editions` keeps."""
    held = releases.latest(spark, root).get("editions", {})
    # Months taken in by earlier versions of the library lie in a folder each.
    alone = releases.read_parts(spark, [entry["folder"] for entry in held.values() if "folder" in entry], INCIDENT_SCHEMA)
    current = [(part, entry["run"]) for part, entry in held.items() if "run" in entry]
    if not current:
        return alone
    schema = StructType([*INCIDENT_SCHEMA.fields, StructField(releases.PART, StringType()), StructField("run", StringType())])
    rows = releases.read_parts(spark, sorted({run for _, run in current}), schema)
    standing = F.broadcast(spark.createDataFrame(current, f"{releases.PART} string, run string"))
    table = rows.join(standing, [releases.PART, "run"], "left_semi").select(*INCIDENT_COLUMNS)
    return table if len(current) == len(held) else table.unionByName(alone)


def _files(spark: SparkSession, folder: str) -> list[str]:
    """Every data file below a folder. Only the paths are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return [row.path for row in files.select("path").collect()]


def monthly_refresh(spark: SparkSession, root: str, incident_files: str, outcome_files: str,
                    postcodes: DataFrame) -> DataFrame:
    """Take in new incident and outcome files and bring all tables under ``root`` up to date: ``(result, rows)``.

    Both folders hold published CSV files, and a file counts as taken by its path.
    Incidents that fail a check of :func:`quality.quarantine_incidents` go to the table
    ``quarantine`` with their reasons, the others to ``incidents``. There the last outcome is the latest
    recorded one, whichever of the two arrives first. The results for the three claims follow
    from ``incidents``. The order of the files and their split into runs make no difference.

    The incidents are kept by month. A run rewrites the months that new incidents
    or outcomes belong to; of the others it reads what the claims need.
    """
    record = releases.latest(spark, root)
    taken = record.get("files", [])
    arrived, recorded = (sorted(set(_files(spark, folder)) - set(taken)) for folder in (incident_files, outcome_files))
    if arrived or recorded:
        run = releases.new_run(root)
        record = record | {"files": [*taken, *arrived, *recorded]}
        record = _with_rows(spark, record, run, arrived, recorded)
        incidents = releases.read_parts(spark, list(record["incidents"].values()), INCIDENT_SCHEMA)
        for name, result in publish.claims_results(incidents, postcodes).items():
            result.write.parquet(f"{run}/{name}")
            record[name] = f"{run}/{name}"
        releases.release(spark, root, record)
    return table_sizes(spark, root)


def _with_rows(spark: SparkSession, record: dict, run: str, arrived: list[str], recorded: list[str]) -> dict:
    """The record with the tables ``incidents``, ``quarantine`` and ``outcomes`` after taking in the files."""
    empty = spark.createDataFrame([], INCIDENT_SCHEMA)
    checked = quality.quarantine_incidents(readers.load_incidents(spark, arrived).select(*INCIDENT_COLUMNS) if arrived else empty)
    failed = F.size("reasons") > 0
    checked.where(failed).write.parquet(f"{run}/quarantine")

    known = publish.latest_applied(releases.read_parts(spark, record.get("outcomes", []), publish.APPLIED_SCHEMA))
    batch = readers.load_outcomes(spark, recorded) if recorded else spark.createDataFrame([], OUTCOME_SCHEMA)
    publish.newer_outcomes(outcomes.latest_outcomes(batch), known).write.parquet(f"{run}/outcomes")
    news = spark.read.schema(publish.APPLIED_SCHEMA).parquet(f"{run}/outcomes")

    held, month = record.get("incidents", {}), releases.part_of("month")
    new = checked.where(~failed).drop("reasons")
    named = releases.read_parts(spark, list(held.values()), INCIDENT_SCHEMA).join(news, "crime_id", "left_semi")
    touched = {row.part for row in named.select(month).distinct().union(new.select(month).distinct()).distinct().collect()}
    old = releases.read_parts(spark, [folder for part, folder in held.items() if part in touched], INCIDENT_SCHEMA)
    latest = publish.latest_applied(known.unionByName(news))
    refreshed = outcomes.outcome_upsert(old.unionByName(new), latest).withColumn(releases.PART, month)
    return record | {"quarantine": [*record.get("quarantine", []), f"{run}/quarantine"],
                     "outcomes": [*record.get("outcomes", []), f"{run}/outcomes"],
                     "incidents": held | releases.write_parts(refreshed, f"{run}/incidents")}


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """The tables that :func:`monthly_refresh` keeps and their numbers of rows."""
    record = releases.latest(spark, root)
    tables = {"incidents": list(record.get("incidents", {}).values()), "quarantine": record.get("quarantine", [])}
    tables |= {name: [record[name]] for name in publish.CLAIMS_RESULTS if name in record}
    sizes = [(name, spark.read.parquet(*folders).count() if folders else 0) for name, folders in tables.items()]
    return spark.createDataFrame(sizes, "result string, rows bigint")


def load_directory(spark: SparkSession, root: str, edition: int, directory: DataFrame) -> None:
    """Take in one edition of the postcode directory, in any order; one that is held already changes nothing.

    Each different row is kept once, with the editions that hold it.
    """
    record = releases.latest(spark, root)
    held = record.get("directory", [])
    if edition in held:
        return
    rows = directory.select(*POSTCODE_COLUMNS).withColumn("editions", F.array(F.lit(edition)))
    if held:
        rows = rows.unionByName(spark.read.parquet(record["postcodes"]))
    run = releases.new_run(root)
    rows.groupBy(*POSTCODE_COLUMNS).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("editions")))).alias("editions")
                                        ).write.parquet(f"{run}/postcodes")
    releases.release(spark, root, record | {"directory": sorted([*held, edition]), "postcodes": f"{run}/postcodes"})


def read_directory(spark: SparkSession, root: str, edition: int) -> DataFrame:
    """An edition of the directory as it was taken in, equal rows once."""
    rows = spark.read.parquet(releases.latest(spark, root)["postcodes"])
    return rows.where(F.array_contains("editions", edition)).select(*POSTCODE_COLUMNS)


def directory_history(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the directory with ``first_edition`` and ``last_edition``, once for each time it held without a break.

    Only editions taken in so far count, so a break is an edition that lacks the row.
    """
    record = releases.latest(spark, root)
    held = F.array(*map(F.lit, record["directory"]))
    at = F.transform("editions", lambda edition: F.array_position(held, edition))
    begins = F.filter("editions", lambda edition, i: (i == 0) | (F.get("at", i) - F.get("at", i - 1) > 1))
    ends = F.filter("editions", lambda edition, i: (i == F.size("at") - 1) | (F.get("at", i + 1) - F.get("at", i) > 1))
    spans = F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("first_edition"), b.alias("last_edition")))
    return spark.read.parquet(record["postcodes"]).withColumn("at", at).select(*POSTCODE_COLUMNS, F.inline(spans))
