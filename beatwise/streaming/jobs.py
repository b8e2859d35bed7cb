"""Streaming jobs over incident and outcome files as they arrive.

Every job reads a folder of files with Spark's file stream source (which
records the files it has taken in the checkpoint, so a file is never read
twice), keeps its state in the checkpoint folder, and runs with the
``availableNow`` trigger: it processes everything that has arrived, in as
many micro-batches as the source limits allow, and stops. Running it again
with the same checkpoint resumes where it stopped, so a stop and restart at
any point neither loses nor double-counts rows. No watermark is set: late
months (republished files) update their counts instead of being dropped.

For tables of this size the default state store is enough; for state that
grows with the data (de-duplication keeps every distinct row) set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
before the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from beatwise.functions.categories import VIOLENT, WEAPONS
from beatwise.functions.columns import in_set, year_prefix
from beatwise.plans import outcomes, quality, rates
from beatwise.session import checkpoint
from beatwise.sources.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA, OUTCOME_SCHEMA
from beatwise.streaming.sinks import (read_all_batches, read_latest_per_key, read_newest,
                                       write_batch, write_routed_batch)


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, header: bool = True) -> DataFrame:
    """A stream of the rows of files arriving anywhere below ``source_dir`` (Parquet or gzip CSV).

    Files count whatever their date, and a name seen once is never read again:
    Spark's own age limit would drop late files and forget the names of old ones.
    """
    reader = (spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", True)
              .option("maxFileAge", "36500d"))
    if fmt == "csv":
        reader = (reader.option("header", header).option("mode", "PERMISSIVE")
                  .option("escape", '"'))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Start the query, process all available input and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


_YEAR_COUNTS = StructType().add("year", "string").add("incidents", "long")
_FORCE_MONTH = (StructType().add("falls_within", "string").add("month", "string")
                .add("crime_type", "string").add("incidents", "long"))
_LATEST = (StructType().add("crime_id", "string").add("month", "string")
           .add("outcome_type", "string").add("outcomes", "long").add("tied", "boolean"))
_RANKING = (StructType().add("district", "string").add("incidents", "long")
            .add("population", "long").add("rate", "double").add("rank", "integer"))


def violent_yearly_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                          result_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep violent incidents per year current; returns the result table."""
    stream = file_stream(spark, source_dir, INCIDENT_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    counts = (stream.where(in_set("crime_type", VIOLENT))
              .groupBy(year_prefix("month").alias("year"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: write_batch(df, result_dir, batch_id))
    run_until_caught_up(writer, checkpoint_dir)
    return read_newest(spark, result_dir, _YEAR_COUNTS)


def force_month_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                       result_dir: str, max_files_per_trigger: int | None = None,
                       compact_every: int = 20) -> DataFrame:
    """Keep per force, month and category counts current; each batch upserts changed keys."""
    stream = file_stream(spark, source_dir, INCIDENT_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    counts = stream.groupBy("falls_within", "month", "crime_type").agg(
        F.count(F.lit(1)).alias("incidents"))
    keys = ["falls_within", "month", "crime_type"]
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, result_dir, batch_id, keys, compact_every))
    run_until_caught_up(writer, checkpoint_dir)
    return read_latest_per_key(spark, result_dir, _FORCE_MONTH,
                               ["falls_within", "month", "crime_type"])


def dedupe_incidents(spark: SparkSession, source_dir: str, checkpoint_dir: str, result_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct incident row once, however far apart its copies arrive.

    The seen rows live in the streaming state (all 12 columns are the key,
    nulls equal); the Parquet file sink commits each batch through its
    metadata log, so a restart never writes a row twice.
    """
    stream = file_stream(spark, source_dir, INCIDENT_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    distinct = stream.dropDuplicates(list(INCIDENT_COLUMNS))
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", result_dir)
    run_until_caught_up(writer, checkpoint_dir)
    return spark.read.schema(INCIDENT_SCHEMA).parquet(result_dir)


def latest_outcomes(spark: SparkSession, source_dir: str, checkpoint_dir: str, result_dir: str,
                    max_files_per_trigger: int | None = None,
                    compact_every: int = 20) -> DataFrame:
    """Keep each crime's latest outcome current from the outcome feed.

    One streaming aggregation per crime holds the latest month with the
    largest and the smallest outcome type of that month, and the row count.
    A late row for an older month cannot displace the newer one, because the
    state keeps maxima.
    """
    stream = file_stream(spark, source_dir, OUTCOME_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    writer = outcomes.latest_outcomes(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, result_dir, batch_id, ["crime_id"], compact_every))
    run_until_caught_up(writer, checkpoint_dir)
    return read_latest_per_key(spark, result_dir, _LATEST, ["crime_id"])


def quarantine(spark: SparkSession, source_dir: str, checkpoint_dir: str, clean_dir: str,
               quarantine_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route clean rows and failing rows (with reasons) to two sinks; returns both together.

    Each micro-batch is written once, partitioned by route, and the two
    partitions are renamed into the two sinks' batch folders.
    """
    stream = file_stream(spark, source_dir, INCIDENT_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    checked = quality.quarantine_incidents(stream).withColumn(
        "_route", F.when(F.size("reasons") == 0, "clean").otherwise("quarantine"))
    sinks = {"clean": clean_dir, "quarantine": quarantine_dir}

    def route(df: DataFrame, batch_id: int) -> None:
        write_routed_batch(df, "_route", sinks, batch_id)

    run_until_caught_up(checked.writeStream.foreachBatch(route), checkpoint_dir)
    schema = StructType([*INCIDENT_SCHEMA.fields, StructField("reasons", ArrayType(StringType()))])
    return read_all_batches(spark, clean_dir, schema).unionByName(
        read_all_batches(spark, quarantine_dir, schema))


def per_head_ranking(spark: SparkSession, source_dir: str, postcodes: DataFrame,
                     checkpoint_dir: str, result_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the weapons per-head district ranking current against a static postcode table.

    The stream keeps one weapons count per area name; each batch joins the
    current area counts with the areas' populations and re-ranks districts,
    which touches area- and district-grain rows only.
    """
    stream = file_stream(spark, source_dir, INCIDENT_SCHEMA,
                         max_files_per_trigger=max_files_per_trigger)
    area_counts = rates.area_weapons_counts(stream, WEAPONS)
    # The directory is static: aggregate it once, not in every micro-batch.
    populations = checkpoint(rates.area_population(postcodes))

    def rank(df: DataFrame, batch_id: int) -> None:
        joined = rates.area_population_join(df, populations)
        ranked = rates.with_rate_and_rank(rates.district_weapons_totals(joined))
        write_batch(ranked.select(*_RANKING.fieldNames()), result_dir, batch_id)

    writer = area_counts.writeStream.outputMode("complete").foreachBatch(rank)
    run_until_caught_up(writer, checkpoint_dir)
    return read_newest(spark, result_dir, _RANKING)


def incremental_load(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     fmt: str = "csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arrived incident files to the incidents table exactly once.

    The file source records every file it has taken, so a file is loaded once
    even if it arrives again under the same name; the Parquet sink commits
    each batch through its metadata log, so a file is in the table whole or
    not at all. Each row keeps the path of its file. Returns rows per file.
    """
    stream = file_stream(spark, landing_dir, INCIDENT_SCHEMA, fmt=fmt,
                         max_files_per_trigger=max_files_per_trigger)
    tagged = stream.select(*INCIDENT_COLUMNS, F.col("_metadata.file_path").alias("source_file"))
    writer = tagged.writeStream.outputMode("append").format("parquet").option("path", table_dir)
    run_until_caught_up(writer, checkpoint_dir)
    table = spark.read.parquet(table_dir)
    return table.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB dialect) for the de-duplicating stream: once every
# input row has arrived, the sink holds each distinct row once.
DEDUPED_INCIDENTS_SQL = "SELECT DISTINCT * FROM incidents"
