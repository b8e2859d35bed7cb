"""Readers for the published files and for stored tables.

The source publishes one gzip CSV per force and month. Reading a directory
or glob of them lets Spark scan files in parallel; a single gzip file cannot
be split, so one huge file would be read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatwise.sources.schemas import (INCIDENT_SCHEMA, OUTCOME_SCHEMA, POSTCODE_SCHEMA,
                                      SCHEMAS)


def csv_scan(spark: SparkSession, location: str | list[str], schema: StructType,
             delimiter: str = ",", header: bool = True, multi_line: bool = False,
             recursive: bool = False) -> DataFrame:
    """Read delimited text under a fixed schema.

    Columns bind by position. Parsing is permissive: an unparsable field is
    null, a short line is padded with nulls and extra fields are dropped, so
    no line is lost. Quotes inside quoted fields are doubled, as in RFC 4180;
    white space around fields is kept, and timestamps are UTC. The ``.gz`` suffix selects the gzip
    codec. ``multi_line`` allows quoted fields that span lines;
    ``recursive`` reads every file below ``location``.
    """
    reader = (spark.read.format("csv")
              .option("sep", delimiter)
              .option("header", header)
              .option("mode", "PERMISSIVE")
              .option("enforceSchema", True)
              .option("escape", '"')
              .option("multiLine", multi_line)
              .option("timeZone", "UTC")
              .option("timestampFormat", "yyyy-MM-dd[ HH:mm:ss]")
              .schema(schema))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.load(location)


def load_incidents(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Incident files: gzip CSV, each with its own header line, 12 columns."""
    return csv_scan(spark, location, INCIDENT_SCHEMA, header=True)


def load_outcomes(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Outcome files: gzip CSV, each with its own header line, 10 columns."""
    return csv_scan(spark, location, OUTCOME_SCHEMA, header=True)


def load_postcodes(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """The postcode directory: headerless gzip CSV, 27 columns.

    A header line present in the data stays a row with null numbers and
    timestamps, as the directory is read without a header.
    """
    return csv_scan(spark, location, POSTCODE_SCHEMA, header=False)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table ``<folder>/<name>.parquet`` under its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
