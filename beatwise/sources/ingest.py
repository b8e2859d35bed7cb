"""Load jobs: published CSV files into Parquet tables under the fixed schemas.

A table may be written partitioned by one column (``month`` is the grain the
source publishes at), so later month filters prune whole folders. A partition
value of empty text is stored like a null, as partition folders cannot tell
them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatwise.sources.readers import load_incidents, load_outcomes, load_postcodes
from beatwise.sources.schemas import INCIDENT_SCHEMA, OUTCOME_SCHEMA, POSTCODE_SCHEMA
from beatwise.sources.writers import replace_table


def _load(spark: SparkSession, df: DataFrame, table_path: str, schema: StructType,
          partition_by: str | None) -> DataFrame:
    replace_table(df, table_path, partition_by=(partition_by,) if partition_by else ())
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())


def load_incidents_table(spark: SparkSession, source: str | list[str], table_path: str,
                         partition_by: str | None = None) -> DataFrame:
    """Read incident files (gzip CSV, a header line each) and write the incidents table."""
    return _load(spark, load_incidents(spark, source), table_path, INCIDENT_SCHEMA, partition_by)


def load_outcomes_table(spark: SparkSession, source: str | list[str], table_path: str,
                        partition_by: str | None = None) -> DataFrame:
    """Read outcome files (gzip CSV, a header line each) and write the outcomes table."""
    return _load(spark, load_outcomes(spark, source), table_path, OUTCOME_SCHEMA, partition_by)


def load_postcodes_table(spark: SparkSession, source: str | list[str], table_path: str,
                         partition_by: str | None = None) -> DataFrame:
    """Read the headerless postcode directory and write the postcodes table."""
    return _load(spark, load_postcodes(spark, source), table_path, POSTCODE_SCHEMA, partition_by)
