"""Profiling of the inputs: row counts, a preview and the domains of year and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.columns import year_prefix
from beatwise.operators.relational import distinct_values, limit_rows, row_count


def input_row_counts(incidents: DataFrame, postcodes: DataFrame) -> DataFrame:
    """``(table, rows)`` for both inputs, every row counted."""
    parts = [row_count(df).select(F.lit(name).alias("table"), "rows")
             for name, df in (("incidents", incidents), ("postcodes", postcodes))]
    return parts[0].unionByName(parts[1])


def input_preview(table: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, unchanged."""
    return limit_rows(table, n)


def incident_years(incidents: DataFrame) -> DataFrame:
    """Distinct unvalidated years (first four characters of the month), null included."""
    return distinct_values(incidents, year_prefix("month"), "year")


def incident_crime_types(incidents: DataFrame) -> DataFrame:
    """Distinct crime type texts, compared exactly, null included."""
    return distinct_values(incidents, "crime_type")


# Reference SQL (DuckDB dialect) stating each exact result above; the tests
# compare the Spark results with these over the same tables.

INPUT_ROW_COUNTS_SQL = """
SELECT 'incidents' AS "table", count(*) AS rows FROM incidents
UNION ALL SELECT 'postcodes', count(*) FROM postcodes
"""

INCIDENT_YEARS_SQL = "SELECT DISTINCT substr(month, 1, 4) AS year FROM incidents"

INCIDENT_CRIME_TYPES_SQL = "SELECT DISTINCT crime_type FROM incidents"
