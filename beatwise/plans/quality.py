"""Data quality: validity profiles, quarantine, de-duplication and consistency checks.

Row-level checks are plain column predicates evaluated in one pass. Checks
that need to know whether a row repeats group on all twelve columns; the
grouping combines copies map-side, so even a row repeated millions of times
costs one partial-aggregate entry per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.categories import (INCIDENT_HEADER_CRIME_ID, INCIDENT_HEADER_MONTH,
                                           POSTCODE_HEADER, PUBLISHED)
from beatwise.functions.columns import canonical_crime_type, month_valid
from beatwise.operators.relational import count_by_keys
from beatwise.sources.schemas import INCIDENT_COLUMNS


def _report(df: DataFrame, failing: Sequence[tuple[str, Column]], total: Column) -> DataFrame:
    """One row per named check, ``(check, failing, total)``, from a single aggregation.

    ``failing`` pairs each check name with the number of input rows a row of
    ``df`` contributes to it; ``total`` is the number of input rows it stands for.
    """
    aggs = [F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("_total")]
    for i, (_, amount) in enumerate(failing):
        aggs.append(F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias(f"_c{i}"))
    stats = df.agg(*aggs)
    cells = [F.struct(F.lit(name).alias("check"), F.col(f"_c{i}").alias("failing"),
                      F.col("_total").alias("total")) for i, (name, _) in enumerate(failing)]
    return stats.select(F.inline(F.array(*cells)))


def is_header_line() -> Column:
    return F.coalesce((F.col("crime_id") == INCIDENT_HEADER_CRIME_ID)
                      & (F.col("month") == INCIDENT_HEADER_MONTH), F.lit(False))


def null(column: str) -> Column:
    return F.col(column).isNull()


def distinct_rows(incidents: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct incident row (all 12 columns, nulls equal) with its number of copies."""
    return count_by_keys(incidents, list(INCIDENT_COLUMNS), copies)


def incident_quality_report(incidents: DataFrame) -> DataFrame:
    """How many incident rows fail each basic validity check, and the row total.

    Repeated rows are told by a fingerprint of 128 bits, which nulls are part of,
    so only that and the checks' results are shuffled, never the texts.
    """
    checks = [
        ("header_line", is_header_line()),
        ("month_invalid", ~month_valid("month")),
        ("crime_type_null", null("crime_type")),
        ("coordinates_missing", null("longitude") | null("latitude")),
        ("area_missing", null("lsoa_code") | null("lsoa_name")),
        ("crime_id_missing", null("crime_id")
         & F.coalesce(F.col("crime_type") != "Anti-social behaviour", F.lit(True))),
    ]
    values = [*INCIDENT_COLUMNS, *map(null, INCIDENT_COLUMNS)]
    rows = incidents.groupBy(F.xxhash64(*values).alias("_low"), F.xxhash64(F.lit(1), *values).alias("_high")).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.bool_or(cond).alias(name) for name, cond in checks])
    copies = F.col("_copies")
    failing = [(name, F.when(F.col(name), copies).otherwise(0)) for name, _ in checks]
    # A distinct row with c copies stands for c - 1 repeated rows.
    failing.append(("repeated_row", copies - 1))
    return _report(rows, failing, total=copies)


def incident_reasons(names: Sequence[str] = PUBLISHED) -> Column:
    """Sorted array of the failed checks of an incident row; empty for a clean row."""
    checks = [
        ("crime_type_unknown", canonical_crime_type("crime_type", names).isNull()),
        ("header_line", is_header_line()),
        ("month_invalid", ~month_valid("month")),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks)]))


def quarantine_incidents(incidents: DataFrame) -> DataFrame:
    """Every incident row with ``reasons``, the sorted names of the checks it fails."""
    return incidents.withColumn("reasons", incident_reasons())


def dedupe_incidents(incidents: DataFrame) -> DataFrame:
    """One row per distinct incident row, with ``copies``; copies sum to the input row count."""
    return distinct_rows(incidents, "copies")


def crime_id_conflicts(incidents: DataFrame) -> DataFrame:
    """Crime ids whose rows are not all identical: ``(crime_id, rows, variants)``."""
    rows = incidents.where(F.col("crime_id").isNotNull()
                           & (F.col("crime_id") != INCIDENT_HEADER_CRIME_ID))
    variants = distinct_rows(rows, "_copies")
    per_id = variants.groupBy("crime_id").agg(F.sum("_copies").alias("rows"),
                                              F.count(F.lit(1)).alias("variants"))
    return per_id.where(F.col("variants") > 1)


def canonical_crime_types(incidents: DataFrame, names: Sequence[str] = PUBLISHED) -> DataFrame:
    """Each raw crime type text with its published category (trimmed, case-insensitive)."""
    counts = count_by_keys(incidents.where(F.col("crime_type").isNotNull()), "crime_type", "rows")
    return counts.select("crime_type", canonical_crime_type("crime_type", names).alias("canonical"),
                         "rows")


def postcode_quality_report(postcodes: DataFrame) -> DataFrame:
    """How many postcode rows fail each validity check of the directory."""
    in_use, term = F.col("in_use"), F.col("terminated")
    checks = [
        ("header_line", F.col("postcode") == POSTCODE_HEADER),
        ("terminated", in_use == "No"),
        ("terminated_without_date", (in_use == "No") & term.isNull()),
        ("live_with_end_date", (in_use == "Yes") & term.isNotNull()),
        ("population_missing", F.col("population").isNull()),
        ("population_zero", F.col("population") == 0),
        ("area_missing", F.col("lsoa_name").isNull()),
        ("coordinates_missing", F.col("latitude").isNull() | F.col("longitude").isNull()),
    ]
    return _report(postcodes, [(n, F.when(F.coalesce(c, F.lit(False)), 1).otherwise(0))
                               for n, c in checks], total=F.lit(1))


def split_areas(postcodes: DataFrame) -> DataFrame:
    """Areas whose postcodes name two or more districts: ``(lsoa_name, districts, postcodes)``."""
    per_area = postcodes.where(F.col("lsoa_name").isNotNull()).groupBy("lsoa_name").agg(
        F.array_sort(F.collect_set("district")).alias("districts"),
        F.count(F.lit(1)).alias("postcodes"))
    return per_area.where(F.size("districts") >= 2)


def unmatched_incident_areas(incidents: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Incident area names that no postcode row carries, with their incident counts."""
    counts = count_by_keys(incidents.where(F.col("lsoa_name").isNotNull()), "lsoa_name")
    known = postcodes.where(F.col("lsoa_name").isNotNull()).select("lsoa_name").distinct()
    return counts.join(known, "lsoa_name", "left_anti")


def area_code_name_conflicts(incidents: DataFrame) -> DataFrame:
    """(code, name) pairs where the code has several names or the name several codes."""
    pairs = count_by_keys(incidents.where(F.col("lsoa_code").isNotNull()
                                          & F.col("lsoa_name").isNotNull()),
                          ["lsoa_code", "lsoa_name"], "rows")
    names_per_code = F.count(F.lit(1)).over(Window.partitionBy("lsoa_code"))
    codes_per_name = F.count(F.lit(1)).over(Window.partitionBy("lsoa_name"))
    return (pairs.withColumn("_names", names_per_code).withColumn("_codes", codes_per_name)
            .where((F.col("_names") > 1) | (F.col("_codes") > 1))
            .select("lsoa_code", "lsoa_name", "rows"))


def reported_by_mismatch(incidents: DataFrame) -> DataFrame:
    """Rows reported by a force other than the one whose territory they fall within."""
    rows = incidents.where(F.col("reported_by").isNotNull() & F.col("falls_within").isNotNull()
                           & (F.col("reported_by") != F.col("falls_within")))
    return count_by_keys(rows, ["reported_by", "falls_within"], "rows")


# Reference SQL (DuckDB dialect) stating each result above; the tests compare
# the Spark results with these over the same tables.

_VALID_MONTH = "coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)"
_HEADER = "coalesce(crime_id = 'Crime ID' AND month = 'Month', false)"
_PUBLISHED = ", ".join(f"'{n.lower()}'" for n in PUBLISHED)
_KNOWN = f"coalesce(lower(regexp_replace(crime_type, '^\\s+|\\s+$', '', 'g')) IN ({_PUBLISHED}), false)"

INCIDENT_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM incidents),
c AS (
  SELECT count(*) FILTER (WHERE {_HEADER}) AS header_line,
         count(*) FILTER (WHERE NOT {_VALID_MONTH}) AS month_invalid,
         count(*) FILTER (WHERE crime_type IS NULL) AS crime_type_null,
         count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS coordinates_missing,
         count(*) FILTER (WHERE lsoa_code IS NULL OR lsoa_name IS NULL) AS area_missing,
         count(*) FILTER (WHERE crime_id IS NULL
                          AND coalesce(crime_type <> 'Anti-social behaviour', true)) AS crime_id_missing,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS repeated_row
  FROM incidents)
SELECT k AS "check", CAST(v AS BIGINT) AS failing, t.total
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME k VALUE v) CROSS JOIN t
"""

QUARANTINE_INCIDENTS_SQL = f"""
SELECT *, list_filter([CASE WHEN NOT {_KNOWN} THEN 'crime_type_unknown' END,
                       CASE WHEN {_HEADER} THEN 'header_line' END,
                       CASE WHEN NOT {_VALID_MONTH} THEN 'month_invalid' END],
                      lambda x: x IS NOT NULL) AS reasons
FROM incidents
"""

DEDUPE_INCIDENTS_SQL = "SELECT *, count(*) AS copies FROM incidents GROUP BY ALL"

CRIME_ID_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM incidents
           WHERE crime_id IS NOT NULL AND crime_id <> 'Crime ID' GROUP BY ALL)
SELECT crime_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS variants
FROM v GROUP BY 1 HAVING count(*) > 1
"""

_NAMES = ", ".join(f"('{n.lower()}', '{n}')" for n in PUBLISHED)

CANONICAL_CRIME_TYPES_SQL = f"""
WITH names(k, name) AS (VALUES {_NAMES})
SELECT c.crime_type, names.name AS canonical, c.rows
FROM (SELECT crime_type, count(*) AS rows FROM incidents WHERE crime_type IS NOT NULL GROUP BY 1) AS c
LEFT JOIN names ON lower(regexp_replace(c.crime_type, '^\\s+|\\s+$', '', 'g')) = names.k
"""

POSTCODE_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE postcode = 'Postcode') AS header_line,
         count(*) FILTER (WHERE in_use = 'No') AS terminated,
         count(*) FILTER (WHERE in_use = 'No' AND terminated IS NULL) AS terminated_without_date,
         count(*) FILTER (WHERE in_use = 'Yes' AND terminated IS NOT NULL) AS live_with_end_date,
         count(*) FILTER (WHERE population IS NULL) AS population_missing,
         count(*) FILTER (WHERE population = 0) AS population_zero,
         count(*) FILTER (WHERE lsoa_name IS NULL) AS area_missing,
         count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS coordinates_missing
  FROM postcodes)
SELECT k AS "check", CAST(v AS BIGINT) AS failing, (SELECT count(*) FROM postcodes) AS total
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME k VALUE v)
"""

SPLIT_AREAS_SQL = """
SELECT lsoa_name, list_sort(list(DISTINCT district) FILTER (WHERE district IS NOT NULL)) AS districts,
       count(*) AS postcodes
FROM postcodes WHERE lsoa_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT district) >= 2
"""

UNMATCHED_INCIDENT_AREAS_SQL = """
SELECT lsoa_name, count(*) AS incidents FROM incidents AS i
WHERE lsoa_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM postcodes AS p WHERE p.lsoa_name = i.lsoa_name)
GROUP BY 1
"""

AREA_CODE_NAME_CONFLICTS_SQL = """
WITH p AS (SELECT lsoa_code, lsoa_name, count(*) AS rows FROM incidents
           WHERE lsoa_code IS NOT NULL AND lsoa_name IS NOT NULL GROUP BY 1, 2)
SELECT lsoa_code, lsoa_name, rows FROM p
WHERE lsoa_code IN (SELECT lsoa_code FROM p GROUP BY 1 HAVING count(*) > 1)
   OR lsoa_name IN (SELECT lsoa_name FROM p GROUP BY 1 HAVING count(*) > 1)
"""

REPORTED_BY_MISMATCH_SQL = """
SELECT reported_by, falls_within, count(*) AS rows FROM incidents
WHERE reported_by IS NOT NULL AND falls_within IS NOT NULL AND reported_by <> falls_within
GROUP BY 1, 2
"""
