"""Jobs that write tables: the claims report, the enriched fact table,
de-duplicated and quarantined incidents, and the outcome upsert.

Every job writes through :mod:`beatwise.sources.writers`, so results appear
under their final names only when complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from beatwise.functions.categories import DRUGS, VIOLENT, WEAPONS
from beatwise.functions.columns import in_set, month_index, year_prefix
from beatwise.operators.relational import fill_nulls, lookup_join
from beatwise.plans import association, outcomes, quality, rates, trends
from beatwise.session import checkpoint
from beatwise.sources import releases
from beatwise.sources.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from beatwise.sources.writers import (replace_partitions, replace_routed_tables, replace_table,
                                      table_exists)

CLAIMS_RESULTS = ("violent_yearly_trend", "violent_category_trend", "weapons_per_head_ranking",
                  "weapons_drugs_correlation")


def claims_results(incidents: DataFrame, postcodes: DataFrame) -> dict[str, DataFrame]:
    """The three claims' results from one scan of the incidents.

    The incident rows of the violent and drug categories are reduced, in one
    pass with map-side combining, to counts per (year, category, area code,
    area name); that table is materialised once and every result is derived
    from it, so the report reads the large table once instead of once per
    result. The counts add up to exactly what the row-level analyses count.
    """
    relevant = sorted(set(VIOLENT) | set(WEAPONS) | set(DRUGS))
    cube = checkpoint(
        incidents.where(in_set("crime_type", relevant))
        .groupBy(year_prefix("month").alias("year"), "crime_type", "lsoa_code", "lsoa_name")
        .agg(F.count(F.lit(1)).alias("n")))
    violent = cube.where(in_set("crime_type", VIOLENT))
    total = F.coalesce(F.sum("n"), F.lit(0)).alias("incidents")
    yearly = (violent.groupBy("year").agg(total)
              .orderBy(F.asc_nulls_first("year")))
    values = sorted(VIOLENT)
    cross_tab = fill_nulls(violent.groupBy("year").pivot("crime_type", values).agg(F.sum("n")),
                           0, values).orderBy(F.asc_nulls_first("year"))
    area_counts = cube.where(in_set("crime_type", WEAPONS)).groupBy("lsoa_name").agg(total)
    joined = rates.area_population_join(area_counts, rates.area_population(postcodes))
    ranking = rates.with_rate_and_rank(rates.district_weapons_totals(joined)).select(
        "district", "incidents", "population", "rate", "rank")
    pairs = (cube.where(F.col("lsoa_code").isNotNull()).groupBy("lsoa_code")
             .agg(F.sum(F.when(in_set("crime_type", WEAPONS), F.col("n")).otherwise(0))
                  .alias("weapons"),
                  F.sum(F.when(in_set("crime_type", DRUGS), F.col("n")).otherwise(0))
                  .alias("drugs"))
             .where((F.col("weapons") > 0) & (F.col("drugs") > 0)))
    return {
        "violent_yearly_trend": yearly,
        "violent_category_trend": cross_tab,
        "weapons_per_head_ranking": ranking,
        "weapons_drugs_correlation": association.weapons_drugs_correlation(pairs),
    }


def claims_report(incidents: DataFrame, postcodes: DataFrame, out_dir: str) -> DataFrame:
    """Write the four claim results as tables under ``out_dir``: ``(result, rows)``.

    The tables are written into a new folder and released together
    (:mod:`beatwise.sources.releases`), so a run that fails leaves all of the previous run's
    tables in place. Rerunning on the same inputs gives identical tables. Read them with
    :func:`beatwise.sources.releases.read_released`.
    """
    spark = incidents.sparkSession
    record, run, written = releases.latest(spark, out_dir), releases.new_run(out_dir), []
    for name, df in claims_results(incidents, postcodes).items():
        df.write.parquet(f"{run}/{name}")
        record[name] = f"{run}/{name}"
        written.append((name, spark.read.parquet(record[name]).count()))
    releases.release(spark, out_dir, record)
    return spark.createDataFrame(written, "result string, rows bigint")


def incident_fact(incidents: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Every incident row with ``year`` and its area's single ``district`` (else null).

    The area lookup has one row per area name, so no incident is multiplied.
    """
    lookup = rates.unique_parent(postcodes, "district")
    enriched = lookup_join(incidents.withColumn("year", year_prefix("month")), lookup, "lsoa_name")
    return enriched.select(*INCIDENT_COLUMNS, "year", "district")


def write_incident_fact_table(incidents: DataFrame, postcodes: DataFrame, path: str) -> None:
    """Write the fact table partitioned by year, replacing only the years it holds."""
    replace_partitions(incident_fact(incidents, postcodes), path, "year")


def read_incident_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table back with ``year`` as text, as it was written.

    An empty year shares its partition with the null one; the month tells them apart.
    """
    schema = StructType([*INCIDENT_SCHEMA.fields, StructField("district", StringType()),
                         StructField("year", StringType())])
    df = spark.read.schema(schema).parquet(path)
    return df.select(*INCIDENT_COLUMNS, F.coalesce("year", year_prefix("month")).alias("year"), "district")


def write_deduplicated_incidents(incidents: DataFrame, path: str) -> None:
    """Write one row per distinct incident row with its number of copies."""
    replace_table(quality.dedupe_incidents(incidents), path)


def write_quarantine(incidents: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows (with reasons) to two tables.

    The checks are evaluated once per row and the rows are written in one
    pass, routed by whether they failed a check, so together the two tables
    hold every input row exactly once and the input is read once.
    """
    routed = quality.quarantine_incidents(incidents).withColumn(
        "_route", F.when(F.size("reasons") == 0, "clean").otherwise("quarantine"))
    replace_routed_tables(routed, "_route", {"clean": clean_path, "quarantine": quarantine_path})


APPLIED_SCHEMA = StructType([StructField("crime_id", StringType()),
                              StructField("month", StringType()),
                              StructField("outcome_type", StringType())])
# Partition column of the refreshed incidents table; null and empty months share one partition.
_MONTH_PARTITION = "crime_month"


def upsert_outcomes(spark: SparkSession, incidents_path: str, applied_path: str,
                    base_incidents: DataFrame, outcome_batch: DataFrame) -> DataFrame:
    """Refresh ``last_outcome_category`` in the incidents table from a batch of outcomes.

    ``applied_path`` keeps the outcomes applied so far, by crime. Of a batch
    only outcomes later than those count (or with a smaller type in the same
    month), so applying a batch twice, or an older batch, changes nothing, and
    batches applied one by one give the same table as all at once.

    The incidents table is partitioned by month. A run rewrites the months of
    the crimes that got a new outcome, and the months whose published rows
    (``base_incidents``) are not those of the last run; ``<incidents_path>_months``
    keeps a row count and digest of each. New incidents therefore arrive with
    the next batch, along with outcomes recorded before them. A month that is no
    longer published stays as it was. The applied outcomes are stored last, so a
    failed run is repaired by running its batch again. Returns the refreshed table.
    """
    months_path = f"{incidents_path.rstrip('/')}_months"
    month = F.nullif(F.col("month"), F.lit("")).alias(_MONTH_PARTITION)
    batch = outcomes.latest_outcomes(outcome_batch)
    if table_exists(spark, applied_path):
        applied = latest_applied(spark.read.schema(APPLIED_SCHEMA).parquet(applied_path))
    else:
        applied = spark.createDataFrame([], APPLIED_SCHEMA)
    news = checkpoint(newer_outcomes(batch, applied))

    # The hash passes over nulls, so which columns are null is hashed as well.
    digest = F.xxhash64(*INCIDENT_COLUMNS, *(F.col(c).isNull() for c in INCIDENT_COLUMNS))
    published = checkpoint(base_incidents.groupBy(month).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(digest.cast("decimal(38,0)")).alias("digest")))
    rows, exists = base_incidents, table_exists(spark, incidents_path)
    if exists:
        changed = published
        if table_exists(spark, months_path):
            changed = published.subtract(spark.read.schema(published.schema).parquet(months_path))
        named = base_incidents.join(news, "crime_id", "left_semi").select(month)
        touched = checkpoint(named.unionByName(changed.select(_MONTH_PARTITION)).distinct()
                             .withColumnRenamed(_MONTH_PARTITION, "_touched"))
        rows = rows.join(touched, F.nullif(F.col("month"), F.lit("")).eqNullSafe(F.col("_touched")), "left_semi")
    latest = latest_applied(applied.unionByName(news)).select("crime_id", "outcome_type")
    refreshed = outcomes.outcome_upsert(rows, latest).select("*", month)
    if exists:
        replace_partitions(refreshed, incidents_path, _MONTH_PARTITION)
    else:
        replace_table(refreshed, incidents_path, partition_by=(_MONTH_PARTITION,))
    replace_table(published, months_path)
    news.write.mode("append").parquet(applied_path)
    return read_incidents_table(spark, incidents_path)


def newer_outcomes(batch: DataFrame, applied: DataFrame) -> DataFrame:
    """Outcomes of a batch that are later than the crime's applied one, or of the same month and a smaller type.

    Both inputs hold one row per crime.
    """
    known = applied.select("crime_id", F.col("month").alias("_month"), F.col("outcome_type").alias("_type"))
    return batch.join(known, "crime_id", "left").where(
        F.col("_month").isNull() | (F.col("month") > F.col("_month"))
        | ((F.col("month") == F.col("_month")) & (F.col("outcome_type") < F.col("_type")))).select(
        *APPLIED_SCHEMA.fieldNames())


def latest_applied(applied: DataFrame) -> DataFrame:
    """One row per crime: its latest month and the smallest type of that month."""
    newest = F.struct((-month_index("month")).alias("_k"), "month", "outcome_type")
    return applied.groupBy("crime_id").agg(F.min(newest).alias("_m")).select(
        "crime_id", "_m.month", "_m.outcome_type")


def read_incidents_table(spark: SparkSession, path: str) -> DataFrame:
    """A refreshed incidents table with its columns in file order."""
    return spark.read.schema(INCIDENT_SCHEMA).parquet(path).select(*INCIDENT_COLUMNS)


# Reference SQL (DuckDB dialect) stating the results above; the tests compare
# the Spark results with these over the same tables.

INCIDENT_FACT_TABLE_SQL = """
WITH ad AS (SELECT lsoa_name, max(district) AS district FROM postcodes
            WHERE lsoa_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT district) = 1)
SELECT i.*, substr(i.month, 1, 4) AS year, ad.district
FROM incidents AS i LEFT JOIN ad ON i.lsoa_name = ad.lsoa_name
"""

CLAIMS_REPORT_SQL = f"""
SELECT 'violent_yearly_trend' AS result, count(*) AS rows FROM ({trends.VIOLENT_YEARLY_TREND_SQL})
UNION ALL SELECT 'violent_category_trend', count(*) FROM ({trends.VIOLENT_CATEGORY_TREND_SQL})
UNION ALL SELECT 'weapons_per_head_ranking', count(*) FROM ({rates.WEAPONS_PER_HEAD_RANKING_SQL})
UNION ALL SELECT 'weapons_drugs_correlation', count(*)
  FROM ({association.WEAPONS_DRUGS_CORRELATION_SQL})
"""
