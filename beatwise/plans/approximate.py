"""Approximate and sampled summaries that stay cheap at full scale.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind ``percentile_approx``; both merge partial sketches map-side, so no
group's values are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.categories import INCIDENT_HEADER_CRIME_ID
from beatwise.functions.columns import year_prefix
from beatwise.operators.relational import count_by_keys

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_crime_ids(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crime ids per (force, year) with relative standard deviation ``rsd``."""
    rows = incidents.where(F.col("crime_id").isNotNull()
                           & (F.col("crime_id") != INCIDENT_HEADER_CRIME_ID)
                           & F.col("falls_within").isNotNull())
    return rows.groupBy("falls_within", year_prefix("month").alias("year")).agg(
        F.approx_count_distinct("crime_id", rsd).alias("distinct_ids"))


def approx_area_count_quantiles(incidents: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of incidents per area within each year: ``(year, q, value)``."""
    rows = incidents.where(F.col("lsoa_code").isNotNull() & F.col("month").isNotNull())
    per_area = count_by_keys(rows.select(year_prefix("month").alias("year"), "lsoa_code"),
                             ["year", "lsoa_code"], "n")
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = per_area.groupBy("year").agg(F.percentile_approx("n", qs, accuracy).alias("_v"))
    return est.select("year", F.posexplode("_v").alias("_i", "value")).select(
        "year", qs[F.col("_i")].alias("q"), F.col("value").cast("bigint").alias("value"))


def approx_top_locations(incidents: DataFrame, k: int = 20, buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent location texts per force.

    Counts per (force, location) are combined map-side. The cut is taken in
    two steps so no task ranks all of a force's locations: first the top
    ``k`` within each of ``buckets`` hash buckets of a force's locations,
    then the top ``k`` of those candidates. Both steps order by count, then
    location text, a total order, so the result is the exact top ``k``.
    """
    rows = incidents.where(F.col("falls_within").isNotNull() & F.col("location").isNotNull()
                           & (F.col("location") != "No Location"))
    counts = count_by_keys(rows, ["falls_within", "location"]).withColumn(
        "_bucket", F.pmod(F.xxhash64("location"), F.lit(buckets)))
    order = [F.desc("incidents"), F.asc("location")]
    in_bucket = Window.partitionBy("falls_within", "_bucket").orderBy(*order)
    candidates = counts.withColumn("_r", F.row_number().over(in_bucket)).where(F.col("_r") <= k)
    in_force = Window.partitionBy("falls_within").orderBy(*order)
    return (candidates.withColumn("_r", F.row_number().over(in_force)).where(F.col("_r") <= k)
            .select("falls_within", "location", "incidents"))


def stratified_incident_sample(incidents: DataFrame, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    With one fraction for every crime type, per-row Bernoulli sampling is a
    stratified sample: each stratum's expected size is its count times the
    fraction, null stratum included, with no pass to discover the strata.
    """
    return incidents.sample(withReplacement=False, fraction=fraction, seed=seed)
