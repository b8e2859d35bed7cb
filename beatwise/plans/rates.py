"""Per-head rates: which district has the most weapons incidents per resident?

The ranking aggregates both inputs before joining them: incident rows shrink
to one count per area name and postcode rows to one population per
(district, area name), so the join and everything after it run on
area- and district-grain tables, never on incident rows. The unpartitioned
rank window runs on the district table only (a few hundred rows).

Semantics kept on purpose, because they define the published ranking:

* Population counts only areas that have a weapons incident (the area counts
  are the left side of the join), terminated postcodes included.
* An area listed under two districts counts in full in both.
* Unmatched and null area names pool into one null-district row.
* A zero or unknown population gives a null rate; the rank is taken over the
  rate rounded half away from zero to three places, so rounding makes ties.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.categories import WEAPONS
from beatwise.functions.columns import round_half_up, safe_ratio, year_prefix
from beatwise.operators.relational import (count_by_keys, filter_categories, join_left, rank_desc,
                                           reaggregate, sum_by_keys, top_k)
from beatwise.session import checkpoint

DEFAULT_DISTRICT = "Kingsmere"


def area_weapons_counts(incidents: DataFrame, categories: Sequence[str] = WEAPONS,
                        by: Sequence[str] = ()) -> DataFrame:
    """Weapons incidents per exact area name (null forming one row): ``(lsoa_name, incidents)``."""
    rows = filter_categories(incidents, categories)
    if by:
        rows = rows.select(*[year_prefix("month").alias("year") if b == "year" else F.col(b)
                             for b in by], "lsoa_name")
    return count_by_keys(rows, [*by, "lsoa_name"])


def area_population(postcodes: DataFrame) -> DataFrame:
    """Summed population per (district, lsoa_name) over every postcode row."""
    return sum_by_keys(postcodes, ["district", "lsoa_name"], "population", "population")


def area_population_join(area_counts: DataFrame, populations: DataFrame) -> DataFrame:
    """Each area's count with every (district, population) of the same name.

    Left join: areas without a partner, and the null name, keep one row with
    null district and population.
    """
    joined = join_left(area_counts, populations, "lsoa_name")
    cols = [c for c in area_counts.columns if c not in ("lsoa_name", "incidents")]
    return joined.select(*cols, "lsoa_name", "incidents", "district", "population")


def district_weapons_totals(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll joined area rows up to district: ``(district, incidents, population)``."""
    if by:
        return joined.groupBy(*by, "district").agg(F.sum("incidents").alias("incidents"),
                                                   F.sum("population").alias("population"))
    return reaggregate(joined, "district", {"incidents": "incidents", "population": "population"})


def with_rate_and_rank(totals: DataFrame, scale: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rate`` (rounded incidents per resident) and its descending ``rank``."""
    rated = totals.withColumn("rate", round_half_up(safe_ratio("incidents", "population"), scale))
    return rank_desc(rated, "rate", partition_by=by)


def weapons_per_head_ranking(incidents: DataFrame, postcodes: DataFrame,
                             categories: Sequence[str] = WEAPONS, scale: int = 3) -> DataFrame:
    """Districts ranked by weapons incidents per resident.

    Returns ``(district, incidents, population, rate, rank)``.
    """
    joined = area_population_join(area_weapons_counts(incidents, categories),
                                  area_population(postcodes))
    ranked = with_rate_and_rank(district_weapons_totals(joined), scale)
    return ranked.select("district", "incidents", "population", "rate", "rank")


def _poisson(mean: Column, *key: Column | str, few: int = 50) -> Column:
    """A Poisson number with this mean, the same each time for the same ``key``.

    Means below ``few`` are drawn by counting the steps of the distribution (the
    column ``steps``) below a uniform number, larger ones from the normal distribution with its skew.
    """
    uniform = lambda n: (F.pmod(F.xxhash64(F.lit(n), *key), F.lit(1 << 40)) + 0.5) / (1 << 40)
    normal = F.sqrt(-2 * F.ln(uniform(1))) * F.cos(2 * math.pi * uniform(2))
    large = F.greatest(F.round(mean + F.sqrt(mean) * normal + (normal * normal - 1) / 6), F.lit(0.0))
    return F.when(mean < few, F.size(F.filter("steps", lambda step: step < uniform(3))).cast("double")).otherwise(large)


def district_rank_certainty(ranking: DataFrame, draws: int = 20_000) -> DataFrame:
    """How sure each district's place is if its incidents are Poisson counts around the observed ones.

    All districts' counts are drawn ``draws`` times and ranked by count per resident.
    ``chance_first`` is the share of draws with rank 1, shared or not; ``rank_low`` and ``rank_high``
    are the 5% and 95% quantiles of the rank. Every draw is ranked by itself, over a few hundred districts.
    """
    mean = F.col("incidents").cast("double")
    # Cumulative probabilities of 0, 1, 2, ... incidents, as far as small means need them.
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(140)), start, lambda so_far, k: F.struct(
        (so_far["p"] * mean / k).alias("p"),
        F.concat(so_far["upto"], F.array(F.element_at(so_far["upto"], -1) + so_far["p"] * mean / k)).alias("upto")))["upto"]
    known = ranking.where("district is not null and population > 0").select("district", "incidents", "population")
    known = checkpoint(known.withColumn("steps", F.when(mean < 50, steps)))
    drawn = known.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    rate = _poisson(mean, "draw", "district") / F.col("population")
    ranks = drawn.select("district", "draw", rate.alias("drawn")).withColumn(
        "rank", F.rank().over(Window.partitionBy("draw").orderBy(F.desc("drawn"))))
    counts = ranks.groupBy("district", "rank").agg(F.count(F.lit(1)).alias("times"))
    upto = F.sum("times").over(Window.partitionBy("district").orderBy("rank")) / draws
    places = counts.withColumn("upto", upto).groupBy("district").agg(
        F.coalesce(F.min(F.when(F.col("rank") == 1, F.col("upto"))), F.lit(0.0)).alias("chance_first"),
        F.min(F.when(F.col("upto") >= 0.05, F.col("rank"))).alias("rank_low"),
        F.min(F.when(F.col("upto") >= 0.95, F.col("rank"))).alias("rank_high"))
    return known.drop("steps").join(places, "district")


def top_districts_by_rate(ranking: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` highest rates, null rates last, ties broken by district name (nulls last)."""
    order = [F.desc_nulls_last("rate"), F.asc_nulls_last("district")]
    return top_k(ranking.select("district", "incidents", "population", "rate"), order, k)


def district_standing(ranking: DataFrame, district: str = DEFAULT_DISTRICT) -> DataFrame:
    """One district's ranking row; the rank was taken among all districts first."""
    return ranking.where(F.col("district") == F.lit(district))


def district_population(postcodes: DataFrame) -> DataFrame:
    """Population of every postcode row of a district, whatever the area: ``(district, population)``."""
    return sum_by_keys(postcodes.where(F.col("district").isNotNull()), ["district"], "population",
                       "population")


def per_head_ranking_full_population(incidents: DataFrame, postcodes: DataFrame,
                                     categories: Sequence[str] = WEAPONS,
                                     scale: int = 3) -> DataFrame:
    """The weapons ranking with whole-district populations as denominators."""
    joined = area_population_join(area_weapons_counts(incidents, categories),
                                  area_population(postcodes))
    totals = district_weapons_totals(joined).select("district", "incidents")
    with_pop = join_left(totals, district_population(postcodes), "district")
    ranked = with_rate_and_rank(with_pop, scale)
    return ranked.select("district", "incidents", "population", "rate", "rank")


def unique_parent(postcodes: DataFrame, parent: str, child: str = "lsoa_name") -> DataFrame:
    """``(child, parent)`` for children whose postcode rows name exactly one non-null parent.

    Children named under two or more parents, or under none, are left out,
    so joining this lookup never multiplies rows.
    """
    rows = postcodes.where(F.col(child).isNotNull() & F.col(parent).isNotNull())
    # One distinct value exactly when the smallest equals the largest: a plain
    # partial aggregation, where counting distinct values would add shuffles.
    return (rows.groupBy(child)
            .agg(F.min(parent).alias("_lo"), F.max(parent).alias(parent))
            .where(F.col("_lo") == F.col(parent)).select(child, parent))


def district_rates_by_category(incidents: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Incidents per 1,000 residents for every district and published category."""
    per_area = count_by_keys(incidents.where(F.col("lsoa_name").isNotNull()),
                             ["lsoa_name", "crime_type"], "n")
    located = per_area.join(unique_parent(postcodes, "district"), "lsoa_name")
    counts = located.groupBy("district", "crime_type").agg(F.sum("n").alias("incidents"))
    out = join_left(counts, district_population(postcodes), "district")
    return out.withColumn("rate_per_1000", safe_ratio(F.col("incidents") * 1000, "population"))


def district_year_weapons_rates(incidents: DataFrame, postcodes: DataFrame,
                                categories: Sequence[str] = WEAPONS, scale: int = 3) -> DataFrame:
    """The weapons ranking computed separately for each year (null year its own group)."""
    counts = area_weapons_counts(incidents, categories, by=["year"])
    joined = area_population_join(counts, area_population(postcodes))
    totals = district_weapons_totals(joined, by=["year"])
    ranked = with_rate_and_rank(totals, scale, by=["year"])
    return ranked.select("year", "district", "incidents", "population", "rate", "rank")


def district_rate_change(incidents: DataFrame, postcodes: DataFrame,
                         categories: Sequence[str] = WEAPONS, scale: int = 3) -> DataFrame:
    """Each district's yearly weapons rate per head next to the previous calendar year's.

    Years are the four-digit years of the per-year ranking; ``previous_rate``
    is null when the district has no row for the year before, and ``change``
    is ``rate - previous_rate``. Shows whether a district's standing is recent
    or lasting.
    """
    yearly = district_year_weapons_rates(incidents, postcodes, categories, scale)
    yearly = yearly.where(F.col("year").rlike("^[0-9]{4}$")).withColumn(
        "year", F.col("year").cast("int"))
    before = Window.partitionBy("district").orderBy("year").rangeBetween(-1, -1)
    return (yearly.withColumn("previous_rate", F.max("rate").over(before))
            .withColumn("change", F.col("rate") - F.col("previous_rate"))
            .select("district", "year", "incidents", "population", "rate", "previous_rate",
                    "change"))


def area_rank_within_district(incidents: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Areas ranked by incident count within their single district."""
    counts = count_by_keys(incidents.where(F.col("lsoa_name").isNotNull()), "lsoa_name")
    located = counts.join(unique_parent(postcodes, "district"), "lsoa_name")
    ranked = rank_desc(located, "incidents", partition_by=["district"])
    return ranked.select("district", "lsoa_name", "incidents", "rank")


# Reference SQL (DuckDB dialect) stating each result above; the tests compare
# the Spark results with these over the same tables. The rate uses an integer
# form of half-up rounding, exact for every ratio.

_WEAPONS_LIST = ", ".join(f"'{c}'" for c in WEAPONS)
_RATE = ("CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE "
         "CAST((2000 * incidents + population) // (2 * population) AS DOUBLE) / 1000 END")

AREA_WEAPONS_COUNTS_SQL = f"""
SELECT lsoa_name, count(*) AS incidents FROM incidents
WHERE crime_type IN ({_WEAPONS_LIST}) GROUP BY 1
"""

AREA_POPULATION_SQL = """
SELECT district, lsoa_name, CAST(sum(population) AS BIGINT) AS population
FROM postcodes GROUP BY 1, 2
"""

AREA_POPULATION_JOIN_SQL = f"""
SELECT a.lsoa_name, a.incidents, p.district, p.population
FROM ({AREA_WEAPONS_COUNTS_SQL}) AS a LEFT JOIN ({AREA_POPULATION_SQL}) AS p
  ON a.lsoa_name = p.lsoa_name
"""

DISTRICT_WEAPONS_TOTALS_SQL = f"""
SELECT district, CAST(sum(incidents) AS BIGINT) AS incidents,
       CAST(sum(population) AS BIGINT) AS population
FROM ({AREA_POPULATION_JOIN_SQL}) GROUP BY 1
"""

WEAPONS_PER_HEAD_RANKING_SQL = f"""
SELECT district, incidents, population, rate,
       CAST(rank() OVER (ORDER BY rate DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT *, {_RATE} AS rate FROM ({DISTRICT_WEAPONS_TOTALS_SQL}))
"""

TOP_DISTRICTS_BY_RATE_SQL = f"""
SELECT district, incidents, population, rate FROM ({WEAPONS_PER_HEAD_RANKING_SQL})
ORDER BY rate DESC NULLS LAST, district ASC NULLS LAST LIMIT 30
"""

DISTRICT_STANDING_SQL = f"""
SELECT * FROM ({WEAPONS_PER_HEAD_RANKING_SQL}) WHERE district = '{DEFAULT_DISTRICT}'
"""

_DISTRICT_POPULATION = """
SELECT district, CAST(sum(population) AS BIGINT) AS population
FROM postcodes WHERE district IS NOT NULL GROUP BY 1
"""

PER_HEAD_RANKING_FULL_POPULATION_SQL = f"""
WITH t AS (
  SELECT d.district, d.incidents, p.population
  FROM ({DISTRICT_WEAPONS_TOTALS_SQL}) AS d LEFT JOIN ({_DISTRICT_POPULATION}) AS p
    ON d.district = p.district)
SELECT district, incidents, population, rate,
       CAST(rank() OVER (ORDER BY rate DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT *, {_RATE} AS rate FROM t)
"""

_AREA_DISTRICT = """
SELECT lsoa_name, max(district) AS district FROM postcodes
WHERE lsoa_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT district) = 1
"""

DISTRICT_RATES_BY_CATEGORY_SQL = f"""
WITH c AS (
  SELECT ad.district, i.crime_type, count(*) AS incidents
  FROM incidents AS i JOIN ({_AREA_DISTRICT}) AS ad ON i.lsoa_name = ad.lsoa_name
  GROUP BY 1, 2)
SELECT c.district, c.crime_type, c.incidents, p.population,
       CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
            ELSE CAST(1000 * c.incidents AS DOUBLE) / p.population END AS rate_per_1000
FROM c LEFT JOIN ({_DISTRICT_POPULATION}) AS p ON c.district = p.district
"""

DISTRICT_YEAR_WEAPONS_RATES_SQL = f"""
WITH a AS (
  SELECT substr(month, 1, 4) AS year, lsoa_name, count(*) AS incidents FROM incidents
  WHERE crime_type IN ({_WEAPONS_LIST}) GROUP BY 1, 2),
j AS (SELECT a.year, a.incidents, p.district, p.population
      FROM a LEFT JOIN ({AREA_POPULATION_SQL}) AS p ON a.lsoa_name = p.lsoa_name),
t AS (SELECT year, district, CAST(sum(incidents) AS BIGINT) AS incidents,
             CAST(sum(population) AS BIGINT) AS population FROM j GROUP BY 1, 2)
SELECT year, district, incidents, population, rate,
       CAST(rank() OVER (PARTITION BY year ORDER BY rate DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT *, {_RATE} AS rate FROM t)
"""

AREA_RANK_WITHIN_DISTRICT_SQL = f"""
WITH c AS (
  SELECT ad.district, i.lsoa_name, count(*) AS incidents
  FROM incidents AS i JOIN ({_AREA_DISTRICT}) AS ad ON i.lsoa_name = ad.lsoa_name
  GROUP BY 1, 2)
SELECT district, lsoa_name, incidents,
       CAST(rank() OVER (PARTITION BY district ORDER BY incidents DESC) AS INTEGER) AS rank
FROM c
"""

DISTRICT_RATE_CHANGE_SQL = f"""
WITH y AS (SELECT * FROM ({DISTRICT_YEAR_WEAPONS_RATES_SQL})
           WHERE regexp_full_match(year, '[0-9]{{4}}')),
c AS (SELECT district, CAST(year AS INTEGER) AS year, incidents, population, rate FROM y)
SELECT c.district, c.year, c.incidents, c.population, c.rate, p.rate AS previous_rate,
       c.rate - p.rate AS change
FROM c LEFT JOIN c AS p ON p.district IS NOT DISTINCT FROM c.district AND p.year = c.year - 1
"""
