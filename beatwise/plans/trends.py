"""Trends over time: is violent crime increasing?

Counts by year, by year and category, by force and month, and derived
series (shares, year-over-year change, rolling totals, least-squares slopes
and a seasonal forecast). All of them aggregate incident rows with partial
(map-side) aggregation first, so a month or category holding a large share
of all rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.categories import FIRST_MONTH, HARMONISED_GROUPS, LAST_MONTH, VIOLENT
from beatwise.functions.columns import (month_index, month_shaped, month_valid, month_text, strip_unicode,
                                        year_prefix)
from beatwise.operators.relational import count_by_keys, fill_nulls, filter_categories, pivot_sum
from beatwise.operators.statistics import least_squares


def violent_yearly_trend(incidents: DataFrame, categories: Sequence[str] = VIOLENT) -> DataFrame:
    """Violent incidents per year ``(year, incidents)``, ordered by year, null year first.

    The year is the month's first four characters, unvalidated; nothing is
    de-duplicated and missing years are not filled.
    """
    violent = filter_categories(incidents, categories).select(year_prefix("month").alias("year"))
    return count_by_keys(violent, "year").orderBy(F.asc_nulls_first("year"))


def violent_category_trend(incidents: DataFrame, categories: Sequence[str] = VIOLENT) -> DataFrame:
    """The cross-tab of violent incidents: one row per year, one column per category.

    Every requested category gets a column (sorted by name), zero-filled, so
    the chart of all five categories works even where one never occurs.
    """
    values = sorted(categories)
    violent = filter_categories(incidents, categories).select(
        year_prefix("month").alias("year"), "crime_type")
    per_year = count_by_keys(violent, ["year", "crime_type"], "n")
    wide = pivot_sum(per_year, "year", "crime_type", "n", values)
    return fill_nulls(wide, 0, values).orderBy(F.asc_nulls_first("year"))


def year_category_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (year, crime_type) over all categories, nulls being values."""
    return count_by_keys(incidents.select(year_prefix("month").alias("year"), "crime_type"),
                         ["year", "crime_type"])


def harmonised_category_trend(incidents: DataFrame,
                              groups: dict[str, str] = HARMONISED_GROUPS) -> DataFrame:
    """Yearly counts per category group comparable across the 2013 list change.

    Categories are trimmed and lower-cased; the old and new violence and
    public-order categories share a group, every other category is its own.
    Header lines and malformed months are left out.
    """
    key = F.lower(strip_unicode("crime_type"))
    pairs = []
    for name, group in groups.items():
        pairs += [F.lit(name), F.lit(group)]
    group = F.coalesce(F.try_element_at(F.create_map(*pairs), key), key)
    rows = incidents.where(key.isNotNull() & (key != "crime type") & month_shaped("month"))
    return count_by_keys(rows.select(year_prefix("month").alias("year"),
                                     group.alias("category_group")),
                         ["year", "category_group"])


def category_share_by_year(incidents: DataFrame) -> DataFrame:
    """Each category's share of its year's incidents; shares of a year sum to 1."""
    counts = year_category_counts(incidents)
    year_total = F.sum("incidents").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("incidents") / year_total)


def year_over_year_change(incidents: DataFrame) -> DataFrame:
    """Per category and calendar year: count, previous year's count and relative change."""
    rows = incidents.where(month_shaped("month") & F.col("crime_type").isNotNull())
    counts = count_by_keys(rows.select("crime_type", year_prefix("month").cast("int").alias("year")),
                           ["crime_type", "year"])
    prev_year = Window.partitionBy("crime_type").orderBy("year").rangeBetween(-1, -1)
    return (counts.withColumn("previous", F.sum("incidents").over(prev_year))
            .withColumn("change", F.try_divide((F.col("incidents") - F.col("previous")).cast("double"),
                                               F.col("previous").cast("double"))))


def violent_trend_slope(incidents: DataFrame, categories: Sequence[str] = VIOLENT) -> DataFrame:
    """Least-squares yearly slope and intercept of each violent category's count."""
    rows = filter_categories(incidents, categories).where(month_shaped("month"))
    points = count_by_keys(rows.select("crime_type", year_prefix("month").cast("int").alias("y")),
                           ["crime_type", "y"], "n")
    fit = least_squares(points, "y", "n", by=["crime_type"])
    return fit.select("crime_type", F.col("points").alias("years"), "slope", "intercept")


def force_month_counts(incidents: DataFrame) -> DataFrame:
    """Rows per (falls_within, month, crime_type), the grain the source publishes at."""
    return count_by_keys(incidents, ["falls_within", "month", "crime_type"])


def _in_series(incidents: DataFrame, first: str, last: str) -> DataFrame:
    return incidents.where(month_valid("month") & (F.col("month") >= first)
                           & (F.col("month") <= last) & F.col("falls_within").isNotNull())


def force_month_gaps(incidents: DataFrame, first: str = FIRST_MONTH,
                     last: str = LAST_MONTH) -> DataFrame:
    """Calendar months of the series in which a force published no incident.

    Each force's set of months (at most one entry per month of the series) is
    gathered with partial aggregation and subtracted from the full calendar.
    """
    months = _in_series(incidents, first, last).groupBy("falls_within").agg(
        F.collect_set("month").alias("present"))
    lo, hi = _month_number(first), _month_number(last)
    calendar = F.transform(F.sequence(F.lit(lo), F.lit(hi)), lambda i: month_text(i))
    return months.select("falls_within",
                         F.explode(F.array_except(calendar, F.col("present"))).alias("month"))


def _month_number(month: str) -> int:
    return int(month[:4]) * 12 + int(month[5:7]) - 1


def rolling_twelve_month_totals(incidents: DataFrame) -> DataFrame:
    """Per force and month with data: the month's count and the calendar twelve-month total."""
    rows = incidents.where(month_valid("month") & F.col("falls_within").isNotNull())
    counts = count_by_keys(rows, ["falls_within", "month"]).withColumn("_m", month_index("month"))
    window = Window.partitionBy("falls_within").orderBy("_m").rangeBetween(-11, 0)
    return counts.withColumn("total_12", F.sum("incidents").over(window)).drop("_m")


def monthly_forecast(incidents: DataFrame, categories: Sequence[str] = VIOLENT,
                     horizon: int = 12, first: str = FIRST_MONTH, last: str | None = None) -> DataFrame:
    """Forecast the next ``horizon`` months of violent incidents per force.

    Model per force: a least-squares linear trend over month number plus the
    mean residual of each calendar month (additive seasonality), fitted on
    the force's months of the published series with months without rows
    counted as zero. The series ends with ``last``, or else with the last month
    that any incident has. Returns ``(falls_within, month, forecast, trend,
    seasonal, history_months)``; forecasts are floored at zero.
    """
    last = last or incidents.where(month_valid("month")).agg(F.max("month")).first()[0] or first
    rows = _in_series(filter_categories(incidents, categories), first, last)
    counts = count_by_keys(rows, ["falls_within", "month"], "n")
    hi = _month_number(last)
    # Zero-fill each force's calendar between its first month and the end of the series.
    spans = counts.groupBy("falls_within").agg(
        F.min(month_index("month")).alias("_start"),
        F.map_from_entries(F.collect_list(F.struct(month_index("month"), F.col("n")))).alias("_by_m"))
    series = spans.select("falls_within", "_by_m",
                          F.explode(F.sequence(F.col("_start"), F.lit(hi))).alias("m")).select(
        "falls_within", "m",
        F.coalesce(F.try_element_at(F.col("_by_m"), F.col("m")), F.lit(0)).cast("double").alias("n"))
    fit = least_squares(series, "m", "n", by=["falls_within"]).select(
        "falls_within", F.col("points").alias("history_months"),
        F.coalesce("slope", F.lit(0.0)).alias("slope"), "intercept")
    resid = series.join(fit, "falls_within").withColumn(
        "_r", F.col("n") - (F.col("intercept") + F.col("slope") * F.col("m")))
    seasonal = resid.groupBy("falls_within", F.pmod(F.col("m"), F.lit(12)).alias("_moy")).agg(
        F.avg("_r").alias("seasonal"))
    future = fit.select("*", F.explode(F.sequence(F.lit(hi + 1), F.lit(hi + horizon))).alias("m"))
    out = (future.withColumn("_moy", F.pmod(F.col("m"), F.lit(12)))
           .join(seasonal, ["falls_within", "_moy"], "left")
           .withColumn("seasonal", F.coalesce("seasonal", F.lit(0.0)))
           .withColumn("trend", F.col("intercept") + F.col("slope") * F.col("m")))
    return out.select("falls_within", month_text("m").alias("month"),
                      F.greatest(F.lit(0.0), F.col("trend") + F.col("seasonal")).alias("forecast"),
                      "trend", "seasonal", "history_months")


# Reference SQL (DuckDB dialect) stating each result above; the tests compare
# the Spark results with these over the same tables.

_VIOLENT_LIST = ", ".join(f"'{c}'" for c in VIOLENT)

VIOLENT_YEARLY_TREND_SQL = f"""
SELECT substr(month, 1, 4) AS year, count(*) AS incidents
FROM incidents WHERE crime_type IN ({_VIOLENT_LIST})
GROUP BY 1
"""

VIOLENT_CATEGORY_TREND_SQL = "SELECT substr(month, 1, 4) AS year, " + ", ".join(
    f"count(*) FILTER (WHERE crime_type = '{c}') AS \"{c}\"" for c in sorted(VIOLENT)) + f"""
FROM incidents WHERE crime_type IN ({_VIOLENT_LIST})
GROUP BY 1
"""

YEAR_CATEGORY_COUNTS_SQL = """
SELECT substr(month, 1, 4) AS year, crime_type, count(*) AS incidents
FROM incidents GROUP BY 1, 2
"""

HARMONISED_CATEGORY_TREND_SQL = """
WITH k AS (
  SELECT month, lower(regexp_replace(crime_type, '^\\s+|\\s+$', '', 'g')) AS k FROM incidents)
SELECT substr(month, 1, 4) AS year,
       CASE WHEN k IN ('violent crime', 'violence and sexual offences') THEN 'violence'
            WHEN k IN ('public disorder and weapons', 'public order', 'possession of weapons')
            THEN 'public order and weapons' ELSE k END AS category_group,
       count(*) AS incidents
FROM k
WHERE k IS NOT NULL AND k <> 'crime type' AND regexp_full_match(month, '[0-9]{4}-[0-9]{2}')
GROUP BY 1, 2
"""

CATEGORY_SHARE_BY_YEAR_SQL = """
SELECT year, crime_type, incidents,
       CAST(incidents AS DOUBLE) / sum(incidents) OVER (PARTITION BY year) AS share
FROM (SELECT substr(month, 1, 4) AS year, crime_type, count(*) AS incidents
      FROM incidents GROUP BY 1, 2)
"""

YEAR_OVER_YEAR_CHANGE_SQL = """
WITH c AS (
  SELECT crime_type, CAST(substr(month, 1, 4) AS INTEGER) AS year, count(*) AS incidents
  FROM incidents
  WHERE regexp_full_match(month, '[0-9]{4}-[0-9]{2}') AND crime_type IS NOT NULL
  GROUP BY 1, 2)
SELECT c.crime_type, c.year, c.incidents, p.incidents AS previous,
       CAST(c.incidents - p.incidents AS DOUBLE) / p.incidents AS change
FROM c LEFT JOIN c AS p ON p.crime_type = c.crime_type AND p.year = c.year - 1
"""

VIOLENT_TREND_SLOPE_SQL = f"""
WITH p AS (
  SELECT crime_type, CAST(substr(month, 1, 4) AS INTEGER) AS y, count(*) AS n
  FROM incidents
  WHERE crime_type IN ({_VIOLENT_LIST}) AND regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}')
  GROUP BY 1, 2)
SELECT crime_type, count(*) AS years,
       CASE WHEN count(*) >= 2 THEN regr_slope(n, y) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(n, y) END AS intercept
FROM p GROUP BY 1
"""

FORCE_MONTH_COUNTS_SQL = """
SELECT falls_within, month, crime_type, count(*) AS incidents
FROM incidents GROUP BY 1, 2, 3
"""

_SERIES_WHERE = f"""regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}')
  AND month BETWEEN '{FIRST_MONTH}' AND '{LAST_MONTH}' AND falls_within IS NOT NULL"""

FORCE_MONTH_GAPS_SQL = f"""
WITH v AS (SELECT DISTINCT falls_within, month FROM incidents WHERE {_SERIES_WHERE}),
f AS (SELECT DISTINCT falls_within FROM v),
m AS (SELECT strftime(d, '%Y-%m') AS month
      FROM range(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-01' + INTERVAL 1 MONTH,
                 INTERVAL 1 MONTH) AS t(d))
SELECT f.falls_within, m.month FROM f CROSS JOIN m
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.falls_within = f.falls_within AND v.month = m.month)
"""

ROLLING_TWELVE_MONTH_TOTALS_SQL = """
WITH c AS (
  SELECT falls_within, month, count(*) AS incidents,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m
  FROM incidents
  WHERE regexp_full_match(month, '[0-9]{4}-[0-9]{2}') AND falls_within IS NOT NULL
  GROUP BY 1, 2)
SELECT falls_within, month, incidents,
       CAST(sum(incidents) OVER (PARTITION BY falls_within ORDER BY m
                                 RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS total_12
FROM c
"""
