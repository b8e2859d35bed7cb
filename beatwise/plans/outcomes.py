"""Outcomes: the latest recorded outcome of each crime and its reconciliation with incidents.

The latest outcome is found with one aggregation per crime, never by sorting
a crime's history. Joins between
incidents and outcomes run on crime-grain tables; incident rows without a
crime id never enter the join, so the anti-social behaviour rows (no id)
cannot pile into one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.categories import INCIDENT_HEADER_CRIME_ID
from beatwise.functions.columns import month_index, month_text, month_valid
from beatwise.operators.relational import count_by_keys, join_left
from beatwise.sources.schemas import INCIDENT_COLUMNS
from beatwise.sources.writers import replace_table


def valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome rows with a real crime id, a valid month and an outcome type."""
    return outcomes.where(F.col("crime_id").isNotNull()
                          & (F.col("crime_id") != INCIDENT_HEADER_CRIME_ID)
                          & month_valid("month") & F.col("outcome_type").isNotNull())


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per crime: latest month, its outcome type, the number of valid rows and whether it is tied.

    One aggregation, for tables and streams alike, finds the largest and the
    smallest outcome type of the latest month; a tie gives the smallest.
    """
    per_crime = valid_outcomes(outcomes).groupBy("crime_id").agg(
        F.max(F.struct("month", "outcome_type")).alias("_hi"),
        F.min(F.struct((-month_index("month")).alias("m"), F.col("outcome_type"))).alias("_lo"),
        F.count(F.lit(1)).alias("outcomes"))
    return per_crime.select("crime_id", F.col("_hi.month").alias("month"),
                            F.col("_lo.outcome_type").alias("outcome_type"), "outcomes",
                            (F.col("_lo.outcome_type") != F.col("_hi.outcome_type")).alias("tied"))


CHARGED = ("Suspect charged", "Suspect charged as part of another case")


def outcome_resolution_rates(incidents: DataFrame, outcomes: DataFrame,
                             resolved: Sequence[str] = CHARGED) -> DataFrame:
    """Share of crimes per category and force whose latest outcome is a charge.

    A crime with several outcomes in its latest month counts as charged if any
    of them is one. ``crimes`` are distinct ids, with or without outcomes.
    """
    last = valid_outcomes(outcomes).groupBy("crime_id", "month").agg(
        F.max(F.col("outcome_type").isin(*resolved)).alias("charged")).groupBy("crime_id").agg(
        F.max(F.struct("month", "charged"))["charged"].alias("charged"))
    crimes = incidents.where(F.col("crime_id") != INCIDENT_HEADER_CRIME_ID).select(
        "crime_type", "falls_within", "crime_id").distinct()
    counts = join_left(crimes, last, "crime_id").groupBy("crime_type", "falls_within").agg(
        F.count(F.lit(1)).alias("crimes"), F.count_if("charged").alias("charged"))
    return counts.withColumn("share", F.col("charged") / F.col("crimes"))


def _charged_crimes(incidents: DataFrame, outcomes: DataFrame, first: str, last: str, months: int = 12) -> DataFrame:
    """``(crime_id, crime_type, falls_within, charged)`` of the crimes of some months, charged within ``months`` or not.

    Where a crime's rows differ in category or force, the smallest text stands for it.
    """
    rows = incidents.where(F.col("crime_id") != INCIDENT_HEADER_CRIME_ID)
    known = crime_months(rows).where(F.col("crime_month").between(first, last))
    kinds = rows.groupBy("crime_id").agg(F.min("crime_type").alias("crime_type"), F.min("falls_within").alias("falls_within"))
    charges = valid_outcomes(outcomes).where(F.col("outcome_type").isin(*CHARGED)).select(
        "crime_id", month_index("month").alias("_m")).distinct()
    charges = charges.join(known, "crime_id").where((F.col("_m") - month_index("crime_month")).between(0, months))
    charged = charges.select("crime_id").distinct().withColumn("charged", F.lit(True))
    return known.join(kinds, "crime_id").join(charged, "crime_id", "left").select(
        "crime_id", "crime_type", "falls_within", F.coalesce("charged", F.lit(False)).alias("charged"))


def train_charge_model(incidents: DataFrame, outcomes: DataFrame, path: str, first: str = "0000-01", last: str = "2015-06",
                       weight: float = 50.0) -> None:
    """Save how often crimes of each category and force led to a charge within a year.

    A group's share is drawn towards its category's, and that towards the share of
    all crimes, as if ``weight`` more crimes had behaved like those. Without both outcomes among the crimes, shares are null.
    """
    crimes = _charged_crimes(incidents, outcomes, first, last)
    counts = crimes.groupBy("crime_type", "falls_within").agg(F.count(F.lit(1)).alias("n"), F.count_if("charged").alias("k"))
    counts = counts.withColumns({f"{c}_{name}": F.sum(c).over(Window.partitionBy(*by)) for c in ("n", "k")
                                 for name, by in (("type", ["crime_type"]), ("all", [F.lit(0)]))})
    drawn = lambda k, n, towards: (F.col(k) + weight * towards) / (F.col(n) + weight)
    overall = F.when((F.col("k_all") > 0) & (F.col("k_all") < F.col("n_all")), F.col("k_all") / F.col("n_all"))
    by_type = drawn("k_type", "n_type", overall)
    shares = counts.select("crime_type", "falls_within", drawn("k", "n", by_type).alias("share"), by_type.alias("type_share"),
                           overall.alias("overall"))
    replace_table(shares, path)


def charge_likelihood(incidents: DataFrame, outcomes: DataFrame, path: str, first: str = "2016-07", last: str = "2017-06"
                      ) -> DataFrame:
    """Likelihood, by the model saved at ``path``, that each crime of some months leads to a charge within a year.

    ``charged`` tells whether it did. Groups that the model has not met get their category's share or that of all crimes.
    """
    model = incidents.sparkSession.read.parquet(path)
    groups = model.select(F.col("crime_type").alias("_t"), F.col("falls_within").alias("_f"), "share")
    types = model.groupBy(F.col("crime_type").alias("_type")).agg(F.max("type_share").alias("type_share"))
    overall = model.agg(F.max("overall")).first()[0]
    crimes = _charged_crimes(incidents, outcomes, first, last)
    found = (crimes.join(groups, F.col("crime_type").eqNullSafe(F.col("_t")) & F.col("falls_within").eqNullSafe(F.col("_f")), "left")
             .join(types, F.col("crime_type").eqNullSafe(F.col("_type")), "left"))
    return found.select("crime_id", F.coalesce("share", "type_share", F.lit(overall).cast("double")).alias("likelihood"), "charged")


def outcome_upsert(incidents: DataFrame, latest: DataFrame) -> DataFrame:
    """Incidents with ``last_outcome_category`` refreshed from the latest outcomes."""
    lookup = latest.select("crime_id", F.col("outcome_type").alias("_latest"))
    keyed = incidents.where(F.col("crime_id").isNotNull()).join(lookup, "crime_id", "left")
    keyed = keyed.withColumn("last_outcome_category",
                             F.coalesce("_latest", "last_outcome_category"))
    unkeyed = incidents.where(F.col("crime_id").isNull())
    return keyed.select(*INCIDENT_COLUMNS).unionByName(unkeyed.select(*INCIDENT_COLUMNS))


def orphan_outcomes(outcomes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Outcome crime ids that match no incident, with their outcome row counts."""
    counts = count_by_keys(outcomes.where(F.col("crime_id") != INCIDENT_HEADER_CRIME_ID),
                           "crime_id", "rows")
    known = incidents.where(F.col("crime_id").isNotNull()).select("crime_id").distinct()
    return counts.join(known, "crime_id", "left_anti")


def crime_months(incidents: DataFrame) -> DataFrame:
    """``(crime_id, month)`` for ids whose incident rows all carry one and the same valid month."""
    rows = incidents.where(F.col("crime_id").isNotNull()
                           & (F.col("crime_id") != INCIDENT_HEADER_CRIME_ID))
    per_id = rows.groupBy("crime_id").agg(
        F.count_if(~month_valid("month")).alias("_bad"),
        F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    return per_id.where((F.col("_bad") == 0) & (F.col("_lo") == F.col("_hi"))).select(
        "crime_id", F.col("_lo").alias("crime_month"))


def investigation_backlog(incidents: DataFrame, outcomes: DataFrame, open_type: str = "Under investigation"
                          ) -> DataFrame:
    """Crimes opened, closed and still open at the end of each month, per force.

    A crime opens in the month of its incident and closes in the earliest month
    of an outcome other than ``open_type``, though not before it opens. Only ids
    whose incident rows agree on a valid month and a force count. Each force's months run without
    a gap from its first opening to the last event of any force.
    """
    rows = incidents.where(F.col("crime_id") != INCIDENT_HEADER_CRIME_ID)
    opened = rows.groupBy("crime_id").agg(
        F.bool_and(month_valid("month") & F.col("falls_within").isNotNull()).alias("_valid"),
        *[f(c).alias(f"_{name}_{c}") for c in ("month", "falls_within") for name, f in (("lo", F.min), ("hi", F.max))])
    opened = opened.where("_valid and _lo_month = _hi_month and _lo_falls_within = _hi_falls_within").select(
        "crime_id", F.col("_lo_falls_within").alias("falls_within"), month_index("_lo_month").alias("_opened"))
    closed = valid_outcomes(outcomes).where(F.col("outcome_type") != open_type).groupBy("crime_id").agg(
        F.min(month_index("month")).alias("_closed"))
    crimes = join_left(opened, closed, "crime_id")
    closing = F.greatest("_opened", "_closed")
    events = F.explode(F.array(
        F.struct(F.col("_opened").alias("m"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.when(F.col("_closed").isNotNull(), F.struct(closing.alias("m"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    counts = (crimes.select("falls_within", events.alias("_e")).where("_e is not null").groupBy("falls_within", "_e.m")
              .agg(F.sum("_e.opened").alias("opened"), F.sum("_e.closed").alias("closed")))
    # From here on there is one row per force and month with an event, then one per force.
    months = F.map_from_entries(F.collect_list(F.struct("m", F.struct("opened", "closed"))))
    forces = counts.groupBy("falls_within").agg(F.min("m").alias("_first"), F.max("m").alias("_last"), months.alias("_months"))
    last = F.max("_last").over(Window.partitionBy(F.lit(0)))
    calendar = forces.withColumn("_end", last).select("falls_within", "_months", F.explode(F.sequence("_first", "_end")).alias("_m"))
    happened = F.try_element_at("_months", F.col("_m"))
    monthly = calendar.select("falls_within", "_m", *[F.coalesce(happened[c], F.lit(0)).alias(c) for c in ("opened", "closed")])
    so_far = Window.partitionBy("falls_within").orderBy("_m")
    return monthly.select("falls_within", month_text("_m").alias("month"), "opened", "closed",
                          F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("still_open"))


def outcome_lag_distribution(outcomes: DataFrame, incidents: DataFrame) -> DataFrame:
    """How many outcome rows are recorded each number of months after their crime."""
    rows = outcomes.where((F.col("crime_id") != INCIDENT_HEADER_CRIME_ID) & month_valid("month"))
    per_month = count_by_keys(rows, ["crime_id", "month"], "n")
    joined = per_month.join(crime_months(incidents), "crime_id")
    lag = (month_index("month") - month_index("crime_month")).cast("int")
    return joined.groupBy(lag.alias("lag_months")).agg(F.sum("n").alias("outcomes"))


def outcome_mix_by_crime_type(incidents: DataFrame) -> DataFrame:
    """Share of each published last outcome within its crime type."""
    counts = count_by_keys(incidents, ["crime_type", "last_outcome_category"], "rows")
    total = F.sum("rows").over(Window.partitionBy("crime_type"))
    return counts.withColumn("share", F.col("rows") / total)


def stale_published_outcomes(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rows whose published last outcome differs from the untied latest recorded outcome."""
    latest = latest_outcomes(outcomes).where(~F.col("tied")).select(
        "crime_id", F.col("outcome_type").alias("latest_outcome"))
    per_id = count_by_keys(incidents.where(F.col("crime_id").isNotNull()),
                           ["crime_id", "last_outcome_category"], "n")
    stale = per_id.join(latest, "crime_id").where(
        ~F.col("last_outcome_category").eqNullSafe(F.col("latest_outcome")))
    return stale.groupBy("last_outcome_category", "latest_outcome").agg(F.sum("n").alias("rows"))


def outcome_history(outcomes: DataFrame) -> DataFrame:
    """Each crime's distinct (month, outcome_type) pairs in time order."""
    events = valid_outcomes(outcomes).select("crime_id", "month", "outcome_type").distinct()
    return events.groupBy("crime_id").agg(
        F.array_sort(F.collect_list(F.struct("month", "outcome_type"))).alias("history"))


# Reference SQL (DuckDB dialect) stating each result above; the tests compare
# the Spark results with these over the same tables. Where the latest month
# is tied, both pick the smallest outcome type.

_VALID = """crime_id IS NOT NULL AND crime_id <> 'Crime ID'
  AND coalesce(regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)"""

LATEST_OUTCOMES_SQL = f"""
WITH v AS (SELECT * FROM outcomes WHERE {_VALID} AND outcome_type IS NOT NULL),
m AS (SELECT crime_id, max(month) AS month, count(*) AS outcomes FROM v GROUP BY 1),
t AS (SELECT v.crime_id, count(DISTINCT v.outcome_type) AS k, min(v.outcome_type) AS ot
      FROM v JOIN m ON v.crime_id = m.crime_id AND v.month = m.month GROUP BY 1)
SELECT m.crime_id, m.month, t.ot AS outcome_type, m.outcomes, t.k > 1 AS tied
FROM m JOIN t ON m.crime_id = t.crime_id
"""

OUTCOME_RESOLUTION_RATES_SQL = f"""
WITH v AS (SELECT * FROM outcomes WHERE {_VALID} AND outcome_type IS NOT NULL),
m AS (SELECT crime_id, max(month) AS month FROM v GROUP BY 1),
c AS (SELECT DISTINCT v.crime_id FROM v JOIN m ON v.crime_id = m.crime_id AND v.month = m.month
      WHERE v.outcome_type IN {CHARGED})
SELECT i.crime_type, i.falls_within, count(*) AS crimes, count(c.crime_id) AS charged,
       CAST(count(c.crime_id) AS DOUBLE) / count(*) AS share
FROM (SELECT DISTINCT crime_type, falls_within, crime_id FROM incidents
      WHERE crime_id <> 'Crime ID') AS i
LEFT JOIN c ON i.crime_id = c.crime_id GROUP BY 1, 2
"""

OUTCOME_UPSERT_SQL = f"""
SELECT i.crime_id, i.month, i.reported_by, i.falls_within, i.longitude, i.latitude, i.location,
       i.lsoa_code, i.lsoa_name, i.crime_type,
       coalesce(l.outcome_type, i.last_outcome_category) AS last_outcome_category, i.context
FROM incidents AS i LEFT JOIN ({LATEST_OUTCOMES_SQL}) AS l ON i.crime_id = l.crime_id
"""

ORPHAN_OUTCOMES_SQL = """
SELECT crime_id, count(*) AS rows FROM outcomes AS o
WHERE crime_id <> 'Crime ID'
  AND NOT EXISTS (SELECT 1 FROM incidents AS i WHERE i.crime_id = o.crime_id)
GROUP BY 1
"""

OUTCOME_LAG_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT crime_id, min(month) AS cm FROM incidents
  WHERE crime_id IS NOT NULL AND crime_id <> 'Crime ID' GROUP BY 1
  HAVING count(*) FILTER (WHERE NOT coalesce(
           regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)) = 0
     AND min(month) = max(month))
SELECT CAST((CAST(substr(o.month, 1, 4) AS INTEGER) * 12 + CAST(substr(o.month, 6, 2) AS INTEGER))
          - (CAST(substr(c.cm, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cm, 6, 2) AS INTEGER))
          AS INTEGER) AS lag_months,
       count(*) AS outcomes
FROM outcomes AS o JOIN c ON o.crime_id = c.crime_id
WHERE {_VALID.replace('crime_id', 'o.crime_id').replace('month', 'o.month')}
GROUP BY 1
"""

OUTCOME_MIX_BY_CRIME_TYPE_SQL = """
SELECT crime_type, last_outcome_category, rows,
       CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY crime_type) AS share
FROM (SELECT crime_type, last_outcome_category, count(*) AS rows FROM incidents GROUP BY 1, 2)
"""

STALE_PUBLISHED_OUTCOMES_SQL = f"""
SELECT i.last_outcome_category, l.outcome_type AS latest_outcome, count(*) AS rows
FROM incidents AS i JOIN ({LATEST_OUTCOMES_SQL}) AS l ON i.crime_id = l.crime_id
WHERE NOT l.tied AND i.last_outcome_category IS DISTINCT FROM l.outcome_type
GROUP BY 1, 2
"""

OUTCOME_HISTORY_SQL = f"""
SELECT crime_id, list_sort(list({{'month': month, 'outcome_type': outcome_type}})) AS history
FROM (SELECT DISTINCT crime_id, month, outcome_type FROM outcomes
      WHERE {_VALID} AND outcome_type IS NOT NULL)
GROUP BY 1
"""

INVESTIGATION_BACKLOG_SQL = f"""
WITH c AS (
  SELECT crime_id, min(falls_within) AS falls_within, min(month) AS opened FROM incidents
  WHERE crime_id IS NOT NULL AND crime_id <> 'Crime ID' GROUP BY 1
  HAVING bool_and(coalesce(regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false))
     AND count(falls_within) = count(*) AND min(month) = max(month) AND min(falls_within) = max(falls_within)),
o AS (SELECT crime_id, min(month) AS month FROM outcomes
      WHERE {_VALID} AND outcome_type <> 'Under investigation' GROUP BY 1),
e AS (SELECT c.*, CASE WHEN o.month IS NOT NULL THEN greatest(o.month, c.opened) END AS closed
      FROM c LEFT JOIN o ON c.crime_id = o.crime_id),
cal AS (
  SELECT falls_within, strftime(unnest(generate_series(
           CAST(min(opened) || '-01' AS DATE),
           CAST((SELECT greatest(max(opened), max(closed)) FROM e) || '-01' AS DATE), INTERVAL 1 MONTH)), '%Y-%m') AS month
  FROM e GROUP BY 1)
SELECT cal.falls_within, cal.month,
       count(*) FILTER (WHERE e.opened = cal.month) AS opened,
       count(*) FILTER (WHERE e.closed = cal.month) AS closed,
       count(*) FILTER (WHERE e.opened <= cal.month AND (e.closed IS NULL OR e.closed > cal.month)) AS still_open
FROM cal JOIN e ON cal.falls_within = e.falls_within GROUP BY 1, 2
"""
