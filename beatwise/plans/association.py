"""Association: do weapons incidents go with drug offences?

Per-area counts of the two kinds come from **one** scan of the incidents:
both counts are conditional counts of the same aggregation, and areas with
both above zero are exactly the areas an inner join of two separate counts
would keep. Correlations and regressions then run on the area table with
Spark aggregates (see :mod:`beatwise.operators.statistics`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.categories import CURRENT, DRUGS, FIRST_MONTH, LAST_MONTH, WEAPONS
from beatwise.functions.columns import in_set, month_index, month_valid, year_prefix
from beatwise.operators.relational import count_by_keys, fill_nulls, filter_categories, join_inner
from beatwise.operators.spatial import nearest_neighbour, pairs_within
from beatwise.operators.statistics import assemble_features, correlation_matrix, least_squares
from beatwise.session import checkpoint


def area_pairs(incidents: DataFrame, set_a: Sequence[str] = WEAPONS, set_b: Sequence[str] = DRUGS,
               name_a: str = "weapons", name_b: str = "drugs", key: str = "lsoa_code",
               by: Sequence[str] = ()) -> DataFrame:
    """Per non-null area code, the counts of two category sets, for areas having both."""
    rows = incidents.where(F.col(key).isNotNull()
                           & (in_set("crime_type", set_a) | in_set("crime_type", set_b)))
    if "year" in by:
        rows = rows.where(F.col("month").isNotNull()).withColumn("year", year_prefix("month"))
    counts = rows.groupBy(*by, key).agg(
        F.count_if(in_set("crime_type", set_a)).alias(name_a),
        F.count_if(in_set("crime_type", set_b)).alias(name_b))
    return counts.where((F.col(name_a) > 0) & (F.col(name_b) > 0))


def area_weapons_drugs_pairs(incidents: DataFrame) -> DataFrame:
    """``(lsoa_code, weapons, drugs)`` for areas with at least one of each, all years."""
    return area_pairs(incidents)


def joined_area_pairs(weapons: DataFrame, drugs: DataFrame) -> DataFrame:
    """The same pairs from two tables of incidents, for sources that keep the two kinds apart."""
    return join_inner(count_by_keys(filter_categories(weapons, WEAPONS), "lsoa_code", "weapons"),
                      count_by_keys(filter_categories(drugs, DRUGS), "lsoa_code", "drugs"), "lsoa_code")


def area_feature_vectors(pairs: DataFrame) -> DataFrame:
    """``(lsoa_code, features)``: the two counts as an ``array<double>``, invalid rows skipped."""
    return assemble_features(pairs, ["weapons", "drugs"], "features", keep=["lsoa_code"])


def weapons_drugs_correlation(pairs: DataFrame) -> DataFrame:
    """Pearson and Spearman matrices of the pairs: 8 rows ``(method, col_x, col_y, coefficient)``."""
    return correlation_matrix(pairs, ["weapons", "drugs"], key="lsoa_code")


def weapons_drugs_by_year_correlation(incidents: DataFrame) -> DataFrame:
    """The off-diagonal weapons-drugs coefficient per year and method, with the pair count."""
    pairs = area_pairs(incidents, by=["year"])
    cells = correlation_matrix(pairs, ["weapons", "drugs"], by=["year"], with_count=True,
                               key="lsoa_code")
    return cells.where((F.col("col_x") == "weapons") & (F.col("col_y") == "drugs")).select(
        "year", "method", "pairs", "coefficient")


def weapons_drugs_regression(pairs: DataFrame) -> DataFrame:
    """Least-squares line ``weapons = intercept + slope * drugs`` with its R squared."""
    fit = least_squares(pairs, "drugs", "weapons")
    return fit.select(F.col("points").alias("pairs"), "slope", "intercept", "r2")


def weapons_near_drugs(incidents: DataFrame, within_km: float = 0.5) -> DataFrame:
    """Per year, the share of weapons incidents, and of all others but drug offences, with a drug offence near by.

    Near is a place at most ``within_km`` away in the same month. Incidents are
    first counted by month and place, so a busy place is looked up once a month,
    and one with a drug offence of its own not at all.
    """
    finite = (F.abs("longitude") < float("inf")) & (F.abs("latitude") < float("inf"))
    weapons, drugs = (F.coalesce(in_set("crime_type", names), F.lit(False)) for names in (WEAPONS, DRUGS))
    place = ["month", "longitude", "latitude"]
    places = checkpoint(incidents.where(F.col("month").isNotNull() & finite).groupBy(*place).agg(
        F.count_if(weapons).alias("weapons"), F.count_if(~weapons & ~drugs).alias("other"), F.count_if(drugs).alias("drugs")))
    apart = places.where("drugs = 0")
    found = nearest_neighbour(apart, places.where("drugs > 0").withColumn("found", F.lit(True)), cand_key="found",
                              by=["month"], within_km=within_km)
    near = (places.where("drugs > 0").withColumn("found", F.lit(True))
            .unionByName(apart.join(found.drop("distance_km"), place)))
    groups = F.inline(F.array(*[F.struct(F.lit(name).alias("group"), F.col(name).alias("n")) for name in ("weapons", "other")]))
    counts = near.select(year_prefix("month").alias("year"), "found", groups).where("n > 0").groupBy("year", "group").agg(
        F.sum("n").alias("incidents"), F.sum(F.when(F.col("found"), F.col("n")).otherwise(0)).alias("near"))
    return counts.withColumn("share", F.col("near") / F.col("incidents"))


def near_repeat_weapons(incidents: DataFrame, step_km: float = 0.2, steps: int = 5, most: int = 12) -> DataFrame:
    """Are weapons incidents followed by others near by more often than chance explains?

    Counts pairs of incidents by distance (``band`` 0 is the same place, then steps of
    ``step_km``) and by months between them, next to the number expected if
    distance and time had nothing to do with each other. Incidents are counted by place and
    month first, so only places are compared, and each with its surroundings only.
    """
    place = ["longitude", "latitude"]
    rows = incidents.where(in_set("crime_type", WEAPONS) & month_valid("month") & F.col("crime_id").isNotNull()
                           & (F.abs("longitude") < float("inf")) & (F.abs("latitude") < float("inf")))
    counts = checkpoint(rows.select("crime_id", "month", *place).distinct().groupBy(
        F.struct(*place).alias("place"), month_index("month").alias("m")).agg(F.count(F.lit(1)).alias("n")))
    near = pairs_within(counts.select("place.*").distinct(), step_km * steps)
    band = sum((F.col("distance_km") > round(step_km * k, 9)).cast("int") for k in range(1, steps)) + 1
    same = counts.select(F.col("place").alias("one"), F.col("place").alias("two")).distinct().withColumn("band", F.lit(0))
    linked = near.select("one", "two", band.alias("band")).unionByName(same)

    def side(name: str) -> DataFrame:
        return counts.select(F.col("place").alias(name), F.col("m").alias(f"m_{name}"), F.col("n").alias(f"n_{name}"))

    def pairs(joined: DataFrame, *by: str) -> DataFrame:
        """Pairs of incidents by ``by`` and lag; both orders of a pair within one place are there, so half of them count."""
        lag, product = F.abs(F.col("m_one") - F.col("m_two")), F.col("n_one") * F.col("n_two")
        itself = F.when(lag == 0, F.col("n_one")).otherwise(0)
        found = F.when(F.col("mirrored"), (product - itself) / 2).otherwise(product)
        return joined.groupBy(*by, lag.alias("lag_months")).agg(F.sum(found).cast("long").alias("pairs"))

    near_pairs = checkpoint(pairs(linked.join(side("one"), "one").join(side("two"), "two").withColumn(
        "mirrored", F.col("band") == 0), "band"))
    months = counts.groupBy("m").agg(F.sum("n").alias("n"))  # one row per month
    both = months.select(F.lit(0).alias("k"), F.col("m").alias("m_one"), F.col("n").alias("n_one")).join(
        months.select(F.lit(0).alias("k"), F.col("m").alias("m_two"), F.col("n").alias("n_two")), "k")
    by_lag = pairs(both.withColumn("mirrored", F.lit(True))).withColumnRenamed("pairs", "of_lag").withColumn(
        "all", F.sum("of_lag").over(Window.partitionBy(F.lit(0))))
    of_band = near_pairs.groupBy("band").agg(F.sum("pairs").alias("of_band"))
    grid = incidents.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("band")).select(
        "band", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("lag_months"))
    found = (grid.join(by_lag, "lag_months", "left").join(of_band, "band", "left")
             .join(near_pairs, ["band", "lag_months"], "left"))
    expected = F.coalesce(F.try_divide(F.col("of_band") * F.col("of_lag"), F.col("all")), F.lit(0.0))
    return found.select("band", "lag_months", F.coalesce("pairs", F.lit(0)).alias("pairs"), expected.alias("expected")).withColumn(
        "ratio", F.try_divide("pairs", "expected"))


def drugs_weapons_lead_lag(incidents: DataFrame, most: int = 12, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Do an area's unusual weapons months follow its unusual drugs months? One correlation per lag in months.

    A month is unusual by how far its count is from the one expected from the
    area's and the month's totals; areas have incidents of both kinds. At a positive
    lag the drug offences come first. Each area becomes one row with a value per month. Only
    the monthly totals of all areas pass through the driver.
    """
    start, end = (int(month[:4]) * 12 + int(month[5:]) - 1 for month in (first, last))
    kinds, months = {"weapons": WEAPONS, "drugs": DRUGS}, end - start + 1
    rows = incidents.where(F.col("lsoa_code").isNotNull() & in_set("crime_type", [*WEAPONS, *DRUGS])
                           & month_valid("month") & F.col("month").between(first, last))
    counts = rows.groupBy("lsoa_code", (month_index("month") - start).alias("m")).agg(
        *[F.count_if(in_set("crime_type", names)).alias(kind) for kind, names in kinds.items()])
    held = F.map_from_entries(F.collect_list(F.struct("m", F.struct(*kinds)))).alias("held")
    areas = checkpoint(counts.groupBy("lsoa_code").agg(held, *[F.sum(kind).alias(f"all_{kind}") for kind in kinds])
                       .where("all_weapons > 0 and all_drugs > 0"))
    totals = {row.m: row for row in areas.select(F.explode("held").alias("m", "n")).groupBy("m").agg(
        *[F.sum(f"n.{kind}").alias(kind) for kind in kinds]).collect()}

    def excess(kind: str) -> Column:
        grand = sum(row[kind] for row in totals.values()) or 1
        shares = F.array(*[F.lit(totals[m][kind] / grand if m in totals else 0.0) for m in range(months)])
        return F.transform(shares, lambda share, m: F.coalesce(F.try_element_at("held", m)[kind], F.lit(0))
                           - share * F.col(f"all_{kind}")).alias(kind)

    def product(one: str, two: str, lag: int = 0) -> Column:
        """Sum over all areas and months of ``one`` times ``two``, taken ``lag`` months earlier."""
        pairs = F.zip_with(F.slice(one, 1 + max(lag, 0), months - abs(lag)), F.slice(two, 1 + max(-lag, 0), months - abs(lag)),
                           lambda x, y: x * y)
        return F.coalesce(F.sum(F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)), F.lit(0.0))

    lags = range(-most, most + 1)
    sums = areas.select(*map(excess, kinds)).agg(
        F.sqrt(product("weapons", "weapons") * product("drugs", "drugs")).alias("scale"),
        F.array(*[F.struct(F.lit(lag).alias("lag"), product("weapons", "drugs", lag).alias("sum")) for lag in lags]).alias("lags"))
    return sums.select("scale", F.inline("lags")).select("lag", F.try_divide("sum", "scale").alias("coefficient"))


def category_correlation_matrix(incidents: DataFrame,
                                categories: Sequence[str] = CURRENT) -> DataFrame:
    """Correlation of per-area counts between every pair of categories, zeros included.

    Areas are the non-null codes with a row of at least one of the categories.
    """
    cats = list(categories)
    rows = incidents.where(F.col("lsoa_code").isNotNull() & in_set("crime_type", cats))
    aliases = [f"c{i}" for i in range(len(cats))]
    # Pivot with the values given: one aggregation, no discovery job.
    wide = (rows.groupBy("lsoa_code").pivot("crime_type", cats).count()
            .toDF("lsoa_code", *aliases))
    wide = fill_nulls(wide, 0, aliases)
    return correlation_matrix(wide, aliases, labels=cats, key="lsoa_code")


# Reference SQL (DuckDB dialect) stating each result above; the tests compare
# the Spark results with these over the same tables. Spearman is the Pearson
# coefficient of average ranks: rank() plus half the size of the tie group.

_W = ", ".join(f"'{c}'" for c in WEAPONS)
_D = ", ".join(f"'{c}'" for c in DRUGS)

AREA_WEAPONS_DRUGS_PAIRS_SQL = f"""
SELECT lsoa_code, count(*) FILTER (WHERE crime_type IN ({_W})) AS weapons,
       count(*) FILTER (WHERE crime_type IN ({_D})) AS drugs
FROM incidents WHERE lsoa_code IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE crime_type IN ({_W})) > 0
   AND count(*) FILTER (WHERE crime_type IN ({_D})) > 0
"""

AREA_FEATURE_VECTORS_SQL = f"""
SELECT lsoa_code, [CAST(weapons AS DOUBLE), CAST(drugs AS DOUBLE)] AS features
FROM ({AREA_WEAPONS_DRUGS_PAIRS_SQL})
"""

_PAIR_COEF = """CASE WHEN count(*) < 2 OR var_samp({x}) = 0 OR var_samp({y}) = 0 THEN NULL
       ELSE corr({x}, {y}) END"""


def _pair_cells(source: str, by: str = "") -> str:
    """The 8 matrix cells of weapons and drugs by both methods, optionally per group."""
    group = f"PARTITION BY {by} " if by else ""
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    ties_w = f"PARTITION BY {sel}weapons"
    ties_d = f"PARTITION BY {sel}drugs"
    ranked = f"""
      SELECT *,
        rank() OVER ({group}ORDER BY weapons) + (count(*) OVER ({ties_w}) - 1) / 2.0 AS rw,
        rank() OVER ({group}ORDER BY drugs) + (count(*) OVER ({ties_d}) - 1) / 2.0 AS rd
      FROM ({source})"""
    stats = f"""
      SELECT {sel}count(*) AS pairs,
        {_PAIR_COEF.format(x='weapons', y='drugs')} AS pearson,
        {_PAIR_COEF.format(x='rw', y='rd')} AS spearman
      FROM ({ranked}) {grp}"""
    cells = []
    for method in ("pearson", "spearman"):
        for cx in ("weapons", "drugs"):
            for cy in ("weapons", "drugs"):
                coef = "1.0" if cx == cy else method
                cells.append(f"SELECT {sel}pairs, '{method}' AS method, '{cx}' AS col_x, "
                             f"'{cy}' AS col_y, CAST({coef} AS DOUBLE) AS coefficient FROM s")
    return f"WITH s AS ({stats})\n" + "\nUNION ALL\n".join(cells)


WEAPONS_DRUGS_CORRELATION_SQL = f"""
SELECT method, col_x, col_y, coefficient FROM ({_pair_cells(AREA_WEAPONS_DRUGS_PAIRS_SQL)})
"""

_YEAR_PAIRS = f"""
SELECT substr(month, 1, 4) AS year, lsoa_code,
       count(*) FILTER (WHERE crime_type IN ({_W})) AS weapons,
       count(*) FILTER (WHERE crime_type IN ({_D})) AS drugs
FROM incidents WHERE lsoa_code IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE crime_type IN ({_W})) > 0
   AND count(*) FILTER (WHERE crime_type IN ({_D})) > 0
"""

WEAPONS_DRUGS_BY_YEAR_CORRELATION_SQL = f"""
SELECT year, method, pairs, coefficient FROM ({_pair_cells(_YEAR_PAIRS, 'year')})
WHERE col_x = 'weapons' AND col_y = 'drugs'
"""

WEAPONS_DRUGS_REGRESSION_SQL = f"""
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(drugs) > 0 THEN regr_slope(weapons, drugs) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(drugs) > 0 THEN regr_intercept(weapons, drugs) END
         AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(drugs) > 0 AND var_pop(weapons) > 0
            THEN power(corr(weapons, drugs), 2) END AS r2
FROM ({AREA_WEAPONS_DRUGS_PAIRS_SQL})
"""

_CATS = ", ".join(f"('{c}', {i})" for i, c in enumerate(CURRENT))

CATEGORY_CORRELATION_MATRIX_SQL = f"""
WITH cats(cat, pos) AS (VALUES {_CATS}),
rows AS (SELECT i.lsoa_code, i.crime_type FROM incidents AS i JOIN cats ON i.crime_type = cats.cat
         WHERE i.lsoa_code IS NOT NULL),
areas AS (SELECT DISTINCT lsoa_code FROM rows),
counts AS (
  SELECT a.lsoa_code, c.cat,
         (SELECT count(*) FROM rows AS r WHERE r.lsoa_code = a.lsoa_code AND r.crime_type = c.cat) AS n
  FROM areas AS a CROSS JOIN cats AS c),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY cat ORDER BY n)
              + (count(*) OVER (PARTITION BY cat, n) - 1) / 2.0 AS r
  FROM counts),
pairs AS (
  SELECT x.cat AS col_x, y.cat AS col_y,
         CASE WHEN count(*) < 2 OR var_samp(x.n) = 0 OR var_samp(y.n) = 0 THEN NULL
              ELSE corr(x.n, y.n) END AS pearson,
         CASE WHEN count(*) < 2 OR var_samp(x.r) = 0 OR var_samp(y.r) = 0 THEN NULL
              ELSE corr(x.r, y.r) END AS spearman
  FROM ranked AS x JOIN ranked AS y ON x.lsoa_code = y.lsoa_code
  GROUP BY 1, 2)
SELECT 'pearson' AS method, col_x, col_y,
       CAST(CASE WHEN col_x = col_y THEN 1.0 ELSE pearson END AS DOUBLE) AS coefficient FROM pairs
UNION ALL
SELECT 'spearman', col_x, col_y,
       CAST(CASE WHEN col_x = col_y THEN 1.0 ELSE spearman END AS DOUBLE) FROM pairs
"""

_DISTANCE_KM = """2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))"""

WEAPONS_NEAR_DRUGS_SQL = f"""
WITH a AS (
  SELECT month, longitude, latitude, count(*) AS n,
         CASE WHEN crime_type IN {WEAPONS} THEN 'weapons' ELSE 'other' END AS "group"
  FROM incidents WHERE month IS NOT NULL AND isfinite(longitude) AND isfinite(latitude)
    AND crime_type IS DISTINCT FROM 'Drugs' GROUP BY ALL),
b AS (SELECT DISTINCT month, longitude, latitude FROM incidents
      WHERE crime_type = 'Drugs' AND isfinite(longitude) AND isfinite(latitude)),
m AS (SELECT *, EXISTS (SELECT 1 FROM b WHERE b.month = a.month AND {_DISTANCE_KM} <= 0.5) AS near FROM a)
SELECT substr(month, 1, 4) AS year, "group", CAST(sum(n) AS BIGINT) AS incidents,
       CAST(coalesce(sum(n) FILTER (WHERE near), 0) AS BIGINT) AS near,
       coalesce(sum(n) FILTER (WHERE near), 0) / sum(n) AS share
FROM m GROUP BY 1, 2
"""

NEAR_REPEAT_WEAPONS_SQL = f"""
WITH i AS (
  SELECT row_number() OVER () AS id, *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m
  FROM (SELECT DISTINCT crime_id, month, longitude, latitude FROM incidents
        WHERE crime_type IN {WEAPONS} AND regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
          AND crime_id IS NOT NULL AND isfinite(longitude) AND isfinite(latitude))),
p AS (SELECT abs(a.m - b.m) AS lag_months,
             CASE WHEN a.longitude = b.longitude AND a.latitude = b.latitude THEN -1 ELSE {_DISTANCE_KM} END AS d
      FROM i AS a JOIN i AS b ON a.id < b.id),
q AS (SELECT lag_months, CASE WHEN d < 0 THEN 0 WHEN d <= 0.2 THEN 1 WHEN d <= 0.4 THEN 2 WHEN d <= 0.6 THEN 3
                              WHEN d <= 0.8 THEN 4 WHEN d <= 1 THEN 5 END AS band, count(*) AS n FROM p GROUP BY ALL),
g AS (SELECT band, lag_months, coalesce((SELECT sum(n) FROM q WHERE q.band = b.band AND q.lag_months = l.lag_months), 0) AS pairs,
             coalesce((SELECT sum(n) FROM q WHERE q.band = b.band) * (SELECT sum(n) FROM q WHERE q.lag_months = l.lag_months)
                      / (SELECT sum(n) FROM q), 0) AS expected
      FROM (SELECT CAST(unnest(range(6)) AS INTEGER) AS band) AS b, (SELECT CAST(unnest(range(13)) AS INTEGER) AS lag_months) AS l)
SELECT band, lag_months, CAST(pairs AS BIGINT) AS pairs, expected, pairs / nullif(expected, 0) AS ratio FROM g
"""

DRUGS_WEAPONS_LEAD_LAG_SQL = f"""
WITH r AS (SELECT lsoa_code, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m,
                  crime_type = 'Drugs' AS drugs
           FROM incidents WHERE lsoa_code IS NOT NULL AND crime_type IN {(*WEAPONS, *DRUGS)}
             AND regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND month BETWEEN '2010-12' AND '2018-09'),
k AS (SELECT lsoa_code FROM r GROUP BY 1 HAVING count(*) FILTER (WHERE drugs) > 0 AND count(*) FILTER (WHERE NOT drugs) > 0),
g AS (SELECT lsoa_code, m FROM k, (SELECT unnest(range(24132, 24226)) AS m)),
n AS (SELECT g.lsoa_code, g.m, count(*) FILTER (WHERE drugs) AS d, count(*) FILTER (WHERE NOT drugs) AS w
      FROM g LEFT JOIN r ON g.lsoa_code = r.lsoa_code AND g.m = r.m GROUP BY 1, 2),
e AS (SELECT lsoa_code, m,
             d - sum(d) OVER a * sum(d) OVER b / sum(d) OVER () AS d, w - sum(w) OVER a * sum(w) OVER b / sum(w) OVER () AS w
      FROM n WINDOW a AS (PARTITION BY lsoa_code), b AS (PARTITION BY m))
SELECT l.lag, (SELECT sum(x.w * y.d) FROM e AS x JOIN e AS y ON x.lsoa_code = y.lsoa_code AND x.m - l.lag = y.m)
              / (SELECT nullif(sqrt(sum(w * w) * sum(d * d)), 0) FROM e) AS coefficient
FROM (SELECT CAST(unnest(range(-12, 13)) AS INTEGER) AS lag) AS l
"""
