"""Geography: areas, districts, regions, wards, map points and grid cells.

Incident rows are always reduced to one count per join key (area name,
coordinate, ...) before they meet a postcode-derived table, so joins run on
key-grain tables and a busy area holding a large share of the rows costs a
single row after partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.categories import FIRST_MONTH, LAST_MONTH, POSTCODE_HEADER, VIOLENT
from beatwise.functions.columns import (decimal_floor_100, in_set, month_valid, street_of,
                                        year_prefix)
from beatwise.operators.graph import membership_components
from beatwise.operators.relational import count_by_keys, filter_categories, rank_desc
from beatwise.operators.spatial import nearest_neighbour
from beatwise.plans.rates import unique_parent


def region_yearly_trend(incidents: DataFrame, postcodes: DataFrame,
                        categories: Sequence[str] = VIOLENT) -> DataFrame:
    """Violent incidents per (region, year) through each area's single postcode region."""
    rows = filter_categories(incidents, categories).where(F.col("lsoa_name").isNotNull())
    per_area = count_by_keys(rows.select("lsoa_name", year_prefix("month").alias("year")),
                             ["lsoa_name", "year"], "n")
    located = per_area.join(unique_parent(postcodes, "region"), "lsoa_name")
    return located.groupBy("region", "year").agg(F.sum("n").alias("incidents"))


def postcode_area_lookup(postcodes: DataFrame) -> DataFrame:
    """Live postcodes with their area, ward, district and region."""
    return postcodes.where(F.col("in_use") == "Yes").select(
        "postcode", "lsoa_name", "ward", "district", "region")


def area_dimension(postcodes: DataFrame) -> DataFrame:
    """One row per area name: districts, the single district, postcode counts and population."""
    rows = postcodes.where(F.col("lsoa_name").isNotNull() & (F.col("postcode") != POSTCODE_HEADER))
    return (rows.groupBy("lsoa_name")
            .agg(F.count_distinct("district").alias("districts"),
                 F.max("district").alias("_d"),
                 F.count(F.lit(1)).alias("postcodes"),
                 F.count_if(F.col("in_use") == "Yes").alias("live_postcodes"),
                 F.sum("population").alias("population"))
            .select("lsoa_name", "districts",
                    F.when(F.col("districts") == 1, F.col("_d")).alias("district"),
                    "postcodes", "live_postcodes", "population"))


def map_point_postcodes(map_points: DataFrame) -> DataFrame:
    """Per exact coordinate: the number of map points and their single postcode (else null)."""
    return (map_points.groupBy("longitude", "latitude")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.min("postcode").alias("_lo"),
                 F.max("postcode").alias("_pc"))
            .select("longitude", "latitude", "points",
                    F.when(F.col("_lo") == F.col("_pc"), F.col("_pc")).alias("postcode")))


def coordinate_postcode_lookup(incidents: DataFrame, map_points: DataFrame) -> DataFrame:
    """Each distinct incident coordinate with its map-point postcode and incident count."""
    coords = count_by_keys(incidents.where(F.col("longitude").isNotNull()
                                           & F.col("latitude").isNotNull()),
                           ["longitude", "latitude"])
    joined = coords.join(map_point_postcodes(map_points), ["longitude", "latitude"], "left")
    return joined.select("longitude", "latitude",
                         F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                         "postcode", "incidents")


def _through_postcode(incidents: DataFrame, map_points: DataFrame, postcodes: DataFrame,
                      keys: Sequence[str], attribute: str) -> DataFrame:
    """Incident counts per ``keys`` with the ``attribute`` of their coordinate's postcode."""
    per_coord = count_by_keys(incidents.where(F.col("longitude").isNotNull()
                                              & F.col("latitude").isNotNull()),
                              ["longitude", "latitude", *keys], "n")
    coded = map_point_postcodes(map_points).where(F.col("postcode").isNotNull())
    lookup = postcodes.select("postcode", F.col(attribute).alias("_attr"))
    return (per_coord.join(coded, ["longitude", "latitude"])
            .join(lookup, "postcode")
            .where(F.col("_attr").isNotNull()))


def incidents_by_ward(incidents: DataFrame, map_points: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Incidents per (ward, crime_type), located through map point and postcode."""
    located = _through_postcode(incidents, map_points, postcodes, ["crime_type"], "ward")
    return located.groupBy(F.col("_attr").alias("ward"), "crime_type").agg(
        F.sum("n").alias("incidents"))


def coordinate_area_mismatch(incidents: DataFrame, map_points: DataFrame,
                             postcodes: DataFrame) -> DataFrame:
    """Per incident area name: rows whose map-point postcode lies in another area."""
    named = incidents.where(F.col("lsoa_name").isNotNull())
    located = _through_postcode(named, map_points, postcodes, ["lsoa_name"], "lsoa_name")
    per_area = located.groupBy("lsoa_name").agg(
        F.sum(F.when(F.col("_attr") != F.col("lsoa_name"), F.col("n")).otherwise(0))
        .alias("mismatches"),
        F.sum("n").alias("checked"))
    return per_area.where(F.col("mismatches") > 0)


def grid_cell_counts(incidents: DataFrame, categories: Sequence[str] = VIOLENT) -> DataFrame:
    """Incident and violent counts on 0.01-degree cells."""
    rows = incidents.where(decimal_floor_100("longitude").isNotNull() & decimal_floor_100("latitude").isNotNull())
    return (rows.groupBy(decimal_floor_100("latitude").alias("cell_lat"),
                         decimal_floor_100("longitude").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(in_set("crime_type", categories)).alias("violent")))


def nearest_postcode(incidents: DataFrame, postcodes: DataFrame) -> DataFrame:
    """The nearest live postcode by great-circle distance for each distinct incident coordinate."""
    live = postcodes.where(F.col("in_use") == "Yes").select("postcode", "latitude", "longitude")
    return nearest_neighbour(incidents.select("longitude", "latitude"), live)


def location_street_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per (area code, street or place after 'On or near ')."""
    rows = incidents.select("lsoa_code", street_of("location").alias("street")).where(
        F.col("lsoa_code").isNotNull() & F.col("street").isNotNull())
    return count_by_keys(rows, ["lsoa_code", "street"])


def district_link_components(postcodes: DataFrame) -> DataFrame:
    """Districts grouped into components linked by areas that straddle their boundary."""
    edges = postcodes.where(F.col("district").isNotNull()).select("district", "lsoa_name")
    return membership_components(edges, "district", "lsoa_name")


def hotspot_clusters(incidents: DataFrame, k: int = 10, seed: int = 7,
                     max_iter: int = 40) -> DataFrame:
    """k-means hotspots of incident coordinates, weighted by incidents per coordinate.

    Coordinates are first reduced to distinct points with their row counts, so
    the iterative refinement runs over map points, not incident rows. Points
    are clustered as 3-D unit vectors, where straight-line distance follows
    distance on the ground (a degree of longitude is shorter than a degree of
    latitude). Returns ``(cluster, longitude, latitude, incidents, points)``
    per cluster, with the centre projected back onto the sphere.
    """
    coords = count_by_keys(incidents.where(F.col("longitude").isNotNull()
                                           & F.col("latitude").isNotNull()),
                           ["longitude", "latitude"], "weight")
    phi, lmb = F.radians("latitude"), F.radians("longitude")
    unit = coords.select(
        "weight", (F.cos(phi) * F.cos(lmb)).alias("x"), (F.cos(phi) * F.sin(lmb)).alias("y"),
        F.sin(phi).alias("z")).withColumn("weight", F.col("weight").cast("double"))
    vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(unit)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="weight",
                   featuresCol="features", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors).groupBy("cluster").agg(
        F.sum("weight").cast("bigint").alias("incidents"), F.count(F.lit(1)).alias("points"))
    centres = vectors.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, x double, y double, z double")
    norm = F.sqrt(F.col("x") ** 2 + F.col("y") ** 2 + F.col("z") ** 2)
    located = centres.select("cluster", F.degrees(F.atan2("y", "x")).alias("longitude"),
                             F.degrees(F.asin(F.col("z") / norm)).alias("latitude"))
    return located.join(assigned, "cluster").orderBy("cluster")


def area_category_profile(incidents: DataFrame) -> DataFrame:
    """Each area's mix of categories: incidents per (area code, category) and the share of the area.

    Rows with a null area code or category are left out; categories are
    compared exactly. Shares of an area sum to 1.
    """
    rows = incidents.where(F.col("lsoa_code").isNotNull() & F.col("crime_type").isNotNull())
    counts = count_by_keys(rows, ["lsoa_code", "crime_type"])
    area_total = F.sum("incidents").over(Window.partitionBy("lsoa_code"))
    return counts.withColumn("share", F.col("incidents") / area_total)


def area_hotspots_by_year(incidents: DataFrame, top: int = 10, buckets: int = 64) -> DataFrame:
    """The busiest area codes of each year, ties at the cut kept.

    The cut is taken in two steps so no task ranks all areas of a year: the
    areas ranked within ``top`` inside their hash bucket of the year are the
    candidates, and ranks among the candidates are the true ranks for every
    area ranked within ``top`` (any area with more incidents than such an area
    is itself a candidate).
    """
    rows = incidents.where(F.col("month").isNotNull() & F.col("lsoa_code").isNotNull())
    counts = count_by_keys(rows.select(year_prefix("month").alias("year"), "lsoa_code"),
                           ["year", "lsoa_code"]).withColumn(
        "_bucket", F.pmod(F.xxhash64("lsoa_code"), F.lit(buckets)))
    candidates = rank_desc(counts, "incidents", alias="_r", partition_by=["year", "_bucket"]).where(
        F.col("_r") <= top)
    ranked = rank_desc(candidates, "incidents", partition_by=["year"])
    return ranked.where(F.col("rank") <= top).select("year", "lsoa_code", "incidents", "rank")


def anomalous_area_months(incidents: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH,
                          sigmas: float = 3.0) -> DataFrame:
    """Area-months far above the area's usual monthly level.

    Over the months of the series (months without rows counting zero), an
    area-month is flagged when its count exceeds mean + ``sigmas`` population
    standard deviations. Sums are exact integers until the final ratio.
    """
    months = (int(last[:4]) * 12 + int(last[5:7])) - (int(first[:4]) * 12 + int(first[5:7])) + 1
    rows = incidents.where(F.col("lsoa_code").isNotNull() & month_valid("month")
                           & (F.col("month") >= first) & (F.col("month") <= last))
    counts = count_by_keys(rows, ["lsoa_code", "month"])
    area = Window.partitionBy("lsoa_code")
    s = F.sum("incidents").over(area)
    ss = F.sum(F.col("incidents") * F.col("incidents")).over(area)
    var = (F.lit(months) * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double") / float(months * months)
    stats = (counts.withColumn("_s", s).withColumn("_ss", ss)
             .withColumn("mean", F.col("_s").cast("double") / months)
             .withColumn("std", F.sqrt(F.greatest(var, F.lit(0.0)))))
    return stats.where((F.col("std") > 0) & (F.col("incidents") > F.col("mean") + sigmas * F.col("std"))
                       ).select("lsoa_code", "month", "incidents", "mean", "std")


# Reference SQL (DuckDB dialect) stating each exact result above; the tests
# compare the Spark results with these over the same tables.

_V = ", ".join(f"'{c}'" for c in VIOLENT)

REGION_YEARLY_TREND_SQL = f"""
WITH ar AS (SELECT lsoa_name, max(region) AS region FROM postcodes WHERE lsoa_name IS NOT NULL
            GROUP BY 1 HAVING count(DISTINCT region) = 1)
SELECT ar.region, substr(i.month, 1, 4) AS year, count(*) AS incidents
FROM incidents AS i JOIN ar ON i.lsoa_name = ar.lsoa_name
WHERE i.crime_type IN ({_V}) GROUP BY 1, 2
"""

POSTCODE_AREA_LOOKUP_SQL = """
SELECT postcode, lsoa_name, ward, district, region FROM postcodes WHERE in_use = 'Yes'
"""

AREA_DIMENSION_SQL = """
SELECT lsoa_name, count(DISTINCT district) AS districts,
       CASE WHEN count(DISTINCT district) = 1 THEN max(district) END AS district,
       count(*) AS postcodes, count(*) FILTER (WHERE in_use = 'Yes') AS live_postcodes,
       CAST(sum(population) AS BIGINT) AS population
FROM postcodes WHERE lsoa_name IS NOT NULL AND postcode <> 'Postcode' GROUP BY 1
"""

_POINTS = """
SELECT longitude, latitude, count(*) AS points,
       CASE WHEN count(DISTINCT postcode) = 1 THEN max(postcode) END AS postcode
FROM map_points GROUP BY 1, 2
"""

COORDINATE_POSTCODE_LOOKUP_SQL = f"""
SELECT c.longitude, c.latitude, coalesce(m.points, 0) AS points, m.postcode, c.incidents
FROM (SELECT longitude, latitude, count(*) AS incidents FROM incidents
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2) AS c
LEFT JOIN ({_POINTS}) AS m ON c.longitude = m.longitude AND c.latitude = m.latitude
"""

INCIDENTS_BY_WARD_SQL = f"""
SELECT p.ward, i.crime_type, count(*) AS incidents
FROM incidents AS i
JOIN ({_POINTS}) AS m ON i.longitude = m.longitude AND i.latitude = m.latitude
JOIN postcodes AS p ON p.postcode = m.postcode
WHERE p.ward IS NOT NULL GROUP BY 1, 2
"""

COORDINATE_AREA_MISMATCH_SQL = f"""
SELECT i.lsoa_name, count(*) FILTER (WHERE p.lsoa_name <> i.lsoa_name) AS mismatches,
       count(*) AS checked
FROM incidents AS i
JOIN ({_POINTS}) AS m ON i.longitude = m.longitude AND i.latitude = m.latitude
JOIN postcodes AS p ON p.postcode = m.postcode
WHERE i.lsoa_name IS NOT NULL AND p.lsoa_name IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE p.lsoa_name <> i.lsoa_name) > 0
"""

GRID_CELL_COUNTS_SQL = f"""
SELECT CAST(floor(100 * CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 18))) AS INTEGER) AS cell_lat,
       CAST(floor(100 * CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 18))) AS INTEGER) AS cell_lon,
       count(*) AS incidents, count(*) FILTER (WHERE crime_type IN ({_V})) AS violent
FROM incidents WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2
"""

NEAREST_POSTCODE_SQL = """
WITH pts AS (SELECT DISTINCT longitude, latitude FROM incidents
             WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
live AS (SELECT postcode, latitude AS plat, longitude AS plon FROM postcodes
         WHERE in_use = 'Yes' AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT pts.longitude, pts.latitude, live.postcode,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin((radians(live.plat) - radians(pts.latitude)) / 2), 2)
           + cos(radians(pts.latitude)) * cos(radians(live.plat))
             * pow(sin((radians(live.plon) - radians(pts.longitude)) / 2), 2)))) AS distance_km
  FROM pts CROSS JOIN live)
SELECT longitude, latitude, postcode, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY longitude, latitude ORDER BY distance_km, postcode) AS r
  FROM d) WHERE r = 1
"""

LOCATION_STREET_COUNTS_SQL = """
SELECT lsoa_code, substr(location, 12) AS street, count(*) AS incidents FROM incidents
WHERE lsoa_code IS NOT NULL AND starts_with(location, 'On or near ') GROUP BY 1, 2
"""

DISTRICT_LINK_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT a.district AS src, b.district AS dst
  FROM postcodes AS a JOIN postcodes AS b ON a.lsoa_name = b.lsoa_name
  WHERE a.district IS NOT NULL AND b.district IS NOT NULL),
reach(src, dst) AS (
  SELECT DISTINCT district, district FROM postcodes WHERE district IS NOT NULL
  UNION
  SELECT reach.src, e.dst FROM reach JOIN e ON reach.dst = e.src),
comp AS (SELECT src AS district, min(dst) AS component FROM reach GROUP BY 1)
SELECT district, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

AREA_HOTSPOTS_BY_YEAR_SQL = """
SELECT * FROM (
  SELECT year, lsoa_code, incidents,
         CAST(rank() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER) AS rank
  FROM (SELECT substr(month, 1, 4) AS year, lsoa_code, count(*) AS incidents FROM incidents
        WHERE month IS NOT NULL AND lsoa_code IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

ANOMALOUS_AREA_MONTHS_SQL = f"""
WITH c AS (
  SELECT lsoa_code, month, count(*) AS incidents FROM incidents
  WHERE lsoa_code IS NOT NULL AND regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}')
    AND month BETWEEN '{FIRST_MONTH}' AND '{LAST_MONTH}'
  GROUP BY 1, 2),
s AS (
  SELECT lsoa_code, sum(incidents) AS s, sum(incidents * incidents) AS ss FROM c GROUP BY 1),
st AS (
  SELECT lsoa_code, CAST(s AS DOUBLE) / 94 AS mean,
         sqrt(greatest(CAST(94 * ss - s * s AS DOUBLE) / (94 * 94), 0)) AS std FROM s)
SELECT c.lsoa_code, c.month, c.incidents, st.mean, st.std
FROM c JOIN st ON c.lsoa_code = st.lsoa_code
WHERE st.std > 0 AND c.incidents > st.mean + 3 * st.std
"""

AREA_CATEGORY_PROFILE_SQL = """
SELECT lsoa_code, crime_type, incidents,
       CAST(incidents AS DOUBLE) / sum(incidents) OVER (PARTITION BY lsoa_code) AS share
FROM (SELECT lsoa_code, crime_type, count(*) AS incidents FROM incidents
      WHERE lsoa_code IS NOT NULL AND crime_type IS NOT NULL GROUP BY 1, 2)
"""
