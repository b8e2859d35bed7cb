"""Ready-to-run analyses over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding
``incidents.parquet``, ``outcomes.parquet``, ``postcodes.parquet`` and
``map_points.parquet``, and returns the analysis as a lazy DataFrame. They
are thin: the work is in :mod:`beatwise.plans`, which takes DataFrames and
can run on any source (CSV files, tables, streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise.plans import (approximate, association, geography, outcomes, profile, publish, quality,
                            rates, trends)
from beatwise.session import scratch_path
from beatwise.sources.readers import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Trends -------------------------------------------------------------------

def violent_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Violent incidents per year ``(year, incidents)``, ordered by year, null year first."""
    return trends.violent_yearly_trend(_t(spark, folder, "incidents"))


def violent_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The cross-tab of violent incidents: one row per year, one column per category."""
    return trends.violent_category_trend(_t(spark, folder, "incidents"))


def year_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (year, crime_type) over all categories, nulls being values."""
    return trends.year_category_counts(_t(spark, folder, "incidents"))


def harmonised_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly counts per category group comparable across the 2013 list change."""
    return trends.harmonised_category_trend(_t(spark, folder, "incidents"))


def category_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its year's incidents; shares of a year sum to 1."""
    return trends.category_share_by_year(_t(spark, folder, "incidents"))


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and calendar year: count, previous year's count and relative change."""
    return trends.year_over_year_change(_t(spark, folder, "incidents"))


def violent_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares yearly slope and intercept of each violent category's count."""
    return trends.violent_trend_slope(_t(spark, folder, "incidents"))


def force_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (falls_within, month, crime_type), the grain the source publishes at."""
    return trends.force_month_counts(_t(spark, folder, "incidents"))


def force_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months of the series in which a force published no incident."""
    return trends.force_month_gaps(_t(spark, folder, "incidents"))


def rolling_twelve_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per force and month with data: the month's count and the calendar twelve-month total."""
    return trends.rolling_twelve_month_totals(_t(spark, folder, "incidents"))


def monthly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next ``horizon`` months of violent incidents per force."""
    return trends.monthly_forecast(_t(spark, folder, "incidents"))


# Per-head rates -----------------------------------------------------------

def area_weapons_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weapons incidents per exact area name (null forming one row): ``(lsoa_name, incidents)``."""
    return rates.area_weapons_counts(_t(spark, folder, "incidents"))


def area_population(spark: SparkSession, folder: str) -> DataFrame:
    """Summed population per (district, lsoa_name) over every postcode row."""
    return rates.area_population(_t(spark, folder, "postcodes"))


def area_population_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's count with every (district, population) of the same name."""
    return rates.area_population_join(rates.area_weapons_counts(_t(spark, folder, "incidents")),
                                      rates.area_population(_t(spark, folder, "postcodes")))


def district_weapons_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll joined area rows up to district: ``(district, incidents, population)``."""
    return rates.district_weapons_totals(area_population_join(spark, folder))


def weapons_per_head_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Districts ranked by weapons incidents per resident."""
    return rates.weapons_per_head_ranking(_t(spark, folder, "incidents"),
                                          _t(spark, folder, "postcodes"))


def district_rank_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """How sure each district's place in the ranking is, as small counts vary by chance."""
    return rates.district_rank_certainty(weapons_per_head_ranking(spark, folder))


def top_districts_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` highest rates, null rates last, ties broken by district name (nulls last)."""
    return rates.top_districts_by_rate(weapons_per_head_ranking(spark, folder))


def district_standing(spark: SparkSession, folder: str,
                      district: str = rates.DEFAULT_DISTRICT) -> DataFrame:
    """One district's ranking row; the rank was taken among all districts first."""
    return rates.district_standing(weapons_per_head_ranking(spark, folder), district)


def per_head_ranking_full_population(spark: SparkSession, folder: str) -> DataFrame:
    """The weapons ranking with whole-district populations as denominators."""
    return rates.per_head_ranking_full_population(_t(spark, folder, "incidents"),
                                                  _t(spark, folder, "postcodes"))


def district_rates_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per 1,000 residents for every district and published category."""
    return rates.district_rates_by_category(_t(spark, folder, "incidents"),
                                            _t(spark, folder, "postcodes"))


def district_year_weapons_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The weapons ranking computed separately for each year (null year its own group)."""
    return rates.district_year_weapons_rates(_t(spark, folder, "incidents"),
                                             _t(spark, folder, "postcodes"))


def district_rate_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each district's yearly weapons rate per head next to the previous calendar year's."""
    return rates.district_rate_change(_t(spark, folder, "incidents"), _t(spark, folder, "postcodes"))


def area_rank_within_district(spark: SparkSession, folder: str) -> DataFrame:
    """Areas ranked by incident count within their single district."""
    return rates.area_rank_within_district(_t(spark, folder, "incidents"),
                                           _t(spark, folder, "postcodes"))


# Association --------------------------------------------------------------

def area_weapons_drugs_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(lsoa_code, weapons, drugs)`` for areas with at least one of each, all years."""
    return association.area_weapons_drugs_pairs(_t(spark, folder, "incidents"))


def joined_area_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The same pairs, by an inner join of the two kinds' counts."""
    incidents = _t(spark, folder, "incidents")
    return association.joined_area_pairs(incidents, incidents)


def area_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``(lsoa_code, features)``: the two counts as an ``array<double>``, invalid rows skipped."""
    return association.area_feature_vectors(area_weapons_drugs_pairs(spark, folder))


def weapons_drugs_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman matrices of the pairs: 8 rows ``(method, col_x, col_y, coefficient)``."""
    return association.weapons_drugs_correlation(area_weapons_drugs_pairs(spark, folder))


def weapons_drugs_by_year_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """The off-diagonal weapons-drugs coefficient per year and method, with the pair count."""
    return association.weapons_drugs_by_year_correlation(_t(spark, folder, "incidents"))


def weapons_drugs_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line ``weapons = intercept + slope * drugs`` with its R squared."""
    return association.weapons_drugs_regression(area_weapons_drugs_pairs(spark, folder))


def weapons_near_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the share of weapons and of other incidents with a drug offence near by in the same month."""
    return association.weapons_near_drugs(_t(spark, folder, "incidents"))


def near_repeat_weapons(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of weapons incidents by distance and months between them, beside the number that chance explains."""
    return association.near_repeat_weapons(_t(spark, folder, "incidents"))


def drugs_weapons_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether unusual weapons months of an area follow its unusual drugs months or precede them."""
    return association.drugs_weapons_lead_lag(_t(spark, folder, "incidents"))


def category_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of per-area counts between every pair of categories, zeros included."""
    return association.category_correlation_matrix(_t(spark, folder, "incidents"))


# Profile ------------------------------------------------------------------

def input_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(table, rows)`` for both inputs, every row counted."""
    return profile.input_row_counts(_t(spark, folder, "incidents"), _t(spark, folder, "postcodes"))


def input_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ``n`` rows of a table, unchanged."""
    return profile.input_preview(_t(spark, folder, "incidents"))


def incident_years(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct unvalidated years (first four characters of the month), null included."""
    return profile.incident_years(_t(spark, folder, "incidents"))


def incident_crime_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crime type texts, compared exactly, null included."""
    return profile.incident_crime_types(_t(spark, folder, "incidents"))


# Quality ------------------------------------------------------------------

def incident_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many incident rows fail each basic validity check, and the row total."""
    return quality.incident_quality_report(_t(spark, folder, "incidents"))


def quarantine_incidents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined rows to two tables; return both together, with reasons."""
    out = out_dir or scratch_path(spark, "quarantine")
    publish.write_quarantine(_t(spark, folder, "incidents"), f"{out}/clean", f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean")
    return clean.unionByName(spark.read.parquet(f"{out}/quarantine"))


def dedupe_incidents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated incidents table and return it."""
    path = f"{out_dir or scratch_path(spark, 'deduplicated')}/incidents"
    publish.write_deduplicated_incidents(_t(spark, folder, "incidents"), path)
    return spark.read.parquet(path)


def crime_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Crime ids whose rows are not all identical: ``(crime_id, rows, variants)``."""
    return quality.crime_id_conflicts(_t(spark, folder, "incidents"))


def canonical_crime_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw crime type text with its published category (trimmed, case-insensitive)."""
    return quality.canonical_crime_types(_t(spark, folder, "incidents"))


def postcode_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many postcode rows fail each validity check of the directory."""
    return quality.postcode_quality_report(_t(spark, folder, "postcodes"))


def split_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas whose postcodes name two or more districts: ``(lsoa_name, districts, postcodes)``."""
    return quality.split_areas(_t(spark, folder, "postcodes"))


def unmatched_incident_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Incident area names that no postcode row carries, with their incident counts."""
    return quality.unmatched_incident_areas(_t(spark, folder, "incidents"),
                                            _t(spark, folder, "postcodes"))


def area_code_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(code, name) pairs where the code has several names or the name several codes."""
    return quality.area_code_name_conflicts(_t(spark, folder, "incidents"))


def reported_by_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows reported by a force other than the one whose territory they fall within."""
    return quality.reported_by_mismatch(_t(spark, folder, "incidents"))


# Geography ----------------------------------------------------------------

def region_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Violent incidents per (region, year) through each area's single postcode region."""
    return geography.region_yearly_trend(_t(spark, folder, "incidents"), _t(spark, folder, "postcodes"))


def postcode_area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Live postcodes with their area, ward, district and region."""
    return geography.postcode_area_lookup(_t(spark, folder, "postcodes"))


def area_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area name: districts, the single district, postcode counts and population."""
    return geography.area_dimension(_t(spark, folder, "postcodes"))


def coordinate_postcode_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct incident coordinate with its map-point postcode and incident count."""
    return geography.coordinate_postcode_lookup(_t(spark, folder, "incidents"),
                                                _t(spark, folder, "map_points"))


def incidents_by_ward(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per (ward, crime_type), located through map point and postcode."""
    return geography.incidents_by_ward(_t(spark, folder, "incidents"), _t(spark, folder, "map_points"),
                                       _t(spark, folder, "postcodes"))


def coordinate_area_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident area name: rows whose map-point postcode lies in another area."""
    return geography.coordinate_area_mismatch(_t(spark, folder, "incidents"),
                                              _t(spark, folder, "map_points"),
                                              _t(spark, folder, "postcodes"))


def grid_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incident and violent counts on 0.01-degree cells."""
    return geography.grid_cell_counts(_t(spark, folder, "incidents"))


def nearest_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest live postcode by great-circle distance for each distinct incident coordinate."""
    return geography.nearest_postcode(_t(spark, folder, "incidents"), _t(spark, folder, "postcodes"))


def location_street_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per (area code, street or place after 'On or near ')."""
    return geography.location_street_counts(_t(spark, folder, "incidents"))


def district_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Districts grouped into components linked by areas that straddle their boundary."""
    return geography.district_link_components(_t(spark, folder, "postcodes"))


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means hotspots of incident coordinates, weighted by incidents per coordinate."""
    return geography.hotspot_clusters(_t(spark, folder, "incidents"))


def area_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's mix of categories: incidents per (area code, category) and the share of the area."""
    return geography.area_category_profile(_t(spark, folder, "incidents"))


def area_hotspots_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest area codes of each year, ties at the cut kept."""
    return geography.area_hotspots_by_year(_t(spark, folder, "incidents"))


def anomalous_area_months(spark: SparkSession, folder: str) -> DataFrame:
    """Area-months far above the area's usual monthly level."""
    return geography.anomalous_area_months(_t(spark, folder, "incidents"))


# Outcomes -----------------------------------------------------------------

def latest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per crime: latest month, its outcome type, the number of valid rows and whether it is tied."""
    return outcomes.latest_outcomes(_t(spark, folder, "outcomes"))


def outcome_resolution_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of crimes per category and force whose latest outcome is a charge."""
    return outcomes.outcome_resolution_rates(_t(spark, folder, "incidents"), _t(spark, folder, "outcomes"))


def outcome_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the outcomes to a copy of the incidents table and return the refreshed table."""
    out = out_dir or scratch_path(spark, "outcome-upsert")
    return publish.upsert_outcomes(spark, f"{out}/incidents", f"{out}/applied_outcomes",
                                   _t(spark, folder, "incidents"), _t(spark, folder, "outcomes"))


def orphan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome crime ids that match no incident, with their outcome row counts."""
    return outcomes.orphan_outcomes(_t(spark, folder, "outcomes"), _t(spark, folder, "incidents"))


def investigation_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Crimes opened, closed and still under investigation at the end of each month, per force."""
    return outcomes.investigation_backlog(_t(spark, folder, "incidents"), _t(spark, folder, "outcomes"))


def charge_likelihood(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train the charge model on earlier crimes, save it, and score later ones with the saved model."""
    path = model_path or f"{scratch_path(spark, 'charges')}/model"
    incidents, recorded = _t(spark, folder, "incidents"), _t(spark, folder, "outcomes")
    outcomes.train_charge_model(incidents, recorded, path)
    return outcomes.charge_likelihood(incidents, recorded, path)


def outcome_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many outcome rows are recorded each number of months after their crime."""
    return outcomes.outcome_lag_distribution(_t(spark, folder, "outcomes"),
                                             _t(spark, folder, "incidents"))


def outcome_mix_by_crime_type(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each published last outcome within its crime type."""
    return outcomes.outcome_mix_by_crime_type(_t(spark, folder, "incidents"))


def stale_published_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose published last outcome differs from the untied latest recorded outcome."""
    return outcomes.stale_published_outcomes(_t(spark, folder, "incidents"),
                                             _t(spark, folder, "outcomes"))


def outcome_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each crime's distinct (month, outcome_type) pairs in time order."""
    return outcomes.outcome_history(_t(spark, folder, "outcomes"))


# Approximate --------------------------------------------------------------

def approx_distinct_crime_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct crime ids per (force, year) with relative standard deviation ``rsd``."""
    return approximate.approx_distinct_crime_ids(_t(spark, folder, "incidents"))


def approx_area_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of incidents per area within each year: ``(year, q, value)``."""
    return approximate.approx_area_count_quantiles(_t(spark, folder, "incidents"))


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` most frequent location texts per force."""
    return approximate.approx_top_locations(_t(spark, folder, "incidents"))


def stratified_incident_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return approximate.stratified_incident_sample(_t(spark, folder, "incidents"))


# Jobs that write tables -------------------------------------------------------

def claims_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the trend, ranking and association results as tables; one row per table."""
    out = out_dir or scratch_path(spark, "claims-report")
    return publish.claims_report(_t(spark, folder, "incidents"), _t(spark, folder, "postcodes"), out)


def incident_fact_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the year-partitioned incident fact table and return it."""
    path = f"{out_dir or scratch_path(spark, 'fact')}/incident_fact"
    publish.write_incident_fact_table(_t(spark, folder, "incidents"), _t(spark, folder, "postcodes"),
                                      path)
    return publish.read_incident_fact_table(spark, path)
