"""Fixed schemas of the input tables.

The schemas are declared up front and never inferred: the published files
bind columns by position, and inference would both cost a pass over the
data and guess wrong types for sparse columns.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _fields(spec: str) -> StructType:
    types = {"string": StringType(), "double": DoubleType(), "int": IntegerType(),
             "bigint": LongType(), "timestamp": TimestampType()}
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(StructField(name, types[kind], nullable=True))
    return StructType(out)


# Street-level incident file: 12 columns in file order.
INCIDENT_SCHEMA = _fields(
    "crime_id string, month string, reported_by string, falls_within string, "
    "longitude double, latitude double, location string, lsoa_code string, "
    "lsoa_name string, crime_type string, last_outcome_category string, context string")

# Outcome file: 10 columns in file order.
OUTCOME_SCHEMA = _fields(
    "crime_id string, month string, reported_by string, falls_within string, "
    "longitude double, latitude double, location string, lsoa_code string, "
    "lsoa_name string, outcome_type string")

# Postcode directory: 27 columns in file order (latitude before longitude).
POSTCODE_SCHEMA = _fields(
    "postcode string, in_use string, latitude double, longitude double, easting int, "
    "northing int, grid_ref string, county string, district string, ward string, "
    "district_code string, ward_code string, country string, county_code string, "
    "constituency string, introduced timestamp, terminated timestamp, parish string, "
    "national_park string, population int, households int, built_up_area string, "
    "built_up_subdivision string, lsoa_name string, rural_urban string, region string, "
    "altitude int")

# Anonymised map points that incident coordinates are snapped to.
MAP_POINT_SCHEMA = _fields("point_id bigint, longitude double, latitude double, postcode string")

SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "outcomes": OUTCOME_SCHEMA,
    "postcodes": POSTCODE_SCHEMA,
    "map_points": MAP_POINT_SCHEMA,
}

INCIDENT_COLUMNS = tuple(INCIDENT_SCHEMA.fieldNames())
OUTCOME_COLUMNS = tuple(OUTCOME_SCHEMA.fieldNames())
POSTCODE_COLUMNS = tuple(POSTCODE_SCHEMA.fieldNames())
