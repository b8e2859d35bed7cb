"""Input schemas, readers of the published files and table writers."""

from beatwise.sources.readers import (csv_scan, load_incidents, load_outcomes, load_postcodes,
                                      read_table)
from beatwise.sources.schemas import (INCIDENT_COLUMNS, INCIDENT_SCHEMA, MAP_POINT_SCHEMA,
                                      OUTCOME_COLUMNS, OUTCOME_SCHEMA, POSTCODE_COLUMNS,
                                      POSTCODE_SCHEMA, SCHEMAS)

__all__ = [
    "csv_scan", "load_incidents", "load_outcomes", "load_postcodes", "read_table",
    "INCIDENT_COLUMNS", "INCIDENT_SCHEMA", "MAP_POINT_SCHEMA", "OUTCOME_COLUMNS",
    "OUTCOME_SCHEMA", "POSTCODE_COLUMNS", "POSTCODE_SCHEMA", "SCHEMAS",
]
