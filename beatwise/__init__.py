"""beatwise: analysis of street-level police incident records on Spark.

Trends by time and category, per-head rates by district, the association of
weapons and drug offences, data quality, geography and outcomes, written as
composable DataFrame functions (:mod:`beatwise.plans`) over fixed-schema
readers (:mod:`beatwise.sources`), with path-level entry points in
:mod:`beatwise.tasks` and streaming jobs in :mod:`beatwise.streaming`.
"""

__version__ = "0.1.0"
