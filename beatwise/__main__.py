r"""Command line: run an analysis or a load job with ``spark-submit`` or ``python -m beatwise``.

Examples::

    spark-submit --py-files beatwise.zip beatwise/__main__.py report \
        --tables hdfs:///db --out hdfs:///reports/claims
    python -m beatwise run weapons_per_head_ranking --tables /data/db --out /data/results/ranking
    python -m beatwise load incidents --source '/raw/crimes/*/*.csv.gz' --out /data/db/incidents.parquet

``run`` writes any analysis of :mod:`beatwise.tasks` as a Parquet table
(replacing an earlier one atomically); ``report`` writes the claims report;
``load`` reads published CSV files under the fixed schemas into a table.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from beatwise import tasks
from beatwise.session import RECOMMENDED_CONF
from beatwise.sources import ingest
from beatwise.sources.writers import replace_table

LOADERS = {
    "incidents": ingest.load_incidents_table,
    "outcomes": ingest.load_outcomes_table,
    "postcodes": ingest.load_postcodes_table,
}


def analyses() -> dict:
    return {name: fn for name, fn in inspect.getmembers(tasks, inspect.isfunction)
            if fn.__module__ == tasks.__name__ and not name.startswith("_")}


def session() -> SparkSession:
    """The session from spark-submit, with recommended settings where none was given."""
    spark = SparkSession.builder.appName("beatwise").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="beatwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="write one analysis as a table")
    run.add_argument("name", choices=sorted(analyses()))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="table path to write")
    report = sub.add_parser("report", help="write the trend, ranking and association tables")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True, help="folder for the result tables")
    load = sub.add_parser("load", help="read published CSV files into a table")
    load.add_argument("table", choices=sorted(LOADERS))
    load.add_argument("--source", required=True, nargs="+", help="files, folders or globs")
    load.add_argument("--out", required=True, help="table path to write")
    load.add_argument("--partition-by", default=None, help="column to partition the table by")
    args = parser.parse_args(argv)

    spark = session()
    if args.command == "run":
        replace_table(analyses()[args.name](spark, args.tables), args.out)
    elif args.command == "report":
        tasks.claims_report(spark, args.tables, out_dir=args.out).show(truncate=False)
    else:
        LOADERS[args.table](spark, args.source, args.out, partition_by=args.partition_by)
    return 0


if __name__ == "__main__":
    sys.exit(main())
