"""Result tables kept by streaming jobs.

Each micro-batch writes its output under ``<root>/batch=<id>`` through an
atomic rename. A batch replayed after a failure writes the same folder again
and replaces its earlier attempt, so the table is exactly-once even though
the write itself is not transactional. Readers either take the newest folder
(jobs whose batches carry the complete result) or, per key, the row of the
newest folder holding that key (jobs whose batches carry only changed keys).
For the latter, every ``compact_every`` batches a snapshot of all keys is
written as ``<root>/snapshot=<id>``, and readers merge only the newest
snapshot with the batches after it, so reading does not slow down as
batches accumulate.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatwise.session import hadoop_fs
from beatwise.sources.writers import replace_routed_tables, replace_table


def batch_folder(root: str, batch_id: int) -> str:
    """The folder of one micro-batch; zero-padded so text order is batch order."""
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, keys: Sequence[str] = (),
                compact_every: int = 0) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    writes a snapshot holding the newest row of every key so far.
    """
    # Each attempt stages under its own id, so a replay after a failed attempt
    # never collides with what that attempt left behind.
    attempt = f"b{batch_id}-{uuid.uuid4().hex[:8]}"
    replace_table(df, batch_folder(root, batch_id), run_id=attempt)
    if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
        merged = read_latest_per_key(df.sparkSession, root, df.schema, keys)
        replace_table(merged, f"{root.rstrip('/')}/snapshot={batch_id:012d}", run_id=attempt)


def write_routed_batch(df: DataFrame, route: str, roots: dict[str, str], batch_id: int) -> None:
    """Write one micro-batch once, its rows routed by ``route`` to each sink's batch folder."""
    attempt = f"b{batch_id}-{uuid.uuid4().hex[:8]}"
    replace_routed_tables(df, route, {value: batch_folder(root, batch_id)
                                      for value, root in roots.items()}, run_id=attempt)


def list_batches(spark: SparkSession, root: str, prefix: str = "batch=") -> list[str]:
    """Names of the folders under ``root`` starting with ``prefix``, oldest batch first."""
    fs, path = hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def read_newest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of the newest batch folder (an empty table before the first batch)."""
    batches = list_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{batches[-1]}")


def read_latest_per_key(spark: SparkSession, root: str, schema: StructType,
                        keys: Sequence[str]) -> DataFrame:
    """Per key, the row from the newest snapshot or batch folder that holds the key."""
    base = root.rstrip("/")
    snapshots = list_batches(spark, root, "snapshot=")
    start = int(snapshots[-1].split("=")[1]) if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.schema(schema).parquet(f"{base}/{snapshots[-1]}")
                     .withColumn("_batch", F.lit(start)))
    for name in list_batches(spark, root):
        number = int(name.split("=")[1])
        if number > start:
            parts.append(spark.read.schema(schema).parquet(f"{base}/{name}")
                         .withColumn("_batch", F.lit(number)))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
        *schema.fieldNames())


def read_all_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of every batch folder (for sinks whose batches hold disjoint rows)."""
    batches = list_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root.rstrip('/')}/{b}" for b in batches])
