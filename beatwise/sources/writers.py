"""Table writers: atomic replacement of whole tables and of single partitions.

A result is first written completely under a staging folder next to its
final location, then moved into place with a single rename, so readers see
either the previous table (or partition) or the new one, and a failed run
leaves nothing partial under the final name. A replaced table or partition is
moved aside, never deleted: it was not made by this run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from beatwise.session import hadoop_fs


def _parent_and_name(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return parent, name


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  run_id: str | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing any table there atomically.

    Returns the run id used for the staging and replaced folders.
    """
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    parent, name = _parent_and_name(path)
    staging = f"{parent}/_staging/{run_id}/{name}"
    if partition_by:
        # Group each partition's rows into few tasks (adaptive execution still
        # splits a skewed partition), so a partition gets few files, not one per task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("error").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    move_into_place(spark, staging, path, f"{parent}/_replaced/{run_id}/{name}")
    return run_id


def move_into_place(spark: SparkSession, staging: str, final: str, aside: str) -> None:
    """Rename ``staging`` to ``final``; an existing ``final`` is first renamed to ``aside``."""
    fs, final_path = hadoop_fs(spark, final)
    jvm = spark._jvm
    if fs.exists(final_path):
        aside_path = jvm.org.apache.hadoop.fs.Path(aside)
        fs.mkdirs(aside_path.getParent())
        if not fs.rename(final_path, aside_path):
            raise OSError(f"could not move {final} aside")
    fs.mkdirs(final_path.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final_path):
        raise OSError(f"could not move {staging} to {final}")


def replace_partitions(df: DataFrame, path: str, partition_by: str,
                       run_id: str | None = None) -> list[str]:
    """Write ``df`` partitioned by one column, replacing only the partitions it holds.

    The partitions are written completely under ``<path>/_staging/<run id>``,
    then each is renamed into place; a partition it replaces is moved to
    ``<path>/_replaced/<run id>`` (folders starting with ``_`` are not read as
    table data). Partitions ``df`` does not hold are left untouched. Returns
    the names of the partition folders written.
    """
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    base = path.rstrip("/")
    staging = f"{base}/_staging/{run_id}"
    (df.hint("rebalance", partition_by).write.mode("error").format("parquet")
     .partitionBy(partition_by).save(staging))
    fs, staging_path = hadoop_fs(spark, staging)
    names = [st.getPath().getName() for st in fs.listStatus(staging_path)
             if st.isDirectory() and st.getPath().getName().startswith(f"{partition_by}=")]
    for name in names:
        move_into_place(spark, f"{staging}/{name}", f"{base}/{name}",
                        f"{base}/_replaced/{run_id}/{name}")
    return names


def replace_routed_tables(df: DataFrame, route: str, destinations: dict[str, str],
                          run_id: str | None = None) -> None:
    """Write the rows of ``df`` to several tables in one pass, by the value of ``route``.

    The rows are written once, without a shuffle, partitioned by ``route`` under a
    staging folder; each partition folder is then renamed into place as the table for
    that value (``destinations`` maps value to path), replacing an earlier
    table atomically. A value with no rows gets an empty table. ``route`` is
    not stored in the tables.
    """
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    first = next(iter(destinations.values())).rstrip("/")
    parent = first.rpartition("/")[0]
    staging = f"{parent}/_staging/{run_id}/routed"
    df.write.mode("error").format("parquet").partitionBy(route).save(staging)
    fs, _ = hadoop_fs(spark, staging)
    jvm = spark._jvm
    empty = df.drop(route).limit(0)
    for value, path in destinations.items():
        part = f"{staging}/{route}={value}"
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(part)):
            empty.write.mode("error").format("parquet").save(part)
        final_parent, _, name = path.rstrip("/").rpartition("/")
        move_into_place(spark, part, path, f"{final_parent}/_replaced/{run_id}/{name}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
