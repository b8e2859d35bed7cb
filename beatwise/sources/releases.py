"""Releases: tables of one folder that change together, or not at all.

A run writes its data into new folders that no reader knows of. Then one small
file, the release record, names the folders that make up every table. It appears
under the next number with a single rename, so readers see all tables of the
last release or all of the new one, and a run that stops anywhere before changes
nothing. Folders of earlier releases stay, so whoever still reads them is not disturbed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatwise.session import hadoop_fs

RECORDS = "_releases"
PART = "part"


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, folder = hadoop_fs(spark, f"{root}/{RECORDS}")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())


def latest(spark: SparkSession, root: str) -> dict:
    """The record of the last release, with its ``number``; before the first one, only the number 0."""
    root = root.rstrip("/")
    numbers = _numbers(spark, root)
    if not numbers:
        return {"number": 0}
    fs, path = hadoop_fs(spark, f"{root}/{RECORDS}/{numbers[-1]}.json")
    stream = fs.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def release(spark: SparkSession, root: str, record: dict) -> None:
    """Make ``record``, drawn up from the last one, the newest release.

    Fails if another run has released since then; that run's tables stand, and
    this one can be repeated on top of them.
    """
    root, number = root.rstrip("/"), record["number"] + 1
    fs, final = hadoop_fs(spark, f"{root}/{RECORDS}/{number}.json")
    _, draft = hadoop_fs(spark, f"{root}/{RECORDS}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(record | {"number": number}).encode()))
    stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"release {number} of {root} exists already")


def new_run(root: str) -> str:
    """A new folder for the data of one run."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def part_of(*columns: str) -> Column:
    """A short text for each combination of values, usable as a folder name; nulls and empty texts differ."""
    return F.hex(F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))).alias(PART)


def write_parts(df: DataFrame, folder: str) -> dict[str, str]:
    """Write ``df`` in one pass with a folder for each value of ``part``: ``{part: folder}``.

    A part with very many rows is written by several tasks.
    """
    df.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
    fs, path = hadoop_fs(df.sparkSession, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return {name.removeprefix(f"{PART}="): f"{folder}/{name}" for name in names}


def read_parts(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    """The rows of all ``folders`` together, which may be none."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_released(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the last release that lies in one folder."""
    return spark.read.parquet(latest(spark, root)[table])
