"""Relational building blocks: filters, counts, sums, pivots, joins and ranks.

Each operator is a ``DataFrame -> DataFrame`` function over built-in Spark
expressions, so Catalyst can push filters into the scan, prune columns and
plan partial (map-side) aggregation before every shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.columns import in_set


def filter_categories(df: DataFrame, values: Iterable[str], column: str = "crime_type") -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly (case and spaces count)."""
    return df.where(in_set(column, values))


def count_by_keys(df: DataFrame, keys: Sequence[str] | str, alias: str = "incidents") -> DataFrame:
    """Rows per distinct key tuple, null being a value; every copy of a row counts."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sum_by_keys(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Sum of ``measure`` per key tuple; nulls are skipped and an all-null group gives null."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias))


def reaggregate(df: DataFrame, parent: str, measures: dict[str, str]) -> DataFrame:
    """Roll child rows up to ``parent`` summing each measure (``{source: alias}``)."""
    return df.groupBy(parent).agg(*[F.sum(src).alias(dst) for src, dst in measures.items()])


def pivot_sum(df: DataFrame, row: str, column: str, measure: str,
              values: Sequence[str] | None = None) -> DataFrame:
    """Spread ``column`` values into columns summing ``measure``.

    When ``values`` is given the pivot columns are exactly those values and no
    extra job is spent discovering them; otherwise they are the values present.
    """
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return pivoted.agg(F.sum(measure))


def fill_nulls(df: DataFrame, value: int = 0, subset: Sequence[str] | None = None) -> DataFrame:
    """Null numeric cells become ``value``; string columns are untouched."""
    return df.na.fill(value, subset=list(subset) if subset else None)


def drop_invalid(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)


def distinct_values(df: DataFrame, column: str | Column, alias: str | None = None) -> DataFrame:
    """The distinct values of one column or expression, null counting as a value."""
    col = F.col(column) if isinstance(column, str) else column
    if alias:
        col = col.alias(alias)
    return df.select(col).distinct()


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """The number of rows as a one-row DataFrame, so it composes with other results."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def rank_desc(df: DataFrame, measure: str, alias: str = "rank",
              partition_by: Sequence[str] = ()) -> DataFrame:
    """``1 +`` the number of rows (of the same partition) with a strictly greater measure.

    Ties share a rank and leave a gap; null measures tie for last. Without a
    partition the window runs in one task, so use it on small, already
    aggregated tables (districts), never on incident rows.
    """
    w = Window.orderBy(F.desc_nulls_last(measure))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.desc_nulls_last(measure))
    return df.withColumn(alias, F.rank().over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a top-k without a full sort."""
    return df.orderBy(*order).limit(k)


def limit_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for inspection."""
    return df.limit(n)


def join_left(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left equi-join keeping one copy of the key; null keys never match."""
    return left.join(right, [key] if isinstance(key, str) else list(key), "left")


def join_inner(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join keeping one copy of the key; null keys never match."""
    return left.join(right, [key] if isinstance(key, str) else list(key), "inner")


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Attach a lookup table with at most one row per ``key`` to fact rows, in one pass over them.

    No join strategy is forced: adaptive execution broadcasts the lookup if its
    measured size allows, and otherwise splits the partitions of hot or null keys.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    return facts.join(lookup, key, how).select(*facts.columns, *(c for c in lookup.columns if c != key))
