"""Correlation, rank and least-squares operators.

Everything is expressed as Spark aggregates and windows so that no group of
rows is ever pulled into one task or the driver:

* Pearson coefficients come from one aggregation keyed by column pair
  (``covar_samp`` / ``stddev_samp``), computed with partial aggregation.
* Spearman coefficients are Pearson coefficients of average ranks. Ranks are
  computed on the *distinct values* of each column. The values are range
  partitioned, each partition's row total becomes an offset for the next (a
  table of ``columns x partitions`` rows), and a running sum inside each
  partition gives every value its rank, so no window spans a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.operators.relational import drop_invalid
from beatwise.session import checkpoint

METHODS = ("pearson", "spearman")


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Pack numeric columns, in order, into one ``array<double>`` per row.

    Rows with a null or NaN in any of ``columns`` are skipped, as a vector
    assembler does with ``handleInvalid='skip'``.
    """
    valid = drop_invalid(df, columns)
    return valid.select(*keep, F.array(*[F.col(c).cast("double") for c in columns]).alias(output))


def _pearson(x: Column, y: Column) -> Column:
    """Sample correlation; null for fewer than two rows or a column without variance."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def average_ranks(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Average rank of every distinct value of each column, within each ``by`` group.

    Returns ``(*by, column, value, rank)``: tied values share the mean of the
    positions they occupy (1-based), as Spearman's coefficient requires. No
    task holds a whole column.
    """
    by = list(by)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns]))
    long = df.select(*by, cells.alias("_cell")).select(*by, "_cell.column", "_cell.value")
    keys = [*by, "column"]
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
    # Range partitions hold consecutive values; fix them before deriving offsets.
    parts = checkpoint(counts.repartitionByRange(*keys, "value")
                       .withColumn("_part", F.spark_partition_id()))
    before = (Window.partitionBy(*keys).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (parts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_in_part"))
               .withColumn("_offset", F.coalesce(F.sum("_in_part").over(before), F.lit(0)))
               .drop("_in_part"))
    running = (Window.partitionBy(*keys, "_part").orderBy("value")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # offsets has at most one row per range partition and (group, column):
    # small, and adaptive execution broadcasts it once its size is known.
    ranked = (parts.join(offsets, [*keys, "_part"])
              .withColumn("_upto", F.col("_offset") + F.sum("_n").over(running)))
    return ranked.select(*keys, "value", (F.col("_upto") - (F.col("_n") - 1) / 2.0).alias("rank"))


def with_ranks(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
               suffix: str = "_rank", key: str | None = None) -> DataFrame:
    """``(*by, *columns, <c><suffix>...)``: each column with its average rank within ``by``.

    The rows are unpivoted to ``(row, column, value)``, joined once to the
    rank table on ``(column, value)`` and pivoted back by row, so the plan
    holds one join however many columns there are. ``key`` names a column
    that is unique within each ``by`` group and identifies the rows; without
    it the rows are numbered and checkpointed so the numbers stay fixed if
    a task is recomputed.
    """
    by = list(by)
    if key is not None:
        base = df.select(*by, *columns, F.col(key).alias("_rid"))
    else:
        base = checkpoint(df.select(*by, *columns)
                          .withColumn("_rid", F.monotonically_increasing_id()))
    ranks = average_ranks(base, columns, by)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns]))
    long = base.select("_rid", *by, cells.alias("_cell")).select("_rid", *by, "_cell.*")
    ranked = long.join(ranks, [*by, "column", "value"])
    wide = ranked.groupBy("_rid", *by).pivot("column", list(columns)).agg(
        F.first("value").alias("v"), F.first("rank").alias("r"))
    return wide.select(*by, *[F.col(f"{c}_v").alias(c) for c in columns],
                       *[F.col(f"{c}_r").alias(f"{c}{suffix}") for c in columns])


def correlation_matrix(df: DataFrame, columns: Sequence[str], methods: Sequence[str] = METHODS,
                       by: Sequence[str] = (), labels: Sequence[str] | None = None,
                       with_count: bool = False, key: str | None = None) -> DataFrame:
    """Every cell of the correlation matrix of ``columns``, one row per cell.

    Returns ``(*by, method, col_x, col_y, coefficient)`` for each ordered pair,
    diagonal included. Rows with a null or NaN in any column are skipped first.
    Diagonal cells are 1.0; an off-diagonal cell is null when it is undefined
    (fewer than two rows or a column without variance). ``labels`` renames the
    columns in the output. With ``with_count`` a ``pairs`` column holds the
    number of rows used. ``key``, when given, is a column unique within each
    ``by`` group (see :func:`with_ranks`).

    Each row is exploded into one record per (method, column pair) and the
    records are aggregated by pair, so the aggregation has four functions
    whatever the number of columns, and partial aggregation happens before
    the shuffle.
    """
    by = list(by)
    labels = list(labels) if labels is not None else list(columns)
    for m in methods:
        if m not in METHODS:
            raise ValueError(f"unknown correlation method {m!r}")
    # The input is read by several jobs (the ranks, the pair statistics);
    # materialise it once so the source is scanned once.
    valid = checkpoint(drop_invalid(df, columns).select(
        *by, *columns, *([key] if key is not None and key not in columns else [])))
    groups = (valid.groupBy(*by) if by else valid.groupBy()).agg(F.count(F.lit(1)).alias("pairs"))
    if "spearman" in methods:
        valid = with_ranks(valid, columns, by, key=key)
    # The constant pair and cell lists are written as one SQL expression each,
    # so building the plan costs one call into the JVM, not one per literal.
    records = []
    for m in methods:
        src = [c if m == "pearson" else f"{c}_rank" for c in columns]
        for i in range(len(columns)):
            for j in range(i + 1, len(columns)):
                records.append(f"named_struct('method', '{m}', 'i', {i}, 'j', {j}, "
                               f"'x', CAST({_quote(src[i])} AS DOUBLE), "
                               f"'y', CAST({_quote(src[j])} AS DOUBLE))")
    cells = [f"named_struct('method', '{m}', '_x', {i}, '_y', {j})"
             for m in methods for i in range(len(columns)) for j in range(len(columns))]
    grid = groups.select(*by, "pairs", F.expr(f"inline(array({', '.join(cells)}))"))
    out = grid.withColumn("i", F.least("_x", "_y")).withColumn("j", F.greatest("_x", "_y"))
    if records:
        stats = (valid.select(*by, F.expr(f"inline(array({', '.join(records)}))"))
                 .groupBy(*by, "method", "i", "j")
                 .agg(_pearson(F.col("x"), F.col("y")).alias("_r")))
        out = out.join(stats, [*by, "method", "i", "j"], "left")
    else:
        out = out.withColumn("_r", F.lit(None).cast("double"))
    names = F.expr("array(" + ", ".join(_sql_string(x) for x in labels) + ")")
    out = out.select(*by, "method", names[F.col("_x")].alias("col_x"), names[F.col("_y")].alias("col_y"),
                     F.when(F.col("_x") == F.col("_y"), F.lit(1.0)).otherwise(F.col("_r"))
                     .cast("double").alias("coefficient"), "pairs")
    cols = [*by, "method", "col_x", "col_y", "coefficient"]
    return out.select(*cols, "pairs") if with_count else out.select(*cols)


def least_squares(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x``: ``(*by, points, slope, intercept, r2)``.

    slope and intercept are null with fewer than two points or when ``x`` has
    no variance; r2 is also null when ``y`` has no variance.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    aggs = [F.count(F.lit(1)).alias("points"), F.covar_pop(xs, ys).alias("_sxy"),
            F.var_pop(xs).alias("_sxx"), F.var_pop(ys).alias("_syy"),
            F.avg(xs).alias("_mx"), F.avg(ys).alias("_my")]
    stats = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    slope = F.when(F.col("points") >= 2, F.try_divide(F.col("_sxy"), F.col("_sxx")))
    r2 = F.when(F.col("points") >= 2, F.try_divide(
        F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy")))
    return (stats.withColumn("slope", slope)
            .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
            .withColumn("r2", F.when(F.col("slope").isNotNull(), r2))
            .select(*by, "points", "slope", "intercept", "r2"))
