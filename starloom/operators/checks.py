"""Data-quality checks: the constraints a database would enforce on insert,
re-aimed as set-based jobs that return the violations.

Every check is one pass with partial aggregation, so a hot key collapses
map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duplicate_keys(df: DataFrame, cols: Sequence[str], nulls_exempt: bool = True) -> DataFrame:
    """Key values held by more than one row: ``row_count`` and ``distinct_rows``.

    ``distinct_rows`` counts distinct whole rows among them (1 for a pure
    repeat).  With ``nulls_exempt`` a key with a NULL part is skipped, as
    under ``UNIQUE``.
    """
    rows = df
    if nulls_exempt:
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    # Pre-aggregate whole rows: repeats collapse before the key-level shuffle.
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*cols)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def null_counts(df: DataFrame, table: str, cols: Iterable[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, null_count, row_count`` in one scan."""
    cols = list(cols)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)"),
        F.col("_rows").alias("row_count"),
    ).select("table_name", "column_name", F.col("null_count").cast("long"), F.col("row_count").cast("long"))


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child key values with no parent row: ``orphan_id, row_count``.

    The child side is counted per key before the anti-join, so the join sees
    one row per distinct key however skewed the child is.
    """
    counts = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
    return counts.join(parents, child_col, "left_anti").select(
        F.col(child_col).cast("long").alias("orphan_id"), "row_count")


def over_length(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Columns with values longer than their limit (code points), in one scan.

    Returns ``table_name, column_name, violations, max_length`` for columns
    with at least one violation; ``max_length`` is the longest value's length.
    """
    if not limits:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, violations bigint, max_length int")
    items = list(limits.items())
    aggs = []
    for i, (c, n) in enumerate(items):
        aggs += [F.count_if(F.char_length(c) > n).alias(f"_v{i}"), F.max(F.char_length(c)).alias(f"_m{i}")]
    agg = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _v{i}, _m{i}" for i, (c, _) in enumerate(items))
    return (
        agg.select(F.lit(table).alias("table_name"),
                   F.expr(f"stack({len(items)}, {pairs}) AS (column_name, violations, max_length)"))
        .where(F.col("violations") > 0)
        .select("table_name", "column_name", F.col("violations").cast("long"), F.col("max_length").cast("int"))
    )


def column_profile(df: DataFrame, table: str, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per-column row, NULL and distinct counts of one table.

    Values are unpivoted into (column, value) pairs, so each statistic is one
    aggregate grouped by column name rather than one aggregate per column.
    Exact counts take distinct pairs first, whose partial step collapses
    repeated values map-side.  With ``approximate`` one HyperLogLog++ sketch
    (relative standard error ``rsd``) per column replaces the distinct step,
    so no shuffle carries more than one sketch per column and task.
    """
    cols = df.columns
    n = len(cols)
    nulls_exprs = [F.count(F.lit(1)).alias("_rows")]
    nulls_exprs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    names = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    nulls = df.agg(*nulls_exprs).select(
        F.col("_rows").cast("long").alias("row_count"),
        F.expr(f"stack({n}, {names}) AS (column_name, null_count)"),
    )
    pairs = ", ".join(f"'{c}', {_as_text(df.schema[c])}" for c in cols)
    values = df.select(F.expr(f"stack({n}, {pairs}) AS (column_name, value)")).where(F.col("value").isNotNull())
    if approximate:
        distinct = values.groupBy("column_name").agg(
            F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))
        out, fill = "distinct_estimate", F.lit(0.0)
    else:
        distinct = values.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
        out, fill = "distinct_count", F.lit(0)
    result = nulls.join(distinct, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", "row_count", F.col("null_count").cast("long"),
        F.coalesce(F.col(out), fill).alias(out),
    )
    return result.withColumn(out, F.col(out).cast("double" if approximate else "long"))


def _as_text(field: T.StructField) -> str:
    """A value rendering that keeps distinct values distinct (strings as stored)."""
    name = f"`{field.name}`"
    if isinstance(field.dataType, T.StringType):
        return name
    return f"CAST({name} AS STRING)"
