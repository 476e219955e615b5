"""Deterministic surrogate keys at scale.

A key column numbers rows 1, 2, ... (after an offset) in a given total
order, the set-based equivalent of a ``SERIAL`` column.  A global
``row_number()`` would sort every row in one task, and
``monotonically_increasing_id`` depends on partitioning, so neither is
used.  Instead rows fall into buckets by an order-preserving function of
the sort key; each bucket is numbered by a window partitioned on the
bucket, and a bucket's offset is the running total of the smaller
buckets' counts.  Buckets are pure functions of row values, so a
recomputed task after an executor loss yields the same keys.  The running
total itself is taken in two levels, so that no task sees every bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

COARSE_BITS = 12  # buckets whose totals are taken together


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_offsets(counts: DataFrame, bucket: str, coarse: Column, n: str, name: str) -> DataFrame:
    """(bucket, name): how many rows all smaller buckets hold, from one count per bucket.

    Totals run in two levels.  ``coarse`` groups neighbouring buckets in order; only
    one row per group passes through a single task, and the buckets of a group are
    totalled beside those of other groups.
    """
    grouped = counts.select(bucket, F.col(n).alias("_count"), coarse.alias("_coarse"))
    before = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    groups = grouped.groupBy("_coarse").agg(F.sum("_count").alias("_total")).select(
        F.col("_coarse").alias("_of"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_coarse").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return grouped.join(groups, F.col("_coarse").eqNullSafe(F.col("_of"))).select(
        bucket, (F.col("_before") + F.coalesce(F.sum("_count").over(inside), F.lit(0))).alias(name))


def number_rows(df: DataFrame, key: str, order: Sequence, buckets: Sequence = (),
                start_after=0, bucket_col: str | None = None) -> DataFrame:
    """Add ``key`` = ``start_after`` + rank of each row in ``order``.

    ``order`` must be a total order over the rows (ties give arbitrary
    keys), and ``buckets`` a coarser order-preserving prefix of it: sorting
    by ``buckets`` then ``order`` must equal sorting by ``order``.
    ``start_after`` is an int or a one-value Column (for example the highest
    existing key).

    The input is shuffled once, by bucket; the per-bucket counts and the
    numbering both read that one exchange, so the input is computed once.
    With ``bucket_col`` the input already carries its bucket in that column
    and is already hash-partitioned by it, so no shuffle is added.
    """
    order_cols = _as_cols(order)
    if bucket_col is not None:
        bucketed = df.withColumnRenamed(bucket_col, "_bucket") if bucket_col != "_bucket" else df
    else:
        bucket = F.struct(*[c.alias(f"b{i}") for i, c in enumerate(_as_cols(buckets))])
        bucketed = df.withColumn("_bucket", bucket).repartition("_bucket")
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    kind = bucketed.schema["_bucket"].dataType
    parts = kind.fields if isinstance(kind, StructType) else []
    lead = F.col("_bucket")["b0"] if parts else F.col("_bucket")
    # Of several parts the first is the day or extract; a single id range is grouped with its neighbours.
    if len(parts) == 1 and isinstance(parts[0].dataType, (IntegerType, LongType)):
        lead = F.shiftright(lead, COARSE_BITS)
    offsets = running_offsets(counts, "_bucket", lead, "_n", "_offset")
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    # Ranked before the join, which then finds the rows already sorted by bucket.
    return (
        bucketed.withColumn("_rank", F.row_number().over(within)).join(offsets, "_bucket")
        .withColumn(key, (start + F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_offset", "_rank")
    )


def number_rows_in_groups(df: DataFrame, key: str, bucket_col: str, group_col: str, within: Sequence,
                          start_after=0) -> DataFrame:
    """:func:`number_rows` for input already hash-partitioned by (group, bucket).

    The order is ``bucket_col``, then ``group_col``, then ``within``; the
    bucket must be an order-preserving function of the group (for example a
    range of order ids).  Rows are counted per group without a shuffle; only
    the per-group counts (one narrow row per group) and per-bucket totals
    move.  Each group's offset is its bucket's offset plus the running total
    of the smaller groups in that bucket, so the input rows are never
    shuffled again: a row's key is its group's offset plus its rank inside
    the group.
    """
    per_group = df.groupBy(bucket_col, group_col).agg(F.count(F.lit(1)).alias("_n"))
    # From the rows: totals of the many groups would be taken once more for it.
    per_bucket = df.groupBy(bucket_col).agg(F.count(F.lit(1)).alias("_bn"))
    bucket_offsets = running_offsets(per_bucket, bucket_col, F.shiftright(bucket_col, COARSE_BITS), "_bn", "_boff")
    before_group = Window.partitionBy(bucket_col).orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    group_offsets = per_group.join(bucket_offsets, bucket_col).select(
        bucket_col, group_col,
        (F.col("_boff") + F.coalesce(F.sum("_n").over(before_group), F.lit(0))).alias("_offset"))
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    # The group leads, so that sorts tell most rows apart by their first column.
    within_group = Window.partitionBy(group_col, bucket_col).orderBy(*_as_cols(within))
    # Ranked before the join, which then finds the rows already sorted by group.
    return (
        df.withColumn("_rank", F.row_number().over(within_group)).join(group_offsets, [group_col, bucket_col])
        .withColumn(key, (start + F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_offset", "_rank")
    )


def id_bucket(col, bits: int = 12) -> Column:
    """Order-preserving bucket of an integer id: ``floor(id / 2**bits)``, exact for any long."""
    c = F.col(col) if isinstance(col, str) else col
    return F.shiftright(c.cast("long"), bits)


def max_key(df: DataFrame, key: str) -> int:
    """Highest existing key, or 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
