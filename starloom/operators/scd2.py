"""Type-2 slowly changing dimensions.

A dimension row is one version of a business key, valid from
``effective_date`` through ``expiry_date`` (both ends included); the open
end is 9999-12-31 and exactly one version per key is current.

Two ways to build one, with identical results:

* :func:`replay_history` applies a whole series of dated snapshots at
  once.  A version opens at a snapshot whose tracked values differ from the
  key's previous present snapshot, so one window partitioned by business key
  replaces a loop of merges.  Work per key is bounded by the number of
  snapshots, so a hot key cannot overload a task.
* :func:`merge_snapshot` applies one snapshot to an existing dimension:
  new members open version 1, changed current rows are closed at
  ``as_of - 1`` and their successor opens at ``as_of``; keys absent from the
  snapshot stay current.  Its joins are shuffled, never broadcast: a series of
  merges would send a part of the dimension through the driver each time.

Surrogate keys number rows by merge date, then new members before new
versions, each by business key, continuing after the highest existing key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .keys import id_bucket, max_key, number_rows

OPEN_END = dt.date(9999, 12, 31)
VALIDITY_COLUMNS = ("effective_date", "expiry_date", "is_current", "version")


@dataclass(frozen=True)
class Scd2Spec:
    """How a dimension tracks its source.

    ``attributes`` are copied from the source row when a version opens, in
    output order; ``tracked`` is the subset whose change opens a version.
    With ``null_safe`` a NULL equals only NULL, so a value set or removed is
    a change; without it a comparison involving NULL is never a change.
    """

    business_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    attributes: tuple[str, ...]
    null_safe: bool = True
    key_bucket_bits: int = 12

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.business_key, *self.attributes, *VALIDITY_COLUMNS]


def _differs(spec: Scd2Spec, left, right) -> Column:
    """True when any tracked column differs between two column sources."""
    terms = []
    for c in spec.tracked:
        a, b = left(c), right(c)
        terms.append(~a.eqNullSafe(b) if spec.null_safe else F.coalesce(a != b, F.lit(False)))
    return reduce(lambda x, y: x | y, terms)


def _key_order(spec: Scd2Spec) -> tuple[list[Column], list[Column]]:
    successor = (F.col("version") > 1)
    order = [F.col("effective_date"), successor, F.col(spec.business_key)]
    buckets = [F.col("effective_date"), successor, id_bucket(spec.business_key, spec.key_bucket_bits)]
    return order, buckets


def replay_history(snapshots: DataFrame, spec: Scd2Spec, as_of: str = "extract_date",
                   start_after: int = 0) -> DataFrame:
    """Build a dimension from dated snapshots in one pass.

    ``snapshots`` holds at most one row per business key and ``as_of`` value
    (deduplicate exact repeats first).  Absence from a snapshot changes
    nothing, so each snapshot row is compared with the key's previous
    present row.
    """
    k = spec.business_key
    by_key = Window.partitionBy(k).orderBy(as_of)
    first = F.lag(F.col(as_of)).over(by_key).isNull()
    changed = first | _differs(spec, F.col, lambda c: F.lag(F.col(c)).over(by_key))
    opened = (
        snapshots.select(k, as_of, *spec.attributes)
        .withColumn("_opens", changed)
        .where("_opens")
    )
    versions = opened.select(
        k,
        *spec.attributes,
        F.col(as_of).cast("date").alias("effective_date"),
        F.coalesce(F.date_sub(F.lead(as_of).over(by_key), 1), F.lit(OPEN_END)).alias("expiry_date"),
        F.lead(as_of).over(by_key).isNull().alias("is_current"),
        F.row_number().over(by_key).cast("int").alias("version"),
    )
    order, buckets = _key_order(spec)
    return number_rows(versions, spec.surrogate_key, order, buckets, start_after).select(*spec.columns)


def change_list(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Pair every version after the first with the version it closed.

    Returns ``effective_date`` (the merge date), the business key,
    ``old_version`` and ``old_<c>`` / ``new_<c>`` for each tracked column.
    """
    k = spec.business_key
    by_key = Window.partitionBy(k).orderBy("version")
    prev = {c: F.lag(F.col(c)).over(by_key) for c in spec.tracked}
    paired = dimension.select(
        k, "version", "effective_date",
        *[prev[c].alias(f"old_{c}") for c in spec.tracked],
        *[F.col(c).alias(f"new_{c}") for c in spec.tracked],
        F.lag("version").over(by_key).alias("old_version"),
    )
    return paired.where(F.col("version") > 1)


def new_members(dimension: DataFrame, snapshot: DataFrame, spec: Scd2Spec, as_of: dt.date) -> DataFrame:
    """Snapshot rows whose key has no current row: they open a version.

    The version is 1, or one past the key's highest version when all its
    rows have expired.  Validity columns are set; the surrogate key is not.
    """
    k = spec.business_key
    current = dimension.where("is_current").select(k)
    last_version = dimension.groupBy(k).agg(F.max("version").alias("_last_version"))
    return _opened(
        snapshot.select(k, *spec.attributes)
        .join(current.hint("merge"), k, "left_anti")
        .join(last_version.hint("merge"), k, "left")
        .withColumn("version", (F.coalesce(F.col("_last_version"), F.lit(0)) + 1).cast("int"))
        .drop("_last_version"),
        as_of,
    )


def detect_changes(dimension: DataFrame, snapshot: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Current rows whose tracked values differ from the snapshot.

    Returns the snapshot's key and attributes beside ``_old_key``,
    ``_old_version`` and ``_old_<c>`` for each tracked column.
    """
    k, sk = spec.business_key, spec.surrogate_key
    cur = dimension.where("is_current").select(
        k, F.col(sk).alias("_old_key"), F.col("version").alias("_old_version"),
        *[F.col(c).alias(f"_old_{c}") for c in spec.tracked],
    )
    matched = snapshot.select(k, *spec.attributes).join(cur.hint("merge"), k, "inner")
    return matched.where(_differs(spec, F.col, lambda c: F.col(f"_old_{c}")))


def expire(dimension: DataFrame, changes: DataFrame, spec: Scd2Spec, as_of: dt.date) -> DataFrame:
    """The dimension with each changed current row closed at ``as_of - 1``."""
    sk = spec.surrogate_key
    closing = changes.select(F.col("_old_key").alias(sk), F.lit(True).alias("_closes"))
    return (
        dimension.join(closing.hint("merge"), sk, "left")
        .withColumn("expiry_date",
                    F.when(F.col("_closes"), F.date_sub(F.lit(as_of).cast("date"), 1)).otherwise(F.col("expiry_date")))
        .withColumn("is_current", F.when(F.col("_closes"), F.lit(False)).otherwise(F.col("is_current")))
        .select(*spec.columns)
    )


def successors(changes: DataFrame, spec: Scd2Spec, as_of: dt.date) -> DataFrame:
    """One new version per changed row, opened at ``as_of`` with the snapshot's attributes."""
    return _opened(
        changes.select(spec.business_key, *spec.attributes, (F.col("_old_version") + 1).cast("int").alias("version")),
        as_of,
    )


def _opened(rows: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        rows.withColumn("effective_date", F.lit(as_of).cast("date"))
        .withColumn("expiry_date", F.lit(OPEN_END))
        .withColumn("is_current", F.lit(True))
    )


def merge_snapshot(dimension: DataFrame, snapshot: DataFrame, spec: Scd2Spec,
                   as_of: dt.date, start_after: int | None = None) -> DataFrame:
    """Apply one snapshot to a dimension and return the whole new dimension.

    ``snapshot`` holds at most one row per business key with the attribute
    columns.  New members and successors are keyed after ``start_after``
    (default: the highest existing surrogate key), new members first.
    """
    changes = detect_changes(dimension, snapshot, spec)
    opened = new_members(dimension, snapshot, spec, as_of).unionByName(successors(changes, spec, as_of))
    if start_after is None:
        start_after = max_key(dimension, spec.surrogate_key)
    order, buckets = _key_order(spec)
    keyed = number_rows(opened, spec.surrogate_key, order, buckets, start_after).select(*spec.columns)
    return expire(dimension, changes, spec, as_of).unionByName(keyed)


def resolve_version_key(rows: DataFrame, parent: DataFrame, ref_col: str, parent_key: str,
                        parent_surrogate: str, out_col: str, at_col: str = "effective_date") -> DataFrame:
    """Point each row at the parent version valid on the row's ``at_col`` date.

    ``rows.ref_col`` holds a parent business id; the result adds ``out_col``,
    the surrogate key of the parent version whose validity interval contains
    the row's date, or NULL when there is none.  Each parent id has few
    versions, so the equi-join on the id bounds the candidates per row.
    """
    p = parent.select(
        F.col(parent_key).alias("_p_id"), F.col(parent_surrogate).alias(out_col),
        F.col("effective_date").alias("_p_from"), F.col("expiry_date").alias("_p_to"),
    )
    cond = (
        (F.col(ref_col) == F.col("_p_id"))
        & (F.col("_p_from") <= F.col(at_col))
        & (F.col(at_col) <= F.col("_p_to"))
    )
    return rows.join(p, cond, "left").drop("_p_id", "_p_from", "_p_to")
