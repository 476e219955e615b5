"""Join helpers for star lookups.

A lookup side is broadcast only behind a row count checked here, so the
hinted side has a proven bound.  Beyond that bound it is a shuffle join in
which hot keys are salted: rows of a key that holds at least ``hot_share`` of
the source spread over ``SPREAD`` parts, and its one lookup row is copied to
each.  Rows without a key spread as well.  The probe side is read once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast on a hint; a few MB of key columns per executor.
BROADCAST_ROW_LIMIT = 2_000_000


def current_rows(dimension: DataFrame, business_key: str, surrogate_key: str, *extra: str) -> DataFrame:
    """The current version of each business key: the lookup a fact load uses."""
    return dimension.where(F.col("is_current")).select(business_key, surrogate_key, *extra)


HOT_SHARE = 0.01  # a key with at least 1% of the source rows is salted
SPREAD = 64  # parts of a salted key


def hot_keys(source: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys with about ``share`` of the rows or more: at most ``1 / share`` values, from one sketch."""
    most = math.ceil(1 / share)
    found = source.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{key}`, {most}, {100 * most})").alias("top")).first()
    return [t["item"] for t in found["top"] or [] if t["count"] >= share * found["n"]]


def lookup_join(probe: DataFrame, lookup: DataFrame, key: str, how: str = "left", source: DataFrame | None = None,
                max_rows: int = BROADCAST_ROW_LIMIT, hot_share: float = HOT_SHARE) -> DataFrame:
    """Join ``probe`` to ``lookup`` (one row per ``key``) without a hot partition.

    A lookup of at most ``max_rows`` rows is broadcast.  For a larger one, hot keys are
    found in the ``key`` column of ``source`` (default: ``probe``).  Pass the table that
    the keys come from where ``probe`` is itself the result of joins, so that these do
    not run again for it.  The hot keys only decide how rows are spread, never the result.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return probe.join(F.broadcast(lookup), key, how)
    hot = hot_keys(probe if source is None else source, key, hot_share)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    whole, spread = F.lit(0).cast("long"), F.pmod(F.xxhash64(*probe.columns), F.lit(SPREAD).cast("long"))
    parts = F.sequence(whole, F.lit(SPREAD - 1).cast("long"))
    salted = probe.withColumn("_part", F.when(F.col(key).isNull() | is_hot, spread).otherwise(whole))
    copies = lookup.withColumn("_part", F.explode(F.when(is_hot, parts).otherwise(F.array(whole))))
    return salted.join(copies, [key, "_part"], how).drop("_part")
