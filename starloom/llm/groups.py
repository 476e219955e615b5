"""Working through groups of rows: blocks of bounded size, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checked_join, cut_lineage


def paired_blocks(member: Column, blocks: Column) -> Column:
    """The pairs of blocks that a member of a group belongs to, to be exploded.

    A group that is too large for one task is dealt into ``blocks`` blocks.
    Every pair of blocks is one piece of work, so any two members meet in one,
    and no piece holds more than two blocks.  A group of one block is one piece.
    """
    own = F.pmod(F.xxhash64(member), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                       lambda k: F.struct(F.least(own, k).alias("x"), F.greatest(own, k).alias("y")))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut batches that are sorted by ``key`` into one frame per value of it."""
    open_parts: list[pd.DataFrame] = []
    for rows in batches:
        if not len(rows):
            continue
        keys = rows[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(rows)]
        if open_parts and open_parts[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(open_parts) if len(open_parts) > 1 else open_parts[0]
            open_parts = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end < len(rows):
                part = rows.iloc[start:end]
                yield pd.concat([*open_parts, part]) if open_parts else part
                open_parts = []
            else:
                open_parts.append(rows.iloc[start:end])
    if open_parts:
        yield pd.concat(open_parts) if len(open_parts) > 1 else open_parts[0]


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b): the smallest id reachable.

    Alternates the large-star and small-star steps of Kiveris et al.  Both send
    neighbours to the smallest one around; minima are summed up before the
    shuffle, so a node with many neighbours is no hot spot.  Each round is
    checkpointed.
    """
    edges = cut_lineage(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = cut_lineage(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m")))
        large = checked_join(both.where(F.col("b") > F.col("a")), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every id sees the smallest one around it, and hands it to its smaller neighbours.
        large = cut_lineage(large.unionByName(least.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b")).distinct())
        least = cut_lineage(large.groupBy("a").agg(F.min("b").alias("m")))
        small = checked_join(large, least, "a")
        edges = cut_lineage(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())
        found = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == state:
            break
        state = found
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return cut_lineage(members.unionByName(members.select(F.col("component").alias("id"), "component")).distinct())
