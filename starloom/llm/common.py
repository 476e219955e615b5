"""Helpers the text operators share: words, lineage cuts and checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Largest side sent to every executor; keys and a few numbers per row, so some tens of MB.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from those files."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checked_join(left: DataFrame, right: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``right`` only if a count proves that it is small.

    Beyond ``max_rows`` it is a shuffle join, whose large partitions adaptive
    execution splits.  ``right`` is counted first, so pass a written or
    checkpointed table.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)
