"""Typed staging: read each source with its declared schema, validate rows
against the source's constraints and write kept and rejected rows apart.

A row is rejected when a required column is NULL or a string is longer
than its declared length (in code points).  Each row's reasons are
computed in the same pass that routes it, so every source is read once per
output table and nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SOURCE_NAMES, SOURCES, SourceTable, Sources
from .warehouse import Warehouse

QUARANTINE = "quarantine_sources"


def rejection_reasons(table: SourceTable) -> Column:
    """An array of reasons (``null:<col>``, ``too_long:<col>``); empty for a valid row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in table.required]
    checks += [F.when(F.char_length(c) > n, F.lit(f"too_long:{c}")) for c, n in table.max_length.items()]
    if not checks:
        return F.array().cast("array<string>")
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def split_valid(df: DataFrame, table: SourceTable) -> tuple[DataFrame, DataFrame]:
    """(kept rows unchanged, rejected rows with ``table_name`` and ``reasons``)."""
    tagged = df.withColumn("_reasons", rejection_reasons(table))
    kept = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    rejected = tagged.where(F.size("_reasons") > 0).select(
        F.lit(table.name).alias("table_name"),
        F.array_join("_reasons", ",").alias("reasons"),
        F.to_json(F.struct(*df.columns)).alias("row"),
    )
    return kept, rejected


def load_typed_sources(src: Sources, wh: Warehouse, names=SOURCE_NAMES) -> DataFrame:
    """Write ``stg_<table>`` for every source and quarantine its rejected rows.

    Returns ``table_name, rows_read, rows_kept, rows_rejected``.
    """
    rows = []
    rejected_frames = []
    for name in names:
        kept, rejected = split_valid(src.table(name), SOURCES[name])
        wh.write(f"stg_{name}", kept)
        rejected_frames.append(rejected)
    quarantine = reduce(lambda a, b: a.unionByName(b), rejected_frames)
    wh.write(QUARANTINE, quarantine)
    counts = {r["table_name"]: r["n"] for r in
              wh.read(QUARANTINE).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name in names:
        kept_n = wh.row_count(f"stg_{name}")
        bad = int(counts.get(name, 0))
        rows.append((name, kept_n + bad, kept_n, bad))
    return wh.spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_kept bigint, rows_rejected bigint")
