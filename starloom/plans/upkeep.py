"""Table upkeep: layout, compaction, archiving and size reports.

These stand in for a database's indexes, vacuum and catalog views.  Facts
are laid out in ``year_month`` directories and clustered by date and
product inside each file, so date filters prune directories and row-group
statistics skip the rest.  Every rewrite goes to a new location and
switches readers only after the write has finished.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..sources.warehouse import Warehouse, data_files

TARGET_FILE_BYTES = 128 * 1024 * 1024


def with_year_month(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts unchanged plus ``year_month`` ('YYYY-MM') of the date their key points at."""
    months = calendar.select("date_key", year_month("full_date").alias("year_month"))
    return facts.join(F.broadcast(months), "date_key").select(*facts.columns, "year_month")


def write_partitioned_facts(wh: Warehouse, name: str, facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rewrite a fact table partitioned by ``year_month``, clustered by date and product.

    The partition value is a function of each row's own date, so a rerun
    puts every row back in the same partition.
    """
    laid_out = with_year_month(facts, calendar)
    return wh.write(name, laid_out, partition_by=["year_month"], sort_within=["date_key", "product_key"])


def files_for(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, -(-int(total_bytes) // target_bytes))


def stored_bytes(df: DataFrame) -> int:
    """Bytes of the files a file-based DataFrame reads (from file metadata)."""
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("b")).distinct()
    return int(files.agg(F.sum("b")).first()[0] or 0)


def compact_into(wh: Warehouse, name: str, table: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Write ``table`` as ``name`` in as few files of about ``target_bytes`` as fit its size.

    The rows go to a new location and the registry switches readers to it
    only after the write completes; the multiset of rows is unchanged.
    """
    return wh.write(name, table, files=files_for(stored_bytes(table), target_bytes))


def compact(wh: Warehouse, name: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a warehouse table in place of its current version."""
    return compact_into(wh, name, wh.read(name), target_bytes)


def archive_before(wh: Warehouse, fact: str, archive: str, calendar: DataFrame, cutoff: dt.date) -> DataFrame:
    """Move facts dated before ``cutoff`` into ``archive`` and keep the rest active.

    The archive is written first.  When the fact table is partitioned by
    ``year_month``, months wholly before the cutoff are dropped from it by one
    partition commit and only the month the cutoff falls in is rewritten;
    otherwise the active table is replaced by its complement.  Facts already
    archived are never archived twice, so a rerun moves nothing.  Returns the
    archive, in fact columns.
    """
    dates = F.broadcast(calendar.select("date_key", "full_date"))
    active = wh.read(fact)
    columns = [c for c in active.columns if c != "year_month"]
    old = active.join(dates, "date_key").where(F.col("full_date") < F.lit(cutoff)).select(*active.columns)
    if old.limit(1).count() == 0:
        return wh.read(archive).select(*columns) if wh.has(archive) else old.select(*columns)
    already = wh.read(archive) if wh.has(archive) else None
    moved = old if already is None else old.join(already.select("sales_key"), "sales_key", "left_anti")
    archived = wh.write(archive, moved.select(*columns), action="append" if already is not None else "replace")
    if "year_month" in active.columns:
        cut_month = cutoff.strftime("%Y-%m")
        # One value per month: bounded by the calendar.
        months = [r[0] for r in old.select("year_month").distinct().collect()]
        wh.drop_partitions(fact, "year_month", [m for m in months if m < cut_month])
        if cut_month in months:
            boundary = wh.read(fact).where(F.col("year_month") == cut_month)
            remaining = boundary.join(archived.select("sales_key"), "sales_key", "left_anti")
            if remaining.isEmpty():
                wh.drop_partitions(fact, "year_month", [cut_month])
            else:
                wh.write(fact, remaining.select(*active.columns), action="replace_partitions", partition_by=["year_month"])
    else:
        remaining = active.join(archived.select("sales_key"), "sales_key", "left_anti")
        wh.write(fact, remaining)
    return wh.read(archive).select(*columns)


def table_sizes(wh: Warehouse, names) -> DataFrame:
    """``table_name, row_count, file_count, total_bytes`` of each table's live files."""
    rows = []
    for n in names:
        if wh.has(n):
            rows.append((n, *wh.size(n)))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, file_count bigint, total_bytes bigint")


def superseded_sizes(wh: Warehouse) -> DataFrame:
    """``table_name, path, file_count, total_bytes`` of each version that no reader needs any more.

    Deleting these folders frees their space.  A version of which only some partitions
    were rewritten since is still read and not listed.
    """
    live = {path for name in wh.tables() for path in wh.paths(name)}
    old = [(name, path) for name in wh.tables() for path in wh.stored_paths(name) if path not in live]
    versions = wh.spark.createDataFrame(old, "table_name string, path string")
    if not old:
        return versions.select("*", F.lit(0).cast("long").alias("file_count"), F.lit(0).cast("long").alias("total_bytes"))
    files = wh.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([path for _, path in old])
    commit = F.concat_ws("/", "table_name", F.element_at(F.split("path", "/"), -1))
    return (
        versions.withColumn("_commit", commit)
        .join(files.select(F.regexp_extract("path", r"([^/]+/\d{20}-[0-9a-f]{12}(-empty)?)/", 1).alias("_commit"), "length"),
              "_commit", "left")
        .groupBy("table_name", "path").agg(F.count("length").alias("file_count"),
                                           F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"))
    )


def reclaimable_space(wh: Warehouse) -> DataFrame:
    """``table_name, superseded_rows, file_count, total_bytes`` of the files that no reader uses any more.

    Counted by file, so partitions that were rewritten since are included.  Tables
    without such files give no row.  Only row counts and file sizes are read.
    """
    found = []
    for name in wh.tables():
        stored = wh.spark.read.option("recursiveFileLookup", "true").parquet(*wh.stored_paths(name))
        unused = data_files(stored).join(wh.files(name), "path", "left_anti")
        found.append(unused.groupBy().agg(
            F.lit(name).alias("table_name"), F.sum("n").alias("superseded_rows"), F.count(F.lit(1)).alias("file_count"),
            F.sum("bytes").alias("total_bytes")).where(F.col("file_count") > 0))
    none = wh.spark.createDataFrame([], "table_name string, superseded_rows bigint, file_count bigint, total_bytes bigint")
    return reduce(DataFrame.unionByName, found, none)
