"""Warehouse loads: the full batch load, its restart, the incremental load
and the direct seeding of hand-shaped rows.

Loads write through :class:`starloom.sources.warehouse.Warehouse`, so every
table switches over atomically.  Before a table is committed its written
rows are checked (unique surrogate keys, required columns present, fact
keys found in their dimensions); a failing table is never committed and
the load stops.  Each commit carries a fingerprint of the source files and
parameters it was built from, so a rerun skips tables that are already
complete and a restarted load writes only what is missing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..operators.keys import max_key, number_rows
from ..operators.scd2 import merge_snapshot
from ..sources.tables import SOURCE_NAMES, Sources
from ..sources.warehouse import CheckFailed, Warehouse
from . import dimensions as dims
from .calendar import DEFAULT_END, DEFAULT_START, calendar_dimension
from .inventory import MONTH, inventory_rows, key_inventory_facts, refresh_inventory
from .sales import (
    classify_order_lines, classify_staged_lines, extract_orders_since, high_water_mark, rejected_lines, sales_facts,
    staged_sales_facts, tasks_for,
)
from .star import STAR_TABLES

# Surrogate key, required columns and dimension references checked before each commit.
TABLE_RULES = {
    "dim_date": ("date_key", ["full_date", "year", "month", "month_name", "week", "day_of_week"], []),
    "dim_product": ("product_key", ["product_id", "product_name", "category_name", "unit_price", "effective_date",
                                    "expiry_date", "is_current", "version"], []),
    "dim_customer": ("customer_key", ["customer_id", "first_name", "last_name", "effective_date", "expiry_date",
                                      "is_current", "version"], []),
    "dim_employee": ("employee_key", ["employee_id", "first_name", "last_name", "hire_date", "effective_date",
                                      "expiry_date", "is_current", "version"],
                     [("supervisor_key", "dim_employee", "employee_key")]),
    "dim_store": ("store_key", ["store_id", "store_name", "effective_date", "expiry_date", "is_current", "version"],
                  [("manager_key", "dim_employee", "employee_key")]),
    "fact_sales": ("sales_key", ["order_id", "quantity", "unit_price", "discount_amount", "sales_amount",
                                 "profit_amount", "transaction_time"],
                   [("date_key", "dim_date", "date_key"), ("product_key", "dim_product", "product_key"),
                    ("customer_key", "dim_customer", "customer_key"),
                    ("employee_key", "dim_employee", "employee_key"), ("store_key", "dim_store", "store_key")]),
    "fact_inventory": ("inventory_key", ["quantity_on_hand", "quantity_received", "quantity_sold",
                                         "quantity_on_order", "stock_value"],
                       [("date_key", "dim_date", "date_key"), ("product_key", "dim_product", "product_key"),
                        ("store_key", "dim_store", "store_key")]),
}
QUARANTINE_TABLE = "quarantine_sales_lines"
# Part of every table's fingerprint: raise it when a load rule changes, so that loaded tables are rebuilt.
LOAD_RULES_VERSION = 2
STAGING_TABLES = ("stg_orders", "stg_order_items")
# Rows that a load reads more than once wait on disk, which leaves the memory to its sorts.
KEPT = StorageLevel.DISK_ONLY


def table_check(wh: Warehouse, name: str) -> Callable[[DataFrame], int]:
    """The pre-commit check of ``name``; returns the row count it saw.

    One aggregate checks the required columns and one, over the key column alone,
    its uniqueness; each dimension reference is checked from its one column.
    """
    key, required, refs = TABLE_RULES[name]

    def check(written: DataFrame) -> int:
        stats = written.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required],
        ).first()
        if stats["null_keys"] or not written.groupBy(key).count().where("count > 1").isEmpty():
            raise CheckFailed(f"{name}: surrogate key {key} is not unique and present")
        nulls = [c for c in required if stats[f"null_{c}"]]
        if nulls:
            raise CheckFailed(f"{name}: NULL in required columns {nulls}")
        if refs:
            # Every reference as (position, key) pairs; repeats collapse before the shuffle.
            used = reduce(DataFrame.unionByName, [
                written.where(F.col(col).isNotNull()).select(F.lit(i).alias("ref"), F.col(col).cast("long").alias("key"))
                for i, (col, _, _) in enumerate(refs)]).distinct()
            held = reduce(DataFrame.unionByName, [
                (written if dim == name else wh.read(dim))
                .select(F.lit(i).alias("ref"), F.col(dim_key).cast("long").alias("key"))
                for i, (_, dim, dim_key) in enumerate(refs)])
            missing = used.join(held, ["ref", "key"], "left_anti").select("ref").distinct().collect()
            bad = sorted("{}->{}".format(*refs[r["ref"]][:2]) for r in missing)
            if bad:
                raise CheckFailed(f"{name}: keys missing from their dimension: {bad}")
        return int(stats["rows"])

    return check


def source_fingerprint(src: Sources, extra: dict | None = None) -> str:
    """Fingerprint of every source file's path, size and modification time, plus parameters.

    The file listing comes from the file index only (no data is read) and is
    reduced on the executors to one row: an order-independent XOR of per-file
    hashes, the file count and the total size.
    """
    paths = [src.path(t) for t in SOURCE_NAMES]
    listing = src.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    summary = listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"),
    ).first()
    payload = json.dumps({"files": [summary["h"], summary["n"], summary["bytes"]], "extra": extra or {}},
                         sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()


def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent table writes as concurrent Spark jobs; re-raise the first failure.

    Each task submits its own jobs, so small tables share the cluster instead
    of queueing behind each other.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def table_fingerprints(src: Sources, start: dt.date = DEFAULT_START,
                       end: dt.date = DEFAULT_END) -> Callable[[str], str]:
    """The fingerprint each table of a full load carries: sources, parameters, engine and table name."""
    base = source_fingerprint(src, {"start": str(start), "end": str(end), "rules": LOAD_RULES_VERSION})
    return lambda name: hashlib.sha256(f"{base}:{name}".encode()).hexdigest()


def load_dimensions(spark: SparkSession, src: Sources, wh: Warehouse, start: dt.date = DEFAULT_START,
                    end: dt.date = DEFAULT_END, fp: Callable[[str], str] | None = None) -> None:
    """Write the calendar and the four dimensions that are missing or stale.

    Independent dimensions are written as concurrent jobs; the store
    dimension follows the employee dimension, whose keys it resolves.
    """
    fp = fp or table_fingerprints(src, start, end)
    builders: dict[str, Callable[[], DataFrame]] = {
        "dim_date": lambda: calendar_dimension(spark, start, end),
        "dim_product": lambda: dims.product_dimension(src),
        "dim_customer": lambda: dims.customer_dimension(src),
        "dim_employee": lambda: dims.employee_dimension(src),
        "dim_store": lambda: dims.with_manager_keys(dims.store_versions(src), wh.read("dim_employee")),
    }

    def write_dimension(name: str) -> Callable[[], object]:
        return lambda: wh.write(name, builders[name](), fingerprint=fp(name), check=table_check(wh, name))

    def stale(names) -> list[str]:
        return [n for n in names if wh.fingerprint(n) != fp(n)]

    run_concurrently({n: write_dimension(n) for n in stale(["dim_date", "dim_product", "dim_customer", "dim_employee"])})
    run_concurrently({n: write_dimension(n) for n in stale(["dim_store"])})


def run_full_load(spark: SparkSession, src: Sources, wh: Warehouse, start: dt.date = DEFAULT_START,
                  end: dt.date = DEFAULT_END) -> DataFrame:
    """Load calendar, dimensions, sales facts and inventory facts, in that order.

    Tables already committed from the same sources and parameters are kept
    as they are; the rest are built from the committed tables before them,
    so a restart after a failure ends with the tables of one uninterrupted
    run.  Rejected sales lines go to a quarantine table with their reason.
    Returns ``table_name, row_count`` per star table.
    """
    fp = table_fingerprints(src, start, end)
    load_dimensions(spark, src, wh, start, end, fp)

    def load_sales() -> None:
        classified = classify_order_lines(src.order_headers, src.order_details, wh.read("dim_date"),
                                          wh.read("dim_product"), wh.read("dim_customer"), wh.read("dim_employee"),
                                          wh.read("dim_store"), tasks=tasks_for(src.order_details))
        classified = classified.persist(KEPT)  # classified once, read twice (facts and quarantine)
        wh.write(QUARANTINE_TABLE, rejected_lines(classified), fingerprint=fp("fact_sales"))
        wh.write("fact_sales", sales_facts(classified), fingerprint=fp("fact_sales"),
                 check=table_check(wh, "fact_sales"))
        classified.unpersist()

    def load_inventory() -> None:
        days = inventory_rows(src.inventory_transactions, wh.read("dim_date"), wh.read("dim_product"),
                              wh.read("dim_store")).persist(KEPT)
        wh.write("fact_inventory", key_inventory_facts(days), fingerprint=fp("fact_inventory"), partition_by=[MONTH],
                 check=table_check(wh, "fact_inventory"))
        days.unpersist()

    loads = {"fact_sales": load_sales, "fact_inventory": load_inventory}
    run_concurrently({n: loads[n] for n in loads if wh.fingerprint(n) != fp(n)})
    return table_counts(spark, wh, STAR_TABLES)


def table_counts(spark: SparkSession, wh: Warehouse, names) -> DataFrame:
    """``table_name, row_count`` from the registry's commit records."""
    rows = [(n, wh.row_count(n)) for n in names if wh.has(n)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# -------------------------------------------------------------- incremental

def clear_staging(wh: Warehouse, stg_orders_like: DataFrame, stg_items_like: DataFrame) -> None:
    """Empty both staging tables by committing empty versions."""
    wh.write("stg_orders", stg_orders_like.limit(0))
    wh.write("stg_order_items", stg_items_like.limit(0))


def stage_orders(src: Sources, wh: Warehouse) -> DataFrame:
    """Clear staging, then stage orders since the high-water mark and their lines.

    The mark is the latest loaded sales day (1900-01-01 when nothing is
    loaded); the boundary day is staged again and its loaded orders are
    later skipped by the per-order guard.  Returns the staged orders.
    """
    mark = high_water_mark(wh.read_or("fact_sales"))
    stg_orders, stg_items = extract_orders_since(src.order_headers, src.order_details, mark)
    clear_staging(wh, stg_orders, stg_items)
    staged = wh.write("stg_orders", stg_orders)
    wh.write("stg_order_items", stg_items)
    return staged


def merge_customer_feed(src: Sources, wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Merge the feed extract of ``as_of`` into ``dim_customer`` unless it is already merged."""
    dim = wh.read("dim_customer")
    merged_through = dim.agg(F.max("effective_date")).first()[0]
    if merged_through is not None and merged_through >= as_of:
        return dim
    snapshot = dims.customer_feed_snapshots(src.customer_feed.where(F.col("extract_date") == F.lit(as_of)))
    return wh.write("dim_customer", merge_snapshot(dim, snapshot, dims.CUSTOMER_FEED, as_of))


def quarantine(wh: Warehouse, rejected: DataFrame) -> None:
    """Append rejected lines that the quarantine does not hold yet, so a rerun adds nothing."""
    held = wh.read_or(QUARANTINE_TABLE)
    wh.write(QUARANTINE_TABLE, rejected if held is None else rejected.select(*held.columns).subtract(held), action="append")


def append_staged_facts(wh: Warehouse) -> DataFrame:
    """Append facts for staged orders that have none yet; returns the new fact table."""
    existing = wh.read_or("fact_sales")
    classified = classify_staged_lines(wh.read("stg_orders"), wh.read("stg_order_items"), wh.read("dim_date"),
                                       wh.read("dim_product"), wh.read("dim_customer"),
                                       loaded_orders=existing)
    start = max_key(existing, "sales_key") if existing is not None else 0
    quarantine(wh, classified.where(F.col("reason").isNotNull()).select(
        "order_id", "product_id", "unit_price", "quantity", F.lit(None).cast("decimal(4,2)").alias("discount"), "reason"))
    return wh.write("fact_sales", staged_sales_facts(classified, start),
                    action="append" if existing is not None else "replace")


def run_incremental_load(src: Sources, wh: Warehouse, feed_as_of: dt.date) -> DataFrame:
    """Stage since the mark, merge the customer feed, append staged facts, clear staging."""
    staged = stage_orders(src, wh)
    merge_customer_feed(src, wh, feed_as_of)
    facts = append_staged_facts(wh)
    clear_staging(wh, staged, wh.read("stg_order_items"))
    return facts


def append_sales_facts(src: Sources, wh: Warehouse, by_month: bool = False) -> DataFrame:
    """Append facts for every order without facts yet, keyed after the highest key.

    ``by_month`` writes them partitioned by month of the order day and clustered by date
    and product, without an unpartitioned copy before.
    """
    existing = wh.read_or("fact_sales")
    classified = classify_order_lines(src.order_headers, src.order_details, wh.read("dim_date"),
                                      wh.read("dim_product"), wh.read("dim_customer"), wh.read("dim_employee"),
                                      wh.read("dim_store"), loaded_orders=existing,
                                      tasks=tasks_for(src.order_details))
    start = max_key(existing, "sales_key") if existing is not None else 0
    classified = classified.persist(KEPT)  # classified once, read twice (quarantine and facts)
    try:
        quarantine(wh, rejected_lines(classified).where(F.col("reason") == "bad_amount"))
        facts, layout = sales_facts(classified, start), {}
        if by_month:
            facts = facts.withColumn(MONTH, year_month(F.to_date("transaction_time")))
            layout = {"partition_by": [MONTH], "sort_within": ["date_key", "product_key"]}
        return wh.write("fact_sales", facts, action="append" if existing is not None else "replace", **layout)
    finally:
        classified.unpersist()


def refresh_inventory_since(src: Sources, wh: Warehouse, changed_since: dt.date) -> DataFrame:
    """Recompute the inventory days touched by movements entered on or after ``changed_since``.

    Only the months those days fall in are rewritten (a partition-level
    commit); untouched rows keep their values and keys, recomputed rows keep
    their keys.  A rerun recomputes the same rows to the same values.
    """
    existing = wh.read("fact_inventory")
    txns = src.inventory_transactions
    changed = txns.where(F.col("created_at") >= F.lit(dt.datetime.combine(changed_since, dt.time())))
    refreshed = refresh_inventory(existing, txns, changed, wh.read("dim_date"), wh.read("dim_product"),
                                  wh.read("dim_store"), max_key(existing, "inventory_key"))
    return wh.write("fact_inventory", refreshed, action="replace_partitions", partition_by=[MONTH])


# ---------------------------------------------------------------- seeding

def seed_star(wh: Warehouse, dimensions: dict[str, tuple[DataFrame, str, str]], facts: dict[str, DataFrame],
              calendar: DataFrame) -> DataFrame:
    """Load already-shaped rows straight into the star.

    ``dimensions`` maps a table to (rows without a surrogate key, key name,
    business key); keys continue after the table's highest key.  ``facts``
    maps a fact table to rows carrying ``full_date`` and business ids; the
    date key comes from ``calendar`` (a row whose date is missing from the
    calendar is not loaded) and each business id resolves to the current
    version just seeded.  Returns ``table_name, row_count``.
    """
    for name, (rows, key, business_key) in dimensions.items():
        existing = wh.read_or(name)
        start = max_key(existing, key) if existing is not None else 0
        keyed = number_rows(rows, key, [business_key], [F.shiftright(F.col(business_key), 12)], start)
        wh.write(name, keyed.select(key, *rows.columns), action="append" if existing is not None else "replace")
    resolved = {}
    for name, rows in facts.items():
        out = rows.join(calendar.select("full_date", "date_key"), "full_date", "inner")
        for dim_name, (_, key, business_key) in dimensions.items():
            if business_key in out.columns:
                current = wh.read(dim_name).where("is_current").select(business_key, key)
                out = out.join(current, business_key, "inner")
        resolved[name] = out
    for name, out in resolved.items():
        key = TABLE_RULES[name][0] if name in TABLE_RULES else f"{name}_key"
        ids = [business_key for _, _, business_key in dimensions.values()]
        shaped = out.drop("full_date", *[c for c in ids if c in out.columns])
        existing = wh.read_or(name)
        start = max_key(existing, key) if existing is not None else 0
        spread = F.pmod(F.xxhash64(*shaped.columns), F.lit(1024))  # a peak day is numbered by many tasks
        keyed = number_rows(shaped, key, shaped.columns, ["date_key", spread], start)
        wh.write(name, keyed.select(key, *shaped.columns), action="append" if existing is not None else "replace")
    return table_counts(wh.spark, wh, [*dimensions, *facts])
