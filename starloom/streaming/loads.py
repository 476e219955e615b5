"""Streaming loads: order deduplication, the product dimension, sales facts
and daily inventory, each fed by files arriving in a folder.

Progress lives in the query's checkpoint folder.  The streams write warehouse
tables in ``foreachBatch`` and tag each commit with the micro-batch id,
so a batch replayed after a restart finds its commit and does nothing.
None of the streams drops late rows, and none keeps state in memory.  Order
deduplication looks for the orders of a micro-batch among those already written.
Sales and inventory first add the rows of a micro-batch to a warehouse table of all
arrivals, and look there for what the new rows complete or change.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..operators.keys import max_key
from ..operators.scd2 import merge_snapshot, replay_history
from ..plans.dimensions import PRODUCT, product_snapshots
from ..plans.inventory import MONTH, changed_days, replace_rows
from ..plans.sales import LINE_COLUMNS, classify_order_lines, rejected_lines, sales_facts
from ..sources.tables import SOURCES
from ..sources.warehouse import Warehouse


def read_stream(spark: SparkSession, table: str, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A source table as a stream of Parquet files arriving in ``folder``."""
    return (spark.readStream.schema(SOURCES[table].schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _committed(wh: Warehouse, table: str, tag: str) -> bool:
    return any(c.table_name == table and c.fingerprint == tag for c in wh.commits())


# ------------------------------------------------------------- order dedup

ORDERS = "orders"


def keep_new_orders(batch: DataFrame, batch_id: int, wh: Warehouse) -> None:
    """Add the orders of a micro-batch that no earlier one brought, each once."""
    tag = f"batch={batch_id}"
    if _committed(wh, ORDERS, tag):
        return
    new = batch
    if wh.has(ORDERS):
        known = wh.read(ORDERS).select(F.col("order_id").alias("_known"))
        new = new.join(known, F.col("order_id").eqNullSafe(F.col("_known")), "left_anti")
    wh.write(ORDERS, new.dropDuplicates(["order_id"]), action="append", fingerprint=tag)


def run_order_dedup(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Stream order headers from ``folder`` into table ``orders`` of the warehouse folder ``sink``; returns the table.

    Each order is kept once, however far apart its repeated deliveries arrive.
    """
    wh = Warehouse(spark, sink)
    headers = read_stream(spark, "order_headers", folder, files_per_batch)
    _run(headers.writeStream.foreachBatch(lambda batch, i: keep_new_orders(batch, i, wh)), checkpoint)
    return wh.read(ORDERS)


# ------------------------------------------------------- product dimension

OPEN_EXTRACT = "open_product_extract"


def merge_product_batch(batch: DataFrame, categories: DataFrame, wh: Warehouse) -> None:
    """Merge every extract in a micro-batch, in date order, into ``dim_product``.

    An extract may arrive in several files and micro-batches.  The rows received of the
    latest one are kept, and each further part merges all of them into the dimension as
    it stood before that extract, so keys and versions are those of one merge.  Parts
    delivered again change nothing; an extract dated before the latest one is a
    re-delivery and is skipped.
    """
    dates = sorted(r[0] for r in batch.select("extract_date").distinct().collect())
    for as_of in dates:
        tag = f"as_of={as_of.isoformat()}"
        versions = [c for c in wh.commits() if c.table_name == "dim_product"]
        if any(c.fingerprint.startswith("as_of=") and c.fingerprint > tag for c in versions):
            continue
        part = batch.where(F.col("extract_date") == F.lit(as_of))
        received = wh.write(OPEN_EXTRACT, part, fingerprint=tag,
                            action="append" if wh.fingerprint(OPEN_EXTRACT) == tag else "replace")
        snapshot = product_snapshots(received, categories)
        before = [c.path for c in versions if c.fingerprint != tag]
        if before:
            merged = merge_snapshot(wh.spark.read.parquet(before[-1]), snapshot, PRODUCT, as_of)
        else:
            merged = replay_history(snapshot, PRODUCT)
        wh.write("dim_product", merged, fingerprint=tag)


def run_product_dimension(spark: SparkSession, folder: str, categories: DataFrame, wh: Warehouse,
                          checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Apply product extracts arriving in ``folder`` to ``dim_product``; returns the dimension."""
    stream = read_stream(spark, "products", folder, files_per_batch)
    _run(stream.writeStream.foreachBatch(lambda batch, _: merge_product_batch(batch, categories, wh)), checkpoint)
    return wh.read("dim_product")


# --------------------------------------------------------------- arrivals

ARRIVED_IN = "arrived_in"


def keep_arrivals(batch: DataFrame, batch_id: int, table: str, wh: Warehouse) -> DataFrame:
    """Add a micro-batch to the warehouse table of all arrivals, once; returns that table.

    ``arrived_in`` is the micro-batch that a row came with.
    """
    tag = f"batch={batch_id}"
    if not _committed(wh, table, tag):
        wh.write(table, batch.withColumn(ARRIVED_IN, F.lit(batch_id).cast("long")), action="append", fingerprint=tag)
    return wh.read(table)


# ------------------------------------------------------------ sales facts

ARRIVED_SALES = "arrived_sales"
HEADER_COLUMNS = ["order_id", "customer_id", "employee_id", "store_id", "order_date"]


def headers_and_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Both feeds as one, told apart by ``is_header``."""
    return headers.select(*HEADER_COLUMNS, F.lit(True).alias("is_header")).unionByName(
        lines.select(*LINE_COLUMNS, F.lit(False).alias("is_header")), allowMissingColumns=True)


def completed_lines(arrived: DataFrame, batch_id: int) -> DataFrame:
    """Each distinct line whose header is here too, if the later of the two first came with this micro-batch."""
    new = arrived.where(F.col(ARRIVED_IN) == batch_id).select("order_id").distinct()
    touched = arrived.join(new, "order_id", "left_semi")
    headers = touched.where("is_header").groupBy("order_id").agg(
        F.min(F.struct(ARRIVED_IN, *HEADER_COLUMNS[1:])).alias("header"))
    lines = touched.where(~F.col("is_header")).groupBy(*LINE_COLUMNS).agg(F.min(ARRIVED_IN).alias("line_in"))
    return (
        lines.join(headers, "order_id").where(F.greatest("line_in", f"header.{ARRIVED_IN}") == batch_id)
        .select(*LINE_COLUMNS, *[f"header.{c}" for c in HEADER_COLUMNS[1:]])
    )


def load_sales_batch(batch: DataFrame, batch_id: int, dimensions: dict[str, DataFrame], wh: Warehouse) -> None:
    tag = f"batch={batch_id}"
    if _committed(wh, "fact_sales", tag):
        return
    complete = completed_lines(keep_arrivals(batch, batch_id, ARRIVED_SALES, wh), batch_id)
    complete = complete.persist(StorageLevel.MEMORY_AND_DISK)
    classified = classify_order_lines(complete.select(*HEADER_COLUMNS), complete.select(*LINE_COLUMNS),
                                      dimensions["dim_date"], dimensions["dim_product"], dimensions["dim_customer"],
                                      dimensions["dim_employee"], dimensions["dim_store"])
    # Classified once, read twice (quarantine and facts).
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not _committed(wh, "quarantine_sales_lines", tag):
            wh.write("quarantine_sales_lines", rejected_lines(classified), action="append", fingerprint=tag)
        start = max_key(wh.read("fact_sales"), "sales_key") if wh.has("fact_sales") else 0
        wh.write("fact_sales", sales_facts(classified, start_after=start), action="append", fingerprint=tag)
    finally:
        classified.unpersist()
        complete.unpersist()


def run_sales_facts(spark: SparkSession, headers_folder: str, lines_folder: str, dimensions: dict[str, DataFrame],
                    wh: Warehouse, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Stream headers and lines, in either arrival order, into ``fact_sales`` with fixed dimensions; returns the facts."""
    arriving = headers_and_lines(read_stream(spark, "order_headers", headers_folder, files_per_batch),
                                 read_stream(spark, "order_details", lines_folder, files_per_batch))
    _run(arriving.writeStream.foreachBatch(lambda batch, i: load_sales_batch(batch, i, dimensions, wh)), checkpoint)
    return wh.read("fact_sales")


# -------------------------------------------------------- daily inventory

ARRIVED_MOVEMENTS = "arrived_movements"


def upsert_inventory_batch(batch: DataFrame, batch_id: int, dimensions: dict[str, DataFrame], wh: Warehouse) -> None:
    """Replace the rows of the days that this micro-batch has movements of; repeated movements count once."""
    tag = f"batch={batch_id}"
    if _committed(wh, "fact_inventory", tag):
        return
    arrived = keep_arrivals(batch, batch_id, ARRIVED_MOVEMENTS, wh).withColumn(
        MONTH, year_month(F.to_date("transaction_date")))
    changed = arrived.where(F.col(ARRIVED_IN) == batch_id)
    # Only the months this batch touches are read and rewritten.
    months = [r[0] for r in changed.select(MONTH).distinct().collect()]
    rows = changed_days(arrived.where(F.col(MONTH).isin(months)), changed, dimensions["dim_date"],
                        dimensions["dim_product"], dimensions["dim_store"]).persist(StorageLevel.MEMORY_AND_DISK)
    existing = wh.read_or("fact_inventory")
    start = 0 if existing is None else max_key(existing, "inventory_key")
    try:
        wh.write("fact_inventory", replace_rows(existing, rows, start), action="replace_partitions",
                 partition_by=[MONTH], fingerprint=tag)
    finally:
        rows.unpersist()


def run_daily_inventory(spark: SparkSession, folder: str, dimensions: dict[str, DataFrame], wh: Warehouse,
                        checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain ``fact_inventory`` from movements arriving in ``folder``; late rows update old days."""
    movements = read_stream(spark, "inventory_transactions", folder, files_per_batch)
    _run(movements.writeStream.foreachBatch(lambda batch, i: upsert_inventory_batch(batch, i, dimensions, wh)), checkpoint)
    return wh.read("fact_inventory").drop(MONTH)
