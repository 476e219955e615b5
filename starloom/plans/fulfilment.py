"""Order fulfilment: one fact per order that follows it from order to shipment.

The row of an order is filled in as the order moves on, so later loads update it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..operators.joins import current_rows, lookup_join
from ..sources.tables import Sources
from ..sources.warehouse import Warehouse
from .sales import SALES_PARTS, distinct_lines
from .sqltext import with_parts

FACT = "fact_order_fulfilment"
MONTH = "year_month"
COLUMNS = ["order_id", "order_date_key", "required_date_key", "shipped_date_key", "customer_key", "store_key",
           "status", "line_count", "days_to_ship", "days_late"]
MILESTONES = ("order", "required", "shipped")


def tidy_status(status: Column) -> Column:
    """Without surrounding spaces, with a capital first letter and small others."""
    bare = F.trim(status)
    return F.concat(F.upper(F.substring(bare, 1, 1)), F.lower(F.substring(bare, 2, 1_000_000)))


def fulfilment_facts(order_headers: DataFrame, order_details: DataFrame, calendar: DataFrame, customer_dim: DataFrame,
                     store_dim: DataFrame) -> DataFrame:
    """Orders of the calendar with a date key per milestone, delays in days and the month they are stored under.

    Unknown customers and stores keep their order, with a null key.
    """
    orders = order_headers.select("order_id", "customer_id", "store_id", "status",
                                  *[F.to_date(f"{m}_date").alias(f"{m}_day") for m in MILESTONES]).distinct()
    for m in MILESTONES:
        # One row per day: small enough for Spark to broadcast by its size.
        days = calendar.select(F.col("full_date").alias(f"{m}_day"), F.col("date_key").alias(f"{m}_date_key"))
        orders = orders.join(days, f"{m}_day", "inner" if m == "order" else "left")
    orders = lookup_join(orders, current_rows(customer_dim, "customer_id", "customer_key"), "customer_id",
                         source=order_headers)
    orders = lookup_join(orders, current_rows(store_dim, "store_id", "store_key"), "store_id", source=order_headers)
    lines = distinct_lines(order_details).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return orders.join(lines, "order_id", "left").select(
        "order_id", *[f"{m}_date_key" for m in MILESTONES], "customer_key", "store_key",
        tidy_status(F.col("status")).alias("status"), F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.datediff("shipped_day", "order_day").alias("days_to_ship"),
        F.datediff("shipped_day", "required_day").alias("days_late"), year_month("order_day").alias(MONTH))


def load_fulfilment(src: Sources, wh: Warehouse) -> DataFrame:
    """Bring the fulfilment facts of all orders in ``src`` up to date; returns the table.

    A changed order replaces its row, also when its order date moved to another month.
    Only months with a new or changed order are rewritten; a rerun writes nothing.
    """
    rows = fulfilment_facts(src.order_headers, src.order_details, wh.read("dim_date"), wh.read("dim_customer"),
                            wh.read("dim_store"))
    held = wh.read_or(FACT)
    if held is None:
        return wh.write(FACT, rows, partition_by=[MONTH]).select(*COLUMNS)
    changed = rows.subtract(held.select(*rows.columns)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replaced = held.join(changed.select("order_id"), "order_id", "left_semi")
        # One value per month.
        months = [r[0] for r in changed.select(MONTH).union(replaced.select(MONTH)).distinct().collect()]
        if months:
            kept = held.where(F.col(MONTH).isin(months)).join(changed.select("order_id"), "order_id", "left_anti")
            held = wh.write(FACT, kept.select(*rows.columns).unionByName(changed), action="replace_partitions",
                            partition_by=[MONTH], replaced=months)
    finally:
        changed.unpersist()
    return held.select(*COLUMNS)


ORDER_FULFILMENT_SQL = with_parts(SALES_PARTS, """
SELECT h.order_id, o.date_key AS order_date_key, r.date_key AS required_date_key, s.date_key AS shipped_date_key,
       c.customer_key, t.store_key,
       upper(left(trim(h.status), 1)) || lower(substr(trim(h.status), 2)) AS status,
       coalesce(l.n, 0) AS line_count,
       CAST(CAST(h.shipped_date AS DATE) - CAST(h.order_date AS DATE) AS INTEGER) AS days_to_ship,
       CAST(CAST(h.shipped_date AS DATE) - CAST(h.required_date AS DATE) AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM order_headers) AS h
JOIN calendar_dimension AS o ON o.full_date = CAST(h.order_date AS DATE)
LEFT JOIN calendar_dimension AS r ON r.full_date = CAST(h.required_date AS DATE)
LEFT JOIN calendar_dimension AS s ON s.full_date = CAST(h.shipped_date AS DATE)
LEFT JOIN customer_dimension AS c ON c.customer_id = h.customer_id AND c.is_current
LEFT JOIN store_dimension AS t ON t.store_id = h.store_id AND t.is_current
LEFT JOIN (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_details) AS d GROUP BY order_id) AS l
  ON l.order_id = h.order_id
""")
