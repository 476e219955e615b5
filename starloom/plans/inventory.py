"""Daily inventory facts and stock balances.

A fact row is one day, product and store with movements: the day's net
movement (``quantity_on_hand``, not a balance), the received and sold
quantities and the net valued at the product's current price.  Movement
types compare exactly: only ``'IN'`` adds stock and only ``'OUT'`` counts
as sold, so every other spelling or type lowers stock.

Movements are pre-aggregated to (day, product id, store id) before any
lookup, so the dimension joins see one row per group instead of every
movement, and a hot product or store collapses map-side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..functions.money import store_money
from ..operators.joins import current_rows, lookup_join
from ..operators.keys import id_bucket, number_rows
from ..sources.warehouse import Warehouse
from .calendar import CALENDAR_SQL
from .dimensions import PRODUCT_PARTS, STORE_PARTS
from .sales import calendar_lookup
from .sqltext import with_parts

FACT_INVENTORY_COLUMNS = ["inventory_key", "date_key", "product_key", "store_key", "quantity_on_hand",
                          "quantity_received", "quantity_sold", "quantity_on_order", "stock_value"]
GROUP = ["_day", "product_id", "store_id"]
# The stored table is partitioned by the month of its day, so a refresh rewrites only the
# months its movements touch.
MONTH = "year_month"
# Rows are numbered by day and range of 2**12 products, each with all its stores: few ranges beside
# the rows, since every range is counted and joined back.
INVENTORY_BUCKET_BITS = 12


def distinct_movements(txns: DataFrame) -> DataFrame:
    """Every movement once, with its ``_day``.

    Copies meet where the movements of one day, product and store do, so that the
    daily totals need no further shuffle.
    """
    movements = txns.select("transaction_id", "store_id", "product_id", "transaction_type", "quantity",
                            "transaction_date", "created_at", F.to_date("transaction_date").alias("_day"))
    return movements.repartition(*GROUP).distinct()


def daily_movements(movements: DataFrame) -> DataFrame:
    """Net, received and sold quantity per day, product id and store id."""
    q, t = F.col("quantity"), F.col("transaction_type")
    return (
        movements.where(F.col("transaction_date").isNotNull())
        .groupBy(*GROUP)
        .agg(
            F.sum(F.when(t == "IN", q).otherwise(-q)).alias("_net"),
            F.sum(F.when(t == "IN", q).otherwise(0)).alias("_in"),
            F.sum(F.when(t == "OUT", q).otherwise(0)).alias("_out"),
        )
    )


def daily_inventory_rows(daily: DataFrame, calendar: DataFrame, product_dim: DataFrame,
                         store_dim: DataFrame) -> DataFrame:
    """Resolve keys of pre-aggregated days and value the net at the current price.

    Days outside the calendar and products or stores without a current row
    drop out (inner lookups).
    """
    rows = daily.join(calendar_lookup(calendar), "_day", "inner")
    rows = lookup_join(rows, current_rows(product_dim, "product_id", "product_key", "unit_price"), "product_id",
                       "inner", source=daily)
    rows = lookup_join(rows, current_rows(store_dim, "store_id", "store_key"), "store_id", "inner", source=daily)
    return rows.select(
        *GROUP, "date_key", "product_key", "store_key",
        year_month("_day").alias(MONTH),
        F.col("_net").cast("int").alias("quantity_on_hand"),
        F.col("_in").cast("int").alias("quantity_received"),
        F.col("_out").cast("int").alias("quantity_sold"),
        F.lit(0).alias("quantity_on_order"),
        store_money(F.col("_net") * F.col("unit_price")).alias("stock_value"),
    )


def _columns(df: DataFrame) -> list[str]:
    return FACT_INVENTORY_COLUMNS + ([MONTH] if MONTH in df.columns else [])


def inventory_ranges() -> list:
    """The ranges in which inventory rows are numbered: a day and neighbouring products."""
    return ["date_key", id_bucket("product_key", INVENTORY_BUCKET_BITS)]


def key_inventory_facts(rows: DataFrame, start_after=0) -> DataFrame:
    keyed = number_rows(rows, "inventory_key", ["date_key", "product_key", "store_key"], inventory_ranges(),
                        start_after)
    return keyed.select(*_columns(rows))


def inventory_rows(txns: DataFrame, calendar: DataFrame, product_dim: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Daily inventory facts without their own key; numbering them reads them twice."""
    return daily_inventory_rows(daily_movements(distinct_movements(txns)), calendar, product_dim, store_dim)


def inventory_facts(txns: DataFrame, calendar: DataFrame, product_dim: DataFrame, store_dim: DataFrame,
                    start_after=0, with_month: bool = False) -> DataFrame:
    """Daily inventory facts; ``with_month`` keeps the ``year_month`` layout column."""
    facts = key_inventory_facts(inventory_rows(txns, calendar, product_dim, store_dim), start_after)
    return facts if with_month else facts.drop(MONTH)


def refresh_inventory(existing: DataFrame, txns: DataFrame, changed_movements: DataFrame, calendar: DataFrame,
                      product_dim: DataFrame, store_dim: DataFrame, start_after: int) -> DataFrame:
    """The new content of every month touched by ``changed_movements``.

    Every (day, product, store) group with a changed movement is recomputed
    from all movements and replaces its old row, keeping the old row's
    ``inventory_key``; a new group is keyed after ``start_after``.  The
    result holds every row of the touched months (untouched rows unchanged,
    keys included) and nothing else, ready to replace those partitions of a
    table partitioned by ``year_month``.
    """
    recomputed = changed_days(txns, changed_movements, calendar, product_dim, store_dim)
    return replace_rows(existing, recomputed, start_after)


def changed_days(txns: DataFrame, changed_movements: DataFrame, calendar: DataFrame, product_dim: DataFrame,
                 store_dim: DataFrame) -> DataFrame:
    """Rows of the (day, product, store) groups with a changed movement, each from all its movements in ``txns``."""
    touched = (
        changed_movements.where(F.col("transaction_date").isNotNull())
        .select(F.to_date("transaction_date").alias("_day"), "product_id", "store_id").distinct()
    )
    movements = distinct_movements(txns).join(touched, GROUP, "left_semi")
    return daily_inventory_rows(daily_movements(movements), calendar, product_dim, store_dim)


def replace_rows(existing: DataFrame | None, recomputed: DataFrame, start_after: int) -> DataFrame:
    """Upsert recomputed (day, product, store) rows into the months they fall in.

    A recomputed row replaces the row with the same three keys and keeps its
    ``inventory_key``; a new row is keyed after ``start_after``.  Returns the
    full new content of the touched months only.  The touched months are
    one value each, so they are listed on the driver and reach the scan of
    ``existing`` as a partition filter.
    """
    if existing is None:
        return key_inventory_facts(recomputed, start_after)
    months = [r[0] for r in recomputed.select(MONTH).distinct().collect()]
    current = existing.where(F.col(MONTH).isin(months))
    triple = ["date_key", "product_key", "store_key"]
    cols = FACT_INVENTORY_COLUMNS + [MONTH]
    carried = recomputed.join(current.select(*triple, "inventory_key"), triple, "left")
    kept = current.join(recomputed.select(*triple), triple, "left_anti").select(*cols)
    reused = carried.where(F.col("inventory_key").isNotNull()).select(*cols)
    fresh = key_inventory_facts(carried.where(F.col("inventory_key").isNull()).drop("inventory_key"), start_after)
    return kept.unionByName(reused).unionByName(fresh)


def stock_balances(fact_inventory: DataFrame, calendar: DataFrame, product_dim: DataFrame,
                   store_dim: DataFrame) -> DataFrame:
    """Running stock balance per product id and store id over days with movement.

    Balances follow business ids, since surrogate keys change between
    versions.  Each window partition holds at most one row per calendar day,
    so even the busiest product and store pair is bounded.
    """
    daily = (
        fact_inventory.join(calendar.select("date_key", "full_date"), "date_key")
        .join(product_dim.select("product_key", "product_id"), "product_key")
        .join(store_dim.select("store_key", "store_id"), "store_key")
        .groupBy("product_id", "store_id", "full_date")
        .agg(F.sum("quantity_on_hand").cast("long").alias("quantity_on_hand"))
    )
    running = Window.partitionBy("product_id", "store_id").orderBy("full_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("balance", F.sum("quantity_on_hand").over(running).cast("long"))


def negative_stock(balances: DataFrame) -> DataFrame:
    """Product and store pairs whose balance fell below zero: first day, days and low point."""
    neg = balances.where(F.col("balance") < 0)
    return neg.groupBy("product_id", "store_id").agg(
        F.min("full_date").alias("first_negative_date"),
        F.count(F.lit(1)).alias("negative_days"),
        F.min("balance").alias("lowest_balance"),
    )


def open_quantities(facts: DataFrame, purchase_orders: DataFrame, calendar: DataFrame, product_dim: DataFrame,
                    store_dim: DataFrame) -> DataFrame:
    """``facts`` with ``quantity_on_order``: what was ordered up to their day and had not arrived by then.

    An order adds its quantity on the day it is placed and takes it away on the day it
    arrives; one that arrives no later than that is never open.  Both are summed per
    day, product and store, so a running total over days replaces a range join, and
    the busiest pair has at most a few rows per day.
    """
    pair = ["product_id", "store_id"]
    orders = purchase_orders.distinct().where(
        F.col("product_id").isNotNull() & F.col("store_id").isNotNull()
        & (F.col("received_date").isNull() | (F.col("received_date") > F.col("order_date"))))
    steps = F.explode(F.array(F.struct(F.col("order_date").alias("day"), F.col("quantity").alias("step")),
                              F.struct(F.col("received_date").alias("day"), (-F.col("quantity")).alias("step"))))
    changes = (
        orders.select(*pair, steps.alias("s")).select(*pair, "s.day", "s.step").where(F.col("day").isNotNull())
        .groupBy(*pair, "day").agg(F.sum("step").alias("step"))
    )
    days = (
        facts.select("inventory_key", "date_key", "product_key", "store_key")
        .join(calendar.select("date_key", F.col("full_date").alias("day")), "date_key")
        .join(product_dim.select("product_key", "product_id"), "product_key")
        .join(store_dim.select("store_key", "store_id"), "store_key")
        .select(*pair, "day", F.lit(0).cast("long").alias("step"), "inventory_key")
    )
    upto = Window.partitionBy(*pair).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    on_order = (
        days.unionByName(changes.withColumn("inventory_key", F.lit(None).cast("long")))
        .withColumn("quantity_on_order", F.sum("step").over(upto).cast("int"))
        .where(F.col("inventory_key").isNotNull())
        .select("inventory_key", "quantity_on_order")
    )
    return facts.drop("quantity_on_order").join(on_order, "inventory_key").select(*facts.columns)


def refresh_on_order(wh: Warehouse, purchase_orders: DataFrame) -> DataFrame:
    """Bring ``quantity_on_order`` in ``fact_inventory`` up to date; returns the table.

    Only months in which a quantity changes are rewritten, so a rerun writes nothing.
    """
    facts = wh.read("fact_inventory")
    current = open_quantities(facts, purchase_orders, wh.read("dim_date"), wh.read("dim_product"),
                              wh.read("dim_store")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = facts.select("inventory_key", F.col("quantity_on_order").alias("_before"))
        stale = current.join(before, "inventory_key").where(~F.col("quantity_on_order").eqNullSafe(F.col("_before")))
        months = [r[0] for r in stale.select(MONTH).distinct().collect()]  # one value per month
        if not months:
            return facts
        return wh.write("fact_inventory", current.where(F.col(MONTH).isin(months)), action="replace_partitions",
                        partition_by=[MONTH])
    finally:
        current.unpersist()


# ------------------------------------------------------------ reference SQL

INVENTORY_FACTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d.date_key, p.product_key, s.store_key) AS BIGINT) AS inventory_key,
       d.date_key, p.product_key, s.store_key,
       CAST(sum(CASE WHEN m.transaction_type = 'IN' THEN m.quantity ELSE -m.quantity END) AS INTEGER)
         AS quantity_on_hand,
       CAST(sum(CASE WHEN m.transaction_type = 'IN' THEN m.quantity ELSE 0 END) AS INTEGER) AS quantity_received,
       CAST(sum(CASE WHEN m.transaction_type = 'OUT' THEN m.quantity ELSE 0 END) AS INTEGER) AS quantity_sold,
       0 AS quantity_on_order,
       CAST(round(sum(CASE WHEN m.transaction_type = 'IN' THEN m.quantity ELSE -m.quantity END) * p.unit_price, 2)
         AS DECIMAL(10,2)) AS stock_value
FROM (SELECT DISTINCT * FROM inventory_transactions) AS m
JOIN calendar_dimension AS d ON d.full_date = CAST(m.transaction_date AS DATE)
JOIN product_dimension AS p ON p.product_id = m.product_id AND p.is_current
JOIN store_dimension AS s ON s.store_id = m.store_id AND s.is_current
GROUP BY d.date_key, p.product_key, s.store_key, p.unit_price
"""
INVENTORY_PARTS = [("calendar_dimension", CALENDAR_SQL), *PRODUCT_PARTS, *STORE_PARTS,
                   ("inventory_facts", INVENTORY_FACTS_SQL)]
INVENTORY_FACT_LOAD_SQL = with_parts(INVENTORY_PARTS, "SELECT * FROM inventory_facts")
INVENTORY_BALANCES_SQL = """
SELECT product_id, store_id, full_date, quantity_on_hand,
       CAST(sum(quantity_on_hand) OVER (PARTITION BY product_id, store_id ORDER BY full_date) AS BIGINT) AS balance
FROM (
  SELECT p.product_id, s.store_id, d.full_date, CAST(sum(f.quantity_on_hand) AS BIGINT) AS quantity_on_hand
  FROM inventory_facts AS f
  JOIN calendar_dimension AS d ON d.date_key = f.date_key
  JOIN product_dimension AS p ON p.product_key = f.product_key
  JOIN store_dimension AS s ON s.store_key = f.store_key
  GROUP BY p.product_id, s.store_id, d.full_date
) AS daily
"""
INVENTORY_BALANCE_SQL = with_parts([*INVENTORY_PARTS, ("balances", INVENTORY_BALANCES_SQL)],
                                   "SELECT * FROM balances")
NEGATIVE_STOCK_DAYS_SQL = with_parts([*INVENTORY_PARTS, ("balances", INVENTORY_BALANCES_SQL)], """
SELECT product_id, store_id, min(full_date) AS first_negative_date, count(*) AS negative_days,
       min(balance) AS lowest_balance
FROM balances WHERE balance < 0 GROUP BY product_id, store_id
""")
INVENTORY_ON_ORDER_SQL = with_parts(INVENTORY_PARTS, """
SELECT f.date_key, f.product_key, f.store_key, f.quantity_on_hand,
       CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS quantity_on_order
FROM inventory_facts AS f
JOIN calendar_dimension AS d ON d.date_key = f.date_key
JOIN product_dimension AS p ON p.product_key = f.product_key
JOIN store_dimension AS s ON s.store_key = f.store_key
LEFT JOIN (SELECT DISTINCT * FROM purchase_orders) AS o
  ON o.product_id = p.product_id AND o.store_id = s.store_id AND o.order_date <= d.full_date
 AND (o.received_date IS NULL OR o.received_date > d.full_date)
GROUP BY f.inventory_key, f.date_key, f.product_key, f.store_key, f.quantity_on_hand
""")
