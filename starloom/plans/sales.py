"""Sales facts: one row per order line, with five dimension keys and four
exact money measures.

The load resolves keys at the order level first (calendar, customer,
employee and store are properties of the order header, a third of the
line count), then joins the order lines once on ``order_id`` and resolves
the product.  Every distinct line is classified in the same pass: either
it loads, or it carries the first reason it cannot.  Loaded lines and
rejected lines therefore always add up to the distinct input lines.

Facts bind to the dimension version that is current at load time.  Orders
that already have facts are skipped as a whole (the per-order guard), so
a rerun adds nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import dec, store_money
from ..operators.joins import current_rows, lookup_join
from ..operators.keys import id_bucket, number_rows, number_rows_in_groups
from .calendar import CALENDAR_SQL
from .dimensions import CUSTOMER_FEED_PARTS, DIMENSION_PARTS, PRODUCT_PARTS
from .sqltext import with_parts

FACT_SALES_COLUMNS = [
    "sales_key", "date_key", "product_key", "customer_key", "employee_key", "store_key", "order_id",
    "quantity", "unit_price", "discount_amount", "sales_amount", "cost_amount", "profit_amount",
    "transaction_time",
]
LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]

# Reasons a line does not load, in the order they are tested.
REJECT_REASONS = ("no_order", "outside_calendar", "unknown_product", "unknown_customer", "unknown_employee",
                  "unknown_store", "bad_amount")

COST_RATE = "0.7"      # cost is 70% of the gross amount
PROFIT_MARGIN = "0.3"  # profit is 30% of the discounted amount
STAGED_PROFIT_MARGIN = "0.2"  # staged loads take a flat 20% profit on the gross amount

NO_HIGH_WATER_MARK = dt.date(1900, 1, 1)
# Lines are partitioned by (order id, range of 2**10 order ids): deduplication, the order
# join and the key numbering all reuse that one partitioning.
ORDER_BUCKET_BITS = 10
LINES_PER_TASK = 1_000_000  # so many fit the memory of a task while they are sorted


def distinct_lines(order_details: DataFrame) -> DataFrame:
    return order_details.select(*LINE_COLUMNS).distinct()


def order_columns(order_headers: DataFrame) -> DataFrame:
    return order_headers.select("order_id", "customer_id", "employee_id", "store_id", "order_date")


def distinct_headers(order_headers: DataFrame) -> DataFrame:
    return order_columns(order_headers).distinct()


def sorted_distinct(rows: DataFrame, order: list[str]) -> DataFrame:
    """Every row of ``rows`` once, sorted by ``order`` inside its partition.

    ``rows`` must be partitioned by columns of ``order``.  Copies lie side by side after
    the sort, which the joins after it need anyway, so no table of all rows is held in memory.
    """
    columns = [*order, *[c for c in rows.columns if c not in order]]
    nth = F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(1)))
    return rows.withColumn("_nth", nth).where(F.col("_nth") == 1).drop("_nth")


def tasks_for(order_details: DataFrame) -> int:
    """How many tasks share the lines of a stored table: the session's setting, or more for a large table."""
    configured = int(order_details.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, -(-order_details.count() // LINES_PER_TASK))


def calendar_lookup(calendar: DataFrame) -> DataFrame:
    """Day to ``date_key``.

    The calendar has one row per day of its range, so Spark's size estimate
    (exact for a generated range, file sizes for a stored calendar) keeps it
    under the broadcast threshold without a hint.
    """
    return calendar.select(F.col("full_date").alias("_day"), "date_key")


def sales_measures(unit_price, quantity, discount) -> dict:
    """The four stored amounts, each exact and rounded once; NULL on overflow."""
    gross = unit_price * quantity
    net = gross * (dec(1) - discount)
    return {
        "discount_amount": store_money(gross * discount),
        "sales_amount": store_money(net),
        "cost_amount": store_money(gross * dec(COST_RATE)),
        "profit_amount": store_money(net * dec(PROFIT_MARGIN)),
    }


def order_bucket() -> F.Column:
    return id_bucket("order_id", ORDER_BUCKET_BITS)


def classify_order_lines(order_headers: DataFrame, order_details: DataFrame, calendar: DataFrame,
                         product_dim: DataFrame, customer_dim: DataFrame, employee_dim: DataFrame,
                         store_dim: DataFrame, loaded_orders: DataFrame | None = None,
                         tasks: int | None = None) -> DataFrame:
    """Every distinct order line with its keys, measures and ``reason``.

    ``reason`` is NULL for a loadable line, else the first of
    :data:`REJECT_REASONS` that applies.  Lines of orders listed in
    ``loaded_orders`` (one ``order_id`` column) are left out entirely.

    Plan shape: the product lookup runs first on the raw lines (a broadcast
    when the current products are few, else a join that spreads hot
    products, see :func:`starloom.operators.joins.lookup_join`); customers,
    employees and stores are looked up the same way on the orders.  Lines and orders are then
    hash-partitioned by (``order_id``, ``_bucket``), ``_bucket`` being a
    range of order ids; the deduplication, the order join and the key
    numbering all reuse that one partitioning, so the lines cross the
    network once after the product lookup, and orders once before theirs.
    ``tasks`` is the number of partitions (default: the session's setting); see
    :func:`tasks_for`.
    """
    keys = ["order_id", "_bucket"]  # the order first: sorts compare few rows beyond their first column

    def by_order(rows: DataFrame) -> DataFrame:
        spread = rows.withColumn("_bucket", order_bucket())
        dealt = spread.repartition(*keys) if tasks is None else spread.repartition(tasks, *keys)
        return sorted_distinct(dealt, keys)

    headers = order_columns(order_headers)
    lines = order_details.select(*LINE_COLUMNS)
    if loaded_orders is not None:
        done = loaded_orders.select("order_id").distinct()
        headers = headers.join(done, "order_id", "left_anti")
        lines = lines.join(done, "order_id", "left_anti")

    orders = by_order(headers).withColumn("_day", F.to_date("order_date")).join(calendar_lookup(calendar), "_day", "left")
    orders = lookup_join(orders, current_rows(customer_dim, "customer_id", "customer_key"), "customer_id",
                         source=order_headers)
    orders = lookup_join(orders, current_rows(employee_dim, "employee_id", "employee_key"), "employee_id",
                         source=order_headers)
    orders = lookup_join(orders, current_rows(store_dim, "store_id", "store_key"), "store_id",
                         source=order_headers)
    orders = orders.select("_bucket", "order_id", "order_date", "date_key", "customer_key", "employee_key", "store_key",
                           F.lit(True).alias("_has_order"))
    keyed_lines = by_order(
        lookup_join(lines, current_rows(product_dim, "product_id", "product_key"), "product_id", source=order_details))
    joined = keyed_lines.join(orders, keys, "left")
    m = sales_measures(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    measured = joined.withColumns(m)  # the reason reads the amounts from their columns
    bad_amount = reduce(or_, [F.col(c).isNull() for c in ("unit_price", "quantity", "discount", *m)])
    reason = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("date_key").isNull(), "outside_calendar")
        .when(F.col("product_key").isNull(), "unknown_product")
        .when(F.col("customer_key").isNull(), "unknown_customer")
        .when(F.col("employee_key").isNull(), "unknown_employee")
        .when(F.col("store_key").isNull(), "unknown_store")
        .when(bad_amount, "bad_amount")
    )
    return measured.select(
        *LINE_COLUMNS, "date_key", "product_key", "customer_key", "employee_key", "store_key", *m,
        F.col("order_date").alias("transaction_time"),
        reason.alias("reason"),
        "_bucket",
    )


def key_sales_facts(facts: DataFrame, start_after=0) -> DataFrame:
    """Number facts after ``start_after`` in (order_id, product_id, price, quantity, discount) order.

    Facts that still carry ``_bucket`` from :func:`classify_order_lines` are
    numbered on that partitioning without another shuffle of the lines.
    """
    order = ["order_id", "product_id", "unit_price", "quantity", "discount"]
    if "_bucket" in facts.columns:
        keyed = number_rows_in_groups(facts, "sales_key", "_bucket", "order_id", order[1:], start_after)
    else:
        keyed = number_rows(facts, "sales_key", order, [order_bucket()], start_after)
    return keyed.select(*FACT_SALES_COLUMNS)


def sales_facts(classified: DataFrame, start_after=0) -> DataFrame:
    """The loadable lines of :func:`classify_order_lines`, keyed, in fact layout."""
    facts = classified.where(F.col("reason").isNull())
    return key_sales_facts(facts.select(*[c for c in FACT_SALES_COLUMNS if c != "sales_key"], "product_id",
                                        "discount", "_bucket"), start_after)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def missed_late_lines(classified: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Loadable lines of orders that already have facts, but which no fact holds.

    The per-order guard skips every order with facts, so a line added to an
    order after its load is never picked up; this lists those lines.
    ``classified`` is :func:`classify_order_lines` over the current lines
    without the guard.  Lines can agree in all that a fact keeps, for example if a
    small discount rounds away; then as many are missed as there are more lines
    than facts, those with the highest discounts.
    """
    loaded = fact_sales.select("order_id").distinct()
    match = ["order_id", "product_key", "unit_price", "quantity", "discount_amount", "sales_amount",
             "cost_amount", "profit_amount"]
    candidates = classified.where(F.col("reason").isNull()).join(loaded, "order_id", "left_semi")
    nth = F.row_number().over(Window.partitionBy(*match).orderBy("discount"))
    held = fact_sales.groupBy(*match).agg(F.count(F.lit(1)).alias("_held"))
    return (
        candidates.withColumn("_nth", nth).join(held, match, "left")
        .where(F.col("_nth") > F.coalesce("_held", F.lit(0))).select(*LINE_COLUMNS)
    )


# ------------------------------------------------------------- staged path

def high_water_mark(fact_sales: DataFrame | None) -> dt.date:
    """Latest loaded sales day, or 1900-01-01 for an empty fact table."""
    if fact_sales is None:
        return NO_HIGH_WATER_MARK
    value = fact_sales.agg(F.max(F.to_date("transaction_time"))).first()[0]
    return value or NO_HIGH_WATER_MARK


def extract_orders_since(order_headers: DataFrame, order_details: DataFrame, mark: dt.date):
    """Stage orders dated on or after ``mark`` and every distinct line of them.

    The mark is a literal, so the date filter reaches the order scan.
    Returns ``(stg_orders, stg_order_items)``.
    """
    stg_orders = (
        order_headers.where(F.col("order_date") >= F.lit(dt.datetime.combine(mark, dt.time())).cast("timestamp_ntz"))
        .select("order_id", "customer_id", F.to_date("order_date").alias("order_date"), "total_amount")
        .distinct()
    )
    stg_items = (
        distinct_lines(order_details)
        .join(stg_orders.select("order_id"), "order_id", "left_semi")
        .select("order_id", "product_id", "quantity", "unit_price")
    )
    return stg_orders, stg_items


def classify_staged_lines(stg_orders: DataFrame, stg_items: DataFrame, calendar: DataFrame,
                          product_dim: DataFrame, customer_dim: DataFrame,
                          loaded_orders: DataFrame | None = None) -> DataFrame:
    """Staged lines with date, customer and product keys and the staged measures.

    ``sales_amount`` is the undiscounted gross and ``profit_amount`` a flat
    20% of it; there is no discount, cost, employee or store.
    """
    orders = stg_orders
    items = stg_items
    if loaded_orders is not None:
        done = loaded_orders.select("order_id").distinct()
        orders = orders.join(done, "order_id", "left_anti")
        items = items.join(done, "order_id", "left_anti")
    orders = orders.withColumn("_day", F.col("order_date")).join(calendar_lookup(calendar), "_day", "left")
    orders = lookup_join(orders, current_rows(customer_dim, "customer_id", "customer_key"), "customer_id",
                         source=stg_orders).select(
        "order_id", F.col("order_date").alias("_day"), "date_key", "customer_key", F.lit(True).alias("_has_order"))
    joined = lookup_join(items.join(orders, "order_id", "inner"),
                         current_rows(product_dim, "product_id", "product_key"), "product_id", source=stg_items)
    gross = F.col("unit_price") * F.col("quantity")
    sales = store_money(gross)
    profit = store_money(gross * dec(STAGED_PROFIT_MARGIN))
    bad = F.col("unit_price").isNull() | F.col("quantity").isNull() | sales.isNull() | profit.isNull()
    reason = (
        F.when(F.col("date_key").isNull(), "outside_calendar")
        .when(F.col("customer_key").isNull(), "unknown_customer")
        .when(F.col("product_key").isNull(), "unknown_product")
        .when(bad, "bad_amount")
    )
    return joined.select(
        "order_id", "product_id", "unit_price", "quantity", "date_key", "product_key", "customer_key",
        F.lit(None).cast("long").alias("employee_key"), F.lit(None).cast("long").alias("store_key"),
        dec("0.00").cast("decimal(10,2)").alias("discount_amount"),
        sales.alias("sales_amount"),
        F.lit(None).cast("decimal(10,2)").alias("cost_amount"),
        profit.alias("profit_amount"),
        F.col("_day").cast("timestamp_ntz").alias("transaction_time"),
        reason.alias("reason"),
    )


def staged_sales_facts(classified: DataFrame, start_after=0) -> DataFrame:
    facts = classified.where(F.col("reason").isNull()).withColumn("discount", F.lit(0))
    return key_sales_facts(facts.select(*[c for c in FACT_SALES_COLUMNS if c != "sales_key"], "product_id",
                                        "discount"), start_after)


# ------------------------------------------------------------ reference SQL
# Distinct lines joined to distinct headers and to the current dimension
# rows; amounts exact, rounded once; the first failing test names the reason.

SALES_LINES_SQL = """
SELECT l.order_id, l.product_id, l.unit_price, l.quantity, l.discount,
       h.order_id IS NOT NULL AS has_order, h.order_date,
       d.date_key, p.product_key, c.customer_key, e.employee_key, s.store_key,
       round(CAST(l.unit_price AS DECIMAL(38,2)) * CAST(l.quantity AS DECIMAL(38,0)) * l.discount, 2) AS disc_x,
       round(CAST(l.unit_price AS DECIMAL(38,2)) * CAST(l.quantity AS DECIMAL(38,0)) * (1 - l.discount), 2) AS sales_x,
       round(CAST(l.unit_price AS DECIMAL(38,2)) * CAST(l.quantity AS DECIMAL(38,0)) * 0.7, 2) AS cost_x,
       round(CAST(l.unit_price AS DECIMAL(38,2)) * CAST(l.quantity AS DECIMAL(38,0)) * (1 - l.discount) * 0.3, 2)
         AS profit_x
FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details) AS l
LEFT JOIN (SELECT DISTINCT order_id, customer_id, employee_id, store_id, order_date FROM order_headers) AS h
  ON h.order_id = l.order_id
LEFT JOIN calendar_dimension AS d ON d.full_date = CAST(h.order_date AS DATE)
LEFT JOIN product_dimension AS p ON p.product_id = l.product_id AND p.is_current
LEFT JOIN customer_dimension AS c ON c.customer_id = h.customer_id AND c.is_current
LEFT JOIN employee_dimension AS e ON e.employee_id = h.employee_id AND e.is_current
LEFT JOIN store_dimension AS s ON s.store_id = h.store_id AND s.is_current
"""
SALES_CLASSIFIED_SQL = """
SELECT *, CASE
    WHEN NOT has_order THEN 'no_order'
    WHEN date_key IS NULL THEN 'outside_calendar'
    WHEN product_key IS NULL THEN 'unknown_product'
    WHEN customer_key IS NULL THEN 'unknown_customer'
    WHEN employee_key IS NULL THEN 'unknown_employee'
    WHEN store_key IS NULL THEN 'unknown_store'
    WHEN unit_price IS NULL OR quantity IS NULL OR discount IS NULL
      OR abs(disc_x) > 99999999.99 OR abs(sales_x) > 99999999.99
      OR abs(cost_x) > 99999999.99 OR abs(profit_x) > 99999999.99 THEN 'bad_amount'
  END AS reason
FROM sales_lines
"""
SALES_FACTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_id, product_id, unit_price, quantity, discount) AS BIGINT)
         AS sales_key,
       date_key, product_key, customer_key, employee_key, store_key, order_id, quantity, unit_price,
       CAST(disc_x AS DECIMAL(10,2)) AS discount_amount, CAST(sales_x AS DECIMAL(10,2)) AS sales_amount,
       CAST(cost_x AS DECIMAL(10,2)) AS cost_amount, CAST(profit_x AS DECIMAL(10,2)) AS profit_amount,
       order_date AS transaction_time
FROM sales_classified WHERE reason IS NULL
"""
SALES_PARTS = [
    ("calendar_dimension", CALENDAR_SQL), *DIMENSION_PARTS,
    ("sales_lines", SALES_LINES_SQL), ("sales_classified", SALES_CLASSIFIED_SQL), ("sales_facts", SALES_FACTS_SQL),
]
SALES_FACT_LOAD_SQL = with_parts(SALES_PARTS, "SELECT * FROM sales_facts")
UNLOADED_SALES_LINES_SQL = with_parts(SALES_PARTS, """
SELECT order_id, product_id, unit_price, quantity, discount, reason FROM sales_classified WHERE reason IS NOT NULL
""")

# Staged load into an empty fact table: every order is staged (the mark is 1900-01-01),
# customers resolve through the web-shop feed dimension.
STAGED_SALES_FACTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_id, product_id, unit_price, quantity) AS BIGINT) AS sales_key,
       date_key, product_key, customer_key, CAST(NULL AS BIGINT) AS employee_key, CAST(NULL AS BIGINT) AS store_key,
       order_id, quantity, unit_price, CAST(0 AS DECIMAL(10,2)) AS discount_amount,
       CAST(sales_x AS DECIMAL(10,2)) AS sales_amount, CAST(NULL AS DECIMAL(10,2)) AS cost_amount,
       CAST(profit_x AS DECIMAL(10,2)) AS profit_amount, CAST(order_day AS TIMESTAMP) AS transaction_time
FROM (
  SELECT i.order_id, i.product_id, i.quantity, i.unit_price, o.order_day, d.date_key, p.product_key, c.customer_key,
         round(CAST(i.unit_price AS DECIMAL(38,2)) * i.quantity, 2) AS sales_x,
         round(CAST(i.unit_price AS DECIMAL(38,2)) * i.quantity * 0.2, 2) AS profit_x
  FROM (SELECT order_id, product_id, quantity, unit_price FROM (SELECT DISTINCT * FROM order_details) AS l) AS i
  JOIN (SELECT DISTINCT order_id, customer_id, CAST(order_date AS DATE) AS order_day, total_amount
        FROM order_headers) AS o ON o.order_id = i.order_id
  LEFT JOIN calendar_dimension AS d ON d.full_date = o.order_day
  LEFT JOIN product_dimension AS p ON p.product_id = i.product_id AND p.is_current
  LEFT JOIN customer_feed_dimension AS c ON c.customer_id = o.customer_id AND c.is_current
) AS s
WHERE date_key IS NOT NULL AND product_key IS NOT NULL AND customer_key IS NOT NULL
  AND unit_price IS NOT NULL AND quantity IS NOT NULL
  AND abs(sales_x) <= 99999999.99 AND abs(profit_x) <= 99999999.99
"""
STAGED_SALES_FACT_LOAD_SQL = with_parts(
    [("calendar_dimension", CALENDAR_SQL), *PRODUCT_PARTS, *CUSTOMER_FEED_PARTS],
    STAGED_SALES_FACTS_SQL)
