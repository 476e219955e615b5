"""Analyses of the star beyond plain totals: returning and lost customers, baskets, price changes, the age of stock.

All of them follow business ids, since surrogate keys change between versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .calendar import DEFAULT_END
from .inventory import INVENTORY_PARTS
from .sales import SALES_PARTS
from .sqltext import with_parts
from .star import Star

ORDERS_PER_TASK = 100_000


def cohort_retention(star: Star) -> DataFrame:
    """Customers by the month of their first purchase, followed through the months after it.

    One row per cohort and later month in which at least one of its customers bought.
    Sales are summed per customer and month before the windows, so a busy
    customer, such as the guest account, has at most one row per month.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    per_version = (
        star.fact_sales.join(star.dim_date.select("date_key", month.alias("month_no")), "date_key")
        .groupBy("customer_key", "month_no").agg(F.sum("sales_amount").alias("sales"))
    )
    per_customer = (
        per_version.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
        .groupBy("customer_id", "month_no").agg(F.sum("sales").alias("sales"))
        .withColumn("cohort", F.min("month_no").over(Window.partitionBy("customer_id")))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return (
        per_customer.groupBy("cohort", (F.col("month_no") - F.col("cohort")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").cast("decimal(20,2)").alias("total_sales"))
        .select(
            F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
            "months_since", size.alias("cohort_size"), "active_customers", "total_sales")
    )


def churn_by_cohort(star: Star, as_of: dt.date = DEFAULT_END, months: int = 12) -> DataFrame:
    """Customers by the month of their first purchase, and how many have not bought for ``months``.

    A customer is lost if the last purchase lies that long or longer before ``as_of``.
    ``lost_sales`` is all they ever bought.  Later sales are left out.
    """
    span = (F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("sales").alias("sales"))
    per_version = (
        star.fact_sales.join(star.dim_date.select("date_key", "full_date"), "date_key")
        .where(F.col("full_date") <= F.lit(as_of)).groupBy("customer_key")
        .agg(F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day"), F.sum("sales_amount").alias("sales"))
    )
    per_customer = (
        per_version.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
        .groupBy("customer_id").agg(*span)
    )
    lost = F.col("last_day") <= F.add_months(F.lit(as_of), -months)
    return (
        per_customer.groupBy(F.date_format("first_day", "yyyy-MM").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("cohort_size"), F.count_if(lost).alias("lost_customers"),
             F.coalesce(F.sum(F.when(lost, F.col("sales"))), F.lit(0)).cast("decimal(20,2)").alias("lost_sales"))
        .withColumn("lost_share", F.col("lost_customers") / F.col("cohort_size"))
    )


def sales_around_price_changes(star: Star, days: int = 90) -> DataFrame:
    """Units and sales of a product in the ``days`` before and from each change of its list price.

    ``days_before`` and ``days_after`` are the days of each side that the loaded sales
    cover; changes without any on one side are left out.  ``units_ratio`` is units
    a day after the change to those before it, null if none sold before.  A
    product meets its few changes with one row per day, however often it sells.
    """
    by_version = Window.partitionBy("product_id").orderBy("version")
    changes = (
        star.dim_product.select(
            "product_id", F.col("effective_date").alias("changed_on"), F.lag("unit_price").over(by_version).alias("old_price"),
            F.col("unit_price").alias("new_price"))
        .where(F.col("old_price") != F.col("new_price"))
    )
    per_version = (
        star.fact_sales.groupBy("date_key", "product_key")
        .agg(F.sum("quantity").alias("units"), F.sum("sales_amount").alias("sales"))
        .join(star.dim_date.select("date_key", "full_date"), "date_key")
    )
    daily = (
        per_version.join(star.dim_product.select("product_key", "product_id"), "product_key")
        .groupBy("product_id", "full_date").agg(F.sum("units").alias("units"), F.sum("sales").alias("sales"))
    )
    covered = star.fact_sales.select("date_key").distinct().join(star.dim_date, "date_key").agg(
        F.min("full_date").alias("first"), F.max("full_date").alias("last")).first()
    offset = F.datediff("full_date", "changed_on")
    before, after = offset.between(-days, -1), offset.between(0, days - 1)

    def total(side: F.Column, measure: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(side, F.col(measure))), F.lit(0)).cast(kind)

    return (
        changes.withColumns({
            "days_before": F.datediff("changed_on", F.lit(covered["first"]).cast("date")),
            "days_after": F.datediff(F.lit(covered["last"]).cast("date"), "changed_on") + 1})
        .where((F.col("days_before") > 0) & (F.col("days_after") > 0))  # neither holds without any sales
        .withColumns({side: F.least(F.lit(days), side) for side in ("days_before", "days_after")})
        .join(daily, "product_id", "left")
        .groupBy("product_id", "changed_on", "old_price", "new_price", "days_before", "days_after")
        .agg(total(before, "units", "long").alias("units_before"), total(after, "units", "long").alias("units_after"),
             total(before, "sales", "decimal(20,2)").alias("sales_before"),
             total(after, "sales", "decimal(20,2)").alias("sales_after"))
        .withColumn("units_ratio", F.when(
            F.col("units_before") != 0,
            F.col("units_after") * F.col("days_before") / (F.col("units_before") * F.col("days_after"))))
    )


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of products found in the same order, with their lift over chance.

    ``lift`` is how many times more orders hold both than if customers chose them
    independently.  Orders meet themselves on one shuffle by order id; counts of a
    pair collapse before the next one, so best sellers make no hot spot.  The number of
    orders in a task is bounded, since its pairs take far more memory than its rows.
    """
    all_orders = star.fact_sales.select("order_id").distinct().count()
    held = (
        star.fact_sales.join(star.dim_product.select("product_key", "product_id"), "product_key")
        .select("order_id", "product_id").repartition(1 + all_orders // ORDERS_PER_TASK, "order_id").distinct()
    )
    other = held.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = (
        held.join(other, "order_id").where(F.col("product_id") < F.col("other_product_id"))
        .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    other_orders = orders.select(F.col("product_id").alias("other_product_id"),
                                 F.col("product_orders").alias("other_product_orders"))
    by_chance = F.col("product_orders").cast("double") * F.col("other_product_orders")
    return (
        pairs.join(orders, "product_id").join(other_orders, "other_product_id")
        .select("product_id", "other_product_id", "orders_together", "product_orders", "other_product_orders",
                (F.col("orders_together") * F.lit(float(all_orders)) / by_chance).alias("lift"))
    )


def stock_ageing(star: Star, as_of: dt.date = DEFAULT_END) -> DataFrame:
    """The stock on hand per product and store, split by the day it was received.

    The oldest units leave first, so what is left came last: going back from the latest
    day, each day's receipts account for as much of the stock as they can.  Stock
    beyond all receipts has no date.  Windows hold at most one row per day.
    """
    pair = ["product_id", "store_id"]
    daily = (
        star.fact_inventory.join(star.dim_date.select("date_key", "full_date"), "date_key")
        .join(star.dim_product.select("product_key", "product_id"), "product_key")
        .join(star.dim_store.select("store_key", "store_id"), "store_key")
        .groupBy(*pair, "full_date")
        .agg(F.sum("quantity_on_hand").alias("net"), F.greatest(F.sum("quantity_received"), F.lit(0)).alias("received"))
    )
    whole = Window.partitionBy(*pair)
    later = whole.orderBy(F.desc("full_date")).rowsBetween(Window.unboundedPreceding, -1)
    unaccounted = F.col("stock") - F.coalesce(F.col("received_later"), F.lit(0))
    # The first day also carries what no receipt accounts for.
    parts = F.array(
        F.struct(F.col("full_date").alias("received_date"), F.least("received", unaccounted).alias("units_left")),
        F.struct(F.lit(None).cast("date").alias("received_date"),
                 F.when(F.col("full_date") == F.col("first_day"), unaccounted - F.col("received")).alias("units_left")))
    return (
        daily.withColumn("stock", F.sum("net").over(whole)).withColumn("first_day", F.min("full_date").over(whole))
        .withColumn("received_later", F.sum("received").over(later))
        .select(*pair, F.explode(parts).alias("part")).where(F.col("part.units_left") > 0)
        .select(*pair, "part.received_date", F.col("part.units_left").cast("long").alias("units_left"),
                F.datediff(F.lit(as_of), "part.received_date").alias("days_in_stock"))
    )


# ------------------------------------------------------------ reference SQL

CUSTOMER_COHORT_RETENTION_SQL = with_parts([*SALES_PARTS, ("monthly", """
SELECT c.customer_id, d.year * 12 + d.month - 1 AS m, sum(f.sales_amount) AS sales
FROM sales_facts AS f JOIN calendar_dimension AS d ON d.date_key = f.date_key
JOIN customer_dimension AS c ON c.customer_key = f.customer_key
GROUP BY ALL
"""), ("cohorts", "SELECT customer_id, min(m) AS cohort FROM monthly GROUP BY customer_id")], """
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS cohort_month,
       CAST(m.m - c.cohort AS INTEGER) AS months_since,
       (SELECT count(*) FROM cohorts AS o WHERE o.cohort = c.cohort) AS cohort_size,
       count(*) AS active_customers, CAST(sum(m.sales) AS DECIMAL(20,2)) AS total_sales
FROM monthly AS m JOIN cohorts AS c ON c.customer_id = m.customer_id
GROUP BY c.cohort, m.m
""")
CUSTOMER_CHURN_BY_COHORT_SQL = with_parts([*SALES_PARTS, ("customers_bought", """
SELECT c.customer_id, min(d.full_date) AS first_day, max(d.full_date) AS last_day, sum(f.sales_amount) AS sales
FROM sales_facts AS f JOIN calendar_dimension AS d ON d.date_key = f.date_key
JOIN customer_dimension AS c ON c.customer_key = f.customer_key
GROUP BY c.customer_id
""")], """
SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(*) AS cohort_size,
       count(*) FILTER (WHERE last_day <= DATE '2024-12-31') AS lost_customers,
       CAST(coalesce(sum(sales) FILTER (WHERE last_day <= DATE '2024-12-31'), 0) AS DECIMAL(20,2)) AS lost_sales,
       count(*) FILTER (WHERE last_day <= DATE '2024-12-31') / count(*) AS lost_share
FROM customers_bought GROUP BY 1
""")
SALES_AROUND_PRICE_CHANGES_SQL = with_parts([*SALES_PARTS, ("sold", """
SELECT p.product_id, d.full_date, f.quantity, f.sales_amount
FROM sales_facts AS f JOIN calendar_dimension AS d ON d.date_key = f.date_key
JOIN product_dimension AS p ON p.product_key = f.product_key
"""), ("changes", """
SELECT n.product_id, n.effective_date AS changed_on, o.unit_price AS old_price, n.unit_price AS new_price,
       least(90, n.effective_date - (SELECT min(full_date) FROM sold)) AS days_before,
       least(90, (SELECT max(full_date) FROM sold) - n.effective_date + 1) AS days_after
FROM product_dimension AS n JOIN product_dimension AS o ON o.product_id = n.product_id AND o.version = n.version - 1
WHERE o.unit_price <> n.unit_price
"""), ("sides", """
SELECT c.*, coalesce(sum(s.quantity) FILTER (WHERE s.full_date < c.changed_on), 0) AS units_before,
       coalesce(sum(s.quantity) FILTER (WHERE s.full_date >= c.changed_on), 0) AS units_after,
       coalesce(sum(s.sales_amount) FILTER (WHERE s.full_date < c.changed_on), 0) AS sales_before,
       coalesce(sum(s.sales_amount) FILTER (WHERE s.full_date >= c.changed_on), 0) AS sales_after
FROM changes AS c LEFT JOIN sold AS s
  ON s.product_id = c.product_id AND s.full_date >= c.changed_on - 90 AND s.full_date < c.changed_on + 90
WHERE c.days_before > 0 AND c.days_after > 0
GROUP BY ALL
""")], """
SELECT *, CASE WHEN units_before <> 0
               THEN CAST(units_after * days_before AS DOUBLE) / (units_before * days_after) END AS units_ratio
FROM sides
""")
PRODUCTS_BOUGHT_TOGETHER_SQL = with_parts([*SALES_PARTS, ("held", """
SELECT DISTINCT f.order_id, p.product_id
FROM sales_facts AS f JOIN product_dimension AS p ON p.product_key = f.product_key
"""), ("orders_of", "SELECT product_id, count(*) AS n FROM held GROUP BY product_id")], """
SELECT t.product_id, t.other_product_id, t.n AS orders_together, x.n AS product_orders, y.n AS other_product_orders,
       t.n * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n
  FROM held AS a JOIN held AS b ON b.order_id = a.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id
) AS t
JOIN orders_of AS x ON x.product_id = t.product_id JOIN orders_of AS y ON y.product_id = t.other_product_id
""")
STOCK_AGEING_SQL = with_parts([*INVENTORY_PARTS, ("daily", """
SELECT p.product_id, s.store_id, d.full_date, sum(f.quantity_on_hand) AS net,
       greatest(sum(f.quantity_received), 0) AS received
FROM inventory_facts AS f JOIN calendar_dimension AS d ON d.date_key = f.date_key
JOIN product_dimension AS p ON p.product_key = f.product_key
JOIN store_dimension AS s ON s.store_key = f.store_key
GROUP BY ALL
"""), ("stock", "SELECT product_id, store_id, sum(net) AS stock, sum(received) AS received FROM daily GROUP BY ALL"),
    ("aged", """
SELECT d.product_id, d.store_id, d.full_date AS received_date,
       least(d.received, s.stock - coalesce((SELECT sum(l.received) FROM daily AS l
         WHERE l.product_id = d.product_id AND l.store_id = d.store_id AND l.full_date > d.full_date), 0)) AS units_left
FROM daily AS d JOIN stock AS s ON s.product_id = d.product_id AND s.store_id = d.store_id
UNION ALL SELECT product_id, store_id, NULL, stock - received FROM stock
""")], """
SELECT product_id, store_id, received_date, CAST(units_left AS BIGINT) AS units_left,
       CAST(DATE '2025-12-31' - received_date AS INTEGER) AS days_in_stock
FROM aged WHERE units_left > 0
""")
