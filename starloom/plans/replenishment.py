"""Purchasing: what to order for each store, and how long suppliers take to deliver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .calendar import DEFAULT_END
from .inventory import INVENTORY_PARTS
from .sqltext import with_parts
from .star import Star

DEMAND_DAYS = 90  # over which sales tell the demand


def replenishment_needs(star: Star, purchase_orders: DataFrame, as_of: dt.date = DEFAULT_END,
                        demand_days: int = DEMAND_DAYS) -> DataFrame:
    """Products that a store would run out of before an order placed on ``as_of`` arrives.

    The units that sell while a delivery is on its way are the daily demand of the
    last ``demand_days`` times the product's average delivery time; products never
    delivered take the average of all.  What stock and open orders do not cover is to
    be ordered.  Purchase orders received before they were placed tell no delivery
    time.  All amounts are integers, rounded up once.
    """
    pair = ["product_id", "store_id"]
    sold = F.when(F.col("full_date") > F.date_sub(F.lit(as_of), demand_days), F.col("quantity_sold")).otherwise(0)
    per_version = (
        star.fact_inventory.join(star.dim_date.select("date_key", "full_date"), "date_key")
        .where(F.col("full_date") <= F.lit(as_of)).groupBy("product_key", "store_key")
        .agg(F.sum("quantity_on_hand").alias("stock"), F.sum(sold).alias("sold"))
    )
    stock = (
        per_version.join(star.dim_product.select("product_key", "product_id"), "product_key")
        .join(star.dim_store.select("store_key", "store_id"), "store_key")
        .groupBy(*pair).agg(F.sum("stock").alias("stock_on_hand"), F.sum("sold").alias("units_sold"))
    )
    placed = purchase_orders.distinct().where(F.col("order_date") <= F.lit(as_of))
    open_orders = (
        placed.where(F.col("received_date").isNull() | (F.col("received_date") > F.lit(as_of)))
        .groupBy(*pair).agg(F.sum("quantity").alias("units_on_order"))
    )
    delivery = (F.sum(F.datediff("received_date", "order_date")).alias("days"), F.count(F.lit(1)).alias("orders"))
    delivered = placed.where((F.col("received_date") >= F.col("order_date")) & (F.col("received_date") <= F.lit(as_of)))
    usual = delivered.agg(*delivery).first()
    days = F.coalesce("days", F.lit(usual["days"] or 0))
    per_unit = F.coalesce("orders", F.lit(max(1, usual["orders"]))) * demand_days
    needed = F.expr("(total + per_unit - 1) div per_unit")
    return (
        stock.where(F.col("units_sold") > 0)
        .join(open_orders, pair, "left").join(delivered.groupBy("product_id").agg(*delivery), "product_id", "left")
        .withColumns({"total": F.col("units_sold") * days, "per_unit": per_unit,
                      "units_on_order": F.coalesce("units_on_order", F.lit(0))})
        .withColumn("units_needed", needed)
        .withColumn("units_to_order", F.col("units_needed") - F.col("stock_on_hand") - F.col("units_on_order"))
        .where(F.col("units_to_order") > 0)
        .select(*pair, "stock_on_hand", "units_on_order", "units_sold", "units_needed", "units_to_order")
    )


def supplier_delivery_times(purchase_orders: DataFrame) -> DataFrame:
    """Purchase orders by supplier and year, with the days they took to arrive.

    Orders received before they were placed count as ``orders_misdated`` and tell no
    delivery time; those not received are open.  Orders without a supplier form a
    group of their own.  Days take few distinct values, so exact percentiles stay small
    however many orders a supplier has.
    """
    days = F.datediff("received_date", "order_date")
    taken = F.when(days >= 0, days)
    return (
        purchase_orders.distinct().groupBy("supplier_id", F.year("order_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units_ordered"),
             F.count_if(F.col("received_date").isNull()).alias("orders_open"),
             F.count_if(days < 0).alias("orders_misdated"),
             F.avg(taken).alias("average_days"), F.percentile(taken, 0.5).alias("median_days"),
             F.percentile(taken, 0.9).alias("days_of_nine_in_ten"))
    )


# ------------------------------------------------------------ reference SQL

SUPPLIER_DELIVERY_TIMES_SQL = """
SELECT supplier_id, year(order_date) AS year, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units_ordered,
       count(*) FILTER (WHERE received_date IS NULL) AS orders_open,
       count(*) FILTER (WHERE received_date < order_date) AS orders_misdated,
       avg(received_date - order_date) FILTER (WHERE received_date >= order_date) AS average_days,
       quantile_cont(received_date - order_date, 0.5) FILTER (WHERE received_date >= order_date) AS median_days,
       quantile_cont(received_date - order_date, 0.9) FILTER (WHERE received_date >= order_date) AS days_of_nine_in_ten
FROM (SELECT DISTINCT * FROM purchase_orders)
GROUP BY 1, 2
"""
REPLENISHMENT_NEEDS_SQL = with_parts([*INVENTORY_PARTS, ("placed", """
SELECT DISTINCT * FROM purchase_orders WHERE order_date <= DATE '2025-12-31'
"""), ("delivered", """
SELECT product_id, received_date - order_date AS days FROM placed
WHERE received_date BETWEEN order_date AND DATE '2025-12-31'
"""), ("stock", """
SELECT p.product_id, s.store_id, sum(f.quantity_on_hand) AS on_hand,
       coalesce(sum(f.quantity_sold) FILTER (WHERE d.full_date > DATE '2025-12-31' - 90), 0) AS sold
FROM inventory_facts AS f JOIN calendar_dimension AS d ON d.date_key = f.date_key
JOIN product_dimension AS p ON p.product_key = f.product_key
JOIN store_dimension AS s ON s.store_key = f.store_key
WHERE d.full_date <= DATE '2025-12-31'
GROUP BY ALL
"""), ("delivery", "SELECT product_id, sum(days) AS days, count(*) AS n FROM delivered GROUP BY product_id"),
    ("needs", """
SELECT k.product_id, k.store_id, CAST(k.on_hand AS BIGINT) AS stock_on_hand,
       CAST(coalesce((SELECT sum(o.quantity) FROM placed AS o
         WHERE o.product_id = k.product_id AND o.store_id = k.store_id
           AND (o.received_date IS NULL OR o.received_date > DATE '2025-12-31')), 0) AS BIGINT) AS units_on_order,
       CAST(k.sold AS BIGINT) AS units_sold,
       CAST(k.sold * coalesce(t.days, (SELECT sum(days) FROM delivered), 0) AS BIGINT) AS total,
       90 * coalesce(t.n, (SELECT greatest(count(*), 1) FROM delivered)) AS per_unit
FROM stock AS k LEFT JOIN delivery AS t ON t.product_id = k.product_id
WHERE k.sold > 0
""")], """
SELECT product_id, store_id, stock_on_hand, units_on_order, units_sold, (total + per_unit - 1) // per_unit AS units_needed,
       (total + per_unit - 1) // per_unit - stock_on_hand - units_on_order AS units_to_order
FROM needs WHERE (total + per_unit - 1) // per_unit > stock_on_hand + units_on_order
""")
