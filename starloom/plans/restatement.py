"""Sales facts loaded anew: bound to history, or rebuilt after late order lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import year_month
from ..operators.joins import lookup_join
from ..operators.keys import max_key
from ..sources.tables import Sources
from ..sources.warehouse import Warehouse
from .pipelines import KEPT, quarantine
from .sales import (
    FACT_SALES_COLUMNS, LINE_COLUMNS, SALES_PARTS, classify_order_lines, rejected_lines, sales_facts,
)
from .sqltext import with_parts
from .star import Star

RESTATED_FACTS = "fact_sales_point_in_time"
MONTH = "year_month"
# Business id and surrogate key of the dimensions whose versions a sale binds to.
BOUND = {"dim_product": ("product_id", "product_key"), "dim_customer": ("customer_id", "customer_key"),
         "dim_employee": ("employee_id", "employee_key"), "dim_store": ("store_id", "store_key")}


def versions_by_key(dimension: DataFrame, business_key: str, surrogate_key: str) -> DataFrame:
    """For every version's key, all versions of its member: ``(effective_date, key)`` in date order.

    One row per key, and few versions in each, so a fact finds the right one without
    a range join.
    """
    member = dimension.groupBy(business_key).agg(
        F.sort_array(F.collect_list(F.struct("effective_date", F.col(surrogate_key).alias("key")))).alias("_versions"))
    return dimension.select(business_key, surrogate_key).join(member, business_key).select(surrogate_key, "_versions")


def bind_to_order_date(facts: DataFrame, star: Star) -> DataFrame:
    """``facts`` with their keys moved to the dimension versions valid on the order date.

    An order from before a member's first version takes the first one: extracts
    record members late.  All other columns, the fact's own key included, stay.
    """
    day = F.to_date("transaction_time")
    for table, (business_key, surrogate_key) in BOUND.items():
        found = lookup_join(facts, versions_by_key(star.table(table), business_key, surrogate_key), surrogate_key,
                            source=facts)
        begun = F.filter("_versions", lambda v: v["effective_date"] <= day)
        valid = F.when(F.size(begun) > 0, F.element_at(begun, -1)).otherwise(F.element_at("_versions", 1))
        facts = found.withColumn(surrogate_key, valid["key"]).drop("_versions")
    return facts


def restate_sales(star: Star, wh: Warehouse) -> DataFrame:
    """Write the restated facts to a table of their own, partitioned by month of the order day."""
    restated = bind_to_order_date(star.fact_sales, star).select(
        *FACT_SALES_COLUMNS, year_month(F.to_date("transaction_time")).alias(MONTH))
    return wh.write(RESTATED_FACTS, restated, partition_by=[MONTH]).select(*FACT_SALES_COLUMNS)


def reload_changed_orders(src: Sources, wh: Warehouse, late_lines: DataFrame) -> DataFrame:
    """Rebuild the facts of every order with a line in ``late_lines``; returns the fact table.

    ``fact_sales`` is partitioned by ``year_month``, and only the months that hold
    or receive facts of these orders are rewritten.  Rebuilt facts are keyed after the
    highest key; all others stay as they are, and only to be written by month are they
    shuffled.  Late lines whose amounts are missing or overflow go to the quarantine.
    """
    held = wh.read("fact_sales")
    late = late_lines.select(*LINE_COLUMNS)
    changed = late.select("order_id").distinct()
    lines = src.order_details.select(*LINE_COLUMNS).join(changed, "order_id", "left_semi").unionByName(late)
    classified = classify_order_lines(
        src.order_headers.join(changed, "order_id", "left_semi"), lines, wh.read("dim_date"), wh.read("dim_product"),
        wh.read("dim_customer"), wh.read("dim_employee"), wh.read("dim_store"),
    ).persist(KEPT)
    try:
        quarantine(wh, rejected_lines(classified).where(F.col("reason") == "bad_amount"))
        rebuilt = sales_facts(classified, max_key(held, "sales_key")).withColumn(
            MONTH, year_month(F.to_date("transaction_time")))
        stale = lookup_join(held.select("order_id", MONTH), changed, "order_id", "left_semi")
        # One value per month.
        months = [r[0] for r in rebuilt.select(MONTH).union(stale.select(MONTH)).distinct().collect()]
        kept = lookup_join(held.where(F.col(MONTH).isin(months)), changed, "order_id", "left_anti")
        return wh.write("fact_sales", kept.select(*FACT_SALES_COLUMNS, MONTH).unionByName(rebuilt),
                        action="replace_partitions", partition_by=[MONTH], replaced=months).select(*FACT_SALES_COLUMNS)
    finally:
        classified.unpersist()


# ------------------------------------------------------------ reference SQL

def _valid_version(fact: str, dimension: str, business_key: str, surrogate_key: str) -> str:
    """The key of the version valid on the order day, or of the member's first version."""
    return f"""
SELECT f.sales_key, arg_max(v.{surrogate_key}, CASE WHEN v.effective_date <= CAST(f.transaction_time AS DATE)
                                                    THEN v.version ELSE -v.version END) AS {surrogate_key}
FROM {fact} AS f JOIN {dimension} AS c ON c.{surrogate_key} = f.{surrogate_key}
JOIN {dimension} AS v ON v.{business_key} = c.{business_key}
GROUP BY f.sales_key
"""


SALES_FACT_POINT_IN_TIME_SQL = with_parts(
    [*SALES_PARTS, *[(f"valid_{table}", _valid_version("sales_facts", f"{table[4:]}_dimension", *keys))
                     for table, keys in BOUND.items()]],
    reduce(lambda sql, table: f"{sql} JOIN valid_{table} USING (sales_key)", BOUND, """
SELECT sales_key, date_key, valid_dim_product.product_key, valid_dim_customer.customer_key,
       valid_dim_employee.employee_key, valid_dim_store.store_key, order_id, quantity, unit_price, discount_amount,
       sales_amount, cost_amount, profit_amount, transaction_time
FROM sales_facts"""))
