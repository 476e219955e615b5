"""Order intake: new orders receive ids after the highest existing id and
pass them on to their lines, the set-based form of inserting headers that
return generated ids and inserting lines with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import max_key, number_rows
from ..sources.warehouse import Warehouse

INTAKE_LINE_COLUMNS = ["new_order_id", "client_ref", "product_id", "unit_price", "quantity", "discount"]


def assign_order_ids(new_orders: DataFrame, start_after: int) -> DataFrame:
    """Number new orders after ``start_after`` by order date, then client reference.

    ``new_orders.order_id`` is the client's reference; it is kept as
    ``client_ref`` beside the assigned ``new_order_id``.
    """
    refs = new_orders.withColumnRenamed("order_id", "client_ref")
    minute = F.hour("order_date") * 60 + F.minute("order_date")  # a peak day is numbered by many tasks
    return number_rows(refs, "new_order_id", ["order_date", "client_ref"], [F.to_date("order_date"), minute], start_after)


def lines_with_ids(numbered_orders: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The new orders' lines carrying the assigned ids; orders without lines give none."""
    ids = numbered_orders.select("client_ref", "new_order_id")
    return new_lines.withColumnRenamed("order_id", "client_ref").join(ids, "client_ref").select(*INTAKE_LINE_COLUMNS)


def take_in_orders(wh: Warehouse, existing_orders: DataFrame, new_orders: DataFrame,
                   new_lines: DataFrame) -> DataFrame:
    """Append new headers with assigned ids, then their lines with the same ids.

    Returns the appended lines with ``new_order_id`` and ``client_ref``.
    """
    numbered = assign_order_ids(new_orders, max_key(existing_orders, "order_id"))
    headers = numbered.drop("client_ref").withColumnRenamed("new_order_id", "order_id").select(*new_orders.columns)
    if not wh.has("order_headers"):
        wh.write("order_headers", existing_orders)
    wh.write("order_headers", headers, action="append")
    lines = lines_with_ids(numbered, new_lines)
    wh.write("order_details", lines.drop("client_ref").withColumnRenamed("new_order_id", "order_id"),
             action="append")
    return lines
