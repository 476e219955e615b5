"""Upkeep of dimension members: extracts that arrive late, members that sales name but
no extract lists, and the erasure of personal data."""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import dec
from ..operators.keys import id_bucket, max_key, number_rows
from ..operators.scd2 import OPEN_END, replay_history
from ..sources.tables import Sources
from ..sources.warehouse import Warehouse
from . import dimensions as dims
from .pipelines import quarantine
from .restatement import BOUND
from .sales import LINE_COLUMNS, classify_order_lines, rejected_lines, sales_facts

UNKNOWN_ID = -1
UNKNOWN = "Unknown"
ERASED = "erased"
FIRST_DAY = dt.date(1900, 1, 1)  # start of a placeholder's validity
PERSONAL = ("email", "phone", "address", "city", "state", "postal_code")
# The columns of a placeholder that may not be null; everything else about it is unknown.
PLACEHOLDERS = {
    "dim_product": {"product_name": F.lit, "category_name": F.lit, "unit_price": lambda _: dec("0.00")},
    "dim_customer": {"first_name": F.lit, "last_name": F.lit},
    "dim_employee": {"first_name": F.lit, "last_name": F.lit, "hire_date": lambda _: F.lit(FIRST_DAY)},
    "dim_store": {"store_name": F.lit},
}


# ---------------------------------------------------------- late extracts

def merge_late_extract(src: Sources, wh: Warehouse, extract_date: dt.date) -> DataFrame:
    """Merge the product extract of ``extract_date`` into ``dim_product`` as if it had come in time.

    The history of the products it lists is replayed from all extracts in ``src``, this
    one included.  Every key from before goes to the version that now covers its old
    start, so facts keep their product; versions without a key get new ones.
    Delivering the extract again changes nothing.
    """
    dimension = wh.read("dim_product")
    snapshots = dims.product_snapshots(src.products, src.categories)
    listed = snapshots.where(F.col("extract_date") == F.lit(extract_date)).select("product_id").distinct()
    replayed = replay_history(snapshots.join(listed, "product_id", "left_semi"), dims.PRODUCT).drop("product_key")
    before = dimension.join(listed, "product_id", "left_semi").select(
        F.col("product_id").alias("_id"), "product_key", F.col("effective_date").alias("_from"))
    # A further extract only adds changes between versions: none of them covers two old starts.
    covers = ((F.col("product_id") == F.col("_id")) & (F.col("effective_date") <= F.col("_from"))
              & (F.col("_from") <= F.col("expiry_date")))
    merged = replayed.join(before, covers, "left").drop("_id", "_from").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        opened = merged.where(F.col("product_key").isNull()).drop("product_key")
        successor = F.col("version") > 1
        keyed = number_rows(opened, "product_key", ["effective_date", successor, "product_id"],
                            ["effective_date", successor, id_bucket("product_id")], max_key(dimension, "product_key"))
        history = merged.where(F.col("product_key").isNotNull()).unionByName(keyed).select(*dimension.columns)
        if history.subtract(dimension).isEmpty():
            return dimension
        rest = dimension.join(listed, "product_id", "left_anti").select(*dimension.columns)
        return wh.write("dim_product", rest.unionByName(history))
    finally:
        merged.unpersist()


# --------------------------------------------------------- unknown members

def add_placeholders(wh: Warehouse, table: str, ids: DataFrame) -> None:
    """Give each of ``ids`` (one column) without a current row in ``table`` a placeholder row there."""
    business_key, surrogate_key = BOUND[table]
    dimension = wh.read(table)
    missing = ids.toDF(business_key).distinct().join(
        dimension.where("is_current").select(business_key), business_key, "left_anti")
    keyed = number_rows(missing, surrogate_key, [business_key], [id_bucket(business_key)],
                        max_key(dimension, surrogate_key))
    given = {
        surrogate_key: F.col(surrogate_key), business_key: F.col(business_key), "effective_date": F.lit(FIRST_DAY),
        "expiry_date": F.lit(OPEN_END), "is_current": F.lit(True), "version": F.lit(1),
        **{column: value(UNKNOWN) for column, value in PLACEHOLDERS[table].items()},
    }
    rows = keyed.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in dimension.schema])
    if not rows.isEmpty():
        wh.write(table, rows, action="append")


def load_sales_of_unknown_members(src: Sources, wh: Warehouse) -> DataFrame:
    """Append the sales of every order not loaded yet, whoever or whatever they name.

    A product, customer, employee or store without a current row gets a placeholder,
    and a missing id counts as -1; so reports over the star lose no sale.  Lines of
    unknown orders or outside the calendar still do not load, and those without sound
    amounts go to the quarantine.  Returns the fact table; a rerun adds nothing.
    """
    def named(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN_ID)) for c in columns})

    held = wh.read_or("fact_sales")
    headers = named(src.order_headers, "customer_id", "employee_id", "store_id")
    lines = named(src.order_details, "product_id")

    def classified(headers: DataFrame, lines: DataFrame) -> DataFrame:
        return classify_order_lines(headers, lines, wh.read("dim_date"), *[wh.read(t) for t in BOUND],
                                    loaded_orders=held).persist(StorageLevel.MEMORY_AND_DISK)

    first = classified(headers, lines)
    unknown = first.where(F.startswith("reason", F.lit("unknown_")))
    again = None
    try:
        sound = unknown.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                              & F.col("profit_amount").isNotNull() & F.col("sales_amount").isNotNull()
                              & F.col("cost_amount").isNotNull() & F.col("discount_amount").isNotNull())
        for table, (business_key, surrogate_key) in BOUND.items():
            lacking = sound.where(F.col(surrogate_key).isNull())
            if business_key != "product_id":
                lacking = headers.join(lacking.select("order_id").distinct(), "order_id", "left_semi")
            add_placeholders(wh, table, lacking.select(business_key))
        # Only the lines that lacked a member are looked up again.
        again = classified(headers.join(unknown.select("order_id").distinct(), "order_id", "left_semi"),
                           unknown.select(*LINE_COLUMNS))
        final = first.where(F.col("reason").isNull() | ~F.startswith("reason", F.lit("unknown_"))).unionByName(again)
        rejected = rejected_lines(final).where(F.col("reason") == "bad_amount")
        quarantine(wh, rejected.withColumn("product_id", F.nullif("product_id", F.lit(UNKNOWN_ID))))
        start = 0 if held is None else max_key(held, "sales_key")
        return wh.write("fact_sales", sales_facts(final, start), action="append")
    finally:
        first.unpersist()
        if again is not None:
            again.unpersist()


# ------------------------------------------------------------------ erasure

def former_customers(dimension: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer ids of ``dimension`` that the latest full extract no longer lists."""
    latest = customers.agg(F.max("extract_date")).first()[0]
    listed = customers.where(F.col("extract_date") == F.lit(latest)).select("customer_id")
    return dimension.select("customer_id").distinct().join(listed, "customer_id", "left_anti")


def erase_customers(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Erase the personal data of the customers in ``ids`` from every version in ``dim_customer``.

    Keys, dates and the country stay, so facts find their customer and totals do not
    change.  Superseded copies of the table still hold the old values: those that this
    warehouse object wrote are deleted, and a warning names the others.  A rerun
    changes nothing.
    """
    dimension = wh.read("dim_customer")
    gone = ids.select("customer_id", F.lit(True).alias("_gone")).distinct()
    new = {"first_name": F.lit(ERASED), "last_name": F.lit(ERASED), **{c: F.lit(None) for c in PERSONAL}}
    erased = dimension.join(gone, "customer_id", "left").withColumns(
        {c: F.when(F.col("_gone"), v).otherwise(F.col(c)) for c, v in new.items()}).select(*dimension.columns)
    if not erased.subtract(dimension).isEmpty():
        dimension = wh.write("dim_customer", erased)
    left = wh.delete_superseded("dim_customer")
    if left:
        warnings.warn(f"Delete these older copies of dim_customer, they hold erased values: {left}", stacklevel=2)
    return dimension
