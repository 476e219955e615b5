"""Runnable jobs: each takes a session and the folder of source tables.

These are the entry points a scheduler calls.  Reports and audits return a
lazy DataFrame over the whole source folder.  Jobs that load the
warehouse write under the warehouse folder (``starloom.warehouse.dir``, by
default ``<spark.sql.warehouse.dir>/starloom``), in a fresh run folder
unless one is given, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import audits, insights, members, replenishment, reports
from .plans import dimensions as dims
from .plans.calendar import DEFAULT_END, DEFAULT_START, activity_range, extend_calendar
from .plans.calendar import calendar_dimension as _calendar
from .plans.fulfilment import load_fulfilment
from .plans.hierarchy import reporting_chains
from .plans.inventory import MONTH, inventory_facts, negative_stock, refresh_on_order, stock_balances
from .plans.pipelines import (
    QUARANTINE_TABLE, append_sales_facts, append_staged_facts, load_dimensions, run_full_load, stage_orders,
)
from .plans.restatement import restate_sales
from .plans.sales import LINE_COLUMNS, classify_order_lines
from .plans.sales import missed_late_lines as late_lines
from .plans.star import STAR_TABLES, Star
from .plans.upkeep import archive_before, compact_into, table_sizes, write_partitioned_facts
from .sources.tables import Sources
from .sources.typed_load import load_typed_sources
from .sources.warehouse import Warehouse

ARCHIVE_CUTOFF = dt.date(2022, 1, 1)
LATEST_EMPLOYEE_EXTRACT = dt.date(2026, 1, 1)


def warehouse_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("starloom.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("No warehouse folder: set starloom.warehouse.dir to a folder every executor can reach")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starloom"


def new_warehouse(spark: SparkSession, label: str, root: str | None = None) -> Warehouse:
    """A warehouse in ``root``, or in a fresh run folder under the warehouse folder."""
    return Warehouse(spark, root or f"{warehouse_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}")


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The star loaded from ``source_dir``, in a warehouse folder named after it.

    The full load is fingerprinted, so this loads only what is missing or
    stale and otherwise just confirms the fingerprint: reports read the
    loaded star instead of recomputing it from raw sources.
    """
    name = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    wh = Warehouse(spark, f"{warehouse_dir(spark)}/star-{name}")
    run_full_load(spark, Sources(spark, source_dir), wh)
    return wh


def _star(spark: SparkSession, source_dir: str) -> Star:
    wh = loaded_warehouse(spark, source_dir)
    return Star(**{n: wh.read(n) for n in STAR_TABLES})


# ------------------------------------------------------------- dimensions

def calendar_dimension(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The calendar, extended to every day with an order or a stock movement; keys never move."""
    wh = new_warehouse(spark, "calendar", root)
    calendar = extend_calendar(wh, DEFAULT_START, DEFAULT_END)
    active = activity_range(Sources(spark, source_dir))
    return extend_calendar(wh, *active) if active else calendar


def customer_feed_into_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One customer dimension from the full extracts and the web shop; the full extracts win."""
    wh = new_warehouse(spark, "all_customers", root)
    return wh.write("dim_customer", dims.customer_dimension_of_all_sources(Sources(spark, source_dir)))


def erase_former_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The customer dimension without the personal data of customers who left."""
    src = Sources(spark, source_dir)
    wh = new_warehouse(spark, "erasure", root)
    if not wh.has("dim_customer"):
        wh.write("dim_customer", dims.customer_dimension(src))
    return members.erase_customers(wh, members.former_customers(wh.read("dim_customer"), src.customers))


def product_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.product_dimension(Sources(spark, source_dir))


def customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.customer_dimension(Sources(spark, source_dir))


def employee_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.employee_dimension(Sources(spark, source_dir))


def store_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.store_dimension(Sources(spark, source_dir))


def customer_feed_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.customer_feed_dimension(Sources(spark, source_dir))


def product_change_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.product_changes(Sources(spark, source_dir))


def scd2_new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products the latest extract adds: the version 1 rows its merge opens."""
    return dims.product_merge_preview(Sources(spark, source_dir))["new_members"]


def scd2_detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products whose tracked values the latest extract changes, old beside new."""
    return dims.product_merge_preview(Sources(spark, source_dir))["changes"]


def scd2_expire(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product rows the latest extract's merge closes, as closed."""
    return dims.product_merge_preview(Sources(spark, source_dir))["expired"]


def scd2_new_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The successor versions the latest extract's merge opens."""
    return dims.product_merge_preview(Sources(spark, source_dir))["successors"]


# ------------------------------------------------------------------ facts

def sales_fact_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append sales facts for orders not yet loaded; quarantine bad amounts."""
    src = Sources(spark, source_dir)
    wh = new_warehouse(spark, "sales_fact_load", root)
    load_dimensions(spark, src, wh)
    return append_sales_facts(src, wh)


def unloaded_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines the full load quarantined, each with the first reason it failed."""
    return loaded_warehouse(spark, source_dir).read(QUARANTINE_TABLE)


def inventory_fact_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily inventory facts, written as a new version that replaces the table."""
    src = Sources(spark, source_dir)
    wh = new_warehouse(spark, "inventory_fact_load", root)
    facts = inventory_facts(src.inventory_transactions, _calendar(spark), dims.product_dimension(src),
                            dims.store_versions(src), with_month=True)
    return wh.write("fact_inventory", facts, partition_by=[MONTH]).drop(MONTH)


def inventory_on_order(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily inventory facts with the quantity on order that day, from purchase orders not yet received."""
    src = Sources(spark, source_dir)
    wh = new_warehouse(spark, "on_order", root)
    load_dimensions(spark, src, wh)
    if not wh.has("fact_inventory"):
        wh.write("fact_inventory", inventory_facts(src.inventory_transactions, wh.read("dim_date"), wh.read("dim_product"),
                                                   wh.read("dim_store"), with_month=True), partition_by=[MONTH])
    return refresh_on_order(wh, src.purchase_orders).select(
        "date_key", "product_key", "store_key", "quantity_on_hand", F.col("quantity_on_order").cast("long"))


def order_fulfilment_fact_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One fact per order that follows it from order to shipment."""
    src = Sources(spark, source_dir)
    wh = new_warehouse(spark, "fulfilment", root)
    load_dimensions(spark, src, wh)
    return load_fulfilment(src, wh)


def sales_fact_point_in_time(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The loaded sales, bound to the dimension versions valid on their order date."""
    return restate_sales(_star(spark, source_dir), new_warehouse(spark, "point_in_time", root))


def load_sales_of_unknown_members(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Sales facts without the loss of a sale: members that no extract lists get a placeholder."""
    src = Sources(spark, source_dir)
    wh = new_warehouse(spark, "all_sales", root)
    if not wh.has("dim_store"):
        load_dimensions(spark, src, wh)
    return members.load_sales_of_unknown_members(src, wh)


def inventory_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return stock_balances(star.fact_inventory, star.dim_date, star.dim_product, star.dim_store)


def negative_stock_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_stock(inventory_balance(spark, source_dir))


def register_views(spark: SparkSession, source_dir: str) -> None:
    """Let ``spark.sql`` query the loaded star and its report views by name."""
    reports.register_views(_star(spark, source_dir))


def report_views_in_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three report views to SQL, and total each of them by its name."""
    reports.publish_views(loaded_warehouse(spark, source_dir))
    return spark.sql(reports.VIEW_TOTALS)


# ---------------------------------------------------------------- reports

def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.cohort_retention(_star(spark, source_dir))


def customer_churn_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.churn_by_cohort(_star(spark, source_dir))


def sales_around_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.sales_around_price_changes(_star(spark, source_dir))


def replenishment_needs(spark: SparkSession, source_dir: str) -> DataFrame:
    return replenishment.replenishment_needs(_star(spark, source_dir), Sources(spark, source_dir).purchase_orders)


def supplier_delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return replenishment.supplier_delivery_times(Sources(spark, source_dir).purchase_orders)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.products_bought_together(_star(spark, source_dir))


def stock_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.stock_ageing(_star(spark, source_dir))


def daily_sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sales(_star(spark, source_dir))


def inventory_status_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_status(_star(spark, source_dir))


def sales_analysis_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_analysis(_star(spark, source_dir))


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category_month(_star(spark, source_dir))


def customer_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_purchases(_star(spark, source_dir))


def sales_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_with_customer(_star(spark, source_dir))


def sales_by_category_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category_year_month(_star(spark, source_dir))


def daily_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_store_sales(_star(spark, source_dir))


def sales_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_week(_star(spark, source_dir))


def weekend_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekend_sales_share(_star(spark, source_dir))


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_product_version(_star(spark, source_dir))


def discount_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.discount_by_category_month(_star(spark, source_dir))


def stock_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock_value_by_category(_star(spark, source_dir))


def sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_country_month(_star(spark, source_dir))


def sales_by_store_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_store_manager(_star(spark, source_dir))


def employee_sales_by_supervisor(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.employee_sales_by_supervisor(_star(spark, source_dir))


def fact_growth_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_growth_by_month(_star(spark, source_dir))


# ----------------------------------------------------------------- audits

def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_order_lines(Sources(spark, source_dir))


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_customer_emails(Sources(spark, source_dir))


def required_column_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.required_column_nulls(Sources(spark, source_dir))


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_foreign_keys(Sources(spark, source_dir))


def over_limit_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.over_limit_values(Sources(spark, source_dir))


def table_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.table_statistics(Sources(spark, source_dir))


def approx_table_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.table_statistics(Sources(spark, source_dir), approximate=True)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.monthly_active_customers(Sources(spark, source_dir))


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.order_total_reconciliation(Sources(spark, source_dir))


def inventory_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.inventory_sales_reconciliation(Sources(spark, source_dir))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orders_without_lines(Sources(spark, source_dir))


def backdated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.backdated_orders(Sources(spark, source_dir))


def dimension_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return audits.dimension_history_audit({
        "product": (dims.product_dimension(src), "product_id"),
        "customer": (dims.customer_dimension(src), "customer_id"),
        "employee": (dims.employee_dimension(src), "employee_id"),
        "store": (dims.store_dimension(src), "store_id"),
    })


def employee_reporting_chains(spark: SparkSession, source_dir: str,
                              extract_date: dt.date = LATEST_EMPLOYEE_EXTRACT) -> DataFrame:
    src = Sources(spark, source_dir)
    return reporting_chains(src.employees.where(F.col("extract_date") == F.lit(extract_date)))


# ---------------------------------------------------------- warehouse jobs

def warehouse_full_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return run_full_load(spark, Sources(spark, source_dir), new_warehouse(spark, "full_load", root))


def star_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.star_referential_integrity(_star(spark, source_dir))


def table_size_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_sizes(loaded_warehouse(spark, source_dir), STAR_TABLES)


def fact_partitioned_layout(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    star = _star(spark, source_dir)
    wh = new_warehouse(spark, "layout", root)
    return write_partitioned_facts(wh, "fact_sales", star.fact_sales, star.dim_date)


def archive_old_facts(spark: SparkSession, source_dir: str, root: str | None = None,
                      cutoff: dt.date = ARCHIVE_CUTOFF) -> DataFrame:
    star = _star(spark, source_dir)
    wh = new_warehouse(spark, "archive", root)
    if not wh.has("fact_sales"):
        write_partitioned_facts(wh, "fact_sales", star.fact_sales, star.dim_date)
    return archive_before(wh, "fact_sales", "fact_sales_archive", star.dim_date, cutoff)


def compact_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite ``order_details`` into files of the target size at a new warehouse location."""
    src = Sources(spark, source_dir)
    return compact_into(new_warehouse(spark, "compact", root), "order_details", src.order_details)


def staged_sales_fact_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage orders since the mark (all of them into an empty warehouse) and load staged facts.

    Customers resolve through the web-shop feed dimension.
    """
    src = Sources(spark, source_dir)
    wh = new_warehouse(spark, "staged_sales", root)
    if not wh.has("dim_date"):
        wh.write("dim_date", _calendar(spark))
        wh.write("dim_product", dims.product_dimension(src))
        wh.write("dim_customer", dims.customer_feed_dimension(src))
    stage_orders(src, wh)
    return append_staged_facts(wh)


def source_typed_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return load_typed_sources(Sources(spark, source_dir), new_warehouse(spark, "typed", root))


def missed_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late lines of loaded orders that the loaded facts do not hold."""
    src = Sources(spark, source_dir)
    wh = loaded_warehouse(spark, source_dir)
    late = src.late_order_lines.select(*LINE_COLUMNS)
    orders = late.select("order_id").distinct()
    lines = src.order_details.join(orders, "order_id", "left_semi").unionByName(late)
    classified = classify_order_lines(src.order_headers.join(orders, "order_id", "left_semi"), lines, wh.read("dim_date"),
                                      wh.read("dim_product"), wh.read("dim_customer"), wh.read("dim_employee"),
                                      wh.read("dim_store"))
    return late_lines(classified, wh.read("fact_sales"))
