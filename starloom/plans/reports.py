"""Views and reports over the star.

Facts join the dimension rows their keys point at, whatever the version,
so history stays attributed as it was loaded.  Aggregates sum the stored,
already rounded amounts.  Sorted reports spell out the sort so the order
is by code point, with NULLs placed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import full_name
from ..sources.warehouse import Warehouse
from .inventory import INVENTORY_PARTS
from .sales import SALES_PARTS
from .sqltext import with_parts
from .star import STAR_TABLES, Star

TOTAL = "decimal(20,2)"


def _sum_money(col: str, alias: str) -> F.Column:
    return F.sum(col).cast(TOTAL).alias(alias)


def _with_dates(facts: DataFrame, star: Star, *cols: str) -> DataFrame:
    return facts.join(star.dim_date.select("date_key", *cols), "date_key")


def _products(star: Star, *cols: str) -> DataFrame:
    return star.dim_product.select("product_key", *cols)


def _customers(star: Star, *cols: str) -> DataFrame:
    return star.dim_customer.select("customer_key", *cols)


def _stores(star: Star, *cols: str) -> DataFrame:
    return star.dim_store.select("store_key", *cols)


# ------------------------------------------------------------------ views

def daily_sales(star: Star) -> DataFrame:
    """One row per sales fact with its date, names, quantity, sales and profit."""
    return (
        _with_dates(star.fact_sales, star, "full_date")
        .join(_products(star, "product_name"), "product_key")
        .join(_customers(star, "first_name", "last_name"), "customer_key")
        .join(_stores(star, "store_name"), "store_key")
        .select("full_date", "product_name", full_name("first_name", "last_name").alias("customer_name"),
                "store_name", "quantity", "sales_amount", "profit_amount")
    )


def inventory_status(star: Star) -> DataFrame:
    """One row per inventory fact: every day's net movement, not only the latest."""
    return (
        _with_dates(star.fact_inventory, star, "full_date")
        .join(_products(star, "product_name"), "product_key")
        .join(_stores(star, "store_name"), "store_key")
        .select("full_date", "product_name", "store_name", "quantity_on_hand", "stock_value")
    )


def sales_analysis(star: Star) -> DataFrame:
    """Quantity, sales and profit by year, month name, product, category, customer name and store.

    Customers or product versions that share these names fall together.  Few rows do,
    so they are shuffled as they are: totals taken before would fill a task's memory.
    """
    group = ["year", "month_name", "product_name", "category_name", "customer_name", "store_name"]
    rows = (
        _with_dates(star.fact_sales, star, "year", "month_name")
        .join(_products(star, "product_name", "category_name"), "product_key")
        .join(_customers(star, "first_name", "last_name"), "customer_key")
        .join(_stores(star, "store_name"), "store_key")
        .withColumn("customer_name", full_name("first_name", "last_name"))
    )
    return rows.select(*group, "quantity", "sales_amount", "profit_amount").repartition(*group).groupBy(*group).agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        _sum_money("sales_amount", "total_sales"),
        _sum_money("profit_amount", "total_profit"),
    )


def sales_with_customer(star: Star) -> DataFrame:
    """Every fact beside all columns of the customer version it references."""
    fact_cols = star.fact_sales.columns
    cust_cols = [c for c in star.dim_customer.columns if c != "customer_key"]
    return star.fact_sales.join(star.dim_customer, "customer_key").select(*fact_cols, *cust_cols)


def register_views(star: Star) -> None:
    """Expose the star's tables and its three report views to SQL."""
    star.register_views()
    daily_sales(star).createOrReplaceTempView("vw_daily_sales")
    inventory_status(star).createOrReplaceTempView("vw_inventory_status")
    sales_analysis(star).createOrReplaceTempView("vw_sales_analysis")


def publish_views(wh: Warehouse) -> None:
    """Register the views over the tables of ``wh``, and again after each commit to it.

    So facts that are loaded later through the same warehouse object show in them.
    """
    def register(table: str) -> None:
        if table in STAR_TABLES:
            register_views(Star(**{name: wh.read(name) for name in STAR_TABLES}))

    register("fact_sales")
    wh.after_commit(register)


# Rows and totals of the three views, read by their names.
VIEW_TOTALS = """
SELECT 'vw_daily_sales' AS view_name, count(*) AS row_count, sum(quantity) AS total_quantity,
       CAST(sum(sales_amount) AS DECIMAL(30,2)) AS total_amount
FROM vw_daily_sales
UNION ALL
SELECT 'vw_inventory_status', count(*), sum(quantity_on_hand), CAST(sum(stock_value) AS DECIMAL(30,2))
FROM vw_inventory_status
UNION ALL
SELECT 'vw_sales_analysis', count(*), sum(total_quantity), CAST(sum(total_sales) AS DECIMAL(30,2))
FROM vw_sales_analysis
"""


# ---------------------------------------------------------------- reports

def sales_by_category_month(star: Star) -> DataFrame:
    """Sales by padded month name and category, all years together, sorted by both."""
    return (
        _with_dates(star.fact_sales, star, "month_name")
        .join(_products(star, "category_name"), "product_key")
        .groupBy("month_name", "category_name")
        .agg(_sum_money("sales_amount", "total_sales"))
        .orderBy(F.asc_nulls_last("month_name"), F.asc_nulls_last("category_name"))
    )


def customer_purchases(star: Star) -> DataFrame:
    """Fact lines and spend per customer id across all its versions, highest spend first."""
    # The fact key is unique, so its rows are counted per version before the join.
    per_version = star.fact_sales.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales_amount"))
    return (
        per_version.join(_customers(star, "customer_id"), "customer_key")
        .groupBy("customer_id")
        .agg(F.sum("lines").alias("number_of_purchases"), _sum_money("sales_amount", "total_spent"))
        .orderBy(F.desc_nulls_first("total_spent"), F.asc("customer_id"))
    )


def sales_by_category_year_month(star: Star) -> DataFrame:
    return (
        _with_dates(star.fact_sales, star, "year", "month")
        .join(_products(star, "category_name"), "product_key")
        .groupBy("year", "month", "category_name")
        .agg(_sum_money("sales_amount", "total_sales"),
             F.sum("quantity").cast("long").alias("total_quantity"),
             F.count_distinct("order_id").alias("order_count"))
    )


def daily_store_sales(star: Star) -> DataFrame:
    """Sales per day and store id; versions of a store count together under its current name."""
    per_day = (
        _with_dates(star.fact_sales, star, "full_date")
        .join(_stores(star, "store_id"), "store_key")
        .groupBy("full_date", "store_id")
        .agg(_sum_money("sales_amount", "total_sales"),
             _sum_money("profit_amount", "total_profit"),
             F.count_distinct("order_id").alias("order_count"))
    )
    names = star.dim_store.where("is_current").select("store_id", "store_name")
    return per_day.join(names, "store_id", "left").select(
        "full_date", "store_id", "store_name", "total_sales", "total_profit", "order_count")


def sales_by_week(star: Star) -> DataFrame:
    """Sales per calendar year and ISO week, as the calendar holds them side by side."""
    return (
        _with_dates(star.fact_sales, star, "year", "week")
        .groupBy("year", "week")
        .agg(_sum_money("sales_amount", "total_sales"), F.count(F.lit(1)).alias("line_count"))
    )


def weekend_sales_share(star: Star) -> DataFrame:
    weekend = F.col("is_weekend")
    per_year = (
        _with_dates(star.fact_sales, star, "year", "is_weekend")
        .groupBy("year")
        .agg(F.sum(F.when(weekend, F.col("sales_amount")).otherwise(F.lit(0))).cast(TOTAL).alias("weekend_sales"),
             F.sum(F.when(~weekend, F.col("sales_amount")).otherwise(F.lit(0))).cast(TOTAL).alias("weekday_sales"))
    )
    total = F.col("weekend_sales") + F.col("weekday_sales")
    return per_year.withColumn(
        "weekend_share",
        F.when(total == 0, F.lit(None)).otherwise(F.col("weekend_sales").cast("double") / total.cast("double")),
    )


def sales_by_product_version(star: Star) -> DataFrame:
    per_key = star.fact_sales.groupBy("product_key").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        _sum_money("sales_amount", "total_sales"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return per_key.join(_products(star, "product_id", "version", "unit_price", "is_current"), "product_key").select(
        "product_key", "product_id", "version", "unit_price", "is_current", "total_quantity", "total_sales",
        "line_count")


def discount_by_category_month(star: Star) -> DataFrame:
    """Gross value, discount and discount rate by year, month and category."""
    per_group = (
        _with_dates(star.fact_sales, star, "year", "month")
        .join(_products(star, "category_name"), "product_key")
        .groupBy("year", "month", "category_name")
        .agg(F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(38,2)").alias("gross_amount"),
             _sum_money("discount_amount", "discount_amount"))
    )
    rate = F.when(F.col("gross_amount") == 0, F.lit(None)).otherwise(
        F.col("discount_amount").cast("double") / F.col("gross_amount").cast("double"))
    return per_group.withColumn("discount_rate", rate)


def stock_value_by_category(star: Star) -> DataFrame:
    return (
        _with_dates(star.fact_inventory, star, "year", "month")
        .join(_products(star, "category_name"), "product_key")
        .groupBy("year", "month", "category_name")
        .agg(F.sum("quantity_on_hand").cast("long").alias("net_quantity"),
             _sum_money("stock_value", "stock_value"))
    )


def sales_by_country_month(star: Star) -> DataFrame:
    """Sales and distinct customers by the country of the customer version on each fact."""
    return (
        _with_dates(star.fact_sales, star, "year", "month")
        .join(_customers(star, "customer_id", "country"), "customer_key")
        .groupBy("country", "year", "month")
        .agg(_sum_money("sales_amount", "total_sales"), F.count_distinct("customer_id").alias("customer_count"))
    )


def sales_by_store_manager(star: Star) -> DataFrame:
    """Yearly sales per store version with the name of the manager that version points at."""
    per_store = (
        _with_dates(star.fact_sales, star, "year")
        .groupBy("store_key", "year")
        .agg(_sum_money("sales_amount", "total_sales"))
    )
    managers = star.dim_employee.select(
        F.col("employee_key").alias("manager_key"),
        full_name("first_name", "last_name").alias("manager_name"))
    stores = _stores(star, "store_id", "store_name", "manager_key").join(managers, "manager_key", "left")
    return per_store.join(stores, "store_key").select(
        "store_key", "year", "store_id", "store_name", "manager_name", "total_sales")


def employee_sales_by_supervisor(star: Star) -> DataFrame:
    """Yearly sales of the staff under each supervisor, by the supervisor key of each fact's employee."""
    staff = star.dim_employee.select("employee_key", "employee_id", "supervisor_key")
    supervisors = star.dim_employee.select(F.col("employee_key").alias("supervisor_key"),
                                           F.col("employee_id").alias("supervisor_id"))
    per_employee = (
        _with_dates(star.fact_sales, star, "year")
        .groupBy("employee_key", "year")
        .agg(F.sum("sales_amount").alias("_sales"))
    )
    return (
        per_employee.join(staff, "employee_key")
        .join(supervisors, "supervisor_key", "left")
        .groupBy("supervisor_id", "year")
        .agg(_sum_money("_sales", "total_sales"), F.count_distinct("employee_id").alias("staff_count"))
    )


def fact_growth_by_month(star: Star) -> DataFrame:
    """Monthly fact count and growth against the calendar month before.

    A month whose previous calendar month has no facts compares with 0; the
    earliest month has no previous count.  The monthly counts are one row
    per month, so the self-join is small.
    """
    monthly = (
        _with_dates(star.fact_sales, star, "year", "month")
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("fact_count"))
        .withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    )
    prev = monthly.select((F.col("_idx") + 1).alias("_idx"), F.col("fact_count").alias("_prev"))
    # One row per month: the earliest month is found by a window over those rows only.
    joined = monthly.join(prev, "_idx", "left").withColumn("_first", F.min("_idx").over(Window.partitionBy()))
    previous = F.when(F.col("_idx") == F.col("_first"), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.col("_prev"), F.lit(0)).cast("long"))
    growth = F.when(previous.isNull() | (previous == 0), F.lit(None).cast("double")).otherwise(
        (F.col("fact_count") - previous).cast("double") / previous.cast("double"))
    return joined.select("year", "month", "fact_count", previous.alias("previous_count"), growth.alias("growth"))


# ------------------------------------------------------------ reference SQL

_F = "sales_facts AS f JOIN calendar_dimension AS d ON d.date_key = f.date_key"
_NAME = "c.first_name || ' ' || c.last_name"

DAILY_SALES_VIEW_SQL = with_parts(SALES_PARTS, f"""
SELECT d.full_date, p.product_name, {_NAME} AS customer_name, s.store_name, f.quantity, f.sales_amount,
       f.profit_amount
FROM {_F}
JOIN product_dimension AS p ON p.product_key = f.product_key
JOIN customer_dimension AS c ON c.customer_key = f.customer_key
JOIN store_dimension AS s ON s.store_key = f.store_key
""")
SALES_ANALYSIS_VIEW_SQL = with_parts(SALES_PARTS, f"""
SELECT d.year, d.month_name, p.product_name, p.category_name, {_NAME} AS customer_name, s.store_name,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(f.profit_amount) AS DECIMAL(20,2)) AS total_profit
FROM {_F}
JOIN product_dimension AS p ON p.product_key = f.product_key
JOIN customer_dimension AS c ON c.customer_key = f.customer_key
JOIN store_dimension AS s ON s.store_key = f.store_key
GROUP BY ALL
""")
SALES_WITH_CUSTOMER_SQL = with_parts(SALES_PARTS, """
SELECT f.*, c.customer_id, c.first_name, c.last_name, c.email, c.phone, c.address, c.city, c.state, c.country,
       c.postal_code, c.effective_date, c.expiry_date, c.is_current, c.version
FROM sales_facts AS f JOIN customer_dimension AS c ON c.customer_key = f.customer_key
""")
SALES_BY_CATEGORY_MONTH_SQL = with_parts(SALES_PARTS, f"""
SELECT d.month_name, p.category_name, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales
FROM {_F} JOIN product_dimension AS p ON p.product_key = f.product_key
GROUP BY d.month_name, p.category_name
ORDER BY d.month_name, p.category_name
""")
CUSTOMER_PURCHASES_SQL = with_parts(SALES_PARTS, """
SELECT c.customer_id, count(DISTINCT f.sales_key) AS number_of_purchases,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_spent
FROM sales_facts AS f JOIN customer_dimension AS c ON c.customer_key = f.customer_key
GROUP BY c.customer_id
ORDER BY total_spent DESC
""")
SALES_BY_CATEGORY_YEAR_MONTH_SQL = with_parts(SALES_PARTS, f"""
SELECT d.year, d.month, p.category_name, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.order_id) AS order_count
FROM {_F} JOIN product_dimension AS p ON p.product_key = f.product_key
GROUP BY ALL
""")
DAILY_STORE_SALES_SQL = with_parts(SALES_PARTS, f"""
SELECT g.full_date, g.store_id, cur.store_name, g.total_sales, g.total_profit, g.order_count FROM (
  SELECT d.full_date, s.store_id, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
         CAST(sum(f.profit_amount) AS DECIMAL(20,2)) AS total_profit, count(DISTINCT f.order_id) AS order_count
  FROM {_F} JOIN store_dimension AS s ON s.store_key = f.store_key
  GROUP BY ALL
) AS g LEFT JOIN store_dimension AS cur ON cur.store_id = g.store_id AND cur.is_current
""")
SALES_BY_WEEK_SQL = with_parts(SALES_PARTS, f"""
SELECT d.year, d.week, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales, count(*) AS line_count
FROM {_F} GROUP BY ALL
""")
WEEKEND_SALES_SHARE_SQL = with_parts(SALES_PARTS, f"""
SELECT year, weekend_sales, weekday_sales,
       CASE WHEN weekend_sales + weekday_sales = 0 THEN NULL
            ELSE CAST(weekend_sales AS DOUBLE) / CAST(weekend_sales + weekday_sales AS DOUBLE) END AS weekend_share
FROM (
  SELECT d.year,
         CAST(coalesce(sum(f.sales_amount) FILTER (WHERE d.is_weekend), 0) AS DECIMAL(20,2)) AS weekend_sales,
         CAST(coalesce(sum(f.sales_amount) FILTER (WHERE NOT d.is_weekend), 0) AS DECIMAL(20,2)) AS weekday_sales
  FROM {_F} GROUP BY d.year
) AS y
""")
SALES_BY_PRODUCT_VERSION_SQL = with_parts(SALES_PARTS, """
SELECT p.product_key, p.product_id, p.version, p.unit_price, p.is_current,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
       count(*) AS line_count
FROM sales_facts AS f JOIN product_dimension AS p ON p.product_key = f.product_key
GROUP BY ALL
""")
DISCOUNT_BY_CATEGORY_MONTH_SQL = with_parts(SALES_PARTS, f"""
SELECT year, month, category_name, gross_amount, discount_amount,
       CASE WHEN gross_amount = 0 THEN NULL
            ELSE CAST(discount_amount AS DOUBLE) / CAST(gross_amount AS DOUBLE) END AS discount_rate
FROM (
  SELECT d.year, d.month, p.category_name,
         CAST(sum(CAST(f.unit_price AS DECIMAL(38,2)) * f.quantity) AS DECIMAL(38,2)) AS gross_amount,
         CAST(sum(f.discount_amount) AS DECIMAL(20,2)) AS discount_amount
  FROM {_F} JOIN product_dimension AS p ON p.product_key = f.product_key
  GROUP BY ALL
) AS g
""")
SALES_BY_COUNTRY_MONTH_SQL = with_parts(SALES_PARTS, f"""
SELECT c.country, d.year, d.month, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT c.customer_id) AS customer_count
FROM {_F} JOIN customer_dimension AS c ON c.customer_key = f.customer_key
GROUP BY ALL
""")
SALES_BY_STORE_MANAGER_SQL = with_parts(SALES_PARTS, f"""
SELECT f.store_key, d.year, s.store_id, s.store_name, m.first_name || ' ' || m.last_name AS manager_name,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales
FROM {_F}
JOIN store_dimension AS s ON s.store_key = f.store_key
LEFT JOIN employee_dimension AS m ON m.employee_key = s.manager_key
GROUP BY ALL
""")
EMPLOYEE_SALES_BY_SUPERVISOR_SQL = with_parts(SALES_PARTS, f"""
SELECT sup.employee_id AS supervisor_id, d.year, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT e.employee_id) AS staff_count
FROM {_F}
JOIN employee_dimension AS e ON e.employee_key = f.employee_key
LEFT JOIN employee_dimension AS sup ON sup.employee_key = e.supervisor_key
GROUP BY ALL
""")
FACT_GROWTH_BY_MONTH_SQL = with_parts([*SALES_PARTS, ("monthly", f"""
SELECT d.year, d.month, d.year * 12 + d.month - 1 AS idx, count(*) AS fact_count FROM {_F} GROUP BY ALL
""")], """
SELECT m.year, m.month, m.fact_count,
       CASE WHEN m.idx = (SELECT min(idx) FROM monthly) THEN NULL ELSE coalesce(p.fact_count, 0) END
         AS previous_count,
       CASE WHEN m.idx = (SELECT min(idx) FROM monthly) OR coalesce(p.fact_count, 0) = 0 THEN NULL
            ELSE CAST(m.fact_count - p.fact_count AS DOUBLE) / p.fact_count END AS growth
FROM monthly AS m LEFT JOIN monthly AS p ON p.idx = m.idx - 1
""")
INVENTORY_STATUS_VIEW_SQL = with_parts(INVENTORY_PARTS, """
SELECT d.full_date, p.product_name, s.store_name, f.quantity_on_hand, f.stock_value
FROM inventory_facts AS f
JOIN calendar_dimension AS d ON d.date_key = f.date_key
JOIN product_dimension AS p ON p.product_key = f.product_key
JOIN store_dimension AS s ON s.store_key = f.store_key
""")
STOCK_VALUE_BY_CATEGORY_SQL = with_parts(INVENTORY_PARTS, """
SELECT d.year, d.month, p.category_name, CAST(sum(f.quantity_on_hand) AS BIGINT) AS net_quantity,
       CAST(sum(f.stock_value) AS DECIMAL(20,2)) AS stock_value
FROM inventory_facts AS f
JOIN calendar_dimension AS d ON d.date_key = f.date_key
JOIN product_dimension AS p ON p.product_key = f.product_key
GROUP BY ALL
""")
REPORT_VIEWS_IN_SQL = with_parts(
    [("vw_daily_sales", DAILY_SALES_VIEW_SQL), ("vw_inventory_status", INVENTORY_STATUS_VIEW_SQL),
     ("vw_sales_analysis", SALES_ANALYSIS_VIEW_SQL)], VIEW_TOTALS)
