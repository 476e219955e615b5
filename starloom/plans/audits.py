"""Quality audits over the operational sources and the loaded star.

Source audits report what a database would have rejected on insert
(duplicate keys, NULLs in required columns, orphan references, over-long
values) plus reconciliations between tables.  Star audits check the
type-2 invariants and referential integrity of what a load wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY_MAX, dec
from ..operators.checks import column_profile, duplicate_keys, null_counts, orphan_keys, over_length
from ..operators.scd2 import OPEN_END
from ..sources.tables import SOURCE_NAMES, SOURCES, Sources
from .dimensions import CUSTOMER_PARTS, PRODUCT_PARTS, STORE_PARTS
from .sales import distinct_headers, distinct_lines
from .sqltext import with_parts
from .star import Star

# Child column -> parent table and column, for every source relationship.
RELATIONSHIPS = [
    ("products", "category_id", "categories", "category_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "store_id", "stores", "store_id"),
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("employees", "reports_to", "employees", "employee_id"),
    ("stores", "manager_id", "employees", "employee_id"),
    ("inventory_transactions", "store_id", "stores", "store_id"),
    ("inventory_transactions", "product_id", "products", "product_id"),
]

# Declared maximum lengths by column name, in code points.
LENGTH_LIMITS = {
    "product_name": 100, "store_name": 100,
    "category_name": 50, "first_name": 50, "last_name": 50, "title": 50, "city": 50, "state": 50, "country": 50,
    "email": 100,
    "phone": 20, "postal_code": 20, "status": 20, "transaction_type": 20,
}
ADDRESS_LIMIT = ("customers", "address", 200)

# Star references: table, key column, dimension, dimension key.
STAR_REFERENCES = [
    ("fact_sales", "date_key", "dim_date", "date_key"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "employee_key", "dim_employee", "employee_key"),
    ("fact_sales", "store_key", "dim_store", "store_key"),
    ("fact_inventory", "date_key", "dim_date", "date_key"),
    ("fact_inventory", "product_key", "dim_product", "product_key"),
    ("fact_inventory", "store_key", "dim_store", "store_key"),
    ("dim_employee", "supervisor_key", "dim_employee", "employee_key"),
    ("dim_store", "manager_key", "dim_employee", "employee_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ----------------------------------------------------------------- sources

def duplicate_order_lines(src: Sources) -> DataFrame:
    """(order_id, product_id) keys held by more than one line, repeats included."""
    return duplicate_keys(src.order_details, ["order_id", "product_id"]).select(
        "order_id", "product_id", "row_count", "distinct_rows")


def duplicate_customer_emails(src: Sources) -> DataFrame:
    """Emails held by two or more customers in one extract, compared exactly."""
    holders = src.customers.where(F.col("email").isNotNull()).select("extract_date", "email", "customer_id").distinct()
    return (
        holders.groupBy("extract_date", "email")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.min("customer_id").alias("min_customer_id"))
        .where(F.col("customer_count") > 1)
    )


def required_column_nulls(src: Sources) -> DataFrame:
    """NULL counts of every column the source declares required, zeros included."""
    return _union([null_counts(src.table(t), t, SOURCES[t].required) for t in SOURCE_NAMES if SOURCES[t].required])


def orphan_foreign_keys(src: Sources) -> DataFrame:
    """Foreign-key values with no parent row in any extract of the parent table."""
    frames = []
    for child, col, parent, pcol in RELATIONSHIPS:
        orphans = orphan_keys(src.table(child), col, src.table(parent), pcol)
        frames.append(orphans.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                     "orphan_id", "row_count"))
    return _union(frames)


def over_limit_values(src: Sources) -> DataFrame:
    """Values longer than their declared length, and line gross amounts that overflow money."""
    frames = []
    for name in SOURCE_NAMES:
        df = src.table(name)
        limits = {c: n for c, n in LENGTH_LIMITS.items() if c in df.columns}
        if name == ADDRESS_LIMIT[0]:
            limits[ADDRESS_LIMIT[1]] = ADDRESS_LIMIT[2]
        if limits:
            frames.append(over_length(df, name, limits))
    lines = src.order_details
    gross = lines.agg(F.count_if(F.abs(F.col("unit_price") * F.col("quantity")) > F.lit(MONEY_MAX)).alias("v"))
    frames.append(gross.select(F.lit("order_details").alias("table_name"), F.lit("gross_amount").alias("column_name"),
                               F.col("v").cast("long").alias("violations"),
                               F.lit(None).cast("int").alias("max_length")).where(F.col("violations") > 0))
    return _union(frames)


def table_statistics(src: Sources, approximate: bool = False) -> DataFrame:
    """Per-column row, NULL and distinct counts for all nine sources."""
    return _union([column_profile(src.table(t), t, approximate=approximate) for t in SOURCE_NAMES])


def order_total_reconciliation(src: Sources) -> DataFrame:
    """Orders whose recorded total differs from the sum of their lines.

    A line total is the exact sum of price x quantity x (1 - discount),
    rounded once; NULL when any line misses a price, quantity or discount,
    and 0 for an order without lines.
    """
    headers = src.order_headers.where(F.col("total_amount").isNotNull()).select("order_id", "total_amount").distinct()
    lines = distinct_lines(src.order_details)
    incomplete = F.col("unit_price").isNull() | F.col("quantity").isNull() | F.col("discount").isNull()
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity") * (dec(1) - F.col("discount"))).alias("_sum"),
        F.count_if(incomplete).alias("_incomplete"),
    )
    line_total = F.when(F.col("_incomplete") > 0, F.lit(None)).otherwise(
        F.coalesce(F.round(F.col("_sum"), 2), F.lit(0))).cast("decimal(38,2)")
    joined = headers.join(per_order, "order_id", "left").withColumn(
        "line_total", F.when(F.col("_incomplete").isNull(), F.lit(0).cast("decimal(38,2)")).otherwise(line_total))
    out = joined.select(
        "order_id", "total_amount", "line_total",
        (F.col("total_amount") - F.col("line_total")).cast("decimal(38,2)").alias("difference"))
    return out.where(F.col("line_total").isNull() | (F.col("line_total") != F.col("total_amount")))


def inventory_sales_reconciliation(src: Sources) -> DataFrame:
    """Units ordered against units recorded leaving stock, per product and month."""
    headers = distinct_headers(src.order_headers).select("order_id", "order_date")
    ordered = (
        distinct_lines(src.order_details).join(headers, "order_id", "inner")
        .where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("quantity").cast("long").alias("ordered_units"))
    )
    shipped = (
        src.inventory_transactions.select("transaction_id", "product_id", "transaction_type", "quantity",
                                          "transaction_date").distinct()
        .where((F.col("transaction_type") == "OUT") & F.col("product_id").isNotNull()
               & F.col("transaction_date").isNotNull())
        .groupBy("product_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
        .agg(F.sum("quantity").cast("long").alias("shipped_units"))
    )
    both = ordered.join(shipped, ["product_id", "year", "month"], "full_outer")
    o, s = F.coalesce("ordered_units", F.lit(0)), F.coalesce("shipped_units", F.lit(0))
    return both.select("product_id", "year", "month", o.cast("long").alias("ordered_units"),
                       s.cast("long").alias("shipped_units"), (o - s).cast("long").alias("difference"))


def orders_without_lines(src: Sources) -> DataFrame:
    headers = src.order_headers.distinct()
    with_lines = src.order_details.select("order_id").distinct()
    return headers.join(with_lines, "order_id", "left_anti").select(
        "order_id", "customer_id", "store_id", "order_date", "status")


def backdated_orders(src: Sources) -> DataFrame:
    """Orders entered on a later day than their order date."""
    headers = src.order_headers.select("order_id", "order_date", "created_at").distinct()
    late = F.datediff(F.to_date("created_at"), F.to_date("order_date"))
    return headers.where(late > 0).select("order_id", "order_date", "created_at", late.cast("int").alias("days_late"))


def monthly_active_customers(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++), exact order counts."""
    headers = src.order_headers.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date").distinct()
    return headers.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"),
        # Headers are distinct already; an exact distinct count beside the estimate would keep a sketch per order.
        F.count(F.lit(1)).alias("order_count"),
    )


# -------------------------------------------------------------------- star

def dimension_history_audit(dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Type-2 invariants per dimension and business id.

    ``dimensions`` maps a dimension label to (frame, business key).  Problems:
    ``current_count`` (not exactly one current row), ``reversed`` (expiry
    before effective date), ``gap_or_overlap`` (a version not starting the
    day after its predecessor expired) and ``open_flag`` (open end and
    current flag disagree).
    """
    frames = []
    for label, (dim, key) in dimensions.items():
        rows = dim.select(F.col(key).cast("long").alias("business_id"), "version", "effective_date", "expiry_date",
                          "is_current")
        counts = (
            rows.groupBy("business_id").agg(F.count_if(F.col("is_current")).alias("_n"))
            .where(F.col("_n") != 1)
            .select(F.lit(label).alias("dimension"), "business_id", F.lit(None).cast("int").alias("version"),
                    F.lit("current_count").alias("problem"))
        )
        by_id = Window.partitionBy("business_id").orderBy("version")
        prev_expiry = F.lag("expiry_date").over(by_id)
        flagged = rows.select(
            "business_id", "version",
            (F.col("expiry_date") < F.col("effective_date")).alias("reversed"),
            (prev_expiry.isNotNull() & (F.col("effective_date") != F.date_add(prev_expiry, 1))).alias("gap_or_overlap"),
            ((F.col("expiry_date") == F.lit(OPEN_END)) != F.col("is_current")).alias("open_flag"),
        )
        per_row = flagged.select(
            "business_id", "version",
            F.explode(F.array(*[F.when(F.col(p), F.lit(p)) for p in ("reversed", "gap_or_overlap", "open_flag")]))
            .alias("problem"),
        ).where(F.col("problem").isNotNull())
        frames += [counts, per_row.select(F.lit(label).alias("dimension"), "business_id",
                                          F.col("version").cast("int"), "problem")]
    return _union(frames)


def star_referential_integrity(star: Star) -> DataFrame:
    """Non-NULL dimension keys in facts and dimensions that match no dimension row."""
    frames = []
    for table, col, dim, key in STAR_REFERENCES:
        missing = orphan_keys(star.table(table), col, star.table(dim), key)
        frames.append(missing.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                     F.col("orphan_id").alias("missing_key"), "row_count"))
    return _union(frames)


# ------------------------------------------------------------ reference SQL

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, count(*) AS row_count,
       count(DISTINCT (order_id, product_id, unit_price, quantity, discount)) AS distinct_rows
FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id HAVING count(*) > 1
"""
DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT extract_date, email, count(DISTINCT customer_id) AS customer_count, min(customer_id) AS min_customer_id
FROM customers WHERE email IS NOT NULL
GROUP BY extract_date, email HAVING count(DISTINCT customer_id) > 1
"""
REQUIRED_COLUMN_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM {t}"
    for t in SOURCE_NAMES for c in SOURCES[t].required
)
ORPHAN_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, c.{col} AS orphan_id, count(*) AS row_count "
    f"FROM {child} AS c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
    f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY c.{col}"
    for child, col, parent, pcol in RELATIONSHIPS
)
OVER_LIMIT_VALUES_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {n}) AS violations, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t} HAVING count(*) FILTER (WHERE length({c}) > {n}) > 0"
        for t in SOURCE_NAMES
        for c, n in [*[(c, n) for c, n in LENGTH_LIMITS.items() if c in SOURCES[t].column_names],
                     *([ADDRESS_LIMIT[1:]] if t == ADDRESS_LIMIT[0] else [])]
    ]
    + ["SELECT 'order_details', 'gross_amount', count(*), CAST(NULL AS INTEGER) FROM order_details "
       "WHERE abs(CAST(unit_price AS DECIMAL(38,2)) * quantity) > 99999999.99 HAVING count(*) > 0"]
)
TABLE_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {t}"
    for t in SOURCE_NAMES for c in SOURCES[t].column_names
)
ORDER_TOTAL_RECONCILIATION_SQL = """
SELECT * FROM (
  SELECT h.order_id, h.total_amount, l.line_total, CAST(h.total_amount - l.line_total AS DECIMAL(38,2)) AS difference
  FROM (SELECT DISTINCT order_id, total_amount FROM order_headers WHERE total_amount IS NOT NULL) AS h
  LEFT JOIN LATERAL (
    SELECT CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(38,2))
                WHEN count(*) FILTER (WHERE unit_price IS NULL OR quantity IS NULL OR discount IS NULL) > 0 THEN NULL
                ELSE CAST(round(sum(CAST(unit_price AS DECIMAL(38,2)) * quantity * (1 - discount)), 2)
                          AS DECIMAL(38,2)) END AS line_total
    FROM (SELECT DISTINCT * FROM order_details) AS d WHERE d.order_id = h.order_id
  ) AS l ON true
) AS r
WHERE line_total IS NULL OR line_total <> total_amount
"""
INVENTORY_SALES_RECONCILIATION_SQL = """
WITH o AS (
  SELECT l.product_id, CAST(year(h.order_date) AS INTEGER) AS year, CAST(month(h.order_date) AS INTEGER) AS month,
         CAST(sum(l.quantity) AS BIGINT) AS ordered_units
  FROM (SELECT DISTINCT * FROM order_details) AS l
  JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) AS h ON h.order_id = l.order_id
  WHERE l.product_id IS NOT NULL AND h.order_date IS NOT NULL
  GROUP BY ALL
), s AS (
  SELECT product_id, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
         CAST(sum(quantity) AS BIGINT) AS shipped_units
  FROM (SELECT DISTINCT * FROM inventory_transactions) AS m
  WHERE transaction_type = 'OUT' AND product_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY ALL
)
SELECT coalesce(o.product_id, s.product_id) AS product_id, coalesce(o.year, s.year) AS year,
       coalesce(o.month, s.month) AS month, coalesce(o.ordered_units, 0) AS ordered_units,
       coalesce(s.shipped_units, 0) AS shipped_units,
       coalesce(o.ordered_units, 0) - coalesce(s.shipped_units, 0) AS difference
FROM o FULL OUTER JOIN s ON o.product_id = s.product_id AND o.year = s.year AND o.month = s.month
"""
ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT order_id, customer_id, store_id, order_date, status FROM order_headers AS h
WHERE NOT EXISTS (SELECT 1 FROM order_details AS d WHERE d.order_id = h.order_id)
"""
BACKDATED_ORDERS_SQL = """
SELECT DISTINCT order_id, order_date, created_at,
       CAST(CAST(created_at AS DATE) - CAST(order_date AS DATE) AS INTEGER) AS days_late
FROM order_headers WHERE CAST(created_at AS DATE) > CAST(order_date AS DATE)
"""
EMPLOYEE_REPORTING_CHAINS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT employee_id, reports_to FROM employees WHERE extract_date = DATE '2026-01-01'
), walk(employee_id, at_id, depth, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM e
  UNION ALL
  SELECT w.employee_id, p.reports_to, w.depth + 1, list_append(w.path, p.reports_to)
  FROM walk AS w JOIN e AS p ON p.employee_id = w.at_id
  WHERE p.reports_to IS NOT NULL AND p.reports_to IN (SELECT employee_id FROM e)
    AND NOT list_contains(w.path, p.reports_to)
), last AS (
  SELECT employee_id, arg_max(at_id, depth) AS at_id, max(depth) AS depth FROM walk GROUP BY employee_id
)
SELECT l.employee_id,
       CASE WHEN p.reports_to IS NOT NULL AND p.reports_to IN (SELECT employee_id FROM e) THEN NULL ELSE l.at_id END
         AS top_id,
       CASE WHEN p.reports_to IS NOT NULL AND p.reports_to IN (SELECT employee_id FROM e) THEN NULL
            ELSE CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN p.reports_to IS NULL THEN 'ok'
            WHEN p.reports_to NOT IN (SELECT employee_id FROM e) THEN 'broken' ELSE 'cycle' END AS status
FROM last AS l JOIN e AS p ON p.employee_id = l.at_id
"""
_AUDIT_DIMS = [("product", "product_dimension", "product_id"), ("customer", "customer_dimension", "customer_id"),
               ("employee", "employee_dimension", "employee_id"), ("store", "store_dimension", "store_id")]
DIMENSION_HISTORY_AUDIT_SQL = with_parts(
    [*PRODUCT_PARTS, *CUSTOMER_PARTS, *STORE_PARTS],
    "\nUNION ALL\n".join(
        f"""SELECT '{label}' AS dimension, {key} AS business_id, CAST(NULL AS INTEGER) AS version,
       'current_count' AS problem FROM {table} GROUP BY {key} HAVING count(*) FILTER (WHERE is_current) <> 1
UNION ALL
SELECT '{label}', {key}, version, 'reversed' FROM {table} WHERE expiry_date < effective_date
UNION ALL
SELECT '{label}', {key}, version, 'gap_or_overlap' FROM (
  SELECT {key}, version, effective_date, lag(expiry_date) OVER (PARTITION BY {key} ORDER BY version) AS prev
  FROM {table}) AS g WHERE prev IS NOT NULL AND effective_date <> prev + 1
UNION ALL
SELECT '{label}', {key}, version, 'open_flag' FROM {table}
WHERE (expiry_date = DATE '9999-12-31') <> is_current"""
        for label, table, key in _AUDIT_DIMS))
