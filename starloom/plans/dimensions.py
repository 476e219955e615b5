"""The type-2 dimensions: product, customer, employee, store and the
web-shop customer feed.

Each source table is a series of dated extracts.  A dimension replays the
extracts in date order (one merge per ``extract_date``), which
:func:`starloom.operators.scd2.replay_history` computes in one pass.  The
``*_snapshots`` functions give the cleaned rows of each extract, which the
incremental merge and the streaming load apply one extract at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import name_part
from ..operators.scd2 import (
    Scd2Spec, change_list, detect_changes, expire, new_members, replay_history, resolve_version_key, successors,
)
from ..sources.tables import Sources
from .sqltext import with_parts

GEO = ("city", "state", "country", "postal_code")

PRODUCT = Scd2Spec(
    business_key="product_id", surrogate_key="product_key",
    tracked=("product_name", "category_name", "unit_price"),
    attributes=("product_name", "category_name", "subcategory", "brand", "unit_price"),
)
CUSTOMER = Scd2Spec(
    business_key="customer_id", surrogate_key="customer_key",
    tracked=("first_name", "last_name", "email"),
    attributes=("first_name", "last_name", "email", "phone", "address", *GEO),
)
CUSTOMER_FEED = Scd2Spec(
    business_key="customer_id", surrogate_key="customer_key",
    tracked=("first_name", "last_name", "email"),
    attributes=("first_name", "last_name", "email"),
)
CUSTOMER_OF_ALL_SOURCES = Scd2Spec(
    business_key="customer_id", surrogate_key="customer_key",
    tracked=("source", "first_name", "last_name", "email"),
    attributes=(*CUSTOMER.attributes, "source"),
)
EMPLOYEE = Scd2Spec(
    business_key="employee_id", surrogate_key="employee_key",
    tracked=("first_name", "last_name", "title", "hire_date", "reports_to"),
    attributes=("first_name", "last_name", "title", "hire_date", "reports_to"),
)
STORE = Scd2Spec(
    business_key="store_id", surrogate_key="store_key",
    tracked=("store_name", "manager_id", "address", *GEO),
    attributes=("store_name", "manager_id", "address", *GEO),
)

EMPLOYEE_COLUMNS = ["employee_key", "employee_id", "first_name", "last_name", "title", "hire_date",
                    "supervisor_key", "effective_date", "expiry_date", "is_current", "version"]
STORE_COLUMNS = ["store_key", "store_id", "store_name", "manager_key", "address", *GEO,
                 "effective_date", "expiry_date", "is_current", "version"]


# ---------------------------------------------------------------- snapshots

def product_snapshots(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Extract rows joined to their category; unknown or NULL categories are skipped."""
    cats = categories.select("category_id", "category_name").distinct()
    return (
        products.select("product_id", "product_name", "category_id", "subcategory", "brand", "unit_price",
                        "extract_date")
        .join(cats, "category_id", "inner")
        .select("product_id", *PRODUCT.attributes, "extract_date")
        .distinct()
    )


def customer_snapshots(customers: DataFrame) -> DataFrame:
    """Extract rows with both names present; exact repeats once.

    Repeats meet where all extracts of a customer do, so a replay of them shuffles no more.
    """
    return (
        customers.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .select("customer_id", *CUSTOMER.attributes, "extract_date")
        .repartition("customer_id").distinct()
    )


def customer_feed_snapshots(feed: DataFrame) -> DataFrame:
    """Feed rows with a name, split at single spaces into first and last name."""
    rows = feed.where(F.col("name").isNotNull()).select("customer_id", "name", "email", "extract_date").distinct()
    return rows.select(
        "customer_id",
        name_part("name", 1).alias("first_name"),
        name_part("name", 2).alias("last_name"),
        "email",
        "extract_date",
    )


def employee_snapshots(employees: DataFrame) -> DataFrame:
    return (
        employees.where(F.col("hire_date").isNotNull())
        .select("employee_id", *EMPLOYEE.attributes, "extract_date")
        .distinct()
    )


def store_snapshots(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", *STORE.attributes, "extract_date").distinct()


# --------------------------------------------------------------- dimensions

def product_dimension(src: Sources) -> DataFrame:
    """Product versions tracking name, category name and price."""
    return replay_history(product_snapshots(src.products, src.categories), PRODUCT)


def customer_dimension(src: Sources) -> DataFrame:
    """Customer versions tracking first name, last name and email (NULL-safe)."""
    return replay_history(customer_snapshots(src.customers), CUSTOMER)


def customer_feed_dimension(src: Sources) -> DataFrame:
    """Customer versions built from the web-shop feed's free-text names."""
    return replay_history(customer_feed_snapshots(src.customer_feed), CUSTOMER_FEED)


def customer_snapshots_of_all_sources(customers: DataFrame, feed: DataFrame, signups: DataFrame) -> DataFrame:
    """Customer rows of the full extracts and of the web shop, with the ``source`` that each is from.

    The full extracts win: from the first one that holds a customer's names, the web
    shop's rows of that customer no longer count.  On one date the feed goes before
    the sign-ups.
    """
    day = ["customer_id", "extract_date"]
    fed = customer_feed_snapshots(feed)
    shop = fed.unionByName(customer_feed_snapshots(signups).join(fed.select(*day), day, "left_anti"))
    rows = (
        customer_snapshots(customers).withColumn("source", F.lit("customers"))
        .unionByName(shop.withColumn("source", F.lit("feed")), allowMissingColumns=True)
    )
    listed = F.min(F.when(F.col("source") == "customers", F.col("extract_date"))).over(Window.partitionBy("customer_id"))
    return rows.withColumn("_listed", listed).where(
        (F.col("source") == "customers") | F.col("_listed").isNull() | (F.col("extract_date") < F.col("_listed"))
    ).drop("_listed")


def customer_dimension_of_all_sources(src: Sources) -> DataFrame:
    """One customer dimension from the full extracts, the web-shop feed and its sign-ups."""
    return replay_history(customer_snapshots_of_all_sources(src.customers, src.customer_feed, src.web_signups),
                          CUSTOMER_OF_ALL_SOURCES)


def employee_versions(src: Sources) -> DataFrame:
    """Employee versions still holding the supervisor's business id."""
    return replay_history(employee_snapshots(src.employees), EMPLOYEE)


def with_supervisor_keys(versions: DataFrame) -> DataFrame:
    """Resolve ``reports_to`` to the supervisor version valid on each row's start."""
    resolved = resolve_version_key(versions, versions, "reports_to", "employee_id", "employee_key",
                                   "supervisor_key")
    return resolved.select(*EMPLOYEE_COLUMNS)


def employee_dimension(src: Sources) -> DataFrame:
    return with_supervisor_keys(employee_versions(src))


def with_manager_keys(store_versions: DataFrame, employee_dim: DataFrame) -> DataFrame:
    """Resolve ``manager_id`` to the employee version valid on each row's start."""
    resolved = resolve_version_key(store_versions, employee_dim, "manager_id", "employee_id", "employee_key",
                                   "manager_key")
    return resolved.select(*STORE_COLUMNS)


def store_versions(src: Sources) -> DataFrame:
    """Store versions still holding the manager's business id."""
    return replay_history(store_snapshots(src.stores), STORE)


def store_dimension(src: Sources, employee_dim: DataFrame | None = None) -> DataFrame:
    return with_manager_keys(store_versions(src), employee_dim if employee_dim is not None else employee_dimension(src))


def product_merge_preview(src: Sources) -> dict[str, DataFrame]:
    """What merging the latest product extract into the earlier history does, step by step.

    Returns ``new_members`` (version 1 rows to open), ``changes`` (current
    rows whose tracked values differ, old beside new), ``expired`` (those
    rows as they are closed) and ``successors`` (the versions that open).
    """
    snapshots = product_snapshots(src.products, src.categories)
    latest = snapshots.agg(F.max("extract_date")).first()[0]
    before = replay_history(snapshots.where(F.col("extract_date") < F.lit(latest)), PRODUCT)
    snapshot = snapshots.where(F.col("extract_date") == F.lit(latest))
    changes = detect_changes(before, snapshot, PRODUCT)
    expired = expire(before, changes, PRODUCT, latest).join(
        changes.select(F.col("_old_key").alias("product_key")), "product_key", "left_semi")
    return {
        "new_members": new_members(before, snapshot, PRODUCT, latest),
        "changes": changes.select(
            F.lit(latest).alias("extract_date"), "product_id", F.col("_old_key").alias("product_key"),
            F.col("_old_version").alias("old_version"),
            *[x for c in PRODUCT.tracked for x in (F.col(f"_old_{c}").alias(f"old_{c}"), F.col(c).alias(f"new_{c}"))]),
        "expired": expired,
        "successors": successors(changes, PRODUCT, latest),
    }


def product_changes(src: Sources) -> DataFrame:
    """Products whose tracked attributes changed at each extract after the first."""
    changes = change_list(product_dimension(src), PRODUCT)
    return changes.select(
        F.col("effective_date").alias("extract_date"), "product_id", F.col("old_version").cast("int"),
        "old_product_name", "new_product_name", "old_category_name", "new_category_name",
        "old_unit_price", "new_unit_price",
    )


# ------------------------------------------------------------ reference SQL
# Each extract opens a version when its tracked values differ (NULL-safe)
# from the key's previous present extract; keys number rows by merge date,
# then first versions before later ones, then business id.

def _history_sql(src: str, key: str, tracked: list[str], attrs: list[str], skey: str) -> str:
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in tracked)
    cols = ", ".join(attrs)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY effective_date, version > 1, {key}) AS BIGINT) AS {skey}, *
FROM (
  SELECT {key}, {cols}, extract_date AS effective_date,
         coalesce(lead(extract_date) OVER v - 1, DATE '9999-12-31') AS expiry_date,
         lead(extract_date) OVER v IS NULL AS is_current,
         CAST(row_number() OVER v AS INTEGER) AS version
  FROM (
    SELECT *, lag(extract_date) OVER w IS NULL OR {changed} AS opens
    FROM {src}
    WINDOW w AS (PARTITION BY {key} ORDER BY extract_date)
  ) AS s
  WHERE opens
  WINDOW v AS (PARTITION BY {key} ORDER BY extract_date)
) AS h
"""


PRODUCT_SOURCE_SQL = """
SELECT DISTINCT p.product_id, p.product_name, c.category_name, p.subcategory, p.brand, p.unit_price, p.extract_date
FROM products AS p JOIN categories AS c ON p.category_id = c.category_id
"""
PRODUCT_DIMENSION_SQL = _history_sql(
    "product_source", "product_id", ["product_name", "category_name", "unit_price"],
    ["product_name", "category_name", "subcategory", "brand", "unit_price"], "product_key")

CUSTOMER_SOURCE_SQL = """
SELECT DISTINCT customer_id, first_name, last_name, email, phone, address, city, state, country, postal_code,
       extract_date
FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
"""
CUSTOMER_DIMENSION_SQL = _history_sql(
    "customer_source", "customer_id", ["first_name", "last_name", "email"],
    ["first_name", "last_name", "email", "phone", "address", "city", "state", "country", "postal_code"],
    "customer_key")

CUSTOMER_FEED_SOURCE_SQL = """
SELECT customer_id, split_part(name, ' ', 1) AS first_name, split_part(name, ' ', 2) AS last_name, email,
       extract_date
FROM (SELECT DISTINCT customer_id, name, email, extract_date FROM customer_feed WHERE name IS NOT NULL) AS f
"""
CUSTOMER_FEED_DIMENSION_SQL = _history_sql(
    "customer_feed_source", "customer_id", ["first_name", "last_name", "email"],
    ["first_name", "last_name", "email"], "customer_key")

EMPLOYEE_SOURCE_SQL = """
SELECT DISTINCT employee_id, first_name, last_name, title, hire_date, reports_to, extract_date
FROM employees WHERE hire_date IS NOT NULL
"""
EMPLOYEE_VERSIONS_SQL = _history_sql(
    "employee_source", "employee_id", ["first_name", "last_name", "title", "hire_date", "reports_to"],
    ["first_name", "last_name", "title", "hire_date", "reports_to"], "employee_key")
EMPLOYEE_DIMENSION_SQL = """
SELECT e.employee_key, e.employee_id, e.first_name, e.last_name, e.title, e.hire_date,
       s.employee_key AS supervisor_key, e.effective_date, e.expiry_date, e.is_current, e.version
FROM employee_versions AS e
LEFT JOIN employee_versions AS s
  ON s.employee_id = e.reports_to AND s.effective_date <= e.effective_date AND e.effective_date <= s.expiry_date
"""

STORE_SOURCE_SQL = """
SELECT DISTINCT store_id, store_name, manager_id, address, city, state, country, postal_code, extract_date
FROM stores
"""
STORE_VERSIONS_SQL = _history_sql(
    "store_source", "store_id", ["store_name", "manager_id", "address", "city", "state", "country", "postal_code"],
    ["store_name", "manager_id", "address", "city", "state", "country", "postal_code"], "store_key")
STORE_DIMENSION_SQL = """
SELECT s.store_key, s.store_id, s.store_name, m.employee_key AS manager_key, s.address, s.city, s.state,
       s.country, s.postal_code, s.effective_date, s.expiry_date, s.is_current, s.version
FROM store_versions AS s
LEFT JOIN employee_dimension AS m
  ON m.employee_id = s.manager_id AND m.effective_date <= s.effective_date AND s.effective_date <= m.expiry_date
"""

PRODUCT_PARTS = [("product_source", PRODUCT_SOURCE_SQL), ("product_dimension", PRODUCT_DIMENSION_SQL)]
CUSTOMER_PARTS = [("customer_source", CUSTOMER_SOURCE_SQL), ("customer_dimension", CUSTOMER_DIMENSION_SQL)]
CUSTOMER_FEED_PARTS = [("customer_feed_source", CUSTOMER_FEED_SOURCE_SQL),
                       ("customer_feed_dimension", CUSTOMER_FEED_DIMENSION_SQL)]
EMPLOYEE_PARTS = [("employee_source", EMPLOYEE_SOURCE_SQL), ("employee_versions", EMPLOYEE_VERSIONS_SQL),
                  ("employee_dimension", EMPLOYEE_DIMENSION_SQL)]
STORE_PARTS = [*EMPLOYEE_PARTS, ("store_source", STORE_SOURCE_SQL), ("store_versions", STORE_VERSIONS_SQL),
               ("store_dimension", STORE_DIMENSION_SQL)]
DIMENSION_PARTS = [*PRODUCT_PARTS, *CUSTOMER_PARTS, *STORE_PARTS]

PRODUCT_DIMENSION_HISTORY_SQL = with_parts(PRODUCT_PARTS, "SELECT * FROM product_dimension")
CUSTOMER_DIMENSION_HISTORY_SQL = with_parts(CUSTOMER_PARTS, "SELECT * FROM customer_dimension")
CUSTOMER_FEED_DIMENSION_HISTORY_SQL = with_parts(CUSTOMER_FEED_PARTS, "SELECT * FROM customer_feed_dimension")
EMPLOYEE_DIMENSION_HISTORY_SQL = with_parts(EMPLOYEE_PARTS, "SELECT * FROM employee_dimension")
STORE_DIMENSION_HISTORY_SQL = with_parts(STORE_PARTS, "SELECT * FROM store_dimension")
PRODUCT_CHANGE_LIST_SQL = with_parts(PRODUCT_PARTS, """
SELECT n.effective_date AS extract_date, n.product_id, o.version AS old_version,
       o.product_name AS old_product_name, n.product_name AS new_product_name,
       o.category_name AS old_category_name, n.category_name AS new_category_name,
       o.unit_price AS old_unit_price, n.unit_price AS new_unit_price
FROM product_dimension AS n
JOIN product_dimension AS o ON o.product_id = n.product_id AND o.version = n.version - 1
""")
CUSTOMERS_OF_ALL_SOURCES_SQL = """
SELECT customer_id, first_name, last_name, email, phone, address, city, state, country, postal_code,
       'customers' AS source, extract_date
FROM customer_source
UNION ALL
SELECT f.customer_id, split_part(f.name, ' ', 1), split_part(f.name, ' ', 2), f.email,
       NULL, NULL, NULL, NULL, NULL, NULL, 'feed', f.extract_date
FROM (
  SELECT DISTINCT customer_id, name, email, extract_date FROM customer_feed WHERE name IS NOT NULL
  UNION ALL
  SELECT DISTINCT customer_id, name, email, extract_date FROM web_signups AS w
  WHERE name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM customer_feed AS c
    WHERE c.name IS NOT NULL AND c.customer_id = w.customer_id AND c.extract_date = w.extract_date)
) AS f
LEFT JOIN (SELECT customer_id, min(extract_date) AS listed FROM customer_source GROUP BY customer_id) AS l
  ON l.customer_id = f.customer_id
WHERE l.listed IS NULL OR f.extract_date < l.listed
"""
CUSTOMER_FEED_INTO_CUSTOMERS_SQL = with_parts(
    [CUSTOMER_PARTS[0], ("customers_of_all_sources", CUSTOMERS_OF_ALL_SOURCES_SQL)],
    _history_sql("customers_of_all_sources", "customer_id", ["source", "first_name", "last_name", "email"],
                 ["first_name", "last_name", "email", "phone", "address", "city", "state", "country", "postal_code",
                  "source"], "customer_key"))
