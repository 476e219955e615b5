"""Declared schemas of the operational source tables and how to read them.

Each source is one Parquet dataset named after the table.  The declared
schema fixes column types (money is ``decimal(10,2)``, discounts are
``decimal(4,2)``, timestamps carry no zone), which columns the source
system declares required, and the declared maximum string lengths.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
FRACTION = T.DecimalType(4, 2)
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class SourceTable:
    """A source table: column types, required columns and length limits."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


def _cols(*pairs):
    return tuple(pairs)


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()

# Declared maximum lengths, in Unicode code points, of the source columns.
NAME_LIMITS = {"first_name": 50, "last_name": 50}
GEO_LIMITS = {"city": 50, "state": 50, "country": 50, "postal_code": 20}

SOURCES: dict[str, SourceTable] = {
    t.name: t
    for t in [
        SourceTable(
            "categories",
            _cols(("category_id", L), ("category_name", S), ("description", S)),
            required=("category_name",),
            max_length={"category_name": 50},
        ),
        SourceTable(
            "products",
            _cols(("product_id", L), ("product_name", S), ("category_id", L), ("supplier_id", L),
                  ("unit_price", MONEY), ("units_in_stock", I), ("discontinued", B), ("brand", S),
                  ("subcategory", S), ("created_at", TS), ("extract_date", D)),
            required=("product_name", "unit_price", "units_in_stock"),
            max_length={"product_name": 100},
        ),
        SourceTable(
            "customers",
            _cols(("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
                  ("address", S), ("city", S), ("state", S), ("country", S), ("postal_code", S),
                  ("created_at", TS), ("extract_date", D)),
            required=("first_name", "last_name"),
            max_length={**NAME_LIMITS, "email": 100, "phone": 20, **GEO_LIMITS},
        ),
        SourceTable(
            "customer_feed",
            _cols(("customer_id", L), ("name", S), ("email", S), ("extract_date", D)),
            max_length={"email": 100},
        ),
        SourceTable(
            "employees",
            _cols(("employee_id", L), ("first_name", S), ("last_name", S), ("title", S), ("hire_date", D),
                  ("reports_to", L), ("created_at", TS), ("extract_date", D)),
            required=("first_name", "last_name", "hire_date"),
            max_length={**NAME_LIMITS, "title": 50},
        ),
        SourceTable(
            "stores",
            _cols(("store_id", L), ("store_name", S), ("manager_id", L), ("address", S), ("city", S),
                  ("state", S), ("country", S), ("postal_code", S), ("created_at", TS), ("extract_date", D)),
            required=("store_name",),
            max_length={"store_name": 100, **GEO_LIMITS},
        ),
        SourceTable(
            "order_headers",
            _cols(("order_id", L), ("customer_id", L), ("employee_id", L), ("store_id", L), ("order_date", TS),
                  ("required_date", TS), ("shipped_date", TS), ("status", S), ("total_amount", MONEY),
                  ("created_at", TS)),
            required=("order_date",),
            max_length={"status": 20},
        ),
        SourceTable(
            "order_details",
            _cols(("order_id", L), ("product_id", L), ("unit_price", MONEY), ("quantity", I), ("discount", FRACTION)),
            required=("order_id", "product_id", "unit_price", "quantity"),
        ),
        SourceTable(
            "inventory_transactions",
            _cols(("transaction_id", L), ("store_id", L), ("product_id", L), ("transaction_type", S),
                  ("quantity", I), ("transaction_date", TS), ("reference_id", L), ("created_at", TS)),
            required=("transaction_type", "quantity"),
            max_length={"transaction_type": 20},
        ),
    ]
}

SOURCE_NAMES = tuple(SOURCES)

# Further deliveries that single jobs take in beside the regular load.
DELIVERIES: dict[str, SourceTable] = {
    t.name: t
    for t in [
        SourceTable("web_signups", SOURCES["customer_feed"].columns, max_length={"email": 100}),
        SourceTable("late_order_lines", (*SOURCES["order_details"].columns, ("created_at", TS)),
                    required=SOURCES["order_details"].required),
        SourceTable(
            "purchase_orders",
            _cols(("purchase_order_id", L), ("supplier_id", L), ("store_id", L), ("product_id", L), ("quantity", I),
                  ("order_date", D), ("received_date", D), ("created_at", TS)),
            required=("quantity", "order_date"),
        ),
    ]
}


def conform(df: DataFrame, table: SourceTable) -> DataFrame:
    """Project ``df`` onto the declared columns and types, in declared order."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in table.columns])


class Sources:
    """The raw operational tables of one delivery folder.

    Every table is read lazily from ``<root>/<name>.parquet`` and conformed to
    its declared schema, so filters and projections still reach the scan.
    ``overrides`` supplies frames in place of stored tables (a filtered
    delivery, a staging copy).
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def with_tables(self, **frames: DataFrame) -> "Sources":
        """The same folder with some tables replaced by the given frames."""
        return Sources(self.spark, self.root, {**self._frames, **frames})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            raw = self.spark.read.parquet(self.path(name))
            declared = SOURCES.get(name) or DELIVERIES.get(name)
            self._frames[name] = conform(raw, declared) if declared else raw
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in {**SOURCES, **DELIVERIES}:
            raise AttributeError(name)
        return self.table(name)
