"""Column defaults for deliveries that omit columns.

A column the delivery does not carry takes its declared default; a column
it carries keeps every value as delivered, an explicit NULL included.  This
is the rule of ``INSERT`` with a column list, never a ``fillna``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import SourceTable, conform

# Declared defaults of source columns: order status 'Pending', discount 0, not discontinued.
DEFAULTS = {
    "order_headers": {"status": "Pending"},
    "order_details": {"discount": 0},
    "products": {"discontinued": False},
}


def fill_defaults(delivery: DataFrame, table: SourceTable, defaults: dict | None = None) -> DataFrame:
    """Add each declared column the delivery lacks: its default, else NULL."""
    defaults = DEFAULTS.get(table.name, {}) if defaults is None else defaults
    out = delivery
    for name, dtype in table.columns:
        if name not in delivery.columns:
            out = out.withColumn(name, F.lit(defaults.get(name)).cast(dtype))
    return conform(out, table)


def combine_deliveries(deliveries: list[DataFrame], table: SourceTable, defaults: dict | None = None) -> DataFrame:
    """Union deliveries of one table, each completed with defaults; repeats kept."""
    return reduce(lambda a, b: a.unionByName(b), [fill_defaults(d, table, defaults) for d in deliveries])
