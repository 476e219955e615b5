"""The star schema as a set of DataFrames, and its dimensions built from sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import Sources
from . import dimensions as dims
from .calendar import DEFAULT_END, DEFAULT_START, calendar_dimension

STAR_TABLES = ("dim_date", "dim_product", "dim_customer", "dim_employee", "dim_store", "fact_sales",
               "fact_inventory")


class Star:
    """The seven star tables; each is a DataFrame or a builder called on first use."""

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(STAR_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing star tables: {sorted(missing)}")
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        value = self._tables[name]
        if callable(value):
            value = value()
            self._tables[name] = value
        return value

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STAR_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def register_views(self) -> None:
        """Expose every table as a temp view so reports can also be written in SQL."""
        for name in STAR_TABLES:
            self.table(name).createOrReplaceTempView(name)


def build_dimensions(spark: SparkSession, src: Sources, start: dt.date = DEFAULT_START,
                     end: dt.date = DEFAULT_END) -> dict[str, DataFrame]:
    employee = dims.employee_dimension(src)
    return {
        "dim_date": calendar_dimension(spark, start, end),
        "dim_product": dims.product_dimension(src),
        "dim_customer": dims.customer_dimension(src),
        "dim_employee": employee,
        "dim_store": dims.store_dimension(src, employee),
    }
