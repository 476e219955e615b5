"""Calendar column expressions.

Month and day names are English and space-padded to nine characters, the
width of the longest names (``September``, ``Wednesday``), so that they
sort and compare exactly as a fixed-width name column does.  Day of week
counts Sunday as 0 through Saturday as 6, and weeks are ISO weeks, which
can sit beside a different calendar year (2024-12-30 is in week 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9
WEEKEND_DAYS = (0, 6)  # Sunday and Saturday, counting Sunday as 0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(d) -> Column:
    return F.rpad(F.date_format(_col(d), "MMMM"), NAME_WIDTH, " ")


def day_name(d) -> Column:
    return F.rpad(F.date_format(_col(d), "EEEE"), NAME_WIDTH, " ")


def day_of_week(d) -> Column:
    """Sunday = 0 ... Saturday = 6 (Spark's own ``dayofweek`` starts at 1)."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def iso_week(d) -> Column:
    return F.weekofyear(_col(d)).cast("int")


def is_weekend(d) -> Column:
    return day_of_week(d).isin(*WEEKEND_DAYS)


def year_month(d) -> Column:
    """``YYYY-MM`` of a date, used as a layout-only partition column."""
    return F.date_format(_col(d), "yyyy-MM")
