"""Exact money arithmetic.

Amounts are computed on decimal columns with decimal literals (a Python
float literal would turn the product into a double), then rounded once,
half away from zero, to two places when stored.  A value that does not fit
the money type ``decimal(10,2)`` becomes NULL instead of raising, so loads
can quarantine it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
MONEY_MAX = Decimal("99999999.99")


def dec(value) -> Column:
    """A decimal literal; never pass floats into money expressions."""
    return F.lit(Decimal(str(value)))


def store_money(amount: Column) -> Column:
    """Round half away from zero to 2 places; NULL if it overflows money."""
    return F.round(amount, 2).try_cast(MONEY_TYPE)
