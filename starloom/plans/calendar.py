"""The calendar dimension: one row per day with its calendar attributes.

Built set-based from ``spark.range`` rather than a day-by-day loop.  The
row count is fixed by the date range (a parameter known on the driver), so
the calendar is the one dimension that is always safe to broadcast.
Extending an existing calendar adds only the missing dates, numbered after
its highest key, so facts already pointing at it never move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..sources.tables import Sources
from ..sources.warehouse import Warehouse

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)

CALENDAR_COLUMNS = ("date_key", "full_date", "year", "quarter", "month", "month_name", "day", "week",
                    "day_of_week", "day_name", "is_weekend", "is_holiday")


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def calendar_days(start, end) -> int:
    """Number of days from ``start`` to ``end`` inclusive; 0 when reversed."""
    return max((_as_date(end) - _as_date(start)).days + 1, 0)


def calendar_dimension(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END,
                       existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows for ``start``..``end``; empty if ``start`` is after ``end``.

    ``date_key`` counts days from 1 at ``start``.  With ``existing``, only its
    missing dates are returned, keyed after its highest ``date_key`` in date order.
    """
    start = _as_date(start)
    days = calendar_days(start, end)
    ids = spark.range(days, numPartitions=max(1, min(8, days // 4096 + 1)))
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    frame = ids.select((F.col("id") + 1).alias("date_key"), d.alias("full_date"))
    if existing is not None:
        # Bounded by the date range: one window over at most `days` rows.
        base = existing.agg(F.max("date_key")).first()[0] or 0
        frame = (
            frame.drop("date_key")
            .join(existing.select("full_date"), "full_date", "left_anti")
            .withColumn("date_key", F.lit(base) + F.row_number().over(Window.orderBy("full_date")))
        )
    fd = F.col("full_date")
    return frame.select(
        F.col("date_key").cast("long").alias("date_key"),
        fd,
        F.year(fd).alias("year"),
        F.quarter(fd).alias("quarter"),
        F.month(fd).alias("month"),
        cal.month_name(fd).alias("month_name"),
        F.dayofmonth(fd).alias("day"),
        cal.iso_week(fd).alias("week"),
        cal.day_of_week(fd).alias("day_of_week"),
        cal.day_name(fd).alias("day_name"),
        cal.is_weekend(fd).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def extend_calendar(wh: Warehouse, start, end) -> DataFrame:
    """Add the missing days of ``start``..``end`` to ``dim_date``; rows already there keep their keys."""
    existing = wh.read_or("dim_date")
    missing = calendar_dimension(wh.spark, start, end, existing)
    if existing is not None and missing.isEmpty():
        return existing
    return wh.write("dim_date", missing, action="append")


def activity_range(src: Sources) -> tuple[dt.date, dt.date] | None:
    """The first and last day with an order or a stock movement; None without any."""
    days = src.order_headers.select(F.to_date("order_date").alias("day")).unionByName(
        src.inventory_transactions.select(F.to_date("transaction_date").alias("day")))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    return None if first is None else (first, last)


# Reference SQL: the default calendar, 2020-01-01 through 2025-12-31.
CALENDAR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS date_key,
       CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       rpad(monthname(d), 9, ' ') AS month_name,
       CAST(day(d) AS INTEGER) AS day,
       CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend,
       false AS is_holiday
FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)
"""

# The default calendar, then every other day of activity numbered after it.
CALENDAR_DIMENSION_SQL = f"""
WITH calendar_dimension AS ({CALENDAR_SQL}),
activity AS (
  SELECT CAST(order_date AS DATE) AS day FROM order_headers
  UNION ALL SELECT CAST(transaction_date AS DATE) FROM inventory_transactions
),
added AS (
  SELECT CAST(d AS DATE) AS d
  FROM generate_series((SELECT min(day) FROM activity), (SELECT max(day) FROM activity), INTERVAL 1 DAY) AS t(d)
  WHERE CAST(d AS DATE) NOT IN (SELECT full_date FROM calendar_dimension)
)
SELECT * FROM calendar_dimension
UNION ALL
SELECT CAST((SELECT max(date_key) FROM calendar_dimension) + row_number() OVER (ORDER BY d) AS BIGINT), d,
       CAST(year(d) AS INTEGER), CAST(quarter(d) AS INTEGER), CAST(month(d) AS INTEGER),
       rpad(monthname(d), 9, ' '), CAST(day(d) AS INTEGER), CAST(weekofyear(d) AS INTEGER),
       CAST(dayofweek(d) AS INTEGER), rpad(dayname(d), 9, ' '), dayofweek(d) IN (0, 6), false
FROM added
"""
