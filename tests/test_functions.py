"""Column expressions: calendar parts, money rounding and name handling."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import calendar as cal
from starloom.functions.money import dec, store_money
from starloom.functions.names import full_name, name_part
from starloom.plans.calendar import calendar_days, calendar_dimension


def test_calendar_golden_rows(spark):
    rows = {r["full_date"]: r for r in calendar_dimension(spark, dt.date(2020, 1, 1), dt.date(2024, 12, 31)).collect()}
    assert len(rows) == 1827
    expect = [
        (dt.date(2020, 1, 1), 1, 1, "January  ", 1, 3, "Wednesday", False),
        (dt.date(2020, 2, 29), 60, 1, "February ", 9, 6, "Saturday ", True),
        (dt.date(2021, 1, 1), 367, 1, "January  ", 53, 5, "Friday   ", False),
        (dt.date(2023, 1, 1), 1097, 1, "January  ", 52, 0, "Sunday   ", True),
        (dt.date(2024, 12, 30), 1826, 4, "December ", 1, 1, "Monday   ", False),
    ]
    for day, key, quarter, month_name, week, dow, day_name, weekend in expect:
        r = rows[day]
        assert (r.date_key, r.quarter, r.month_name, r.week, r.day_of_week, r.day_name, r.is_weekend) == (
            key, quarter, month_name, week, dow, day_name, weekend)
        assert r.is_holiday is False


def test_calendar_reversed_range_is_empty(spark):
    assert calendar_days("2021-01-02", "2021-01-01") == 0
    assert calendar_dimension(spark, dt.date(2021, 1, 2), dt.date(2021, 1, 1)).count() == 0


def test_calendar_extension_adds_only_missing_dates(spark):
    first = calendar_dimension(spark, dt.date(2020, 1, 1), dt.date(2020, 1, 10))
    more = calendar_dimension(spark, dt.date(2020, 1, 5), dt.date(2020, 1, 15), existing=first).collect()
    assert [r.full_date for r in more] == [dt.date(2020, 1, d) for d in range(11, 16)]
    assert [r.date_key for r in more] == list(range(11, 16))


def test_money_rounds_half_away_from_zero_and_flags_overflow(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("100000000.00"),)],
                               "x decimal(12,3)")
    got = [r[0] for r in df.select(store_money(F.col("x"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), None]


def test_money_stays_decimal(spark):
    df = spark.createDataFrame([(Decimal("1299.99"), 1, Decimal("0.10"))], "p decimal(10,2), q int, d decimal(4,2)")
    expr = F.col("p") * F.col("q") * (dec(1) - F.col("d")) * dec("0.3")
    assert "decimal" in df.select(expr.alias("v")).schema["v"].dataType.simpleString()
    assert df.select(store_money(expr)).first()[0] == Decimal("351.00")


def test_name_split_and_join(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ann Marie Lee",), ("Solo",), ("Al  Bo",), ("Ann Lee ",), (None,)], "n string")
    got = df.select(name_part("n", 1), name_part("n", 2)).collect()
    assert [tuple(r) for r in got] == [("Ann", "Marie"), ("Solo", ""), ("Al", ""), ("Ann", "Lee"), (None, None)]
    joined = spark.createDataFrame([("A", "B"), ("A", None)], "f string, l string").select(full_name("f", "l"))
    assert [r[0] for r in joined.collect()] == ["A B", None]


def test_day_of_week_counts_sunday_as_zero(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2023, 1, 7),)], "d date")
    assert [r[0] for r in df.select(cal.day_of_week("d")).collect()] == [0, 6]
