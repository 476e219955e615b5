"""Analyses of customers, prices and stock on small stars made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import insights
from starloom.plans.calendar import calendar_dimension
from starloom.plans.insights import churn_by_cohort, sales_around_price_changes
from starloom.plans.replenishment import replenishment_needs, supplier_delivery_times
from starloom.plans.star import STAR_TABLES, Star

START, END = dt.date(2023, 1, 1), dt.date(2023, 12, 31)
ORDERS = ("purchase_order_id long, supplier_id long, store_id long, product_id long, quantity int, order_date date, "
          "received_date date, created_at timestamp_ntz")


def _star(spark, sales=(), stock=()):
    """``sales``: (day, product key, customer key, units, amount); ``stock``: (day, net, sold) of product 1, store 1."""
    def number(day):
        return (day - START).days + 1

    tables = dict.fromkeys(STAR_TABLES)
    tables["dim_date"] = calendar_dimension(spark, START, END)
    # Product 1 changes its price on 1 July, and its name alone on 1 October.
    tables["dim_product"] = spark.createDataFrame(
        [(11, 1, Decimal("2.00"), START, 1), (12, 1, Decimal("3.00"), dt.date(2023, 7, 1), 2),
         (13, 1, Decimal("3.00"), dt.date(2023, 10, 1), 3), (21, 2, Decimal("9.00"), START, 1)],
        "product_key long, product_id long, unit_price decimal(10,2), effective_date date, version int")
    tables["dim_customer"] = spark.createDataFrame([(31, 1), (32, 1), (33, 2), (34, 3)], "customer_key long, customer_id long")
    tables["dim_store"] = spark.createDataFrame([(41, 1)], "store_key long, store_id long")
    tables["fact_sales"] = spark.createDataFrame(
        [(number(day), product, customer, units, Decimal(amount)) for day, product, customer, units, amount in sales],
        "date_key long, product_key long, customer_key long, quantity int, sales_amount decimal(10,2)")
    tables["fact_inventory"] = spark.createDataFrame(
        [(number(day), 11, 41, net, sold) for day, net, sold in stock],
        "date_key long, product_key long, store_key long, quantity_on_hand int, quantity_sold int")
    return Star(**tables)


def test_lost_customers_follow_the_customer_not_the_version(spark):
    star = _star(spark, sales=[
        (dt.date(2023, 1, 5), 11, 31, 1, "2.00"), (dt.date(2023, 12, 1), 11, 32, 1, "3.00"),  # customer 1 came back
        (dt.date(2023, 1, 9), 11, 33, 2, "4.00"), (dt.date(2023, 6, 30), 11, 34, 1, "5.00")])
    got = {r.cohort_month: (r.cohort_size, r.lost_customers, r.lost_sales, r.lost_share)
           for r in churn_by_cohort(star, dt.date(2023, 12, 31), months=6).collect()}
    assert got == {"2023-01": (2, 1, Decimal("4.00"), 0.5), "2023-06": (1, 1, Decimal("5.00"), 1.0)}
    assert churn_by_cohort(_star(spark)).count() == 0


def test_sales_around_a_price_change(spark):
    star = _star(spark, sales=[
        (dt.date(2023, 6, 20), 13, 31, 50, "100.00"),  # before the days compared
        (dt.date(2023, 6, 21), 13, 31, 4, "8.00"), (dt.date(2023, 6, 30), 11, 31, 2, "4.00"),
        (dt.date(2023, 7, 1), 13, 33, 1, "3.00"), (dt.date(2023, 7, 5), 21, 33, 7, "63.00")])
    row, = sales_around_price_changes(star, days=10).collect()
    assert (row.product_id, row.changed_on, row.old_price, row.new_price) == (
        1, dt.date(2023, 7, 1), Decimal("2.00"), Decimal("3.00"))
    assert (row.days_before, row.days_after) == (10, 5)
    assert (row.units_before, row.units_after, row.sales_before, row.sales_after) == (6, 1, Decimal("12.00"), Decimal("3.00"))
    assert row.units_ratio == pytest.approx((1 / 5) / (6 / 10))
    assert sales_around_price_changes(_star(spark)).count() == 0


def test_replenishment_covers_demand_until_delivery(spark):
    day = dt.date(2023, 12, 31)
    star = _star(spark, stock=[(dt.date(2023, 1, 2), 40, 0), (dt.date(2023, 12, 25), -31, 31)])
    at = dt.datetime(2023, 12, 1)
    delivered = (1, 7, 1, 1, 40, dt.date(2023, 11, 1), dt.date(2023, 11, 11), at)
    early = (2, 7, 1, 1, 40, dt.date(2023, 11, 9), dt.date(2023, 11, 1), at)  # received before it was placed
    still_open = (3, 7, 1, 1, 3, dt.date(2023, 12, 20), None, at)
    orders = spark.createDataFrame([delivered, delivered, early, still_open, still_open], ORDERS)
    # 31 units in 20 days, 10 days to deliver: 15.5 units needed, rounded up; 9 in stock, 3 on order.
    row, = replenishment_needs(star, orders, day, demand_days=20).collect()
    assert (row.stock_on_hand, row.units_on_order, row.units_needed, row.units_to_order) == (9, 3, 16, 4)
    assert replenishment_needs(star, orders.limit(0), day).count() == 0


def test_supplier_delivery_times_leave_out_misdated_and_open_orders(spark):
    at, day = dt.datetime(2023, 12, 1), dt.date(2023, 11, 10)
    received = [dt.date(2023, 11, 12), dt.date(2023, 11, 16), dt.date(2023, 11, 1), None]
    orders = [(i, 7, 1, 1, 5, day, r, at) for i, r in enumerate(received)]
    unknown = (9, None, 1, 1, 2, day, None, at)
    got = {r.supplier_id: tuple(r)[1:] for r in supplier_delivery_times(
        spark.createDataFrame([*orders, orders[0], unknown], ORDERS)).collect()}
    assert got == {7: (2023, 4, 20, 1, 1, 4.0, 4.0, pytest.approx(5.6)), None: (2023, 1, 2, 1, 0, None, None, None)}


def test_pairs_of_products_meet_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(insights, "ORDERS_PER_TASK", 2)
    star = _star(spark)
    orders = [(order, key) for order in range(6) for key in (11, 12, 21)]
    tables = {name: star._tables[name] for name in STAR_TABLES}
    tables["fact_sales"] = spark.createDataFrame(orders, "order_id long, product_key long")
    pairs = insights.products_bought_together(Star(**tables))
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 6, 6, 6, 1.0)]
    assert "hashpartitioning(order_id" in (plan := pairs._jdf.queryExecution().executedPlan().toString())
    assert ", 4), REPARTITION_BY_NUM" in plan
