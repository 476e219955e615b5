"""Sales facts on hand-made orders: measures, lookups and reject reasons."""

import datetime as dt
from decimal import Decimal

from starloom.plans.calendar import calendar_dimension
from starloom.plans.sales import (
    classify_order_lines, classify_staged_lines, extract_orders_since, rejected_lines, sales_facts, sorted_distinct,
    staged_sales_facts,
)

START, END = dt.date(2023, 1, 1), dt.date(2023, 1, 31)
DIM = ("{k} long, {i} long, effective_date date, expiry_date date, is_current boolean, version int")


def _dim(spark, key, ident, rows):
    return spark.createDataFrame([(k, i, START, dt.date(9999, 12, 31), True, 1) for k, i in rows],
                                 DIM.format(k=key, i=ident))


def _dims(spark):
    products = spark.createDataFrame(
        [(11, 1, Decimal("699.99"), START, dt.date(9999, 12, 31), True, 1),
         (12, 2, Decimal("1299.99"), START, dt.date(9999, 12, 31), True, 1)],
        "product_key long, product_id long, unit_price decimal(10,2), effective_date date, expiry_date date, "
        "is_current boolean, version int")
    return (calendar_dimension(spark, START, END), products,
            _dim(spark, "customer_key", "customer_id", [(21, 1), (22, 2)]),
            _dim(spark, "employee_key", "employee_id", [(32, 2)]),
            _dim(spark, "store_key", "store_id", [(41, 1)]))


def _sources(spark):
    ts = dt.datetime
    headers = spark.createDataFrame([
        (1, 1, 2, 1, ts(2023, 1, 1, 10, 30)), (2, 2, 2, 1, ts(2023, 1, 2)), (2, 2, 2, 1, ts(2023, 1, 2)),
        (3, 1, 2, 1, ts(2019, 5, 5)), (4, 9, 2, 1, ts(2023, 1, 3)), (5, 1, None, 1, ts(2023, 1, 3)),
        (6, 1, 2, 7, ts(2023, 1, 3)), (7, 1, 2, 1, ts(2023, 1, 4)),
    ], "order_id long, customer_id long, employee_id long, store_id long, order_date timestamp_ntz")
    lines = spark.createDataFrame([
        (1, 1, Decimal("699.99"), 1, Decimal("0.00")), (2, 2, Decimal("1299.99"), 1, Decimal("0.10")),
        (2, 2, Decimal("1299.99"), 1, Decimal("0.10")),     # exact repeat: once
        (3, 1, Decimal("1.00"), 1, Decimal("0.00")),         # outside the calendar
        (4, 1, Decimal("1.00"), 1, Decimal("0.00")),         # unknown customer
        (5, 1, Decimal("1.00"), 1, Decimal("0.00")),         # NULL employee
        (6, 1, Decimal("1.00"), 1, Decimal("0.00")),         # unknown store
        (7, 1, None, 1, Decimal("0.00")),                    # NULL price
        (7, 2, Decimal("9999.99"), 250001, Decimal("0.00")), # overflows money
        (7, 5, Decimal("1.00"), 1, Decimal("0.00")),         # unknown product
        (8, 1, Decimal("1.00"), 1, Decimal("0.00")),         # no order
    ], "order_id long, product_id long, unit_price decimal(10,2), quantity int, discount decimal(4,2)")
    return headers, lines


def test_measures_match_the_golden_seed(spark):
    headers, lines = _sources(spark)
    classified = classify_order_lines(headers, lines, *_dims(spark))
    facts = {r.order_id: r for r in sales_facts(classified).collect()}
    assert set(facts) == {1, 2}
    one, two = facts[1], facts[2]
    assert (one.date_key, one.discount_amount, one.sales_amount, one.cost_amount, one.profit_amount) == (
        1, Decimal("0.00"), Decimal("699.99"), Decimal("489.99"), Decimal("210.00"))
    assert (two.date_key, two.discount_amount, two.sales_amount, two.cost_amount, two.profit_amount) == (
        2, Decimal("130.00"), Decimal("1169.99"), Decimal("909.99"), Decimal("351.00"))
    assert (one.product_key, one.customer_key, one.employee_key, one.store_key) == (11, 21, 32, 41)
    assert one.transaction_time == dt.datetime(2023, 1, 1, 10, 30)
    assert sorted(r.sales_key for r in facts.values()) == [1, 2]


def test_every_distinct_line_loads_or_gets_its_first_reason(spark):
    headers, lines = _sources(spark)
    classified = classify_order_lines(headers, lines, *_dims(spark))
    reasons = sorted((r.order_id, r.product_id, r.reason) for r in rejected_lines(classified).collect())
    assert reasons == [
        (3, 1, "outside_calendar"), (4, 1, "unknown_customer"), (5, 1, "unknown_employee"),
        (6, 1, "unknown_store"), (7, 1, "bad_amount"), (7, 2, "bad_amount"), (7, 5, "unknown_product"),
        (8, 1, "no_order"),
    ]
    assert classified.count() == lines.distinct().count()


def test_loaded_orders_are_skipped_whole(spark):
    headers, lines = _sources(spark)
    loaded = spark.createDataFrame([(1,)], "order_id long")
    classified = classify_order_lines(headers, lines, *_dims(spark), loaded_orders=loaded)
    assert {r.order_id for r in sales_facts(classified, start_after=10).collect()} == {2}
    assert [r.sales_key for r in sales_facts(classified, start_after=10).collect()] == [11]


def test_staged_facts_take_a_flat_profit_and_no_discount(spark):
    headers, lines = _sources(spark)
    headers = headers.selectExpr("*", "CAST(NULL AS decimal(10,2)) AS total_amount")
    stg_orders, stg_items = extract_orders_since(headers, lines, dt.date(2023, 1, 2))
    assert sorted(r.order_id for r in stg_orders.collect()) == [2, 4, 5, 6, 7]
    calendar, products, customers, _, _ = _dims(spark)
    facts = staged_sales_facts(classify_staged_lines(stg_orders, stg_items, calendar, products, customers)).collect()
    two = [r for r in facts if r.order_id == 2]
    assert len(two) == 1
    assert (two[0].sales_amount, two[0].profit_amount, two[0].discount_amount, two[0].cost_amount) == (
        Decimal("1299.99"), Decimal("260.00"), Decimal("0.00"), None)
    assert two[0].transaction_time == dt.datetime(2023, 1, 2)


def test_copies_are_dropped_by_the_sort_that_joins_need(spark):
    rows = spark.createDataFrame([(2, 1, None), (1, None, "a"), (2, 1, None), (1, None, "a"), (1, 3, "a"), (None, 1, "b")],
                                 "order_id long, quantity int, note string")
    once = sorted_distinct(rows.repartition(2, "order_id"), ["order_id"])
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 1
    assert sorted(once.collect(), key=str) == sorted(rows.distinct().collect(), key=str)
