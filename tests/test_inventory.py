"""Daily inventory facts, their refresh and running balances."""

import datetime as dt
from decimal import Decimal

from starloom.plans.calendar import calendar_dimension
from starloom.plans.inventory import (
    inventory_facts, inventory_ranges, key_inventory_facts, negative_stock, refresh_inventory, stock_balances,
)

START, END = dt.date(2023, 1, 1), dt.date(2023, 1, 31)
OPEN = dt.date(9999, 12, 31)
TXN = ("transaction_id long, store_id long, product_id long, transaction_type string, quantity int, "
       "transaction_date timestamp_ntz, reference_id long, created_at timestamp_ntz")


def _dims(spark):
    products = spark.createDataFrame(
        [(11, 1, "Lamp", Decimal("2.50"), START, OPEN, True, 1)],
        "product_key long, product_id long, product_name string, unit_price decimal(10,2), effective_date date, "
        "expiry_date date, is_current boolean, version int")
    stores = spark.createDataFrame([(41, 1, "Main", START, OPEN, True, 1)],
                                   "store_key long, store_id long, store_name string, effective_date date, "
                                   "expiry_date date, is_current boolean, version int")
    return calendar_dimension(spark, START, END), products, stores


def _txns(spark, rows):
    t = dt.datetime
    return spark.createDataFrame(
        [(i, 1, 1, kind, q, t(2023, 1, day, 9), None, t(2023, 1, day, 9)) for i, kind, q, day in rows], TXN)


def test_daily_net_not_balance_and_exact_types(spark):
    txns = _txns(spark, [(1, "IN", 10, 1), (2, "OUT", 3, 2), (2, "OUT", 3, 2), (3, " OUT", 1, 2), (4, "in", 2, 2)])
    calendar, products, stores = _dims(spark)
    facts = sorted((r.date_key, r.quantity_on_hand, r.quantity_received, r.quantity_sold, r.stock_value)
                   for r in inventory_facts(txns, calendar, products, stores).collect())
    assert facts == [(1, 10, 10, 0, Decimal("25.00")), (2, -6, 0, 3, Decimal("-15.00"))]


def test_running_balance_per_business_ids(spark):
    txns = _txns(spark, [(1, "IN", 10, 1), (2, "OUT", 3, 2), (3, "OUT", 9, 5)])
    calendar, products, stores = _dims(spark)
    facts = inventory_facts(txns, calendar, products, stores)
    balances = stock_balances(facts, calendar, products, stores)
    got = sorted((r.full_date.day, r.quantity_on_hand, r.balance) for r in balances.collect())
    assert got == [(1, 10, 10), (2, -3, 7), (5, -9, -2)]
    neg = negative_stock(balances).collect()
    assert [(r.first_negative_date.day, r.negative_days, r.lowest_balance) for r in neg] == [(5, 1, -2)]


def test_refresh_replaces_touched_days_and_keeps_keys(spark):
    early = _txns(spark, [(1, "IN", 10, 1), (2, "OUT", 3, 2)])
    late = _txns(spark, [(3, "OUT", 1, 2), (4, "IN", 5, 9)])
    everything = early.unionByName(late)
    calendar, products, stores = _dims(spark)
    before = inventory_facts(early, calendar, products, stores, with_month=True)
    keys_before = {r.date_key: r.inventory_key for r in before.collect()}
    after = refresh_inventory(before, everything, late, calendar, products, stores, start_after=max(keys_before.values()))
    rows = {r.date_key: r for r in after.collect()}
    assert {d: r.quantity_on_hand for d, r in rows.items()} == {1: 10, 2: -4, 9: 5}
    assert rows[1].inventory_key == keys_before[1] and rows[2].inventory_key == keys_before[2]
    assert rows[9].inventory_key > max(keys_before.values())
    assert {r.year_month for r in rows.values()} == {"2023-01"}
    full = {r.date_key: r.quantity_on_hand for r in inventory_facts(everything, calendar, products, stores).collect()}
    assert full == {d: r.quantity_on_hand for d, r in rows.items()}


def test_refresh_returns_only_the_touched_months(spark):
    t = dt.datetime
    calendar, products, stores = _dims(spark)
    calendar = calendar_dimension(spark, dt.date(2023, 1, 1), dt.date(2023, 3, 31))
    early = spark.createDataFrame([(1, 1, 1, "IN", 10, t(2023, 1, 5), None, t(2023, 1, 5)),
                                   (2, 1, 1, "IN", 4, t(2023, 3, 5), None, t(2023, 3, 5))], TXN)
    late = spark.createDataFrame([(3, 1, 1, "OUT", 1, t(2023, 1, 5), None, t(2023, 4, 1))], TXN)
    before = inventory_facts(early, calendar, products, stores, with_month=True)
    after = refresh_inventory(before, early.unionByName(late), late, calendar, products, stores, start_after=2)
    assert [(r.year_month, r.quantity_on_hand) for r in after.collect()] == [("2023-01", 9)]


def test_numbering_counts_few_ranges_beside_the_rows(spark):
    # 5,000 products moved on each of two days.
    rows = spark.range(10_000).selectExpr(
        "id div 5000 AS date_key", "id % 5000 AS product_key", "1L AS store_key", "0 AS quantity_on_hand",
        "0 AS quantity_received", "0 AS quantity_sold", "0 AS quantity_on_order", "0.0 AS stock_value")
    assert rows.select(*inventory_ranges()).distinct().count() <= 4
    keyed = key_inventory_facts(rows)
    assert keyed.where("inventory_key = date_key * 5000 + product_key + 1").count() == 10_000
