"""Streaming loads on hand-made deliveries: repeats, restarts and late rows."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans.calendar import calendar_dimension
from starloom.plans.dimensions import product_dimension
from starloom.plans.pipelines import load_dimensions
from starloom.plans.sales import classify_order_lines, sales_facts
from starloom.sources.tables import SOURCES, Sources
from starloom.sources.warehouse import Warehouse
from starloom.streaming import loads

T = dt.datetime(2023, 1, 2, 9)
OPEN = dt.date(9999, 12, 31)


def _deliver(spark, folder, name, rows, table):
    spark.createDataFrame(rows, SOURCES[table].schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_order_dedup_survives_repeats_and_a_restart(spark, scratch_root):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    def order(i):
        return (i, 1, 1, 1, T, None, None, "Pending", Decimal("1.00"), T)

    _deliver(spark, f"{root}/in", "0001", [order(1), order(2)], "order_headers")
    _deliver(spark, f"{root}/in", "0002", [order(2), order(3)], "order_headers")
    got = loads.run_order_dedup(spark, f"{root}/in/*", f"{root}/out", f"{root}/chk")
    assert sorted(r.order_id for r in got.collect()) == [1, 2, 3]
    _deliver(spark, f"{root}/in", "0003", [order(1), order(4)], "order_headers")
    got = loads.run_order_dedup(spark, f"{root}/in/*", f"{root}/out", f"{root}/chk")
    assert sorted(r.order_id for r in got.collect()) == [1, 2, 3, 4]


def test_order_dedup_keeps_no_state(spark, scratch_root):
    """Order ids kept in the state store would fill the executors' memory as orders add up."""
    root = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    for name, ids in (("0001", [1, 1, None]), ("0002", [None, 1, 2])):
        _deliver(spark, f"{root}/in", name, [(i, 1, 1, 1, T, None, None, "Pending", Decimal("1.00"), T) for i in ids],
                 "order_headers")
    got = loads.run_order_dedup(spark, f"{root}/in/*", f"{root}/out", f"{root}/chk")
    assert sorted((r.order_id for r in got.collect()), key=str) == [1, 2, None]
    assert os.path.isdir(f"{root}/chk/commits") and not os.path.exists(f"{root}/chk/state")


def test_daily_inventory_takes_late_rows_and_restarts_cleanly(spark, scratch_root):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    dims = {
        "dim_date": calendar_dimension(spark, dt.date(2023, 1, 1), dt.date(2023, 1, 31)),
        "dim_product": spark.createDataFrame(
            [(11, 1, Decimal("2.00"), dt.date(2023, 1, 1), OPEN, True, 1)],
            "product_key long, product_id long, unit_price decimal(10,2), effective_date date, expiry_date date, "
            "is_current boolean, version int"),
        "dim_store": spark.createDataFrame([(41, 1, dt.date(2023, 1, 1), OPEN, True, 1)],
                                           "store_key long, store_id long, effective_date date, expiry_date date, "
                                           "is_current boolean, version int"),
    }
    def move(i, kind, q, day):
        return (i, 1, 1, kind, q, dt.datetime(2023, 1, day, 8), None, T)

    _deliver(spark, f"{root}/in", "0001", [move(1, "IN", 10, 1)], "inventory_transactions")
    _deliver(spark, f"{root}/in", "0002", [move(2, "OUT", 3, 1), move(2, "OUT", 3, 1), move(3, "IN", 5, 2)],
             "inventory_transactions")
    wh = Warehouse(spark, f"{root}/wh")
    got = loads.run_daily_inventory(spark, f"{root}/in/*", dims, wh, f"{root}/chk")
    rows = {r.date_key: (r.quantity_on_hand, r.stock_value) for r in got.collect()}
    assert rows == {1: (7, Decimal("14.00")), 2: (5, Decimal("10.00"))}
    keys = sorted(r.inventory_key for r in got.collect())
    again = loads.run_daily_inventory(spark, f"{root}/in/*", dims, Warehouse(spark, f"{root}/wh"), f"{root}/chk")
    assert sorted(r.inventory_key for r in again.collect()) == keys and again.count() == 2


def test_product_extracts_in_several_files_equal_the_replay(spark, tiny_dir, scratch_root):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    src = Sources(spark, tiny_dir)
    dates = sorted(r[0] for r in src.products.select("extract_date").distinct().collect())[:3]
    for i, day in enumerate(dates):
        src.products.where(F.col("extract_date") == F.lit(day)).repartition(2).write.parquet(f"{root}/in/{i}")
    got = loads.run_product_dimension(spark, f"{root}/in/*", src.categories, Warehouse(spark, f"{root}/wh"), f"{root}/chk")
    whole = product_dimension(src.with_tables(products=src.products.where(F.col("extract_date") <= F.lit(dates[-1]))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_sales_stream_equals_the_batch_load_across_a_restart(spark, tiny_dir, scratch_root):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    src, wh = Sources(spark, tiny_dir), Warehouse(spark, f"{root}/wh")
    load_dimensions(spark, src, wh)
    dims = {n: wh.read(n) for n in ("dim_date", "dim_product", "dim_customer", "dim_employee", "dim_store")}
    early = F.col("order_id") % 2 == 0

    def deliver(name, headers, lines):
        headers.coalesce(1).write.parquet(f"{root}/headers/{name}")
        lines.coalesce(1).write.parquet(f"{root}/lines/{name}")

    def load():
        return loads.run_sales_facts(spark, f"{root}/headers/*", f"{root}/lines/*", dims, Warehouse(spark, f"{root}/wh"),
                                     f"{root}/chk")

    # All lines come first, half of them before their header; some rows are delivered again after the restart.
    deliver("0001", src.order_headers.where(early), src.order_details)
    part = load().count()
    deliver("0002", src.order_headers, src.order_details.where(early))
    streamed = load()
    whole = sales_facts(classify_order_lines(src.order_headers, src.order_details, *dims.values()))
    got, expected = (sorted(map(repr, df.drop("sales_key").collect())) for df in (streamed, whole))
    assert 0 < part < len(got)
    assert got == expected
    assert streamed.select("sales_key").distinct().count() == len(got)


def test_a_line_is_complete_once_when_the_later_of_line_and_header_comes(spark):
    header, line = (7, 1, 1, T, True, None, None, None, None), (None, None, None, None, False, 5, Decimal("2.00"), 1, Decimal("0.10"))
    rows = [(1, *line, 0), (1, *header, 1), (1, *header, 2), (1, *line, 2), (2, *header, 0), (2, *line, 2), (3, *line, 0)]
    arrived = spark.createDataFrame(
        rows, "order_id long, customer_id long, employee_id long, store_id long, order_date timestamp_ntz, is_header boolean, "
              "product_id long, unit_price decimal(10,2), quantity int, discount decimal(4,2), arrived_in long")
    complete = [[r.order_id for r in loads.completed_lines(arrived, i).collect()] for i in range(3)]
    assert complete == [[], [1], [2]]


def test_sales_and_inventory_streams_keep_no_rows_in_memory_state(spark, tiny_dir, scratch_root):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    src, wh = Sources(spark, tiny_dir), Warehouse(spark, f"{root}/wh")
    load_dimensions(spark, src, wh)
    dims = {n: wh.read(n) for n in ("dim_date", "dim_product", "dim_customer", "dim_employee", "dim_store")}
    for name in ("order_headers", "order_details", "inventory_transactions"):
        src.table(name).coalesce(1).write.parquet(f"{root}/{name}/1")
    loads.run_sales_facts(spark, f"{root}/order_headers/*", f"{root}/order_details/*", dims, wh, f"{root}/sales")
    loads.run_daily_inventory(spark, f"{root}/inventory_transactions/*", dims, wh, f"{root}/inventory")
    assert not os.path.exists(f"{root}/sales/state") and not os.path.exists(f"{root}/inventory/state")
