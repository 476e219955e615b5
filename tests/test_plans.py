"""Plan shapes: no Python in the hot path, no cartesian products, pushed-down scans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.dimensions import customer_snapshots
from starloom.plans.inventory import daily_movements, distinct_movements
from starloom.sources.tables import Sources

NAMES = ["sales_by_category_month", "customer_purchases", "inventory_balance", "product_dimension_history",
         "order_total_reconciliation", "table_statistics", "employee_sales_by_supervisor"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf_and_no_cartesian_product(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(jobs.backdated_orders(spark, tiny_dir))
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz,created_at:timestamp_ntz>" in plan


def test_dimension_windows_are_partitioned(spark, tiny_dir):
    df = jobs.product_dimension_history(spark, tiny_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # A window spec that starts with a sort order has no partition keys.  Only the
    # running total over groups of buckets may be one; it sees one row per group.
    unpartitioned = [w for w in windows if re.search(r"windowspecdefinition\([^,()]+ (ASC|DESC) ", w)]
    assert len(unpartitioned) == 1
    assert "sum(_total" in unpartitioned[0]


def test_sales_analysis_totals_are_taken_after_the_shuffle(spark, tiny_dir):
    plan = _plan(jobs.sales_analysis_view(spark, tiny_dir))
    assert "REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_repeats_meet_where_their_rows_are_needed_next(spark, tiny_dir):
    src = Sources(spark, tiny_dir)
    # Copies of a movement meet with those of its day, product and store; copies of an extract row with its customer's.
    assert _plan(daily_movements(distinct_movements(src.inventory_transactions))).count("Exchange") == 1
    by_customer = Window.partitionBy("customer_id").orderBy("extract_date")
    extracts = customer_snapshots(src.customers).withColumn("nth", F.row_number().over(by_customer))
    assert _plan(extracts).count("Exchange") == 1
