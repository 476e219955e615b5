"""Each job against its reference SQL, run by an embedded SQL engine on the same tables."""

import pytest
import support

from starloom import jobs
from starloom.plans import (
    audits, calendar, dimensions, fulfilment, insights, inventory, replenishment, reports, restatement, sales,
)

CASES = {
    "calendar_dimension": calendar.CALENDAR_DIMENSION_SQL,
    "customer_feed_into_customers": dimensions.CUSTOMER_FEED_INTO_CUSTOMERS_SQL,
    "sales_fact_point_in_time": restatement.SALES_FACT_POINT_IN_TIME_SQL,
    "order_fulfilment_fact_load": fulfilment.ORDER_FULFILMENT_SQL,
    "inventory_on_order": inventory.INVENTORY_ON_ORDER_SQL,
    "report_views_in_sql": reports.REPORT_VIEWS_IN_SQL,
    "customer_cohort_retention": insights.CUSTOMER_COHORT_RETENTION_SQL,
    "products_bought_together": insights.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "stock_ageing": insights.STOCK_AGEING_SQL,
    "customer_churn_by_cohort": insights.CUSTOMER_CHURN_BY_COHORT_SQL,
    "sales_around_price_changes": insights.SALES_AROUND_PRICE_CHANGES_SQL,
    "replenishment_needs": replenishment.REPLENISHMENT_NEEDS_SQL,
    "supplier_delivery_times": replenishment.SUPPLIER_DELIVERY_TIMES_SQL,
    "product_dimension_history": dimensions.PRODUCT_DIMENSION_HISTORY_SQL,
    "customer_dimension_history": dimensions.CUSTOMER_DIMENSION_HISTORY_SQL,
    "employee_dimension_history": dimensions.EMPLOYEE_DIMENSION_HISTORY_SQL,
    "store_dimension_history": dimensions.STORE_DIMENSION_HISTORY_SQL,
    "customer_feed_dimension": dimensions.CUSTOMER_FEED_DIMENSION_HISTORY_SQL,
    "product_change_list": dimensions.PRODUCT_CHANGE_LIST_SQL,
    "sales_fact_load": sales.SALES_FACT_LOAD_SQL,
    "unloaded_sales_lines": sales.UNLOADED_SALES_LINES_SQL,
    "staged_sales_fact_load": sales.STAGED_SALES_FACT_LOAD_SQL,
    "inventory_fact_load": inventory.INVENTORY_FACT_LOAD_SQL,
    "inventory_balance": inventory.INVENTORY_BALANCE_SQL,
    "negative_stock_days": inventory.NEGATIVE_STOCK_DAYS_SQL,
    "daily_sales_view": reports.DAILY_SALES_VIEW_SQL,
    "inventory_status_view": reports.INVENTORY_STATUS_VIEW_SQL,
    "sales_analysis_view": reports.SALES_ANALYSIS_VIEW_SQL,
    "sales_by_category_month": reports.SALES_BY_CATEGORY_MONTH_SQL,
    "customer_purchases": reports.CUSTOMER_PURCHASES_SQL,
    "sales_with_customer": reports.SALES_WITH_CUSTOMER_SQL,
    "sales_by_category_year_month": reports.SALES_BY_CATEGORY_YEAR_MONTH_SQL,
    "daily_store_sales": reports.DAILY_STORE_SALES_SQL,
    "sales_by_week": reports.SALES_BY_WEEK_SQL,
    "weekend_sales_share": reports.WEEKEND_SALES_SHARE_SQL,
    "sales_by_product_version": reports.SALES_BY_PRODUCT_VERSION_SQL,
    "discount_by_category_month": reports.DISCOUNT_BY_CATEGORY_MONTH_SQL,
    "stock_value_by_category": reports.STOCK_VALUE_BY_CATEGORY_SQL,
    "sales_by_country_month": reports.SALES_BY_COUNTRY_MONTH_SQL,
    "sales_by_store_manager": reports.SALES_BY_STORE_MANAGER_SQL,
    "employee_sales_by_supervisor": reports.EMPLOYEE_SALES_BY_SUPERVISOR_SQL,
    "fact_growth_by_month": reports.FACT_GROWTH_BY_MONTH_SQL,
    "duplicate_order_lines": audits.DUPLICATE_ORDER_LINES_SQL,
    "duplicate_customer_emails": audits.DUPLICATE_CUSTOMER_EMAILS_SQL,
    "required_column_nulls": audits.REQUIRED_COLUMN_NULLS_SQL,
    "orphan_foreign_keys": audits.ORPHAN_FOREIGN_KEYS_SQL,
    "over_limit_values": audits.OVER_LIMIT_VALUES_SQL,
    "table_statistics": audits.TABLE_STATISTICS_SQL,
    "order_total_reconciliation": audits.ORDER_TOTAL_RECONCILIATION_SQL,
    "inventory_sales_reconciliation": audits.INVENTORY_SALES_RECONCILIATION_SQL,
    "orders_without_lines": audits.ORDERS_WITHOUT_LINES_SQL,
    "backdated_orders": audits.BACKDATED_ORDERS_SQL,
    "dimension_history_audit": audits.DIMENSION_HISTORY_AUDIT_SQL,
    "employee_reporting_chains": audits.EMPLOYEE_REPORTING_CHAINS_SQL,
}


@pytest.fixture(scope="module")
def oracle(tiny_dir):
    return support.duck(tiny_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tiny_dir, oracle, name):
    got = support.spark_rows(getattr(jobs, name)(spark, tiny_dir))
    expected = support.sql_rows(oracle, CASES[name])
    assert support.same_rows(got, expected), support.diff(got, expected)


def test_sorted_reports_keep_their_order(spark, tiny_dir, oracle):
    got = [(r.month_name, r.category_name) for r in jobs.sales_by_category_month(spark, tiny_dir).collect()]
    assert got == sorted(got)
    assert got[0][0].startswith("April")
    spend = [r.total_spent for r in jobs.customer_purchases(spark, tiny_dir).collect()]
    assert spend == sorted(spend, reverse=True)


def test_odd_rows_match_reference_sql(spark):
    folder = support.data_root() / "odd"
    if not folder.exists():
        pytest.skip("no odd-row folder in the data folder")
    odd = str(folder)
    con = support.duck(odd)
    for name in ("sales_fact_load", "customer_dimension_history", "inventory_fact_load", "order_total_reconciliation"):
        got = support.spark_rows(getattr(jobs, name)(spark, odd))
        expected = support.sql_rows(con, CASES[name])
        assert support.same_rows(got, expected), (name, support.diff(got, expected))
