"""Source audits find injected violations; approximate counts stay within their error."""

import datetime as dt

from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.checks import column_profile, duplicate_keys, null_counts, orphan_keys, over_length
from starloom.plans.audits import dimension_history_audit


def test_duplicate_keys_count_rows_and_distinct_rows(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (1, 1, 6), (2, None, 1), (2, None, 1), (3, 3, 1)],
                               "o long, p long, q int")
    got = sorted(tuple(r) for r in duplicate_keys(df, ["o", "p"]).collect())
    assert got == [(1, 1, 3, 2)]


def test_nulls_orphans_and_lengths(spark):
    child = spark.createDataFrame([(1, "ab"), (2, None), (None, "abcdef"), (5, "xyz"), (5, "x")], "k long, s string")
    parent = spark.createDataFrame([(1,), (2,)], "k long")
    assert sorted(tuple(r) for r in null_counts(child, "t", ["k", "s"]).collect()) == [("t", "k", 1, 5), ("t", "s", 1, 5)]
    assert [tuple(r) for r in orphan_keys(child, "k", parent, "k").collect()] == [(5, 2)]
    assert [tuple(r) for r in over_length(child, "t", {"s": 2}).collect()] == [("t", "s", 2, 6)]


def test_approximate_distinct_counts_within_five_percent(spark, tiny_dir):
    src_rows = spark.range(0, 200_000).select((F.col("id") % 50_000).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    exact = {r.column_name: r.distinct_count for r in column_profile(src_rows, "t").collect()}
    approx = {r.column_name: r.distinct_estimate for r in column_profile(src_rows, "t", approximate=True).collect()}
    assert exact == {"a": 50_000, "b": 7}
    for c in exact:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    stats = {(r.table_name, r.column_name): r for r in jobs.table_statistics(spark, tiny_dir).collect()}
    for r in jobs.approx_table_statistics(spark, tiny_dir).collect():
        e = stats[(r.table_name, r.column_name)]
        assert (r.row_count, r.null_count) == (e.row_count, e.null_count)
        assert abs(r.distinct_estimate - e.distinct_count) <= 0.05 * e.distinct_count


def test_monthly_active_customers_within_five_percent(spark, tiny_dir):
    approx = jobs.approx_monthly_active_customers(spark, tiny_dir)
    from starloom.sources.tables import Sources
    h = Sources(spark, tiny_dir).order_headers.where("customer_id IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in h.groupBy(F.year("order_date"), F.month("order_date"))
             .agg(F.count_distinct("customer_id")).collect()}
    for r in approx.collect():
        assert abs(r.active_customers - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]


def test_history_audit_flags_broken_intervals(spark):
    rows = [
        (1, 1, dt.date(2020, 1, 1), dt.date(2020, 12, 31), False),
        (1, 2, dt.date(2021, 2, 1), dt.date(2021, 1, 31), True),   # gap, reversed, open flag
        (2, 1, dt.date(2020, 1, 1), dt.date(9999, 12, 31), False),  # no current row, open flag
    ]
    dim = spark.createDataFrame(rows, "id long, version int, effective_date date, expiry_date date, is_current boolean")
    got = sorted((r.business_id, r.version or 0, r.problem) for r in dimension_history_audit({"x": (dim, "id")}).collect())
    assert got == [(1, 2, "gap_or_overlap"), (1, 2, "open_flag"), (1, 2, "reversed"),
                   (2, 0, "current_count"), (2, 1, "open_flag")]
