"""Source handling: declared defaults and typed staging with reasons."""

import datetime as dt

from starloom.sources.defaults import combine_deliveries, fill_defaults
from starloom.sources.tables import SOURCES
from starloom.sources.typed_load import split_valid


def test_default_fills_only_an_absent_column(spark):
    t = dt.datetime(2024, 1, 1)
    with_status = spark.createDataFrame([(1, None, t), (3, "Shipped", t)], "order_id long, status string, order_date timestamp_ntz")
    without = spark.createDataFrame([(2, t)], "order_id long, order_date timestamp_ntz")
    rows = {r.order_id: r.status for r in combine_deliveries([with_status, without], SOURCES["order_headers"]).collect()}
    assert rows == {1: None, 2: "Pending", 3: "Shipped"}
    filled = fill_defaults(without, SOURCES["order_headers"])
    assert filled.columns == SOURCES["order_headers"].column_names


def test_typed_staging_rejects_with_every_reason(spark):
    # Made-up people for the test.
    rows = [(1, "Ann", "Lee", "ann@example.test"), (2, None, "Lee", None), (3, "A" * 51, None, "x" * 101),
            (4, "Ann", "Lee", "ann@example.test")]
    df = fill_defaults(spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string"),
                       SOURCES["customers"])
    kept, rejected = split_valid(df, SOURCES["customers"])
    assert sorted(r.customer_id for r in kept.collect()) == [1, 4]
    reasons = sorted(r.reasons for r in rejected.collect())
    assert reasons == ["null:first_name", "null:last_name,too_long:first_name,too_long:email"]
