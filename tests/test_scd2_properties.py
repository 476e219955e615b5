"""Properties of type-2 histories over random extract series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.scd2 import OPEN_END, Scd2Spec, merge_snapshot, replay_history
from starloom.plans.audits import dimension_history_audit

SPEC = Scd2Spec(business_key="id", surrogate_key="sk", tracked=("name", "email"), attributes=("name", "email", "note"))
DATES = [dt.date(2020, 1, 1), dt.date(2021, 6, 1), dt.date(2022, 1, 1), dt.date(2024, 3, 15)]
SCHEMA = "id long, name string, email string, note string, extract_date date"

row = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([None, "x", "y"]), st.sampled_from(["n1", "n2"]))
# For each extract: a map from id to its row; a missing id is absent from that extract.
extracts = st.lists(st.dictionaries(st.integers(1, 6), row, max_size=6), min_size=1, max_size=4)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(extracts, min_size=1, max_size=30))
def test_replay_equals_merging_extract_by_extract(spark, many_series):
    # Each series has ids of its own, so that one run covers all of them.
    data = [(10 * s + k, n, e, note, DATES[i]) for s, series in enumerate(many_series)
            for i, extract in enumerate(series) for k, (n, e, note) in extract.items()]
    snaps = spark.createDataFrame(data, SCHEMA)
    replayed = replay_history(snaps, SPEC).checkpoint()
    merged = replay_history(snaps.where(F.col("extract_date") == F.lit(DATES[0])), SPEC).checkpoint()
    for day in DATES[1:]:
        snapshot = snaps.where(F.col("extract_date") == F.lit(day)).drop("extract_date")
        merged = merge_snapshot(merged, snapshot, SPEC, day).checkpoint()
    got = _rows(replayed)
    assert got == _rows(merged)
    # Invariants: one current row per id, contiguous intervals, dense keys from 1.
    assert sorted(r[0] for r in got) == list(range(1, len(got) + 1))
    assert dimension_history_audit({"x": (replayed, "id")}).count() == 0
    assert all((r[6] == OPEN_END) == r[7] for r in got)
