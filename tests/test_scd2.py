"""Type-2 dimensions: one-pass replay, incremental merge and their agreement."""

import datetime as dt

from starloom.operators.scd2 import (
    OPEN_END, Scd2Spec, change_list, detect_changes, expire, merge_snapshot, new_members, replay_history,
)

SPEC = Scd2Spec(business_key="id", surrogate_key="sk", tracked=("name", "price"), attributes=("name", "brand", "price"))
D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2022, 1, 1)
SCHEMA = "id long, name string, brand string, price int, extract_date date"
SNAPSHOTS = [
    (1, "A", "x", 10, D1), (2, "B", "y", 20, D1), (3, "C", "z", 30, D1),
    (1, "A", "x2", 10, D2),            # only an untracked column changes
    (2, "B2", "y", 20, D2),            # tracked change
    (4, "D", "w", 40, D2),             # new member; 3 is absent and stays current
    (2, "B2", "y", 25, D3),            # second change
    (3, "C", "z", 30, D3),             # back, unchanged
]
EXPECTED = [
    (1, 1, "A", "x", 10, D1, OPEN_END, True, 1),
    (2, 2, "B", "y", 20, D1, dt.date(2020, 12, 31), False, 1),
    (3, 3, "C", "z", 30, D1, OPEN_END, True, 1),
    (4, 4, "D", "w", 40, D2, OPEN_END, True, 1),
    (5, 2, "B2", "y", 20, D2, dt.date(2021, 12, 31), False, 2),
    (6, 2, "B2", "y", 25, D3, OPEN_END, True, 3),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_matches_hand_computed_history(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    assert _rows(replay_history(snaps, SPEC)) == EXPECTED


def test_merging_snapshots_one_by_one_equals_replay(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    dim = replay_history(snaps.where(f"extract_date = '{D1}'"), SPEC)
    for day in (D2, D3):
        snapshot = snaps.where(f"extract_date = '{day}'").drop("extract_date")
        dim = merge_snapshot(dim, snapshot, SPEC, day)
    assert _rows(dim) == EXPECTED


def test_merging_the_same_snapshot_again_changes_nothing(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    dim = replay_history(snaps, SPEC)
    again = merge_snapshot(dim, snaps.where(f"extract_date = '{D3}'").drop("extract_date"), SPEC, D3)
    assert _rows(again) == EXPECTED


def test_merges_send_no_part_of_a_dimension_through_the_driver(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    dim, snapshot = replay_history(snaps, SPEC).checkpoint(), snaps.where(f"extract_date = '{D3}'").drop("extract_date")
    changes = detect_changes(dim, snapshot, SPEC)
    for step in (changes, new_members(dim, snapshot, SPEC, D3), expire(dim, changes, SPEC, D3)):
        step.collect()
        assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()


def test_null_safe_comparison_opens_a_version(spark):
    spec = Scd2Spec("id", "sk", tracked=("email",), attributes=("email",))
    loose = Scd2Spec("id", "sk", tracked=("email",), attributes=("email",), null_safe=False)
    # Made-up addresses for the test.
    snaps = spark.createDataFrame([(1, None, D1), (1, "a@example.test", D2)], "id long, email string, extract_date date")
    assert len(replay_history(snaps, spec).collect()) == 2
    assert len(replay_history(snaps, loose).collect()) == 1


def test_change_list_pairs_each_successor_with_the_closed_version(spark):
    dim = replay_history(spark.createDataFrame(SNAPSHOTS, SCHEMA), SPEC)
    got = sorted((r.effective_date, r.id, r.old_version, r.old_name, r.new_name, r.old_price, r.new_price)
                 for r in change_list(dim, SPEC).collect())
    assert got == [(D2, 2, 1, "B", "B2", 20, 20), (D3, 2, 2, "B2", "B2", 20, 25)]


def test_expired_only_key_resumes_after_its_last_version(spark):
    dim = spark.createDataFrame([(1, 1, "A", "x", 10, D1, dt.date(2020, 6, 30), False, 1)],
                                "sk long, id long, name string, brand string, price int, effective_date date, "
                                "expiry_date date, is_current boolean, version int")
    merged = merge_snapshot(dim, spark.createDataFrame([(1, "A", "x", 10)], "id long, name string, brand string, price int"),
                            SPEC, D2)
    assert sorted((r.sk, r.version, r.is_current) for r in merged.collect()) == [(1, 1, False), (2, 2, True)]
