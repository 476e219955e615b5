"""Reporting chains resolved by pointer doubling."""

from starloom.plans.hierarchy import reporting_chains


def test_chains_ok_broken_and_cycles(spark):
    rows = [
        (1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8), (10, 9),  # a deep line
        (20, 99),                 # manager missing from the extract
        (21, 20),
        (30, 30),                 # reports to themself
        (31, 32), (32, 31),       # a loop
        (33, 31),                 # leads into the loop
    ]
    df = spark.createDataFrame(rows, "employee_id long, reports_to long")
    got = {r.employee_id: (r.top_id, r.depth, r.status) for r in reporting_chains(df).collect()}
    assert got[1] == (1, 0, "ok")
    assert got[10] == (1, 9, "ok")
    assert got[20] == (20, 0, "broken")
    assert got[21] == (20, 1, "broken")
    for e in (30, 31, 32, 33):
        assert got[e] == (None, None, "cycle")
