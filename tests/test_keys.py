"""Surrogate keys: dense, ordered and independent of partitioning."""

import random

from pyspark.sql import functions as F

from starloom.operators.keys import id_bucket, number_rows, number_rows_in_groups


def test_number_rows_equals_global_rank(spark):
    rng = random.Random(7)
    ids = rng.sample(range(-5_000, 5_000_000), 3000)
    rows = [(i, rng.choice(["a", "b", None])) for i in ids]
    df = spark.createDataFrame(rows, "id long, tag string").repartition(7)
    keyed = number_rows(df, "k", ["id"], [id_bucket("id", 10)], start_after=100)
    got = {r.id: r.k for r in keyed.collect()}
    expect = {i: 101 + n for n, i in enumerate(sorted(ids))}
    assert got == expect


def test_number_rows_does_not_depend_on_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("id"), (F.col("id") % 3).alias("g"))
    a = number_rows(df.repartition(1), "k", ["g", "id"], ["g", id_bucket("id", 6)])
    b = number_rows(df.repartition(13), "k", ["g", "id"], ["g", id_bucket("id", 6)])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_rows_are_sorted_once_to_be_numbered(spark):
    rows = spark.range(0, 5000).select((F.col("id") % 1700).alias("g"), F.col("id").alias("n"), id_bucket(
        F.col("id") % 1700, 6).alias("b")).repartition("b", "g")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keyed = number_rows_in_groups(rows, "k", "b", "g", ["n"])
        plan = keyed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The ranks come from below the join: a window above it would sort all rows again.
    assert plan.index("SortMergeJoin") < plan.index("Window")
    in_order = sorted(keyed.collect(), key=lambda r: (r.g, r.n))
    assert [r.k for r in in_order] == list(range(1, 5001))


def test_lookup_join_spreads_hot_keys_and_keeps_every_row(spark):
    from starloom.operators.joins import lookup_join

    probe = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise(F.col("id") % 500).cast("long").alias("k"), F.col("id"))
    lookup = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    split = lookup_join(probe, lookup, "k", max_rows=10)
    plain = probe.join(lookup, "k", "left")
    assert sorted(map(tuple, split.select("id", "k", "v").collect())) == \
        sorted(map(tuple, plain.select("id", "k", "v").collect()))
    chained = probe
    for name in ("v1", "v2", "v3"):
        chained = lookup_join(chained, lookup.withColumnRenamed("v", name), "k", max_rows=10, source=probe)
    plan = chained._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 20000") == 1 and plan.count("Range (0, 400") == 3
    assert chained.count() == 20000


def test_hot_keys_are_those_above_the_share(spark):
    from starloom.operators.joins import hot_keys

    rows = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).when(F.col("id") % 3 == 1, F.col("id")).alias("k"))
    assert hot_keys(rows, "k") == [-1]
    assert hot_keys(rows.limit(0), "k") == []
