"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words.  A target of several times the
source's size is met by complete epochs first: every document once, twice or
three times.  What is left is a fraction of one epoch, drawn by the rule of
Efraimidis and Spirakis: each document gets the key ``-ln(u) / weight`` with a
uniform ``u``, and the smallest keys are taken until their words fill the
budget.  Good documents have larger weights, hence smaller keys.

The prefix sum over a source's keys is taken in two levels, so that a source
holding most rows is never sorted in one task: words are summed per range of
keys, the ranges are accumulated, and only the one range in which the budget
runs out is sorted.  The draw then is a threshold on the key, and the documents
themselves are neither shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import checked_join, cut_lineage, read_table, word_count

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)  # by source name, repeating
MAX_EPOCHS = 3
SEED = 20240229
CLOSE_ENOUGH = 0.002  # of the target; a source that misses less needs no closing document
CLOSING_DOCUMENTS = 6
RATED_GOOD, RATED_POOR, UNRATED = 2.0, 0.5, 1.0


def sampling_key(weight: Column, *identity: str, seed: int = SEED) -> Column:
    """``-ln(u) / weight`` with ``u`` from a hash, so that a rerun draws the same.

    A weight that is null, not finite or not positive counts as 1.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(1)) / F.lit(float(2 ** 53))
    usable = (weight > 0) & (weight < float("inf"))
    return -F.log(u) / F.when(usable, weight).otherwise(F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    The words of all sources are shared out by weight.  No target exceeds
    ``max_epochs`` times its source; the excess goes to the others by weight.
    That is one common level: ``target = min(cap, weight * level)``.  With the
    sources in order of ``cap / weight``, each prefix of full sources gives one
    candidate level, and the largest is the solution.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("level", (F.sum("source_size").over(everywhere)
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max("level").over(everywhere))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def draw_thresholds(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """What each source takes: whole epochs, and up to which key one more copy.

    ``measured`` has (source, size, key).  Returns targets plus ``epochs``,
    ``last_key`` (the largest key drawn, -1 if none) and ``closing_keys``.  A long
    document next in line can leave a gap in a small source; the closing documents,
    from outside the draw, are those whose sizes fill it best.
    Documents with equal keys, such as repeated rows, are drawn together.
    """
    docs = measured.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    ranges = max(16, int(docs ** 0.5))  # as many key ranges as keys in each
    ranged = measured.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges))
    plan = targets.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    ).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    upto = Window.partitionBy("source").orderBy("range")
    boundary = (
        ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(upto))
        .withColumnRenamed("source", "of")
        .join(F.broadcast(plan.select("source", "budget")), F.col("of").eqNullSafe(F.col("source")))
        .where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")))
        .select("of", F.col("range").alias("last_range"), (F.col("budget") - F.col("upto") + F.col("words")).alias("left"))
    )
    boundary = cut_lineage(boundary)
    plan = cut_lineage(plan.join(F.broadcast(boundary), F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))
    inside = Window.partitionBy("source").orderBy("key")
    drawn = (
        checked_join(ranged, boundary, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last_range")))
        .groupBy("source", "key").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
        .withColumn("upto", F.sum("words").over(inside))
        .where(F.col("upto") <= F.col("left"))
        .groupBy("source").agg(F.max("key").alias("last_key"), F.max("upto").alias("filled"))
        .withColumnRenamed("source", "of")
    )
    plan = cut_lineage(
        plan.join(F.broadcast(drawn), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        .withColumn("last_key", F.coalesce("last_key", F.lit(-1.0)))
        .withColumn("missing", F.coalesce(F.col("left") - F.coalesce("filled", F.lit(0)), F.lit(0.0)))
    )
    plan = plan.select("source", "source_size", "target", "epochs", "last_range", "last_key", "missing",
                       F.array().cast("array<double>").alias("closing_keys"), F.lit(ranges).alias("ranges"))
    for _ in range(CLOSING_DOCUMENTS):
        short = plan.where(F.col("missing") > CLOSE_ENOUGH * F.col("target"))
        if short.isEmpty():
            break
        plan = _close_gap(ranged, plan, short)
    return plan


def _close_gap(ranged: DataFrame, plan: DataFrame, short: DataFrame) -> DataFrame:
    """``plan`` with one more closing document for each source in ``short``: the one of best size."""
    rest = checked_join(ranged.withColumnRenamed("source", "of"), short, F.col("of").eqNullSafe(F.col("source")))
    outside = ((F.col("range") > F.col("last_range")) | ((F.col("range") == F.col("last_range")) & (F.col("key") > F.col("last_key")))) \
        & ~F.array_contains("closing_keys", F.col("key"))
    off = F.abs(F.col("missing") - F.col("size"))
    best = (
        rest.where(outside & (off < F.col("missing")))
        .groupBy("of").agg(F.min(F.struct(off.alias("off"), "key", "size")).alias("best"))
    )
    return cut_lineage(
        plan.join(F.broadcast(best), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("missing", F.when(F.col("best").isNull(), 0.0).otherwise(F.col("missing") - F.col("best.size")))
        .withColumn("closing_keys", F.when(F.col("best").isNull(), F.col("closing_keys"))
                    .otherwise(F.array_append("closing_keys", F.col("best.key"))))
        .drop("of", "best"))


def copies_taken() -> Column:
    """How often the mix takes a document, from its ``key`` and its source's thresholds."""
    in_range = F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges"))
    drawn = (in_range < F.col("last_range")) | ((in_range == F.col("last_range")) & (F.col("key") <= F.col("last_key")))
    closing = F.array_contains("closing_keys", F.col("key"))
    return F.col("epochs") + (F.coalesce(drawn, F.lit(False)) | F.coalesce(closing, F.lit(False))).cast("int")


def _with_key(docs: DataFrame, ratings: DataFrame | None) -> DataFrame:
    """``docs`` with its sampling ``key``, weighted by the quality ratings, if any."""
    weight = F.lit(UNRATED)
    if ratings is not None:
        best = ratings.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
        docs = checked_join(docs, best, "doc_id", "left")
        weight = F.when(F.col("quality") > 0, RATED_GOOD).when(F.col("quality") <= 0, RATED_POOR).otherwise(UNRATED)
    return docs.withColumn("key", sampling_key(weight, "doc_id")).drop("quality")


def mixing_plan(documents: DataFrame, ratings: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(doc_id, source, size, key) per document, and the thresholds per source."""
    docs = documents.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    measured = cut_lineage(_with_key(docs, ratings))
    sizes = cut_lineage(measured.groupBy("source").agg(F.sum("size").alias("source_size")))
    return measured, draw_thresholds(measured, source_targets(sizes))


def mix_sources(documents: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``documents`` has doc_id, source and text; ``ratings`` (doc_id, quality) is
    optional.  Documents are taken whole: 0 to 3 times.  A null text has size 0.
    A null source is a source of its own, sorted last.  Repeated rows share
    their key and are taken alike.  An empty table gives an empty result.  Other
    columns are ignored, whatever their names.
    """
    measured, thresholds = mixing_plan(documents, ratings)
    joined = checked_join(measured.withColumnRenamed("source", "of"), thresholds, F.col("of").eqNullSafe(F.col("source")))
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("size") * copies_taken()).alias("taken"))


def mixed_documents(documents: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """The mix itself: every column of ``documents``, one row per copy taken, and ``copy`` from 1.

    A column of ``documents`` called ``copy`` is replaced.
    """
    _, thresholds = mixing_plan(documents, ratings)
    rows = documents.select(
        F.col("doc_id"), F.col("source").cast("string").alias("of"),
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    keyed = _with_key(rows, ratings)
    taken = checked_join(keyed, thresholds, F.col("of").eqNullSafe(F.col("source"))).withColumn("taken", copies_taken())
    kept = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c.lower() != "copy"]
    return taken.where(F.col("taken") > 0).select(
        *kept, F.explode(F.sequence(F.lit(1), F.col("taken"))).alias("copy"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources by weight takes."""
    return mix_sources(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
