"""Near-duplicate texts by SetSketch registers.

A text's sketch has ``REGISTERS`` registers.  Each is the smallest of the
exponentially distributed values that a hash gives the text's shingles, rounded
down to a power of ``BASE`` and truncated to a fixed range.  Equal registers are
as likely as the sets are similar, and the registers of a union are the larger of
its parts' registers.

* Texts with equal sets form one class, and only its first document goes on.
* Runs of ``BAND`` registers are buckets.  Two sets with 85% in common miss all
  buckets about once in a million.
* Within a bucket the similarity is estimated from both sketches and both set
  sizes by maximum likelihood.  Texts that may be similar form families.
* Within a family the full sets are compared, and only links that hold there
  count.  Linked texts and their links form the components.

Buckets and families of any size are worked through in pairs of blocks, without
writing out pairs: a piece of work returns one link per member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import checked_join, cut_lineage, read_table
from .groups import components, paired_blocks, whole_groups
from .shingles import mixed, numbered, shingle_sets

SIMILAR_PERCENT = 85
REGISTERS = 120
BAND = 5
BASE = 1.02
HIGHEST = 4095  # registers run from 0 to this
PLAUSIBLE = 0.72  # estimates have a deviation of 0.033 at 85%; this is four of them less
BUCKET_BLOCK = 4_000  # sketches of a bucket in one block
FAMILY_BLOCK = 2_000_000  # shingles of a family in one block
FAMILY_TEXTS = 2_000  # texts of a family in one block, as all pairs of two blocks are held at once
COLUMNS_AT_ONCE = 4_096

_SEEDS = numbered(REGISTERS, 3)
_BAND_SEEDS = numbered(BAND, 4)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of shingle hashes; all 0 for an empty set."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at:at + 1024, None] * _SEEDS).min(axis=0), out=least)
    exponential = -np.log1p(-((least >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 256, 0, HIGHEST).astype(np.uint16)


def estimated_similarity(own: np.ndarray, own_size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of one set to others, from sketches and exact set sizes."""
    larger = (others < own).sum(axis=1, dtype=np.float64)
    smaller = (others > own).sum(axis=1, dtype=np.float64)
    equal = REGISTERS - larger - smaller
    u = own_size / (own_size + sizes)
    v = 1 - u
    p, q = u * u * (equal + smaller), v * v * (equal + larger)
    return (p + q - np.sqrt((p - q) ** 2 + 4 * larger * smaller * (u * v) ** 2)) / (2 * REGISTERS * u * v)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        sizes, names, registers, buckets = [], [], [], []
        for shingles in shingle_sets(rows["text"]):
            own = sketch(shingles)
            sizes.append(len(shingles))
            names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            registers.append(own.tobytes())
            bands = own.astype(np.uint64).reshape(-1, BAND) @ _BAND_SEEDS + np.arange(REGISTERS // BAND, dtype=np.uint64)
            buckets.append(mixed(bands).astype(np.int64) if len(shingles) else [])
        yield pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": sizes, "set_name": names,
                            "registers": registers, "buckets": buckets})


def _spread(reached: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link per member that is not alone: to the smallest id of its local component."""
    roots = np.full(len(ids), -1)
    roots[:] = reached
    order = np.lexsort((ids, roots))
    first = np.r_[True, roots[order][1:] != roots[order][:-1]]
    least = np.empty_like(ids)
    least[order] = ids[order][np.flatnonzero(first)][np.cumsum(first) - 1]
    linked = least != ids
    return ids[linked], least[linked]


def _plausible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within a bucket between texts whose sketches may be similar enough."""
    out_a, out_b, waiting = [], [], 0
    for rows in whole_groups(batches, "piece"):
        ids, sizes = rows["id"].to_numpy(), rows["n_shingles"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(len(ids), -1)
        group, free = np.arange(len(ids)), np.arange(1, len(ids))
        seed, frontier = 0, [0]
        while len(free):
            if not frontier:
                seed, free = free[0], free[1:]
                frontier = [seed]
                continue
            at = frontier.pop()
            near = estimated_similarity(sketches[at], sizes[at], sketches[free], sizes[free]) >= PLAUSIBLE
            near &= 100 * np.minimum(sizes[free], sizes[at]) >= SIMILAR_PERCENT * np.maximum(sizes[free], sizes[at])
            group[free[near]] = seed
            frontier += free[near].tolist()
            free = free[~near]
        a, b = _spread(group, ids)
        out_a.append(a)
        out_b.append(b)
        waiting += len(a)
        if waiting > 10_000:
            yield pd.DataFrame({"a": np.concatenate(out_a), "b": np.concatenate(out_b)})
            out_a, out_b, waiting = [], [], 0
    if waiting:
        yield pd.DataFrame({"a": np.concatenate(out_a), "b": np.concatenate(out_b)})


def exact_links(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of its component under exact similarity of full sets."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, int(100 * common < SIMILAR_PERCENT * (sizes.sum() - common))])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)  # counts are exact up to 16 million
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        has = np.zeros((n, min(COLUMNS_AT_ONCE, int(shared.sum()) - start)), np.float32)
        has[row[lo:hi], column[lo:hi] - start] = 1
        common += has @ has.T
    linked = np.empty((n, n), bool)
    for i in range(n):
        linked[i] = 100.0 * common[i] >= SIMILAR_PERCENT * (sizes[i] + sizes - common[i].astype(np.float64))
    group, free = np.arange(n), np.ones(n, bool)
    for seed in range(n):
        frontier = [seed] if free[seed] else []
        free[seed] = False
        while frontier:
            near = linked[frontier.pop()] & free
            free &= ~near
            group[near] = seed
            frontier += np.flatnonzero(near).tolist()
    return group


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within a family between texts whose full sets are similar enough."""
    for rows in whole_groups(batches, "piece"):
        if len(rows) > 1:
            a, b = _spread(exact_links(list(shingle_sets(rows["text"]))), rows["id"].to_numpy())
            if len(a):
                yield pd.DataFrame({"a": a, "b": b})


def _in_pieces(rows: DataFrame, work, *group: str) -> DataFrame:
    """Run ``work`` over pieces of groups; equal hashes of two groups would only add comparisons."""
    pieces = rows.withColumn("pair", F.explode(paired_blocks(F.col("id"), F.col("blocks"))))
    pieces = pieces.withColumn("piece", F.xxhash64(*group, "pair.x", "pair.y")).drop("pair", "blocks", *group)
    return pieces.repartition("piece").sortWithinPartitions("piece").mapInPandas(work, "a long, b long")


def family_blocks(members: DataFrame) -> DataFrame:
    """(component, blocks) for members (component, n_shingles), bounded by their texts and their shingles."""
    return members.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / FAMILY_BLOCK), F.ceil(F.count(F.lit(1)) / FAMILY_TEXTS)).alias("blocks"))


def duplicate_components(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest doc_id that links of at least 85% common
    shingles reach.  Texts without words are linked with nothing, and neither are
    rows without a doc_id, unless another document has the same set.  Rows that
    repeat a doc_id are one document.  An empty table gives an empty result.
    Columns other than doc_id and text are ignored; doc_id is an integer.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = cut_lineage(docs.mapInPandas(
        _sketched, "doc_id long, n_shingles long, set_name binary, registers binary, buckets array<long>"))
    named = sketched.where(F.col("set_name").isNotNull() & F.col("doc_id").isNotNull())
    firsts = cut_lineage(
        named.groupBy("set_name").agg(F.min(F.struct("doc_id", "n_shingles", "registers", "buckets")).alias("first"))
        .select("set_name", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.registers", "first.buckets"))

    members = firsts.select("id", F.explode("buckets").alias("bucket"))
    crowded = members.groupBy("bucket").count().where(F.col("count") > 1).select(
        "bucket", F.ceil(F.col("count") / BUCKET_BLOCK).alias("blocks"))
    met = cut_lineage(members.join(crowded, "bucket"))
    plausible = _in_pieces(met.join(firsts.select("id", "n_shingles", "registers"), "id"), _plausible, "bucket")
    families = components(plausible)

    kin = cut_lineage(families.join(family_blocks(checked_join(firsts.select("id", "n_shingles"), families, "id")), "component"))
    texts = checked_join(docs.withColumnRenamed("doc_id", "id"), kin, "id").select("id", "text", "component", "blocks")
    linked = components(_in_pieces(texts, _verified, "component"))

    found = cut_lineage(firsts.join(linked, "id", "left").select("set_name", F.coalesce("component", "id").alias("component_id")))
    return checked_join(sketched.select("doc_id", "n_shingles", "set_name"), found, "set_name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_each_component(documents: DataFrame) -> DataFrame:
    """``documents`` without the near-duplicates of an earlier document, with the same columns.

    Of rows that repeat both doc_id and text, one stays.  Rows without a doc_id all
    stay, as nothing tells them apart.
    """
    found = cut_lineage(duplicate_components(documents).select("doc_id", "component_id"))
    later = cut_lineage(found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct())
    repeated = cut_lineage(found.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id"))
    kept = checked_join(documents, later, "doc_id", "left_anti")
    if not repeated.isEmpty():
        kept = checked_join(kept, repeated, "doc_id", "left_anti").unionByName(
            checked_join(kept, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*[F.col(f"`{c}`") for c in documents.columns])


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    return duplicate_components(read_table(spark, source_dir, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
