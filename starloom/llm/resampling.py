"""Importance resampling: draw the documents that look most like a target text.

Documents and target are described by how often each hashed n-gram occurs.  An
n-gram's gain is the log-ratio of its frequency in the target to that in all
documents; a document's weight is the sum of its n-grams' gains.  Adding Gumbel
noise to the weights and taking the highest scores draws documents without
replacement in proportion to their importance.

The n-grams of many texts are found at once.  The texts are joined with a break
between them, one pass of a regular expression finds all words, and the places of
the breaks tell which document each word belongs to, so that n-grams reaching into
the next document are masked out before anything is counted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import number_rows
from .common import checked_join, cut_lineage, read_table

BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
PERCENT_DRAWN = 10
SCORE_BUCKET_BITS = 4  # scores that are ranked together

BREAK = b"\xff"  # occurs in no UTF-8 text
# Digits, letters and everything beyond ASCII, in texts whose A-Z are in lower case; or a break.
TOKENS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
TEXT_BYTES_AT_ONCE = 1 << 20


def runs_of_texts(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in runs of about TEXT_BYTES_AT_ONCE; null counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or b"")
        size += len(run[-1])
        if size >= TEXT_BYTES_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def hashed_ngrams(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of 1 to ``longest`` words of all texts: whose they are, and their buckets.

    Also returns the number of words of each text.  A bucket is the n-gram's CRC-32
    modulo ``buckets``; that of a longer n-gram goes on from the shorter one's.
    """
    tokens = TOKENS.findall(BREAK.join([*texts, b""]).lower())  # bytes.lower() changes A-Z only
    breaks, at = [], -1
    for _ in texts:
        at = tokens.index(BREAK, at + 1)
        breaks.append(at)
    ends = np.array(breaks, dtype=np.int64)
    owner = np.searchsorted(ends, np.arange(len(tokens)))
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[ends] = False
    codes = np.fromiter(map(crc32, tokens), dtype=np.uint32, count=len(tokens))
    owners, found = [owner[is_word]], [codes[is_word] % buckets]
    for more in range(1, min(longest, len(tokens))):
        gaps = map(crc32, repeat(b" "), codes[:-1].tolist())
        codes = np.fromiter(map(crc32, tokens[more:], gaps), dtype=np.uint32, count=len(tokens) - more)
        inside = is_word[more:] & (owner[more:] == owner[:-more])
        owners.append(owner[more:][inside])
        found.append(codes[inside] % buckets)
    return np.concatenate(owners), np.concatenate(found), np.diff(ends, prepend=-1) - 1


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of ``text`` fall into each bucket, over all rows.

    Tasks count for themselves; no more than ``buckets`` numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for run in runs_of_texts(batch.column(0).to_pylist()):
                total += np.bincount(hashed_ngrams(run, longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    counted = texts.select(text_bytes()).mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def text_bytes() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string")).cast("binary").alias("text")


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed frequencies, rounded down."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def gumbel_noise(seed: int = SEED) -> Column:
    """1000 times standard Gumbel noise, rounded down; the same for a ``doc_id`` in every run."""
    identity = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(identity, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def score_documents(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS,
                    percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``documents``.

    ``documents`` has doc_id and text, ``target`` has text; other columns are ignored.
    ``rank`` counts the drawn documents from the highest score, ties by the smaller
    doc_id; it is null for the others.  ``percent`` of the documents with at least
    ``least_words`` words are drawn.  A null or empty text has no words and weight 0.
    Repeated rows are scored alike and drawn one by one.  An empty ``documents``
    gives an empty result; with an empty ``target`` common words cost the most.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for run in runs_of_texts(batch.column(1).to_pylist()):
                owner, found, n_words = hashed_ngrams(run, longest, buckets)
                words.append(n_words)
                features.append(np.bincount(owner, minlength=len(run)))
                weights.append(np.bincount(owner, weights=gains[found], minlength=len(run)).astype(np.int64))
            if words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(np.concatenate(x)) for x in (words, features, weights))],
                    ["doc_id", "n_words", "n_features", "weight"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.select("doc_id", text_bytes()).mapInArrow(
        weigh, f"doc_id {ids}, n_words long, n_features long, weight long")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)))
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    # Ranked by ranges of scores: no task sorts them all.
    ranked = number_rows(eligible, "rank", [-F.col("score"), "doc_id"],
                         [F.shiftright(-F.col("score"), SCORE_BUCKET_BITS)])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def resampled(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents, with all their columns; options as for :func:`score_documents`.

    Of repeated rows all are kept if one is drawn.
    """
    drawn = score_documents(documents, target, **options).where(F.col("rank").isNotNull())
    return checked_join(documents, cut_lineage(drawn.select("doc_id").distinct()), "doc_id", "left_semi")


def resampling_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's weight and score against the benchmark texts, and the ranks of those drawn."""
    return score_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
