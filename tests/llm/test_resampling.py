"""Importance resampling against a plain count of n-grams, on texts made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starloom.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, rank string, score int"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def ngrams(text, longest):
    words = WORD.findall(lower(text))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_scores(rows, target, longest, buckets):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s = Counter(bucket(f) for _, t in rows for f in ngrams(t, longest))
    t = Counter(bucket(f) for x in target for f in ngrams(x, longest))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
            for b in range(buckets)]
    out = []
    for doc_id, text in rows:
        found = ngrams(text, longest)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        out.append((doc_id, len(ngrams(text, 1)), len(found), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    drawn = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = drawn[:len(drawn) * 10 // 100]
    ranks = {r[0]: i + 1 for i, r in enumerate(drawn)}
    return sorted((*r, ranks.get(r[0])) for r in out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["Alder", "birch", "CEDAR", "élan", "Élan", "x1", "27", "Straße", "日本", "fir"]
    gaps = [" ", ", ", "\n", "\x00", "-", "\x7f"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    return list(enumerate([None, "", " \n ", "one", "fir " * 20_000, texts[0], texts[0], *texts]))


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_equal_a_plain_count(spark, rows, longest):
    target = ["birch cedar fir", None, "Straße 27"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted(tuple(r) for r in resampling.score_documents(docs, wanted, longest, 97).collect())
    assert got == plain_scores(rows, target, longest, 97)
    drawn = {r[0] for r in got if r[5]}
    kept = resampling.resampled(docs, wanted, longest=longest, buckets=97)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == drawn


def test_ngrams_stay_inside_their_document():
    owner, _, words = resampling.hashed_ngrams([b"a b", b"", b"c", b"d e f"], 2, 10)
    assert np.bincount(owner).tolist() == [3, 0, 1, 5] and words.tolist() == [2, 0, 1, 3]


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.score_documents(none, none).collect() == []
    twice = spark.createDataFrame([(None, "fir " * 25, "x", 1)] * 20, SCHEMA)
    got = resampling.score_documents(twice, none).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0] * 18 + [1, 2] and len({r["score"] for r in got}) == 1
