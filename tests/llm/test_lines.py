"""Removal of repeated lines against a plain count, on texts made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starloom.llm import lines

SCHEMA = "doc_id long, text string, row string, n long, lines int"
SPACE = " \t\n\v\f\r"


def plain_removal(rows):
    def key(line):
        line = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))
        return line if len(line) >= 20 else None

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    holders.pop(None, None)
    out = []
    for doc_id, text in rows:
        given = (text or "").split("\n")
        kept = [x for x in given if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(given), len(given) - len(kept)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    common = ["All rights reserved to nobody", "  all RIGHTS reserved to nobody\t", "Ünïcödé lines count by lettér",
              "日" * 20, "日" * 19, "short", "", "Exactly twenty chars", "Nineteen characters"]
    texts = ["\n".join(rng.choice([*common, f"a line of its own, number {rng.random()}"]) for _ in range(rng.randint(1, 12)))
             for _ in range(200)]
    same = "The same text in several documents\nwith more than a single line"
    return list(enumerate([None, "", "\n\n", same, same, same, "\n".join([common[0]] * 5000), *texts]))


def test_removal_equals_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(5)
    assert sorted(tuple(r) for r in lines.drop_repeated_lines(docs).collect()) == plain_removal(rows)


def test_full_filters_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(lines, "SEGMENT_BITS", 64)
    monkeypatch.setattr(lines, "MAX_FILTER_BITS", 128)
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)
    assert sorted(tuple(r) for r in lines.drop_repeated_lines(docs).collect()) == plain_removal(rows)


def test_repeated_rows_are_one_document(spark):
    line = "A line that only two documents hold"
    docs = spark.createDataFrame([(1, line, "x", 1, 2), (1, line, "x", 1, 2), (None, line, "x", 1, 2)], SCHEMA)
    assert [r["n_dropped"] for r in lines.drop_repeated_lines(docs).collect()] == [0, 0, 0]
    third = docs.unionByName(docs.where("doc_id = 1").limit(1).selectExpr("2L AS doc_id", "text", "row", "n", "lines"))
    got = lines.drop_repeated_lines(third).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["n_dropped"]) for r in got) == [(0, "", 1), (1, "", 1), (1, "", 1), (2, line, 0)]
    assert lines.drop_repeated_lines(docs.limit(0)).collect() == []
