"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starloom.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int, form string"


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts):
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")))
    words = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in form.items() if words[v] >= 2 * words[w]}
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, n, len(near[w]), form.get(w), words[form[w]] if w in form else None, root))
    return sorted(out, key=str)


@pytest.mark.parametrize("letters", ["ab", "abcdefÿÀé"])
def test_variants_equal_a_comparison_of_all_words(spark, letters):
    rng = random.Random(6)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(400)]
    for w in words[:200]:
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1:]]
    texts = [None, "", "12 -- 34", "a" * 3000 + " " + "A" * 3000 + " " + "a" * 3000, ("a" * 2999 + " ") * 7]
    texts += [(w + rng.choice(" .7\n")) * rng.randint(1, 40) for w in words]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = sorted((tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root"))
                  for r in spelling.spelling_variants(docs).collect()), key=str)
    assert got == plain_variants(texts)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
