"""Spelling variants: words one edit apart, each pointing at its more frequent form.

Words are compared by the edit matrix of dynamic programming, cut down to the three
cells around its diagonal.  Candidates are taken in sorted order, so that neighbours
share a prefix, and its rows of the matrix are worked out once for all of them.  A
range of candidates is skipped when the row of its prefix exceeds one edit.  All
words of a shard search its sorted list together, one letter at a time.

Two words one edit apart agree in the first or in the last half of the shorter one.
So the vocabulary is dealt out twice, by first halves and, spelled backwards, by last
halves, and near words always meet in one group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import cut_lineage

# Maximal runs of letters, in texts whose A-Z are in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH = 5
LEAST_COUNT = 3
DOMINANCE = 2  # a form is at least so many times as frequent
WORDS_AT_ONCE = 1 << 20  # distinct words a task counts before it hands them on
SHARD_ROWS = 50_000
SEARCH_ROWS = 20_000  # words of a shard that search together
FAR = 2  # any distance of more than one edit

FOUND = "word string, n long, n_near long, form_n long, form string"


def word_counts(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words of all texts that are long and frequent enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(LETTERS.findall((text or b"").lower().decode()))  # bytes.lower() changes A-Z only
                if len(seen) >= WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys()), pa.array(seen.values())], ["word", "n"])
                    seen.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    texts = documents.select(F.make_valid_utf8(F.col("text").cast("string")).cast("binary"))
    counted = texts.mapInArrow(count, "word string, n long").where(F.char_length("word") >= least_length)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def dealt_words(words: DataFrame, least_length: int) -> DataFrame:
    """Each word once for every group in which near words can meet it.

    A group belongs to a direction, a length and a half.  It holds the words of that
    length and those one letter longer that begin with the half; backwards, the
    words are reversed.
    """
    length = F.char_length("word")
    roles = F.explode(F.array(*[
        F.struct(F.lit(back).alias("back"), (length - less).alias("length")) for back in (False, True) for less in (0, 1)]))
    return (
        words.select("word", "n", roles.alias("role")).select("word", "n", "role.*")
        .where(F.col("length") >= least_length)
        .withColumn("spelled", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
        .withColumn("half", F.substring("spelled", F.lit(1), F.floor(F.col("length") / 2).cast("int")))
    )


class SortedList:
    """Sorted words, their letters, and how much each shares with the one before it."""

    def __init__(self, words: np.ndarray, groups: np.ndarray):
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        self.shared = np.zeros(len(words), dtype=np.int64)
        open_pairs = np.flatnonzero(groups[1:] == groups[:-1]) + 1 if len(words) else np.zeros(0, dtype=np.int64)
        depth = 0
        while len(open_pairs):
            shorter = np.minimum(self.lengths[open_pairs], self.lengths[open_pairs - 1])
            open_pairs = open_pairs[shorter > depth]
            open_pairs = open_pairs[self.letter(open_pairs, depth) == self.letter(open_pairs - 1, depth)]
            depth += 1
            self.shared[open_pairs] = depth

    def letter(self, word: np.ndarray, at) -> np.ndarray:
        """Letter number ``at`` of each word; 0 outside it."""
        inside = (at < self.lengths[word]) & (np.asarray(at) >= 0)
        return np.where(inside, self.letters[np.where(inside, self.starts[word] + at, 0)], 0)


def within_one_edit(words: SortedList, query: np.ndarray, low: np.ndarray, high: np.ndarray,
                    depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (query, candidate) exactly one edit apart.

    Query ``i`` is compared with the candidates from ``low[i]`` up to ``high[i]``, all of
    which begin with its own first ``depth[i]`` letters.
    """
    found = []
    # Cells of the row reached: one left of the diagonal, on it, and one right of it.
    left, middle, right = np.ones_like(query), np.zeros_like(query), np.ones_like(query)
    order = np.argsort(depth, kind="stable")
    waiting = [x[order] for x in (query, low, high, depth, left, middle, right)]
    live = [x[:0] for x in waiting]
    at = int(depth.min()) if len(depth) else 0
    while len(live[0]) or len(waiting[0]):
        joins = np.searchsorted(waiting[3], at, side="right")
        live = [np.concatenate([a, b[:joins]]) for a, b in zip(live, waiting, strict=True)]
        waiting = [x[joins:] for x in waiting]
        query, low, high, _, left, middle, right = live
        # Candidates that end here come first in their range.
        while True:
            ends = np.flatnonzero((low < high) & (words.lengths[np.minimum(low, len(words.lengths) - 1)] == at))
            if not len(ends):
                break
            longer = words.lengths[query[ends]] - at
            distance = np.select([longer == -1, longer == 0, longer == 1], [left[ends], middle[ends], right[ends]], FAR)
            near = ends[distance == 1]
            found.append((query[near], low[near]))
            low = low.copy()
            low[ends] += 1
        # Each range falls into one part for every next letter.
        cuts = np.flatnonzero(words.shared <= at)
        first, last = np.searchsorted(cuts, low, side="right"), np.searchsorted(cuts, high, side="left")
        parts = np.where(low < high, np.maximum(last - first, 0) + 1, 0)
        of = np.repeat(np.arange(len(query)), parts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        bounds = np.append(cuts, len(words.lengths))
        part_low = np.where(nth == 0, low[of], bounds[np.minimum(first[of] + nth - 1, len(cuts))])
        part_high = np.where(nth == parts[of] - 1, high[of], bounds[np.minimum(first[of] + nth, len(cuts))])
        query, left, middle, right = query[of], left[of], middle[of], right[of]
        letter = words.letter(part_low, at)
        new_left = np.minimum(middle + 1, left + (words.letter(query, at - 1) != letter))
        new_middle = np.minimum(np.minimum(right, new_left) + 1, middle + (words.letter(query, at) != letter))
        new_right = np.minimum(new_middle + 1, right + (words.letter(query, at + 1) != letter))
        keep = np.minimum(np.minimum(new_left, new_middle), new_right) < FAR
        at += 1
        live = [x[keep] for x in (query, part_low, part_high, np.full(len(of), at), new_left, new_middle, new_right)]
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([q for q, _ in found]), np.concatenate([c for _, c in found])


def search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Each row's near words inside its group: their number, and the most frequent one."""
    group = rows.groupby(["back", "length", "half"], sort=False).ngroup().to_numpy()
    spelled = rows["spelled"].to_numpy(dtype=object)
    order = np.argsort(spelled, kind="stable")
    order = order[np.argsort(group[order], kind="stable")]
    rows, group, spelled = rows.iloc[order], group[order], spelled[order]
    words = SortedList(spelled, group)
    size = np.bincount(group)
    end = np.cumsum(size)
    query = np.flatnonzero(size[group] > 1)
    pairs = []
    for start in range(0, len(query), SEARCH_ROWS):
        some = query[start:start + SEARCH_ROWS]
        pairs.append(within_one_edit(words, some, (end - size)[group[some]], end[group[some]],
                                     rows["length"].to_numpy()[some] // 2))
    asks, near = (np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, dtype=np.int64),) * 2
    # Two of the longer words meet again in the group of their own length; words that also
    # agree in their first half have met going forwards.
    length, back = rows["length"].to_numpy(), rows["back"].to_numpy()
    plain = rows["word"].to_numpy(dtype=object)
    opening = pd.factorize(np.array([w[:n // 2] for w, n in zip(plain, length, strict=True)], dtype=object))[0]
    once = (np.minimum(words.lengths[asks], words.lengths[near]) == length[asks]) & ~(back[asks] & (opening[asks] == opening[near]))
    asks, near = asks[once], near[once]
    n = rows["n"].to_numpy()
    by_spelling = np.argsort(np.argsort(plain, kind="stable"), kind="stable")
    ranked = np.lexsort((by_spelling[near], -n[near], asks))
    asks, near = asks[ranked], near[ranked]
    best = np.flatnonzero(np.diff(asks, prepend=-1))
    form = np.full(len(rows), None, dtype=object)
    form[asks[best]] = plain[near[best]]
    form_n = np.zeros(len(rows), dtype=np.int64)
    form_n[asks[best]] = n[near[best]]
    return pd.DataFrame({"word": plain, "n": n, "n_near": np.bincount(asks, minlength=len(rows)), "form_n": form_n, "form": form})


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n, n_near, form, form_n) from distinct words of at least ``least_length`` letters.

    ``form`` is the most frequent near word, the first in code-point order of equals.
    """
    dealt = dealt_words(words, least_length)
    shards = max(1, 4 * words.count() // SHARD_ROWS)
    shard = F.pmod(F.xxhash64("back", "length", "half"), F.lit(shards))
    found = dealt.withColumn("shard", shard).groupBy("shard").applyInPandas(search_shard, FOUND)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where a word's forms lead in the end, or the word itself.

    Counts grow at every step, so chains are short and have no cycles.  Each round
    doubles how far a word sees.
    """
    steps = cut_lineage(words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        seen = cut_lineage(steps.join(onward, "root", "left").select("word", "root", "next"))
        steps = seen.select("word", F.coalesce("next", "root").alias("root"))
        if seen.where(F.col("next").isNotNull()).isEmpty():
            break
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for the frequent words of all texts.

    Words are runs of Latin letters, with A-Z in lower case; those shorter than
    ``least_length`` (at least 2) or rarer than ``least_count`` are left out.  Near
    words differ by one inserted, deleted or replaced letter.  ``form`` is the near
    word that occurs most, if that is at least ``dominance`` times as often, else null.
    Null and empty texts have no words.  Repeated rows count each time.  Other
    columns of ``documents`` than ``text`` are ignored.
    """
    words = cut_lineage(word_counts(documents, least_length, least_count))
    near = near_words(words, least_length)
    ahead = F.col("form_n") >= dominance * F.col("n")
    return with_roots(cut_lineage(
        near.withColumn("form", F.when(ahead, F.col("form"))).withColumn("form_n", F.when(ahead, F.col("form_n")))))
