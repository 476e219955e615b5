"""Removal of long passages that occur more than once anywhere in a corpus.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
somewhere else, in the same text or another.  The result is exact, but hardly any
of these strings is looked at by itself:

1. *Anchors.*  Each string belongs to the place, among its first ``REACH`` ones,
   where a hash of eight bytes is smallest.  That depends on the string alone, so
   equal strings have their anchors at the same distance.  The strings of one
   anchor start side by side; together they are one stretch of text.
2. *Cores.*  All strings of an anchor share the bytes from the last start to the first end.  If
   these occur once, none of the strings repeats.  That settles ordinary text.
3. *Stretches.*  If an anchor's whole stretch occurs twice, all its strings do.
   That settles the inside of copied passages.
4. *Edges.*  What is left are anchors near the ends of copied passages.  Their
   strings are split into runs of 16 by distance from the anchor, and steps 2 and 3
   settle the runs; then the same for single strings.

Each different stretch takes part in the next round once, however often it occurs.
Strings are compared by 64-bit hashes, two for each comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .common import checked_join, cut_lineage, read_table
from .shingles import mixed

LENGTH = 400  # bytes
REACH = 256  # a power of two
GRAM = 8
STARTS_AT_ONCE = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)  # low bits that hold a place within one piece
RUNS = (16, 1)  # strings taken together in the rounds after the first
PIECES = "core array<long>, stretch array<long>, at array<int>, lo array<int>, hi array<int>"


def anchors(data: bytes) -> Iterator[tuple[int, int, int]]:
    """(anchor, first start, last start) for all strings of LENGTH bytes in ``data``.

    Long texts are taken in pieces; a stretch cut by their border counts as two,
    which the comparison of edges allows for.
    """
    for begin in range(0, len(data) - LENGTH + 1, STARTS_AT_ONCE):
        piece = data[begin:begin + STARTS_AT_ONCE + LENGTH - 1]
        starts = len(piece) - LENGTH + 1
        grams = np.zeros(len(piece) - GRAM + 1, np.uint64)
        for shift in range(GRAM):
            whole = (len(piece) - shift) // GRAM
            grams[shift::GRAM] = np.frombuffer(piece, "<u8", whole, shift)
        least = (mixed(grams[:starts + REACH - 1] + np.uint64(1)) & ~_PLACE) | np.arange(starts + REACH - 1, dtype=np.uint64)
        width = 1
        while width < REACH:  # the smallest of 2, 4, 8, ... places; equal hashes go to the left one
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        at = (least & _PLACE).astype(np.int64)
        cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
        first = np.r_[0, cuts]
        yield from zip((at[first] + begin).tolist(), (first + begin).tolist(), (np.r_[cuts, starts] - 1 + begin).tolist(), strict=True)


def _hashed(data: bytes, runs: list[tuple[int, int, int, int, int]]) -> tuple[np.ndarray, ...]:
    """Core and stretch hashes, anchors and starts of runs (anchor, first, last, nearest, farthest).

    The last two are the distances from the anchor that the run may span.  They
    fix the core; the strings that the text has for them may be fewer.
    """
    table = np.array(runs, np.int64).reshape(-1, 5)
    hashes = [(xxh3_64_intdigest(data[a - near:a - far + LENGTH], far), xxh3_64_intdigest(data[lo:hi + LENGTH])) for a, lo, hi, near, far in runs]
    pairs = np.array(hashes, np.uint64).reshape(-1, 2).astype(np.int64)
    return pairs[:, 0], pairs[:, 1], *table[:, :3].astype(np.int32).T


def _frame(rows: pd.DataFrame, made: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame({"row": rows["row"].to_numpy(), **{c: [m[i] for m in made] for i, c in enumerate(("core", "stretch", "at", "lo", "hi"))}})


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's anchors with all their strings."""
    for rows in batches:
        made = []
        for text in rows["text"]:
            data = text.encode("utf-8", "replace")
            made.append(_hashed(data, [(*a, 0, REACH - 1) for a in anchors(data)]))
        yield _frame(rows, made)


def _splitter(run: int):
    """Splits each text's listed stretches into runs of ``run`` strings."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for text, edges in zip(rows["text"], rows["edges"], strict=True):
                parts = []
                for e in edges:
                    at, lo, hi = e["at"], e["lo"], e["hi"]
                    for near in range((at - hi) // run * run, at - lo + 1, run):
                        far = near + run - 1
                        parts.append((at, max(lo, at - far), min(hi, at - near), near, far))
                made.append(_hashed(text.encode("utf-8", "replace"), parts))
            yield _frame(rows, made)

    return split


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is left of each text without the listed spans."""
    for rows in batches:
        out = []
        for text, spans in zip(rows["text"], rows["spans"], strict=True):
            data = (text or "").encode("utf-8", "replace")
            if spans is None or not len(spans):
                out.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                continue
            gone = np.zeros(len(data), bool)
            for span in spans:
                gone[span["lo"]:span["end"]] = True
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((len(data), int(gone.sum()), len(spans), hashlib.sha256(kept).hexdigest()))
        made = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
        made.insert(0, "doc_id", rows["doc_id"].to_numpy())
        yield made


def _settled(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose strings all repeat, and per text the runs of which some strings may."""
    common = found.select(F.explode("core").alias("core")).groupBy("core").count().where(F.col("count") > 1).select("core")
    each = found.select("row", F.explode(F.arrays_zip("core", "stretch", "at", "lo", "hi")).alias("a")).select("row", "a.*")
    shared = cut_lineage(each.join(common, "core"))
    stretches = cut_lineage(shared.groupBy("core", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "at", "lo", "hi")).alias("run")))
    twice = shared.join(stretches.where(F.col("n") > 1).select("core", "stretch"), ["core", "stretch"], "left_semi")
    # Cores with several stretches, of which at least one occurs once.
    open_cores = stretches.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")) \
        .where((F.col("kinds") > 1) & (F.col("least") == 1)).select("core")
    edges = stretches.join(open_cores, "core", "left_semi").groupBy("run.row").agg(
        F.collect_list(F.struct("run.at", "run.lo", "run.hi")).alias("edges"))
    return twice.select("row", "lo", "hi"), cut_lineage(edges)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(row, spans): the maximal runs of bytes [lo, end) that repeated strings cover, per text.

    ``texts`` has ``row``, which names the text, and ``text``.
    """
    found = cut_lineage(texts.where(F.octet_length("text") >= LENGTH).mapInPandas(_anchored, f"row long, {PIECES}"))
    starts, edges = _settled(found)
    for run in RUNS:
        found = cut_lineage(checked_join(texts, edges, "row").mapInPandas(_splitter(run), f"row long, {PIECES}"))
        more, edges = _settled(found)
        starts = starts.unionByName(more)
    before = Window.partitionBy("row").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("lo") > F.max("hi").over(before) + LENGTH, F.lit(True))
    return (
        starts.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(upto))
        .groupBy("row", "span").agg(F.min("lo").alias("lo"), (F.max("hi") + LENGTH).alias("end"))
        .groupBy("row").agg(F.collect_list(F.struct("lo", "end")).alias("spans"))
    )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every document: (doc_id, n_bytes, n_removed, n_spans, kept_sha256).

    Texts count as UTF-8; a null text is empty.  Texts shorter than LENGTH stay
    whole.  Of a passage that repeats, every copy goes, and so do repeated rows of
    LENGTH bytes or more.  An empty table gives an empty result.  Columns other
    than doc_id and text are ignored.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = cut_lineage(repeated_spans(texts.select("row", "text")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return checked_join(texts, spans, "row", "left").drop("row").mapInPandas(
        _removed, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its passages of 400 bytes and more that occur elsewhere."""
    return remove_repeats(read_table(spark, source_dir, "documents"))
