"""Personal data: fixed patterns as seeds, and contexts learned from them.

Emails, IP addresses, payment cards and phone numbers of the usual form are
found by pattern.  They are the seeds of a bootstrap: the two words in front of a
seed are a lexical pattern, and other number-like or spelled-out identifiers
that follow the same words are its further instances.  Patterns and instances
form a graph that is scored in rounds.  A pattern is as trustworthy as the share
of its occurrences that lead to trusted instances, and an instance is trusted if
any of its patterns is.  Instances that end above ``TRUSTED`` are reported as
well, under the kind of the seeds that led to them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import checked_join, cut_lineage, read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
TRUSTED = 0.8
LEAST_SEEDS = 5  # different seeds that a pattern needs
CONTEXT_CHARS = 120  # how far back the two words in front are looked for
PATTERNS_AT_ONCE = 200_000  # patterns whose uses one pass over the texts counts

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# What may be an identifier in another form: long numbers, and spelled-out emails.
_OTHER = re.compile(
    r"(?<![\w.])[0-9][0-9().-]{4,}[0-9](?![\w])"
    r"|[\w.+-]+ ?[\[(]at[\])] ?[\w-]+(?: ?[\[(]dot[\])] ?[\w-]+|\.[\w-]+)+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest name before it and the longest domain behind it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then place: leftmost matches without overlap within a kind."""
    found = [("email", *s) for s in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or "0") <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _mentions(text: str, seeds: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds and other identifier-like strings, each with the two words in front."""
    taken = sorted((s, e) for _, s, e in seeds)
    others, k = [], 0
    for m in _OTHER.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            others.append((None, *m.span()))
    out = []
    for kind, start, end in [*seeds, *others]:
        front = tuple(text[max(0, start - CONTEXT_CHARS):start].lower().split()[-2:])
        if len(front) == 2 and any(c.isalpha() for c in front[0] + front[1]):
            out.append({"pattern": " ".join(front), "kind": kind, "value": text[start:end], "start": start, "end": end})
    return out


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        base, mentions = [], []
        for text in rows["text"]:
            seeds = pattern_spans(text) if text else []
            base.append([{"kind": k, "start": s, "end": e} for k, s, e in seeds])
            mentions.append(_mentions(text, seeds) if text else [])
        yield pd.DataFrame({"doc_id": rows["doc_id"], "base": base, "mentions": mentions})


SPANS = "array<struct<kind:string,start:long,end:long>>"
MENTIONS = "array<struct<pattern:string,kind:string,value:string,start:long,end:long>>"


def scan_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, base, mentions) of every document: one pass over the texts."""
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(_scan, f"doc_id {kind}, base {SPANS}, mentions {MENTIONS}")


def pattern_uses(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, seen): how often all texts have the two words of each pattern, identifier or not.

    Tasks look the words up in a set of bounded size; more patterns take more passes.
    """
    def counter(known: frozenset[tuple[str, ...]]):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen: Counter[tuple[str, ...]] = Counter()
            for rows in batches:
                for text in rows["text"].dropna():
                    words = text.lower().split()
                    seen.update(filter(known.__contains__, zip(words, words[1:], strict=False)))
            yield pd.DataFrame({"pattern": [" ".join(p) for p in seen], "seen": list(seen.values())}).astype({"seen": "int64"})
        return count

    texts = documents.select(F.col("text").cast("string").alias("text"))
    slices = -(-patterns.count() // PATTERNS_AT_ONCE)
    counted = patterns.select("pattern", F.lit(0).cast("long").alias("seen"))
    for i in range(slices):
        some = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(slices)) == i)
        known = frozenset(tuple(r["pattern"].split(" ")) for r in some.collect())
        counted = counted.unionByName(texts.mapInPandas(counter(known), "pattern string, seen long"))
    return counted.groupBy("pattern").agg(F.sum("seen").alias("seen"))


def discovered_values(documents: DataFrame, mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(value, kind) of identifiers that only trusted contexts reveal.

    Works on counts per (pattern, value), so a frequent pattern is summed where
    it is read.  A pattern needs ``LEAST_SEEDS`` different seeds of a kind, and its
    uses are counted over all ``documents``, those without an identifier included.
    """
    edges = cut_lineage(mentions.groupBy("pattern", "value", F.col("kind").alias("seed_kind")).agg(
        F.count(F.lit(1)).alias("n")))
    seeded = cut_lineage(
        edges.where(F.col("seed_kind").isNotNull()).groupBy("pattern", "seed_kind").agg(F.count(F.lit(1)).alias("seeds"))
        .where(F.col("seeds") >= LEAST_SEEDS).select("pattern").distinct())
    size = (
        edges.groupBy("pattern").agg(F.sum("n").alias("n")).join(pattern_uses(documents, seeded), "pattern")
        .select("pattern", F.greatest("n", "seen").alias("uses"))
    )
    useful = cut_lineage(
        edges.where(F.col("seed_kind").isNotNull())
        .groupBy("pattern", F.col("seed_kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("seeds"), F.sum("n").alias("led"))
        .where(F.col("seeds") >= LEAST_SEEDS)
        .join(size, "pattern"))
    open_edges = cut_lineage(checked_join(edges.where(F.col("seed_kind").isNull()).select("pattern", "value", "n"), useful, "pattern"))
    trust = useful.select("pattern", "kind", (F.col("led") / (F.col("uses") + 1)).alias("trust"))
    for _ in range(rounds):
        values = cut_lineage(
            checked_join(open_edges, cut_lineage(trust), ["pattern", "kind"])
            .groupBy("value", "kind")
            .agg((1 - F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.999)))))).alias("score")))
        gained = checked_join(open_edges, values, ["value", "kind"]).groupBy("pattern", "kind").agg(
            F.sum(F.col("n") * F.col("score")).alias("gained"))
        trust = useful.join(gained, ["pattern", "kind"], "left").select(
            "pattern", "kind", ((F.col("led") + F.coalesce("gained", F.lit(0.0))) / (F.col("uses") + 1)).alias("trust"))
    return cut_lineage(values.where(F.col("score") >= TRUSTED).groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Every document's personal data: (doc_id, base, found).

    ``base`` holds the pattern matches and ``found`` those and what contexts
    reveal, each as kind, start and end in code points, by kind and place.  Null
    and empty texts have none; repeated rows repeat their result; an empty table
    gives an empty result.  Columns other than doc_id and text are ignored.
    """
    scanned = cut_lineage(scan_texts(documents))
    mentions = scanned.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    known = discovered_values(documents, mentions)
    extra = cut_lineage(
        checked_join(mentions.where(F.col("kind").isNull()).drop("kind"), known, "value")
        .groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end")).alias("extra")))
    order = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    both = F.array_distinct(F.concat("base", F.coalesce("extra", F.array().cast(SPANS))))
    ranked = F.array_sort(F.transform(both, lambda s: F.struct(order[s["kind"]].alias("nth"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return checked_join(scanned, extra, "doc_id", "left").select("doc_id", "base", ranked.alias("found"))


def _spans_text(spans):
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.concat_ws(",", one)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, digest of the pattern matches, and all places."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(_spans_text(F.col("base")), 256).alias("base_sha256"),
                        _spans_text(F.col("found")).alias("spans"))
