"""Finding benchmark questions in documents, even with other names and numbers.

Texts are reduced to templates: numbers, names and units become typed
placeholders, punctuation and case go.  A run of capitalised words is one name, so
``Anna`` and ``Mary Jane`` look alike.  Windows of five template words are hashed
and joined with those of the benchmark.  A document that holds at least 80% of an
item's windows is a candidate.  Its slots are then compared: where the item says
``Anna`` twice, a re-parameterised copy says one other name twice.  A document
whose slots change value from place to place only resembles the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import checked_join, cut_lineage, read_table

WINDOW = 5
LEAST_SHARE = 0.8  # of an item's windows
LEAST_CONSISTENT = 0.8  # of its slots' values
NUMBER, NAME, UNIT = "#", "@", "%"

# Units of measure and money that may follow a number.
UNITS = (
    "mm", "cm", "m", "km", "in", "ft", "yd", "mi", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "meter", "meters", "metre", "metres", "kilometer", "kilometers", "mg", "g", "kg", "t", "oz", "lb", "lbs", "gram",
    "grams", "kilogram", "kilograms", "pound", "pounds", "ton", "tons", "ml", "cl", "l", "liter", "liters", "litre",
    "litres", "gallon", "gallons", "s", "sec", "min", "h", "second", "seconds", "minute", "minutes", "hour", "hours",
    "day", "days", "week", "weeks", "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro",
    "euros", "usd", "eur", "percent", "degree", "degrees", "mph", "kmh",
)


# Joins the words of one name; a code point that no text may hold.
JOINT = "\ufdd0"
_CAPITALISED = r"\p{Lu}[\p{Lu}'’-]*\p{Ll}[\p{L}\p{N}'’-]*"
# Two capitals or more are an acronym, unless words around them are all capitals too.
_ACRONYM = r"(?=\p{Lu}{2})(?<!\p{Lu}{2}[^\p{L}]{1,9})\p{Lu}{2,}(?![\p{L}\p{N}])(?![^\p{L}]{1,9}\p{Lu}{2})"
_NAME_PART = rf"(?:{_CAPITALISED}|{_ACRONYM})"
_INITIAL = r"\p{Lu}\.? "
_WITHIN_NAME = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}'’-])({_NAME_PART}|\G(?!^)\p{{Lu}}\.?) (?=(?:{_INITIAL}){{0,2}}{_NAME_PART})"


def _words(text: Column, runs: bool = True) -> Column:
    """The text without punctuation, words parted by one space and those of one name by JOINT."""
    joined = F.regexp_replace(text, _WITHIN_NAME, f"$1{JOINT}") if runs else text
    return F.trim(F.regexp_replace(F.regexp_replace(joined, rf"[^\p{{L}}\p{{N}}\s{JOINT}]+", ""), r"\s+", " "))


def _template(words: Column, names: bool = True) -> Column:
    """``words`` with placeholders, word for word."""
    named = F.regexp_replace(words, rf"(?<!\S)(?:\p{{Lu}}+\p{{Ll}}\S*|\p{{Lu}}{{2,}}{JOINT}\S+|{_ACRONYM})(?!\S)", NAME) if names else words
    numbered = F.regexp_replace(named, r"(?<!\S)\p{N}\S*", NUMBER)
    measured = F.regexp_replace(numbered, rf"(?<=(?:^| ){NUMBER} )(?i:{'|'.join(UNITS)})(?!\S)", UNIT)
    return F.lower(measured)


def template_words(texts: DataFrame, runs: bool = True) -> DataFrame:
    """``texts`` with ``words`` and their ``template``, two arrays of equal length, for ``text``.

    With ``runs`` a name of several words is one element, else each of its words is.
    """
    cleaned = texts.withColumn("words", _words(F.col("text"), runs))
    return cleaned.withColumn("template", F.split(_template(F.col("words")), " ", -1)).withColumn("words", F.split("words", " ", -1))


def _plain_words(items: DataFrame) -> DataFrame:
    """Items of ``template_words`` with their names as words, and in ``element`` where each word stood."""
    parted = F.flatten(F.transform("words", lambda w, i: F.transform(F.split(w, JOINT), lambda part: F.struct(part.alias("word"), i.alias("element")))))
    plain = items.withColumn("parted", parted).withColumn("words", F.col("parted.word"))
    return plain.withColumn("template", F.split(_template(F.array_join("words", " "), names=False), " ", -1)) \
        .withColumn("element", F.col("parted.element")).drop("parted")


def _windows(template: str) -> Column:
    """Hashes of all windows of WINDOW words, in order; none for a shorter text."""
    last = F.size(template) - WINDOW
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.xxhash64(F.slice(template, i + 1, WINDOW))))


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, consistency) of every benchmark item found in a document.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Null texts, and items of fewer than five words, match
    nothing.  Repeated documents and items count once.  Empty tables give an
    empty result.
    """
    given = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    docs = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    # Items that are hardly more than names have too few elements, so their names count word for word.
    few = F.size(F.split(_words(F.col("text")), " ", -1)) < WINDOW
    short = cut_lineage(given.where(few & (F.size(F.split(_words(F.col("text"), runs=False), " ", -1)) >= WINDOW)))
    found = _leaked(docs, given.where(~few), runs=True)
    return found if short.isEmpty() else found.unionByName(_leaked(docs, short, runs=False))


def _leaked(docs: DataFrame, given: DataFrame, runs: bool) -> DataFrame:
    named = template_words(given, runs).withColumn("element", F.sequence(F.lit(0), F.size("words") - 1))
    # Text all in capitals shows no names, so items are also looked for with their names as words.
    # Both forms count the same places: those of the elements with names.
    last = F.size("template") - WINDOW
    items = named.withColumn("last", last).withColumn("form", F.lit(0))
    items = items.unionByName(_plain_words(items).withColumn("form", F.lit(1)))
    items = cut_lineage(
        items.select("item_id", "form", "words", "template", "element", "last", F.posexplode(_windows("template")).alias("place", "window"))
        .select("item_id", F.least(F.col("element")[F.col("place")], "last").alias("item_at"), "window", F.struct(
            "form", "place", F.slice("words", F.col("place") + 1, WINDOW).alias("item_words"),
            F.slice("template", F.col("place") + 1, WINDOW).alias("item_template")).alias("read"))
        .groupBy("item_id", "item_at", "window").agg(F.min("read").alias("read"))
        .select("item_id", "item_at", "window", "read.place", "read.item_words", "read.item_template"))
    totals = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("windows"))

    placed = template_words(docs, runs).select("doc_id", F.posexplode(_windows("template")).alias("at", "window"))
    met = cut_lineage(checked_join(placed, items.select("item_id", "item_at", "place", "window"), "window").distinct())
    near = cut_lineage(
        checked_join(met.groupBy("doc_id", "item_id").agg(F.count_distinct("item_at").alias("held")), cut_lineage(totals), "item_id")
        .select("doc_id", "item_id", (F.col("held") / F.col("windows")).alias("share")).where(F.col("share") >= LEAST_SHARE))

    # Slots: what the document says where the item has a name, number or unit.
    places = cut_lineage(met.join(near.select("doc_id", "item_id"), ["doc_id", "item_id"]))
    read = checked_join(docs, cut_lineage(near.select("doc_id").distinct()), "doc_id")
    read = template_words(read, runs).join(places, "doc_id").select(
        "doc_id", "item_id", "item_at", "window", (F.col("at") - F.col("place")).alias("shift"), F.slice("words", F.col("at") + 1, WINDOW).alias("doc_words"))
    slots = (
        checked_join(read, items, ["item_id", "item_at", "window"])
        .select("doc_id", "item_id", "shift", F.explode(F.arrays_zip("item_words", "item_template", "doc_words")).alias("s"))
        .where(F.col("s.item_template").isin(NAME, NUMBER, UNIT))
        .groupBy("doc_id", "item_id", "shift", "s.item_words", "s.doc_words").count()
        .groupBy("doc_id", "item_id", "shift", "item_words").agg(F.max("count").alias("same"), F.sum("count").alias("all"))
        .groupBy("doc_id", "item_id").agg((F.sum("same") / F.sum("all")).alias("consistency"))
    )
    return near.join(slots, ["doc_id", "item_id"], "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0))) \
        .where(F.col("consistency") >= LEAST_CONSISTENT)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item, with the same columns."""
    leaked = cut_lineage(leaked_items(documents, benchmark).select("doc_id").distinct())
    return checked_join(documents, leaked, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaked_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
