"""Main text of web pages as the maximum-scoring stretch of their words and tags.

A page is read as a sequence of words and tags.  Words score by where they stand
and tags cost; one scan over the sequence finds the contiguous region with the
highest total.  Within it, text in menus, adverts, forms, comments and the like is
left out.

The weights come from labelled pages: those that mark their article with an
``article`` or ``main`` element.  About ``LABELLED_PAGES`` of them are read to
count how often tags, and words by the element that holds them, stand inside or
outside of it.  The logarithm of the ratio of the two shares is their score on pages
that mark nothing: running text scores above zero, and link lists, dense in tags,
below.  Class names are judged by the same counts; names that mean boilerplate
anywhere are given.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

LABELLED_PAGES = 1_000  # about as many are drawn for the weights
LEAST_WORDS = 50  # that a class name needs to be judged
BOILERPLATE_ODDS = 20  # outside to inside, from which on a class name is boilerplate
LEAST_TAG_COST = 0.01
MOST_TAG_COST = 3.0
ARTICLE = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Elements whose content is never part of an article.
BOILERPLATE_TAGS = frozenset((
    "head", "title", "nav", "aside", "footer", "form", "button", "select", "option", "textarea", "label", "input",
    "dialog", "menu", "iframe", "object", "svg", "canvas", "noscript", "template", "script", "style"))
# Words in class, id and role names that say the same.
BOILERPLATE_NAMES = frozenset((
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted", "related",
    "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget"))
BLOCKS = frozenset((
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
    "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+|[0-9]+")


@dataclass
class Weights:
    """Scores of words inside a marked article and beside one, and of words and tags on a page without one.

    ``holders`` has the scores of words by the element that holds them, ``tags`` those of
    opening tags; ``word`` and ``tag`` are for elements in neither.
    """
    inside: float = 1.0
    beside: float = -1.0
    boilerplate: float = -0.1
    word: float = 1.0
    tag: float = -0.5
    holders: dict[str, float] = field(default_factory=lambda: {"a": -1.0})
    tags: dict[str, float] = field(default_factory=lambda: {"a": -MOST_TAG_COST})
    outside_names: frozenset[str] = field(default_factory=frozenset)


class Place(NamedTuple):
    """An open element and what it and the elements around it say of its content."""
    element: str = ""
    holder: str = ""  # the nearest block or link
    article: bool = False
    junk: bool = False  # by the kind of an element
    named: bool = False  # by the name of an element
    names: frozenset[str] = frozenset()


def _pieces(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """(text or tag, content, class words) in page order; the tag's content is its name, with / at its end."""
    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            yield "text", html.unescape(page[at:m.start()]), ()
        at = m.end()
        if m["tag"]:
            names = ()
            if not m["end"] and "=" in m["rest"]:
                names = tuple(p for n in _NAMED.findall(m["rest"]) for p in _PARTS.findall("".join(n).lower()))
            yield "tag", m["end"] + m["tag"].lower(), names
    if at < len(page):
        yield "text", html.unescape(page[at:]), ()


def _closed(around: list[Place], element: str) -> int:
    """The depth that an end tag closes, or the number of open elements if it closes none."""
    return next((depth for depth in range(len(around) - 1, 0, -1) if around[depth].element == element), len(around))


def _layout_elements(page: str) -> frozenset[int]:
    """Numbers of the opening tags whose elements hold the main heading and most words of the page.

    Their names speak of the page's layout, as in "has-sidebar".
    """
    around, opened, words, headings, spans = [Place()], [(0, 0, 0)], 0, 0, []
    for number, (kind, content, _) in enumerate(_pieces(page)):
        if kind == "text":
            words += len(content.split())
        elif content[0] == "/":
            depth = _closed(around, content[1:])
            spans += [(n, words - w, headings - h) for n, w, h in opened[depth:]]
            del around[depth:], opened[depth:]
        elif content not in VOID:
            around.append(Place(content))
            opened.append((number, words, headings))
            headings += content == "h1"
    spans += [(n, words - w, headings - h) for n, w, h in opened[1:]]
    return frozenset(n for n, held, heads in spans if heads and 2 * held > words)


def _placed(page: str, outside_names: frozenset[str],
            layout: frozenset[int] = frozenset()) -> Iterator[tuple[str, str, Place]]:
    """Each piece with its place; names of the opening tags numbered in ``layout`` say nothing."""
    around = [Place()]
    for number, (kind, content, names) in enumerate(_pieces(page)):
        if kind == "tag" and content[0] == "/":
            del around[_closed(around, content[1:]):]
        elif kind == "tag" and content not in VOID:
            _, holder, article, junk, named, known = around[-1]
            junk = junk or content in BOILERPLATE_TAGS or (content == "header" and not article)
            if content in ARTICLE and not article:
                named = False  # the names around an article speak of the page's layout
            elif content not in HEADINGS and number not in layout:  # headings' names repeat their text
                named = named or not BOILERPLATE_NAMES.isdisjoint(names) or not outside_names.isdisjoint(names)
            if content not in ("html", "body"):
                around.append(Place(
                    content, content if content in BLOCKS or content == "a" else holder, article or content in ARTICLE,
                    junk, named, known.union(names) if names else known))
        yield kind, content, around[-1]


def main_text(page: str | None, weights: Weights) -> str:
    """The article's blocks, joined by an empty line; white space within a block becomes one space."""
    if not page:
        return ""
    marked = re.search(r"<(?:article|main)\b", page, re.IGNORECASE) is not None
    layout = frozenset() if marked else _layout_elements(page)
    pieces, total, start, best, region = [], 0.0, 0, 0.0, (0, 0)
    for kind, content, place in _placed(page, weights.outside_names, layout):
        junk = place.junk or place.named
        if marked and place.article and (junk or kind == "tag"):
            score = 0.0  # nothing that is left out anyway may move the region's borders
        elif kind == "tag":
            score = -LEAST_TAG_COST if marked or junk or content[0] == "/" else weights.tags.get(content, weights.tag)
        else:
            score = len(content.split()) * (
                weights.boilerplate if junk else weights.holders.get(place.holder, weights.word) if not marked
                else weights.inside if place.article else weights.beside)
        pieces.append((kind, content, junk or (marked and not place.article)))
        total += score
        if total <= 0:
            total, start = 0.0, len(pieces)
        elif total > best:
            best, region = total, (start, len(pieces))
    blocks, open_block = [], []
    for kind, content, left_out in pieces[slice(*region)]:
        if kind == "text":
            if not left_out:
                open_block.append(content)
        elif content == "br":
            open_block.append(" ")
        elif content.lstrip("/") in BLOCKS:
            blocks.append(open_block)
            open_block = []
    cleaned = (" ".join("".join(b).split()) for b in [*blocks, open_block])
    return "\n\n".join(b for b in cleaned if b)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts inside and outside of the marked articles.

    Kinds: "all" words outside of boilerplate, words by "class" word around them and by
    "holder", and opening "tag"s.
    """
    for rows in batches:
        inside, outside = Counter(), Counter()
        for page in rows["html"]:
            for kind, content, place in _placed(page, frozenset()):
                into = inside if place.article else outside
                if kind == "tag":
                    if content[0] != "/":
                        into["tag", content] += 1
                elif n := len(content.split()):
                    if not (place.junk or place.named):
                        into["all", ""] += n
                    if place.holder:
                        into["holder", place.holder] += n
                    for name in place.names:
                        into["class", name] += n
        keys = list(inside.keys() | outside.keys())
        yield pd.DataFrame({
            "kind": [k for k, _ in keys], "name": [n for _, n in keys],
            "inside": [inside[k] for k in keys], "outside": [outside[k] for k in keys]})


def learn_weights(pages: DataFrame) -> Weights:
    """Weights from a bounded sample of the pages that mark their article; defaults without any."""
    labelled = pages.select("html").where(F.col("html").rlike(r"(?i)<(?:article|main)\b"))
    count = labelled.count()
    if not count:
        return Weights()
    drawn = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < min(1.0, LABELLED_PAGES / count) * (1 << 20))
    counts: dict[str, dict[str, tuple[int, int]]] = {"all": {}, "class": {}, "holder": {}, "tag": {}}
    for r in drawn.mapInPandas(_counted, "kind string, name string, inside long, outside long").groupBy(
            "kind", "name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect():
        counts[r["kind"]][r["name"]] = r["inside"], r["outside"]
    inside, outside = counts["all"].get("", (1, 0))
    pieces = [*counts["holder"].values(), *counts["tag"].values()]
    all_inside, all_outside = (sum(p[side] for p in pieces) + len(pieces) for side in (0, 1))

    def score(within: int, without: int) -> float:
        return math.log((within + 1) / all_inside) - math.log((without + 1) / all_outside)

    return Weights(
        inside=1.0, beside=-max(0.1, min(1.0, math.log((inside + 1) / (outside + 1)))),
        holders={h: max(-1.0, min(1.0, score(*n))) for h, n in counts["holder"].items() if sum(n) >= LEAST_WORDS},
        tags={t: max(-MOST_TAG_COST, min(-LEAST_TAG_COST, score(*n))) for t, n in counts["tag"].items()},
        outside_names=frozenset(name for name, (within, without) in counts["class"].items()
                                if without >= LEAST_WORDS and without >= BOILERPLATE_ODDS * max(1, within)))


def extract_pages(pages: DataFrame, weights: Weights) -> DataFrame:
    """(page_id, url, text) of every page.

    A null or empty page, and one without an article, has an empty text.
    Unclosed elements and comments end with the page.  Repeated rows repeat their
    result; an empty table gives an empty result.  Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(page, weights) for page in batch.pop("html")]
            yield batch

    kind = {c: t for c, t in rows.dtypes}
    return rows.mapInPandas(extract, f"page_id {kind['page_id']}, url {kind['url']}, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, source_dir, "pages")
    return extract_pages(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
