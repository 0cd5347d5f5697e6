"""Main text of web pages: what a site's template leaves open, without menus, notices and other furniture.

Across the pages of one host, a token (an element, or a text in it) has an occurrence vector: how often it occurs in
each page. Tokens with the same vector form a class. A text in the class of the element around it is there whenever
that element is, always the same: it belongs to the template, nested where its element is. The other texts are the
template's slots. The main slot is where most of them is, over all pages of the host: the innermost element that holds nearly
all text outside links. Names of tags and classes settle what is left open, within the main slot and on hosts
with few pages. An article without any slot is one that several pages repeat as a whole, and stays as it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_dir

#: Pages of a host that must share a text in the same place before it can be template.
LEAST_PAGES = 3
#: The share of a host's text that the main slot holds, and the share directly in an element that shows that it is text itself.
HELD, OWN = 0.75, 0.05

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "select", "button", "object"}
#: Elements that hold furniture, and words that mark it in an element's class, id or role.
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "copyright", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "replies", "responses", "reviews", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
ELSEWHERE = {"has", "with", "no", "without"}
CONTENT = {"article", "main"}
#: Elements that hold others; a text's place is named by them.
HOLDERS = FURNITURE | CONTENT | {"html", "body", "div", "section", "ul", "ol", "dl", "table", "figure", "blockquote", "details", "fieldset"}
#: Elements that end a block of text without holding others.
BREAKS = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "hr",
          "address", "figcaption", "summary", "legend", "head", "option", "center"}

_MARKUP = re.compile(r"""<(?:!--(?:.*?--!?>|.*)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*)>?)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
_WORD = re.compile(r"[a-z]+")
#: A word of an element's place. Longer numbers differ from page to page.
_PLACE_WORD = re.compile(r"[a-z]+(?:[0-9]{1,2}(?![0-9]))?")


def _names(attributes: str) -> tuple[list[str], bool]:
    """The words in an element's class, id and role, and whether one of these names marks furniture.

    Names like `has-sidebar` tell of an element elsewhere.
    """
    names = [name for x in _NAMES.findall(attributes) for name in x.lower().split()] if attributes else []
    marked = any(words[0] not in ELSEWHERE and not FURNITURE_WORDS.isdisjoint(words) for words in map(_WORD.findall, names) if words)
    return sorted({w for name in names for w in _PLACE_WORD.findall(name)}), marked


@dataclass
class Block:
    """A piece of text, the elements around it, whether these are an article or furniture, and its characters in links."""

    text: str
    place: str
    content: bool
    furniture: bool
    linked: int


def outline(html: str) -> tuple[list[Block], Counter[str]]:
    """The blocks of a page in order, and how often each element occurs, by its place.

    Elements that are never closed end where the element around them ends, and text after an unfinished comment is
    part of it. Inline elements and line breaks don't end a block.

    Names don't make furniture of an article or main element, nor of an element that holds one: a class can tell of a
    layout or a topic. Within an article they do, as articles in it are comments or the like.
    """
    blocks, places = [], Counter()
    # name, place, in content, in furniture, and the numbers of the elements around that only their names mark
    open_elements: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    named: list[tuple[int, ...]] = []  # these numbers for each block
    cleared: set[int] = set()  # and those that turn out to hold an article
    parts, linked, in_link, at = [], 0, False, 0

    def end_block() -> None:
        nonlocal parts, linked
        if text := " ".join(unescape("".join(parts)).split()):
            _, place, content, furniture, marks = open_elements[-1]
            named.append(marks)
            blocks.append(Block(text, place, content, furniture, linked))
        parts, linked = [], 0

    while at < len(html):
        tag = _MARKUP.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        parts.append(text)
        linked += len(text) if in_link else 0
        if not tag:
            break
        at, closes, name = tag.end(), tag[1], (tag[2] or "").lower()
        if name in RAW:
            if not closes and not (name == "svg" and tag[3].endswith("/")):
                end = re.compile(rf"</{re.escape(name)}[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name == "a":
            in_link = not closes
        elif name == "br":
            parts.append(" ")
        elif name in BREAKS or name in HOLDERS:
            end_block()
            if closes:
                depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), None)
                del open_elements[depth or len(open_elements):]
                continue
            while open_elements[-1][0] in ("p", name) and open_elements[-1][0] in BREAKS:
                open_elements.pop()  # it ends where the next one begins
            words, marked = _names(tag[3])
            _, place, content, furniture, marks = open_elements[-1]
            marked = marked and name not in ("html", "body")
            if name in CONTENT and all(x[0] != "article" for x in open_elements):
                cleared.update(marks)
                marked = False
            if name in HOLDERS or marked:
                place = f"{place}/{'.'.join([name, *words])}"
                places[place] += 1
                marks = (*marks, at) if marked else marks
                open_elements.append((name, place, content or name in CONTENT, furniture or name in FURNITURE, marks))
    end_block()
    for block, marks in zip(blocks, named, strict=True):
        block.furniture |= not cleared.issuperset(marks)
    return blocks, places


def _token(place: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{place}\0{text}".encode("utf-8", "surrogatepass")) - (1 << 63)


def _without_menus(blocks: list[Block]) -> list[Block]:
    """The blocks but those in places where most blocks are nothing but a link."""
    links = Counter(b.place for b in blocks if 10 * b.linked >= 9 * len(b.text))
    here = Counter(b.place for b in blocks)
    return [b for b in blocks if 2 * links[b.place] <= here[b.place]]


def main_text(html: str | None, fixed: set[int], slot: str | None = None) -> str:
    """The page's main text, one block a line.

    `fixed` has the tokens of its site's template texts, and `slot` is the place of the site's main slot. A page without it
    is judged by itself.
    """
    left = [b for b in outline(html or "")[0] if not b.furniture]
    left = [b for b in left if slot and f"{b.place}/".startswith(f"{slot}/")] or left
    left = [b for b in left if b.content] or _without_menus(left)
    return "\n".join(b.text for b in [b for b in left if not fixed or _token(b.place, b.text) not in fixed] or [b for b in left if b.content])


def _main_slots(elements: DataFrame) -> DataFrame:
    """host and slot, from each element's place and the characters directly in it that are not links."""
    parts = F.split("place", "/")
    around = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    whole = elements.groupBy("host").agg(F.sum("chars").alias("total")).where("total > 0")
    held = elements.select("host", "place", "chars", F.explode(around).alias("slot")).groupBy("host", "slot").agg(
        F.sum("chars").alias("held"), F.sum(F.when(F.col("place") == F.col("slot"), F.col("chars")).otherwise(0)).alias("own"))
    # these lie one in another; the outermost with text of its own is the slot, or else the innermost
    chain = held.join(whole, "host").where(F.col("held") >= HELD * F.col("total"))
    text = F.col("own") >= OWN * F.col("total")
    return chain.groupBy("host").agg(F.coalesce(F.min_by("slot", F.when(text, F.length("slot"))), F.max_by("slot", F.length("slot"))).alias("slot"))


def templates(pages: DataFrame) -> DataFrame:
    """host, `fixed` (the tokens of texts that belong to its template) and `slot` (the place of its main slot), if it has any.

    A vector is known by its hash, summed up page by page, so that a host with most of the pages is no
    larger a group than another.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for host, page, html in zip(rows["host"], rows["page"], rows["html"], strict=True):
                blocks, places = outline(html)
                blocks = [b for b in blocks if not b.furniture]
                texts, chars = Counter((b.place, b.text) for b in blocks), Counter()
                for b in blocks:
                    chars[b.place] += len(b.text) - min(b.linked, len(b.text))
                found += [(host, page, _token(place), _token(place), n, place, chars[place]) for place, n in places.items() if place in chars]
                found += [(host, page, _token(place), _token(place, text), n, None, 0) for (place, text), n in texts.items()]
            yield pd.DataFrame(found, columns=["host", "page", "element", "token", "n", "place", "chars"])

    page = F.xxhash64("page_id", "url").alias("page")
    seen = pages.where("host is not null and html is not null").select("host", page, "html").mapInPandas(
        tokens, "host string, page long, element long, token long, n long, place string, chars long")
    path = work_dir(pages.sparkSession, "page-tokens")
    seen.groupBy("host", "element", "token", "place").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.sum("chars").alias("chars")).where(
        F.col("pages") >= LEAST_PAGES).write.parquet(path)
    vectors = pages.sparkSession.read.parquet(path)
    elements = vectors.where("token = element")
    fixed = vectors.where("token != element").select("host", "element", "token", "pages", "vector").join(
        elements.select("host", "element", "pages", "vector"), ["host", "element", "pages", "vector"]).groupBy("host").agg(
        F.collect_set("token").alias("fixed"))
    return _main_slots(elements).join(fixed, "host", "full")


def with_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; text is empty where a page has none, or is null.

    Pages without a readable host are taken by themselves. Templates are joined by host: their table is written first, so
    Spark knows its size and broadcasts it only if it is small.
    """
    spark, host = pages.sparkSession, F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    known = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    path = work_dir(spark, "templates")
    templates(known).write.parquet(path)

    @F.arrow_udf("string")
    def texts(html: pa.Array, fixed: pa.Array, slot: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), set(f.as_py() or ()), s.as_py()) for h, f, s in zip(html, fixed, slot, strict=True)], pa.string())

    found = texts.asNondeterministic()("html", "fixed", "slot")  # so that the optimizer doesn't copy it into each use
    return known.join(spark.read.parquet(path), "host", "left").select("page_id", "url", found.alias("text"))
