"""Main text of web pages.

The page's elements say what is article and what surrounds it.  The main text
is in main, with the articles inside it, or in article elements elsewhere,
whichever holds at least half of the page's text outside links; if neither
does, all of the body counts, so that a teaser in an article element never
stands for the page.  Left out are parts that an element or its class, id or
role marks as navigation, header, footer, sidebar, notice, advert, form or
comments; a class, id or role on the article, or on what contains it, never
removes it, and a header or footer element inside an article is part of it.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.hashing import pieces

TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)|<[!?/][^>]*(?:>|\Z)""", re.S)
#: The rest of a tag.  A quote opens a value only after an equals sign, and only if it is closed somewhere.
ATTRIBUTES = re.compile(r"""([^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+)>""")
MARK = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr img math mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover
mstyle semantics""".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
AROUND = frozenset("""nav header footer aside head script style textarea title xmp iframe noembed noframes noscript template svg
button select menu dialog object audio video canvas""".split())
#: The open elements that a start tag ends, where their own end tags may be left out; other blocks end a paragraph.
ENDS = {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "td": ("p", "td", "th"), "th": ("p", "td", "th"),
        "tr": ("p", "td", "th", "tr"), "option": ("option",)}
MARKED = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar navigation menu breadcrumb
breadcrumbs header masthead footer cookie cookies consent notice notices alert popup modal newsletter subscribe subscription signup login form search share
sharing social related recommended comment comments disqus replies widget toolbar contentinfo complementary""".split())


def marks_of(attributes: str) -> tuple[set[str], frozenset[str]]:
    """The names in class, id and role, and those of them made up of listed words only (sidebar, cookie-notice, not has-sidebar)."""
    names = {n for m in MARK.findall(attributes) for n in m.strip("\"'").lower().split()}
    return names, frozenset(n for n in names if (found := WORD.findall(n)) and MARKED.issuperset(found))


def main_text(html: str) -> str:
    """The article's text in page order, white space made single."""
    parents, kinds, marks, regions, sizes = [0], [""], [frozenset()], ["body"], [0]
    parts: list[tuple[int, str]] = []
    open_: list[tuple[str, bool, int]] = [("", False, 0)]
    link = False

    def add(text: str) -> None:
        if text and not open_[-1][1]:
            parts.append((open_[-1][2], unescape(text) if "&" in text else text))
            if not link:
                sizes[open_[-1][2]] += len(text.strip())

    at, last, quotes = 0, html.rfind(">"), True
    while tag := TAG.search(html, at):
        if tag[2] and tag.end() > last:
            # no tag ends any more: what is left is text, up to an open comment
            rest = re.search(r"<[!?/]", html[tag.start():])
            add(html[at:tag.start() + rest.start()] if rest else html[at:])
            at = len(html)
            break
        add(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        end = ATTRIBUTES.match(html, at) if quotes else None
        if end is None:
            # some value's quote closes beyond the last tag; from here on quotes mean nothing, so no text is read twice
            quotes, attributes = False, html[at:html.index(">", at)]
            at += len(attributes) + 1
        else:
            attributes, at = end[1], end.end()
        if name == "a":
            link = not tag[1] and "href" in attributes.lower()
        if name not in INLINE:
            parts.append((0, " "))
        if name in VOID:
            continue
        if tag[1]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
            continue
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name not in INLINE and name not in AROUND:
            while open_[-1][0] in ENDS.get(name, ("p",)):
                open_.pop()
        names, marked = marks_of(attributes) if attributes else (set(), frozenset())
        if name == "form":
            marked |= {name}
        elif name in ("html", "body", "main"):
            marked = frozenset()
        if not marked and (name in INLINE or name in ENDS or name == "p") and all(name != o[0] for o in open_):
            continue
        _, around, parent = open_[-1]
        region = regions[parent]
        if region == "body" and (name in ("article", "main") or names == {"main"}):
            region = "article" if name == "article" else "main"
        own = name in AROUND and not (name in ("header", "footer") and region == "article")
        open_.append((name, around or own, len(parents)))
        for column, value in ((parents, parent), (kinds, name), (marks, marked), (regions, region), (sizes, 0)):
            column.append(value)
    add(html[at:])

    kept = unmarked(parents, kinds, marks, sizes)
    held = dict.fromkeys(("article", "main", "body"), 0)
    for region, size, keep in zip(regions, sizes, kept):
        held[region] += size * keep
    most = max(held, key=held.get)
    wanted = regions if most == "body" or 2 * held[most] < sum(held.values()) or not held[most] else [most]
    return " ".join("".join(t for e, t in parts if t == " " or kept[e] and regions[e] in wanted).split())


def unmarked(parents: list[int], kinds: list[str], marks: list[frozenset[str]], sizes: list[int]) -> list[bool]:
    """Which elements are in no marked one; a mark doesn't count on the article, what contains it, and articles marked alike.

    The article is the article or main element with the most text outside links (``sizes``: each element's own).
    """
    owners, totals = [0] * len(parents), [0] * len(parents)
    for k in range(1, len(parents)):
        owners[k] = k if kinds[k] in ("article", "main") else owners[parents[k]]
        totals[owners[k]] += sizes[k]
    totals[0] = 0
    article = at = totals.index(max(totals))
    around = {0}
    while at:
        around.add(at)
        at = parents[at]
    kept = [True]
    for k in range(1, len(parents)):
        alike = article and kinds[k] == "article" == kinds[article] and marks[k] == marks[article]
        kept.append(kept[parents[k]] and bool(not marks[k] or k in around or alike))
    return kept


def extract(pages: DataFrame) -> DataFrame:
    """Every page (page_id, url, html) with text, its main text (empty if none), and n_chars, its length in code points.

    A null html counts as empty; repeated rows are kept; other columns are left out.
    """
    def run(batches):
        for batch in pieces(batches, 2):
            texts = [main_text(h or "") for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
