"""Extracts the main text of web pages by composite text density.

Every element of a page gets a density: its characters for each of its tags, raised if few of
them are link text. The element whose children have the highest densities in sum holds the
article. The least density on the way from it up to the body tells text from the rest: parts
beside that way which reach it belong to the article too.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN_PARTS = (
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)({attributes})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)"
)
#: Every token reaches at least to its ``>`` or to the page's end, so no part of a page is read twice.
_TOKEN = re.compile(_TOKEN_PARTS.format(attributes=r"(?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+"), re.S | re.I)
#: Tokens where quotes have no meaning.
_PLAIN_TOKEN = re.compile(_TOKEN_PARTS.format(attributes="[^>]*+"), re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article, and words in an element's class, id or role that say
#: the same, unless they stand for what the element has.
_ASIDE = frozenset("head nav footer aside button select dialog menu".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[_-]|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*"
    r"|related|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: What a start tag ends besides itself.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = frozenset("ul ol dl table tbody thead tfoot".split())


@dataclass(eq=False)
class Element:
    """An element with its own pieces of text and its children, in page order."""

    name: str
    parent: Element | None = None
    parts: list = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    sum: float = 0.0
    aside: bool = False


def _tokens(page: str) -> Iterator[re.Match]:
    """The page's tags and comments. From a tag whose quotes are never closed on, quotes mean nothing."""
    pattern, at = _TOKEN, 0
    while token := pattern.search(page, at):
        if pattern is _TOKEN and token[3] and token.end(4) == len(page):
            pattern, at = _PLAIN_TOKEN, token.start()
            continue
        yield token
        at = token.end()


def parse(page: str) -> Element:
    """The page's elements, without those that are no part of an article; unclosed tags end with their parents.

    Forms, and elements whose names tell them from an article, are only marked as ``aside``.
    """
    root = at = Element("body")
    skipped, at_text = 0, 0
    skipping = ""
    for token in _tokens(page):
        if not skipping and token.start() > at_text:
            at.parts.append(page[at_text : token.start()])
        at_text = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if skipping:
            if name == skipping and name not in _VOID:
                skipped += -1 if token[2] else 1
                skipping = skipping if skipped else ""
            continue
        if token[2]:
            open_one = at
            while open_one and open_one.name != name:
                open_one = open_one.parent
            if open_one and open_one.parent:
                at = open_one.parent
            continue
        attributes = token[4]
        names = " ".join(x for found in _NAMES.findall(attributes) for x in found) if "=" in attributes else ""
        above = list(_upwards(at)) if name == "header" else []
        of_page = name == "header" and len(above) < 3 and not any(x.name in ("article", "main") for x in above)
        if name in _ASIDE or of_page:
            skipping, skipped = name, 1
            continue
        aside = name == "form" or bool(names and name not in ("html", "body", "article", "main") and _ASIDE_NAMES.search(names))
        if aside and name in _VOID:
            continue
        if name in ("html", "body"):
            continue
        ended = _CLOSES.get(name, {"p"} if name not in _INLINE else ())
        for one in _upwards(at) if ended else ():
            if one.name in ended:
                at = one.parent or root
                break
            if one.name in _HOLDERS or one.name not in _INLINE and name not in _CLOSES and one.name != "p":
                break
        child = Element(name, at, aside=aside)
        at.parts.append(child)
        if name not in _VOID:
            at = child
    if not skipping and at_text < len(page):
        at.parts.append(page[at_text:])
    return root


def _upwards(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _in_order(root: Element) -> list[Element]:
    found, ahead = [], [root]
    while ahead:
        found.append(ahead.pop())
        ahead += [x for x in reversed(found[-1].parts) if isinstance(x, Element)]
    return found


def drop_asides(root: Element) -> None:
    """Removes the elements marked as ``aside``, except those around the page's article.

    Such a one holds more than half of the page's text, and either the page's only ``article``,
    ``main`` or ``h1`` elements, or, as a form, nearly all of its text.
    """
    elements = _in_order(root)
    if not any(e.aside for e in elements):
        return
    chars, marks = {}, {}
    for e in reversed(elements):
        children = [x for x in e.parts if isinstance(x, Element)]
        chars[e] = sum(len(x.strip()) for x in e.parts if isinstance(x, str)) + sum(chars[x] for x in children)
        marks[e] = (e.name in ("article", "main", "h1")) + sum(marks[x] for x in children)

    def around_article(e: Element) -> bool:
        alone = marks[e] and marks[e] == marks[root] or e.name == "form" and chars[e] > 0.9 * chars[root]
        return alone and 2 * chars[e] > chars[root]

    for e in elements:
        e.parts = [x for x in e.parts if isinstance(x, str) or not x.aside or around_article(x)]


def measure(elements: list[Element]) -> None:
    """Sets the densities of a page's elements, given parents first. Tags that only format text don't count."""
    for e in reversed(elements):
        children = [x for x in e.parts if isinstance(x, Element)]
        e.chars = sum(len(x.strip()) for x in e.parts if isinstance(x, str)) + sum(x.chars for x in children)
        e.tags = sum(x.tags + (x.name == "a" or x.name not in _INLINE) for x in children)
        is_link = e.name == "a"
        e.link_chars = e.chars if is_link else sum(x.link_chars for x in children)
        e.link_tags = e.tags + 1 if is_link else sum(x.link_tags for x in children)
    body = elements[0]
    linked = body.link_chars / max(1, body.chars)
    for e in reversed(elements):
        if e.chars:
            plain, links = max(1, e.chars - e.link_chars), max(1, e.link_chars)
            base = math.log(e.chars / plain * e.link_chars + linked * e.chars + math.e)
            ratio = e.chars / links * max(1, e.tags) / max(1, e.link_tags)
            e.density = e.chars / max(1, e.tags) * max(0.0, math.log(max(1.0, ratio)) / math.log(base + 1))
        e.sum = sum(x.density for x in e.parts if isinstance(x, Element) and x.name not in _INLINE) or e.density


def _blocks(parts: list) -> Iterator[str]:
    """Texts of the blocks; inline elements don't end one."""
    text: list[str] = []
    ahead: list = list(reversed(parts))
    while ahead:
        part = ahead.pop()
        if isinstance(part, Element):
            ends = [None] if part.name not in _INLINE else []
            text += [" "] if part.name == "br" else []
            ahead += [*ends, *reversed(part.parts), *ends]
        elif part is None:
            yield "".join(text)
            text = []
        else:
            text.append(part)
    yield "".join(text)


def main_text(page: str | None) -> str:
    """The article of a page: blocks between empty lines, each with single blanks; empty if there is none."""
    root = parse(page or "")
    drop_asides(root)
    elements = _in_order(root)
    measure(elements)
    best = max((e for e in elements if e.name not in _INLINE), key=lambda e: e.sum)
    way = [e for e in _upwards(best) if e.parent]
    least = min((e.density for e in way), default=0.0)
    parts = best.parts
    for e in way:  # text beside the way that is as dense belongs to it
        beside = e.parent.parts
        at = next(k for k, x in enumerate(beside) if x is e)
        parts = [None, *parts, None] if e.name not in _INLINE else parts
        dense = [isinstance(x, Element) and x.chars > 0 and (x.density >= least or x.name in ("h1", "h2", "h3")) for x in beside]
        parts = [*(x for x, ok in zip(beside[:at], dense) if ok), *parts, *(x for x, ok in zip(beside[at + 1 :], dense[at + 1 :]) if ok)]
    blocks = (" ".join(html.unescape(block).split()) for block in _blocks(parts))
    return "\n\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and ``text`` of every row; the text of a NULL or empty page is empty. Repeated rows stay repeated."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([main_text(x.as_py()) for x in batch.column(1)], pa.string())], ["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
