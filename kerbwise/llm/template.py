"""Main text of web pages by deducing the template that the pages of a host share.

Markup elements are told apart by their path of containers, texts by their path and wording. Those
whose numbers of occurrences agree on every page of a host (their occurrence vectors are equal) form
an equivalence class; texts that are in one class with an element around them are constant.
Elements that hold only constant texts belong to the template, all others have slots. Slots of menus,
adverts and the like are dropped by their role; all other slots are the page's text.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.storage import stored
from kerbwise.llm.words import strings
from kerbwise.sources.tables import Tables

# Elements whose content is never text of the page
_UNREAD = "script|style|template|noscript|svg|iframe|object|textarea|select|button|title|math|canvas"
_ATTRIBUTES = r"""(?:(?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unread>{_UNREAD})(?=[\s/>]){_ATTRIBUTES}.*?(?:</(?P=unread)\s*>|\Z)"
    rf"|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>{_ATTRIBUTES})",
    re.S | re.I,
)
_CONTAINERS = frozenset(
    "body main article section div nav header footer aside form ul ol dl table figure details dialog menu".split()
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr br".split()
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MAIN_TAGS = frozenset("body main article".split())  # whatever their names say, they hold the page's text
_ASIDE_TAGS = frozenset("nav footer aside menu dialog".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|banners?|promo\w*|sponsor\w*|cookies?|consent|notices?|alerts?|newsletter|subscribe|"
    r"sidebar|comments?|respond|discussion|share|social|related|recommended|breadcrumbs?|menu|nav\w*|navigation|footer|"
    r"popup|modal|widgets?|login|signup|search|complementary|contentinfo)(?:$|[-_ ])",
    re.I,
)
_SITE_HEADER = re.compile(r"(?:^| )(?:(?:site|top|main|global)[-_]?)?(?:header|masthead)(?:$|[-_ ])", re.I)
FREQUENT = 0.5  # share of a host's pages on which a template class stands, at least
LEAST_PAGES = 3  # two pages with the same text may be copies
TEMPLATE_CHARS = 200  # constant text that is dropped also from pages with less text of their own


class Element(NamedTuple):
    """A container of a page; its parent is a place in the page's list of elements."""

    path: str
    parent: int
    tag: str
    role: str  # "aside", "maybe" for what only its names (or a form) make an aside, or ""


@lru_cache(4096)
def _name_and_role(tag: str, attributes: str, in_article: bool) -> tuple[str, str]:
    """A container's name in paths (its tag, classes and id without digits) and its role. A header is
    part of an article when it stands inside one."""
    names = " ".join(" ".join(filter(None, (v for m in _NAME.finditer(attributes) for v in m.groups()))).split())
    role = ""
    if tag in _ASIDE_TAGS or (tag == "header" and not in_article):
        role = "aside"
    elif tag not in _MAIN_TAGS and (
        tag == "form" or _ASIDE_NAMES.search(names) or (not in_article and _SITE_HEADER.search(names))
    ):
        role = "maybe"
    return tag + re.sub(r"[\d/\s]+", ".", f" {names}" if names else ""), role


def blocks(page: str) -> list[tuple[str, str]]:
    """(container path, text) for every text block outside of asides, in page order, and (path, "")
    where a container opens."""
    elements = [Element("", 0, "", "")]
    found: list[tuple[int, str]] = []
    opened = [0]
    pieces: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            found.append((opened[-1], text))

    for m in _MARKUP.finditer(page):
        pieces.append(entities.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        flush()
        if tag not in _CONTAINERS:
            continue
        tags = [elements[e].tag for e in opened]
        if m["close"]:
            if tag in tags:
                del opened[len(tags) - 1 - tags[::-1].index(tag) :]
        else:
            name, role = _name_and_role(tag, m["attributes"], "article" in tags)
            above = elements[opened[-1]].path
            elements.append(Element(f"{above}/{name}" if above else name, opened[-1], tag, role))
            opened.append(len(elements) - 1)
            found.append((opened[-1], ""))
    pieces.append(entities.unescape(page[at:]))
    flush()
    aside = _asides(elements, found)
    return [(elements[e].path, text) for e, text in found if not aside[e]]


def _asides(elements: list[Element], found: list[tuple[int, str]]) -> list[bool]:
    """Which elements are asides or lie in one. Names alone make no aside of an element that holds
    most of the page's text, unless an article or main element with text stands beside it."""
    aside = [False] * len(elements)
    for e, element in enumerate(elements):
        aside[e] = aside[element.parent] or element.role == "aside"
    if not any(x.role == "maybe" for x in elements):
        return aside
    held = [0] * len(elements)
    for e, text in found:
        held[e] += 0 if aside[e] else len(text)
    for e in range(len(elements) - 1, 0, -1):
        held[elements[e].parent] += held[e]

    def article_beside(e: int) -> bool:
        above = {0, e}
        up = e
        while up:
            up = elements[up].parent
            above.add(up)
        for a, element in enumerate(elements):
            if element.tag in ("article", "main") and held[a] and a not in above:
                while a not in above and not elements[a].role:
                    a = elements[a].parent
                if a in above and a != e:
                    return True
        return False

    for e, element in enumerate(elements):
        named = element.role == "maybe" and (2 * held[e] <= held[0] or article_beside(e))
        aside[e] = aside[e] or aside[element.parent] or named
    return aside


def host(url: Column | str) -> Column:
    """Lower-case host of a URL; empty for null and unusual ones."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]+)", 1)), F.lit(""))


def _token(path: str, text: str) -> int:
    """Number of a text at a path."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def occurrences(pages: DataFrame) -> DataFrame:
    """How often each element and each text stands on each page: host, path, token (null for the
    element itself), page (a number standing for it) and n. The whole page is the element with the
    empty path."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for row in batch.to_pylist():
                found = Counter((path, _token(path, text) if text else None) for path, text in blocks(row["html"] or ""))
                if found:
                    found["", None] = 1
                for (path, token), n in found.items():
                    for column, value in zip(columns, (row["host"], path, token, row["page"], n), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _OCCURRENCES.types, strict=True)], schema=_OCCURRENCES)

    return pages.select(
        host("url").alias("host"), F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 31)).alias("page"), "html"
    ).mapInArrow(counted, "host string, path string, token long, page long, n long")


_OCCURRENCES = pa.schema([
    ("host", pa.string()), ("path", pa.string()), ("token", pa.int64()), ("page", pa.int64()), ("n", pa.int64())
])


def template_texts(pages: DataFrame) -> DataFrame:
    """The constant texts of every host's template: (host, texts), as numbers.

    Elements and texts with equal occurrence vectors form a class. A text is the template's if an
    element around it is of its class, so that it stands once in each of them, and if the class is on
    at least `FREQUENT` of the host's pages. Vectors are digested as sums over pages, so they are
    combined before the shuffle and no host's pages meet in one task.
    """
    vectors = (
        occurrences(pages).groupBy("host", "path", "token")
        .agg(
            F.count("*").alias("pages"),
            F.sum("n").alias("total"),
            F.sum((F.col("page") * F.col("n")).cast("decimal(38,0)")).alias("vector"),
        )
        .where(F.col("pages") >= LEAST_PAGES)
        .withColumn("class", F.xxhash64("pages", "total", "vector"))
    )
    vectors = stored(vectors.select("host", "path", "token", "pages", "class"), "template-classes")
    elements = vectors.where("token is null")
    hosts = elements.where("path = ''").select("host", F.col("pages").alias("all_pages"))
    around = (
        elements.join(hosts, "host").where(F.col("pages") >= FREQUENT * F.col("all_pages"))
        .select("host", "class", F.col("path").alias("around"))
    )
    return (
        vectors.where("token is not null")
        .join(around, ["host", "class"])
        .where("around = '' or path = around or startswith(path, concat(around, '/'))")
        .groupBy("host")
        .agg(F.collect_set("token").alias("texts"))
    )


def slot_text(page: str, constant: frozenset[int]) -> str:
    """Text of a page, one line per block, without asides and without elements that hold nothing but
    the template's constant texts. A page that holds far more constant than other text is a copy of
    its neighbours and keeps all of it."""
    opened: Counter[str] = Counter()
    found: list[tuple[tuple[str, int], str]] = []  # element, as its path and number there, and text
    slots: set[tuple[str, int]] = set()
    for path, text in blocks(page):
        if not text:
            opened[path] += 1
            continue
        element = path, opened[path]
        found.append((element, text))
        if not constant or _token(path, text) not in constant:
            slots.add(element)
    own = [text for element, text in found if element in slots]
    own_chars, all_chars = sum(map(len, own)), sum(len(t) for _, t in found)
    if not own or all_chars - own_chars > max(own_chars, TEMPLATE_CHARS):
        own = [t for _, t in found]
    return "\n".join(own)


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if there is none) and n_chars (code points). Null
    pages count as empty, pages without a host as one host. Other columns are ignored."""
    template = stored(template_texts(pages), "template-texts")

    def extract(documents: pa.Array, constant: pa.Array) -> pa.Array:
        pairs = zip(strings(documents), constant.to_pylist(), strict=True)
        return pa.array([slot_text(page, frozenset(texts or ())) for page, texts in pairs], pa.string())

    return (
        pages.select("page_id", "url", "html", host("url").alias("host"))
        .join(template, "host", "left")
        .select("page_id", "url", F.arrow_udf(extract, "string")("html", "texts").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(Tables(spark, root).table("pages"))
