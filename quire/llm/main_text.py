"""The main text of web pages, found with a style tree of each site.

Pages of one host share a template.  Their elements are merged into one tree by
path, and every node is weighed by entropy: how much the layout of its children
and the text in it differ from page to page.  Branches that hardly differ are
template and are removed from each page.  Elements that name their role, such as
``nav`` or ``class="ad"``, are removed without statistics, and what stands in an
``article`` or ``main`` element is kept without them, as are sites of few pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quire.llm.columns import slices, with_columns
from quire.session import stored

#: Nodes of less importance than this are template, once a host has enough pages with them.
IMPORTANCE, LEAST_PAGES = 0.3, 5
#: Up to so many paths, templates are broadcast (about 32 MB).
BROADCAST_PATHS = 4_000_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|object)\b(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?][^>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary "
                    "table tbody td tfoot th thead tr ul".split())
#: Elements that a new one of the same kind ends, and how far up it may do so.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
#: Headings and paragraphs, which belong to the article that they stand in whatever they are called.
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements and words of class or role attributes that never belong to the article.
_NOISE_TAGS = frozenset("head title nav footer aside form button menu dialog".split())
_NOISE_WORDS = frozenset("ad ads advert advertisement adverts advertising banner banners breadcrumb breadcrumbs comment comments consent "
                         "cookie cookies disclaimer footer menu nav navbar navigation newsletter notice notices popup promo related "
                         "respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_MAIN = frozenset({"article", "main"})


@dataclass(slots=True)
class Element:
    tag: str
    path: int
    kept: bool
    main: bool
    children: list = field(default_factory=list)


def parse(page: str) -> Element:
    """The page as a tree of elements and texts; unclosed and crossed elements are mended as browsers do."""
    root = Element("", 0, True, False)
    stack = [root]
    for raw, closing, name, attributes, text in _TOKEN.findall(page):
        if text:
            stack[-1].children.append(text)
            continue
        if raw or not name:
            continue
        tag = name.lower()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _BLOCKS:
            _end(stack, {"p"}, {"table", "td", "div", "article", "section", "li"})
        if tag in _ENDS:
            _end(stack, *_ENDS[tag])
        above, own = stack[-1], ""
        if attributes:
            own = " ".join(value.strip("\"'").lower() for _, value in _ATTRIBUTE.findall(attributes))
        named = own and not (above.main and tag in _PROSE) and not _NOISE_WORDS.isdisjoint(re.split(r"[\s_-]+", own))
        noise = tag in _NOISE_TAGS or tag == "header" and not above.main or named
        element = Element(tag, crc32(f"{tag} {own}".encode(), above.path), above.kept and not noise, above.main or tag in _MAIN)
        above.children.append(element)
        if tag not in _VOID and not attributes.endswith("/") or tag in _BLOCKS - {"hr"}:
            stack.append(element)
    return root


def _end(stack: list[Element], ended: set[str], bounds: set[str]) -> None:
    """Close the nearest open element of ``ended`` that no element of ``bounds`` shields."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in ended:
            del stack[depth:]
            return
        if stack[depth].tag in bounds:
            return


def _texts(root: Element, template: frozenset[int]) -> str:
    """Blocks of the elements that are kept, each with single spaces, one to a line."""
    parts, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.kept and (node.main or node.path not in template):
            if node.tag in _BLOCKS:
                parts.append("\0")
                todo.append("\0")
            elif node.tag == "br":
                parts.append(" ")
            todo += reversed(node.children)
    blocks = ("".join(parts)).split("\0")
    return "\n".join(text for block in blocks if (text := " ".join(html.unescape(block).split())))


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article of a page without the branches whose paths are in ``template``."""
    return _texts(parse((page or "").replace("\0", "")), template)


def _nodes(root: Element) -> Iterator[tuple[int, int, int]]:
    """``(path, layout, content)`` of the block elements that only the style tree can judge."""
    todo = [root]
    while todo:
        node = todo.pop()
        if node.main or not node.kept:
            continue
        inner = [c for c in node.children if isinstance(c, Element)]
        if node.tag in _BLOCKS - {"html", "body"}:
            layout = crc32(" ".join(c.tag for c in inner).encode())
            yield node.path, layout, crc32(_texts(node, frozenset()).encode())
        todo += inner


def site_templates(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``(host, template)``: paths of the branches of each host that hardly differ between its pages.

    The importance of a node is the mean of two entropies, of the layouts and of
    the contents it has on the pages, with the number of pages as the base.
    Copies of a page count once, as they say nothing about what pages share.
    """
    def count(batches):
        for batch in slices(batches):
            forms = []
            for text in batch.column("page").to_pylist():
                nodes = set(_nodes(parse((text or "").replace("\0", ""))))
                forms.append([x for path, layout, content in nodes for x in ((path, 0, layout), (path, 1, content))])
            lists = pa.array([[dict(zip(("path", "kind", "form"), x, strict=True)) for x in own] for own in forms], kinds)
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("digest"), lists], names=["host", "digest", "forms"])

    kinds = pa.list_(pa.struct([("path", pa.int64()), ("kind", pa.int32()), ("form", pa.int64())]))
    seen = pages.select(host_of(url).alias("host"), F.xxhash64(page).alias("digest"), F.col(page).alias("page")).filter("host IS NOT NULL")
    forms = seen.mapInArrow(count, "host string, digest long, forms array<struct<path: long, kind: int, form: long>>")
    forms = forms.dropDuplicates(["host", "digest"]).select("host", F.inline("forms"))
    forms = forms.groupBy("host", "path", "kind", "form").agg(F.count("*").alias("n"))
    # With n_i of N pages in form i, the entropy to the base N is 1 - sum(n_i log n_i) / (N log N).
    weighed = forms.groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), F.sum(F.expr("n * ln(n)")).alias("same"))
    weighed = weighed.filter(F.col("pages") >= LEAST_PAGES).withColumn("entropy", F.expr("1 - same / (pages * ln(pages))"))
    low = weighed.groupBy("host", "path").agg(F.avg("entropy").alias("importance")).filter(F.col("importance") < IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("path").alias("template"))


def host_of(url: str):
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract(pages: DataFrame, url: str = "url", page: str = "html", drop: tuple[str, ...] = ()) -> DataFrame:
    """``pages`` with ``text``, the main text of each, and ``n_chars``, its length in characters.

    A null or empty page has an empty text.  A page whose URL is null or has no
    host is judged by the roles of its elements alone.
    """
    templates = stored(site_templates(pages, url, page).withColumnRenamed("host", "_host"), "templates")
    # Pages of a busy host stay where they are unless the templates are too large to send to every task.
    if (templates.agg(F.sum(F.size("template") + 8)).first()[0] or 0) <= BROADCAST_PATHS:
        templates = F.broadcast(templates)
    known = pages.withColumn("_host", host_of(url)).join(templates, "_host", "left").drop("_host")

    def compute(texts: list[str | None], paths: list[list[int] | None]):
        found = [main_text(t, frozenset(p or ())) for t, p in zip(texts, paths, strict=True)]
        return found, [len(t) for t in found]

    fields = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])
    return with_columns(known, (page, "template"), fields, compute, (*drop, "template"))
