"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of presentation: a node is a path of
elements with their classes.  A node shown alike on every page, with the same
content, belongs to the site and not to the page.  Its importance combines the
entropy of its layouts with how much of its content is its own; branches of low
importance are cut from every page, but for those that hold nearly all of its text.
Pages of a host with the same texts and layouts count once.  One further page that
shares nothing is added in thought, so that agreement has to show on several pages.
Elements that name their purpose (menus, forms, adverts, reader comments) are cut
without counting, as adverts and comments differ from page to page.  A class or id is
only a hint: it counts if all its words speak of clutter or its place, and an element
that holds most of the page's text stays.  An ``article`` is preferred to what stands
around it if it holds most of the text left.

Only block elements end a line.  A page is read once from start to end, also where
tags, quotes or comments are never closed.

The tree is never built in one place: nodes are counted by host and path, and
only the paths to cut come back to the pages.

Defined cases: null or empty html gives an empty text; pages without a usable url
share one nameless host; repeated rows each get their text; markup that is never
closed ends with the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.runtime import job_dir
from stockflow.sources.tables import read_table

MIN_IMPORTANCE = 0.3
NEARLY_ALL = 0.9
#: Elements nested more deeply belong to the branch above them.
MAX_DEPTH = 500

_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text for the parser, whatever it looks like.
_RAW = set("script style textarea title iframe noscript noframes template xmp".split())
_CUT_TAGS = set("nav footer aside form button select dialog menu head svg object audio video canvas".split())
_CUT_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs"
    " sidebar footer cookie cookies consent notice notices alert newsletter subscribe signup popup modal overlay comment comments replies disqus"
    " share sharing social related recommended widget toolbar pagination search login".split()
)
_HEADER_NAMES = {"header", "masthead"}
_COMMENT_NAMES = {"comment", "comments"}
# Words that say where or how an element stands, not what it holds.
_PLACE_NAMES = set(
    "site page main global primary secondary top bottom left right header inner outer box bar list item items link links button buttons icon icons"
    " container wrapper wrap area section block slot unit form".split()
)
_CUT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
# An element of these kinds ends when the next of its kind starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}

_TAG_START = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
# A quote delimits a value only right after the equals sign.
_TAG_STEP = re.compile(r"""=\s*["']|>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")


class Element:
    """An open element: its place in the style tree, whether it is cut or inside the article, the innermost element around it
    named like clutter (its number, or 0), and the place of the innermost block element among the open ones."""

    __slots__ = ("tag", "path", "cut", "article", "hint", "block")

    def __init__(self, tag: str, path: int, cut: bool, article: bool, hint: int):
        self.tag, self.path, self.cut, self.article, self.hint, self.block = tag, path, cut, article, hint, 0


@lru_cache(100_000)
def _speaks_of(name: str, kind: str) -> bool:
    """Whether a class or id as a whole names clutter, a header or comments."""
    words, wanted = set(_NAME.findall(name)), {"clutter": _CUT_NAMES, "header": _HEADER_NAMES, "comments": _COMMENT_NAMES}[kind]
    return bool(words & wanted) and words <= wanted | _PLACE_NAMES


def _open(tag: str, attributes: str, parent: Element, number: int) -> Element:
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    whole = f"{found.get('class', '')} {found.get('id', '')}"
    names = set(_NAME.findall(whole))
    article = parent.article or tag in ("article", "main") or found.get("role") == "main"
    cut = parent.cut or tag in _CUT_TAGS or found.get("role") in _CUT_ROLES
    cut = cut or tag == "header" and not article
    kinds = () if tag in ("html", "body", "main") else ("comments",) if tag == "article" else ("clutter",) if article else ("clutter", "header")
    hint = any(_speaks_of(name, kind) for name in whole.split() for kind in kinds)
    label = f"{tag}.{' '.join(sorted(names))}"
    return Element(tag, xxhash.xxh64_intdigest(label, parent.path) >> 1, cut, article, number if hint else parent.hint)


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """The page in order: text as ("", "", text), and tags as (slash, name, attributes) but for those whose content is no markup."""
    at = 0
    while at < len(html):
        start = html.find("<", at)
        if start != at:
            start = start if start > 0 else len(html)
            yield "", "", html[at:start]
            at = start
        elif html.startswith(("<!", "<?"), at):
            closing = "-->" if html.startswith("<!--", at) else ">"
            end = html.find(closing, at)
            at = end + len(closing) if end >= 0 else len(html)
        elif found := _TAG_START.match(html, at):
            slash, tag, end = found[1], found[2].lower(), found.end()
            while (step := _TAG_STEP.search(html, end)) and step[0] != ">":
                quote = html.find(step[0][-1], step.end())
                end = quote + 1 if quote >= 0 else step.end()
            at = step.end() if step else len(html)
            if tag not in _RAW:
                yield slash, tag, html[found.end() : at]
            elif not slash:
                closed = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = closed.end() if closed else len(html)
        else:
            yield "", "", "<"
            at += 1


def blocks(html: str) -> tuple[list[tuple[str, tuple[int, ...], bool]], dict[int, list[str]]]:
    """The text blocks of a page outside named clutter, and the child tags of every style node.

    A block is its text, the paths from the root to it, and whether it stands in an article.
    """
    stack, text, found, children = [Element("", 0, False, False, 0)], [], [], []
    opened, outer, number = defaultdict(int), {}, 0

    def flush() -> None:
        if text:
            block = stack[-1].block
            found.append((tuple(text), tuple(e.path for e in stack[1 : min(block, MAX_DEPTH) + 1]), stack[block].article))
            text.clear()

    def close(first: int) -> None:
        if stack[-1].block != stack[first - 1].block:
            flush()
        for element in stack[first:]:
            opened[element.tag] -= 1
        del stack[first:]

    for slash, tag, content in _tokens(html):
        if not tag:
            if not stack[-1].cut:
                text.append((content, stack[-1].hint))
            continue
        if tag in _BLOCKS:
            flush()
        if tag == "br":
            text.append((" ", stack[-1].hint))
        elif slash:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag not in _EMPTY:
            ends = _ENDS.get(tag, {"p"} if tag in _BLOCKS else ())
            for i in range(len(stack) - 1, 0, -1) if any(opened[e] for e in ends) else ():
                if stack[i].tag in ends:
                    close(i)
                    break
                if stack[i].tag in _HOLDS.get(tag, ()) or tag not in _HOLDS and stack[i].tag in _BLOCKS:
                    break
            number += 1
            element = _open(tag, content, stack[-1], number)
            element.block = len(stack) if tag in _BLOCKS else stack[-1].block
            if element.hint != stack[-1].hint:
                outer[element.hint] = stack[-1].hint
            if not element.cut and len(stack) <= MAX_DEPTH:
                children.append((stack[-1].path, tag, element.hint))
            opened[tag] += 1
            stack.append(element)
    flush()
    held = defaultdict(int)
    for parts, _, _ in found:
        for part, hint in parts:
            held[hint] += len(part.strip())
    half = sum(held.values()) / 2
    for hint in sorted(outer, reverse=True):
        held[outer[hint]] += held[hint]
    stays = {0} | {hint for hint in outer if held[hint] > half}
    out = []
    for parts, paths, article in found:
        if whole := " ".join(unescape("".join(part for part, hint in parts if hint in stays)).split()):
            out.append((whole, paths, article))
    layouts = defaultdict(list)
    for path, tag, hint in children:
        if hint in stays:
            layouts[path].append(tag)
    return out, layouts


def _nodes(html: str) -> list[tuple[int, bool, int]]:
    """path, whether it counts a layout, and the hash of the layout or content, of every style node of a page."""
    found, layouts = blocks(html)
    content = defaultdict(list)
    for text, paths, _ in found:
        for path in paths:
            content[path].append(text)
    out = []
    for path, texts in content.items():
        out.append((path, False, xxhash.xxh64_intdigest("\n".join(texts)) >> 1))
        out.append((path, True, xxhash.xxh64_intdigest(" ".join(layouts.get(path, ()))) >> 1))
    return out


_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)"


def low_branches(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """host and ``cut``, the paths of low importance on it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            different = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                nodes = _nodes(html or "")
                different[host, xxhash.xxh128_digest(repr(nodes))] = nodes
            hosts, pages = zip(*different, strict=True) if different else ((), ())
            path, layout, digest = zip(*(n for nodes in different.values() for n in nodes), strict=True) if any(different.values()) else ((), (), ())
            ends = np.cumsum([0, *map(len, different.values())]).astype(np.int32)
            nodes = pa.StructArray.from_arrays([pa.array(path, pa.int64()), pa.array(layout, pa.bool_()), pa.array(digest, pa.int64())], names=["path", "layout", "hash"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(pages, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), nodes)], names=["host", "page", "nodes"]
            )

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column).cast("string"), F.lit("")), _HOST, 1))
    rows = pages.select(host.alias("host"), F.col(html_column).cast("string").alias("html"))
    seen = rows.mapInArrow(run, "host string, page binary, nodes array<struct<path:bigint,layout:boolean,hash:bigint>>")
    # Copies of a page say nothing about what its site repeats.
    seen = seen.groupBy("host", "page").agg(F.first("nodes").alias("nodes")).select("host", F.inline("nodes"))
    seen = seen.groupBy("host", "path", "layout", "hash").agg(F.count("*").alias("n"))
    # Over m pages, a layout or content on n of them adds n/m * log_m(n) to what its node shares between pages.
    # The page added in thought shares nothing and only raises m.
    nodes = seen.groupBy("host", "path", "layout").agg((F.sum("n") + 1).alias("m"), F.sum(F.col("n") * F.log("n")).alias("shared"))
    own = (1 - F.col("shared") / (F.col("m") * F.log("m"))).alias("own")
    low = nodes.select("host", "path", own)
    low = low.groupBy("host", "path").agg(F.max("own").alias("importance")).where(F.col("importance") < MIN_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("path").alias("cut"))


def page_text(html: str, cut: set[int]) -> str:
    """The blocks of a page outside the cut branches, one per line; only those in articles if they hold most of the text."""
    whole = blocks(html)[0]
    held = defaultdict(int)
    for text, paths, _ in whole:
        for path in cut.intersection(paths):
            held[path] += len(text)
    most = NEARLY_ALL * sum(len(text) for text, _, _ in whole)
    cut = {path for path, n in held.items() if n < most}
    found = [(text, article) for text, paths, article in whole if cut.isdisjoint(paths)]
    if 2 * sum(len(text) for text, article in found if article) > sum(len(text) for text, _ in found):
        found = [f for f in found if f[1]]
    return "\n".join(text for text, _ in found)


def extract(spark: SparkSession, pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """key, url and main text of every page."""
    path = job_dir(spark, "low_branches", fresh=True)
    low_branches(pages, url_column, html_column).write.parquet(path)
    low = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            texts = pa.array([page_text(html or "", set(cut or ())) for html, cut in both], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["key", "url", "text"])

    url = F.col(url_column).cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1))
    rows = pages.select(F.col(id_column).alias("key"), url.alias("url"), F.col(html_column).cast("string").alias("html"), host.alias("host"))
    rows = rows.join(low, "host", "left").select("key", "url", "html", "cut")
    return rows.mapInArrow(run, f"key {pages.schema[id_column].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    bound_batches(spark)
    found = extract(spark, read_table(spark, tables_dir, "pages"))
    return found.select(F.col("key").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
