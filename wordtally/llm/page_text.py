"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of elements, keyed by tag and
class from the root down.  An element that shows the same content or the same
children on page after page belongs to the site's template and has low entropy;
an element whose content differs from page to page is what readers come for
(Yi, Liu and Li, "Eliminating Noisy Information in Web Pages", 2003).  Each
branch's importance joins that entropy with the role that its markup states;
branches of low importance are removed from every page of the host.  A text
that is the same on many different pages goes even where it stands in an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordtally.llm.support import carried, slices, stored

IMPORTANT = 0.5     # least importance of a branch that stays
TRUST = 0.4         # most weight of the entropy against the stated role
TRUST_PAGES = 10    # distinct contents at which the entropy has half of that weight; also the number of
                    # pages on which a text that is always the same is template, whatever its markup says

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|template|noscript|svg)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S | re.I)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
_OF_PAGE = re.compile("(?:has|with|no|without)[-_]")
#: Elements, and words in class, id or role, that state a role beside the main text.
BESIDE_TAGS = frozenset("head nav footer aside form button select dialog iframe object".split())
BESIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer masthead menu nav navbar navigation newsletter notice pagination popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


def page_blocks(html: str) -> Iterator[tuple[str, float, str]]:
    """(element path, role, text) of each text block, in page order.

    The role is 1 inside an article or main element, 0 beside the main text
    (menus, footers, forms, adverts, comments...), and 0.5 elsewhere.  A main
    element has its role anywhere, an article also inside a form, which may span
    the page.  Class names such as ``has-sidebar`` speak of the page, not of the
    element.  Paths hold classes and roles but no ids or numbers, which may
    differ from page to page.
    """
    path: list[tuple[str, str, float]] = [("", "", 0.5)]
    forms = [False]  # for each open element: whether only a form puts it beside the main text
    pieces: list[str] = []
    last = 0

    def block() -> Iterator[tuple[str, float, str]]:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield path[-1][1], path[-1][2], text

    for m in _TOKEN.finditer(html):
        if m.start() > last:
            pieces.append(html[last:m.start()])
        last = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        yield from block()
        if tag in VOID:
            continue
        if m[2]:
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i][0] == tag), None)
            if depth:
                del path[depth:], forms[depth:]
            continue
        if path[-1][0] == tag and tag in ("p", "li", "option", "dt", "dd", "tr", "td", "th"):
            path.pop()  # these end where the next one begins
            forms.pop()
        elif path[-1][0] == "p":
            path.pop()
            forms.pop()
        named = [(name.lower(), (a or b or c).lower()) for name, a, b, c in _NAMED.findall(m[4])] if m[4] else []
        words = [w for _, value in named for name in value.split() if not _OF_PAGE.match(name)
                 for w in re.split(r"[^a-z]+", name)]
        role, in_form = path[-1][2], forms[-1]
        if tag == "main" or (tag == "article" and (role > 0 or in_form)):
            role, in_form = 1.0, False
        if tag not in ("html", "body") and not BESIDE_NAMES.isdisjoint(words) and tag != "main":
            role, in_form = 0.0, False
        elif tag in BESIDE_TAGS or (tag == "header" and role < 1):
            role, in_form = 0.0, tag == "form" and (role > 0 or in_form)
        classes = re.sub(r"\d+", "", " ".join(value for name, value in named if name == "class"))
        path.append((tag, f"{path[-1][1]}/{tag}" + (f".{classes}" if classes else "") + f":{role:g}", role))
        forms.append(in_form)
    if last < len(html):
        pieces.append(html[last:])
    yield from block()


def _hashes(values: list[str]) -> pa.Array:
    return pa.array(pd.util.hash_array(np.array(values, dtype=object), categorize=False).view(np.int64))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page: the content of its text nodes and the children of their parents."""
    for part in slices(batches, "_html"):
        host, path, role, content, children = [], [], [], [], []
        page, at, first = [], [], []
        for name, html, number in zip(*(part.column(c).to_pylist() for c in ("_host", "_html", "_page"))):
            blocks = list(page_blocks(html or ""))
            below: dict[str, list[str]] = {}
            for where, _, _ in blocks:
                below.setdefault(where.rpartition("/")[0], []).append(where)
            seen = set()
            for i, (where, stated, text) in enumerate(blocks):
                page.append(number)
                at.append(i)
                first.append(int(where not in seen))
                seen.add(where)
                host.append(name)
                path.append(where)
                role.append(stated)
                content.append(text)
                children.append(" ".join(below[where.rpartition("/")[0]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(host, pa.string()), _hashes(path), pa.array(role, pa.float64()), _hashes(content),
             _hashes(children), pa.array(page, pa.int64()), pa.array(at, pa.int64()), pa.array(first, pa.int64())],
            names=["_host", "node", "role", "content", "children", "page", "at", "first"])


def _host(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _entropy(nodes: DataFrame, feature: str) -> DataFrame:
    """Entropy of ``feature`` for each (host, node), from 0 (always the same) to 1 (never)."""
    counted = nodes.groupBy("_host", "node", feature).agg(
        F.count(F.lit(1)).alias("n"), F.min("role").alias("role"), F.sum("first").alias("pages"))
    total = counted.groupBy("_host", "node").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("s"), F.count(F.lit(1)).alias(f"{feature}_kinds"),
        F.min("role").alias("role"), F.sum("pages").alias("pages"))
    bits = F.when(F.col("n") > 1, 1 - F.col("s") / (F.col("n") * F.log("n"))).otherwise(F.lit(1.0))
    return total.select("_host", "node", "role", "pages", f"{feature}_kinds", bits.alias(feature))


def style_tree(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(_host, node, importance) for every text node of the merged pages of each host.

    Copies of a page count once, and a node of a single page has no entropy to judge it by.
    """
    rows = pages.select(_host(url_col).alias("_host"), F.col(html_col).alias("_html"),
                        F.xxhash64(html_col).alias("_page"))
    nodes = rows.mapInArrow(_nodes, "_host string, node bigint, role double, content bigint, children bigint, "
                                    "page bigint, at bigint, first bigint")
    nodes = stored(nodes.dropDuplicates(["_host", "page", "at"]), "page-nodes")
    seen = _entropy(nodes, "content").join(_entropy(nodes, "children").drop("role", "pages"), ["_host", "node"])
    # Content decides; a branch whose children vary is a little likelier to be content.
    entropy = 0.9 * F.col("content") + 0.1 * F.col("children")
    always_same = (F.col("content_kinds") == 1) & (F.col("pages") >= TRUST_PAGES)
    trust = F.when(always_same, 1.0).when(F.col("pages") > 1, TRUST * F.col("content_kinds") / (F.col("content_kinds") + TRUST_PAGES)).otherwise(0.0)
    return seen.select("_host", "node", ((1 - trust) * F.col("role") + trust * entropy).alias("importance"))


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "_html"):
        texts = []
        for html, removed in zip(part.column("_html").to_pylist(), part.column("_removed").to_pylist()):
            blocks = list(page_blocks(html or ""))
            drop = set(removed or ())
            nodes = _hashes([b[0] for b in blocks]).to_pylist() if drop else [None] * len(blocks)
            texts.append(" ".join(b[2] for b, node in zip(blocks, nodes) if node not in drop))
        rest = part.drop_columns(["_html", "_removed"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())],
                                         names=[*rest.schema.names, "text"])


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without the html, with the main ``text`` of each page.

    Character references are decoded, white space inside a block becomes one
    space, blocks are joined by one space.  A null or empty page has an empty
    text; pages without a host form a site of their own.
    """
    removed = stored(style_tree(pages, url_col, html_col).where(F.col("importance") < IMPORTANT)
                     .groupBy("_host").agg(F.collect_list("node").alias("_removed")), "removed-branches")
    rows = pages.select(carried(pages, html_col, "text"), F.col(html_col).alias("_html"), _host(url_col).alias("_host"))
    rows = rows.join(removed, "_host", "left").select("_row", "_html", "_removed")
    schema = StructType([rows.schema["_row"], StructField("text", StringType())])
    return rows.mapInArrow(_main_text, schema).select("_row.*", "text")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
