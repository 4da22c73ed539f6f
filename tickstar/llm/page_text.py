"""Main text of web pages, by a style tree of each site.

The pages of one host are merged into a tree of styles: a node is the chain of
tags and classes that leads to a block.  A node matters by two measures.  Its
presentation tells whether it is furniture (menus, forms, notices) or part of an
article; the entropy of its contents over the pages of the host tells whether it
says something new on each page or repeats.  Branches of low importance are removed from every
page, and what is left is the page's text.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.texts import ready, stored, struct_udf

# A comment, an element whose content is not text, or a tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_STYLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements inside a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track".split())
# Elements, and words in classes, ids and roles, that mark a branch as furniture.
_FURNITURE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar widget related recommended share sharing social "
    "newsletter subscribe popup modal comment comments respond footer header masthead complementary".split())
_MAIN_TAGS = frozenset(["article", "main"])
# Their classes tell of the whole page ("has-sidebar"), not of what they are.
_WHOLE_PAGE_TAGS = frozenset(["html", "body", "article", "main"])
_STATES = frozenset("has with without no is not".split())
# Elements of running text, of which a class names the kind ("share-price") more often than the place.
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre td th dd dt figcaption".split())
#: What standing in an article adds to a branch's importance: too little to keep one that only repeats.
ARTICLE_IMPORTANCE = 0.15


def _is_furniture(tag: str, style: str, in_main: bool) -> bool:
    if tag in _FURNITURE_TAGS:
        return not (tag == "header" and in_main)
    if tag in _WHOLE_PAGE_TAGS:
        return False
    for name in style.split():
        words = re.findall("[a-z]+", name)
        if words and words[0] not in _STATES and (len(words) == 1 or tag not in _TEXT_TAGS):
            if not _FURNITURE_WORDS.isdisjoint(words):
                return True
    return False


def page_blocks(page: str | None) -> list[tuple[str, str, bool]]:
    """Text blocks outside furniture in page order, as (style path, text, inside an article)."""
    page = page or ""
    blocks: list[tuple[str, str, bool]] = []
    open_nodes: list[tuple[str, str, bool, bool]] = []  # tag, style path, furniture, main
    pending: list[str] = []

    def close_block():
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        _, path, furniture, main = open_nodes[-1] if open_nodes else ("", "", False, False)
        if text and not furniture:
            blocks.append((path, text, main))

    at = 0
    for m in _MARKUP.finditer(page):
        pending.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        close_block()
        if tag in _VOID:
            continue
        if m[2]:
            depth = next((i for i in range(len(open_nodes) - 1, -1, -1) if open_nodes[i][0] == tag), None)
            if depth is not None:
                del open_nodes[depth:]
            continue
        if open_nodes and open_nodes[-1][0] == tag and tag in ("p", "li", "td", "tr", "dd", "dt", "option"):
            open_nodes.pop()  # its end tag was left out
        _, path, furniture, main = open_nodes[-1] if open_nodes else ("", "", False, False)
        style = " ".join(filter(None, (v for found in _STYLE.findall(m[4]) for v in found))).lower()
        node = tag + re.sub(r"\d+", "#", "." + style if style else "")
        open_nodes.append((
            tag, f"{path}/{node}", furniture or _is_furniture(tag, style, main), main or tag in _MAIN_TAGS))
    # What looks like a tag that never ends is markup cut off, not text.
    pending.append(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", page[at:]))
    close_block()
    return blocks


def extract_text(
    pages: DataFrame, url: str = "url", page: str = "html", min_pages: int = 5, min_importance: float = 0.3
) -> DataFrame:
    """``pages`` with ``main_text``, the text of each page without its furniture.

    A branch stays if its contents vary over the host: ``min_importance`` is the
    least entropy of its contents, as a share of the most possible, once
    ``min_pages`` blocks show the branch.  In articles ``ARTICLE_IMPORTANCE`` less
    is enough.  Blocks are joined by one space.  Pages without text, null
    ones included, get an empty text; pages without a url form one host.
    """
    udf = struct_udf(
        lambda value: ([{"path": p, "text": t, "main": m} for p, t, m in page_blocks(value)],),
        "blocks array<struct<path: string, text: string, main: boolean>>",
    )
    kept = [c for c in pages.columns if c not in (page, "main_text")]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "^[a-zA-Z]+://([^/?#]+)", 1))
    parsed = stored(ready(pages).select(
        F.struct(*kept).alias("row"), host.alias("host"), udf(F.col(page))["blocks"].alias("blocks")), "page-blocks")

    contents = (
        parsed.select("host", F.explode("blocks").alias("b"))
        .groupBy("host", F.col("b.path").alias("path"), F.col("b.main").alias("main"), F.xxhash64("b.text").alias("content"))
        .agg(F.count("*").alias("n"))
    )
    # With counts n of N blocks, the entropy is log N - sum(n log n) / N.
    variety = 1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.sum("n")))
    importance = variety + F.when(F.col("main"), ARTICLE_IMPORTANCE).otherwise(0.0)
    # Stored, so that its size is known before the join: pages need no shuffle by host while it is small.
    unimportant = stored(
        contents.groupBy("host", "path", "main").agg(F.sum("n").alias("blocks"), importance.alias("importance"))
        .where((F.col("blocks") >= min_pages) & (F.col("importance") < min_importance))
        .groupBy("host").agg(F.collect_set("path").alias("repeated")),
        "repeated-styles",
    )
    left = F.filter("blocks", lambda b: F.col("repeated").isNull() | ~F.array_contains("repeated", b["path"]))
    return parsed.join(unimportant, "host", "left").select(
        *[F.col("row")[c].alias(c) for c in kept],
        F.array_join(F.transform(left, lambda b: b["text"]), " ").alias("main_text"),
    )
