"""Main text of web pages, without menus, notices, adverts and other page furniture.

Markup settles what it says clearly: text in an ``article`` or ``main`` element is content;
menus, forms, and elements named as adverts or comments are not.  What markup leaves open is
decided by repetition on the host.  That is every block of a page without such an element,
and inside an article the blocks of elements whose name may mean furniture as well as
content, such as ``header`` or ``related``.

All text of a host's pages that is not settled as content, furniture included, is searched for
long passages that occur again, through the suffix search of ``repeated_text``.  A block is
boilerplate when such passages cover it for the most part, or when another page of the host
has the whole block too, which finds the short ones.  So a menu that one page marks as such
is also known on a page that doesn't mark it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import in_slices, row_hash, stored
from aeroagg.llm.repeated_text import merge_spans, repeated_spans
from aeroagg.session import read_table

# Bytes of a passage that marks boilerplate when another page of the host has it too.
REPEATED_BYTES = 256

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

CONTENT = {"article", "main"}
FURNITURE = {"nav", "footer", "aside", "form", "head", "menu", "dialog", "button", "select"}


def _named(parts: str) -> re.Pattern:
    """Matches class, id and role names that have one of ``parts`` between spaces, hyphens and underscores."""
    return re.compile(rf"(?:^|[\s_-])(?:{parts})(?:$|[\s_-])", re.I)


# Names of page furniture, and names that content has as well.
FURNITURE_NAMES = _named(r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
                         r"comments?|replies|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer")
OPEN_NAMES = _named("banner|header|masthead|related|share|sharing|social")
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html",
          "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
          "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _has_name(attributes: str, names: re.Pattern) -> bool:
    return "=" in attributes and any(names.search(next(filter(None, m.groups()), "")) for m in NAMED.finditer(attributes))


def _is_furniture(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_content):
        return True
    return tag not in CONTENT and tag not in ("body", "html") and _has_name(attributes, FURNITURE_NAMES)


def judged_blocks(page: str | None) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each as ``content``, ``furniture`` or ``open``, as far as markup tells.

    In a page with an ``article`` or ``main`` element, all text outside of it is furniture.
    """
    found: list[tuple[bool, bool, bool, str]] = []
    parts: list[str] = []
    around: list[str] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []
    content = dropped = unsure = False
    page, at = page or "", 0

    def close() -> None:
        for kept, pieces in ((True, parts), (False, around)):
            text = " ".join("".join(pieces).split())
            if text:
                found.append((kept, content, unsure, text))
            pieces.clear()

    for match in TOKEN.finditer(page):
        if match.start() > at:
            (around if dropped else parts).append(html.unescape(page[at:match.start()]))
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            (around if dropped else parts).append(" ")
        if tag in BLOCKS:
            close()
        if match[2]:
            place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if place is not None:
                _, content, dropped, unsure = open_tags[place]
                del open_tags[place:]
        elif tag not in VOID and not match[4].endswith("/") and (tag in BLOCKS or tag in FURNITURE or "=" in match[4]):
            if tag == "p" and open_tags and open_tags[-1][0] == "p":
                _, content, dropped, unsure = open_tags.pop()
            open_tags.append((tag, content, dropped, unsure))
            dropped = dropped or _is_furniture(tag, match[4], content)
            content = content or (tag in CONTENT and not dropped)
            unsure = unsure or (tag not in CONTENT and _has_name(match[4], OPEN_NAMES))
    (around if dropped else parts).append(html.unescape(page[at:]))
    close()
    inside = any(kept and c for kept, c, _, _ in found)
    return [("furniture" if not kept or (inside and not c) else "content" if c and not u else "open", text) for kept, c, u, text in found]


def blocks(page: str | None) -> list[tuple[bool, str]]:
    """The blocks of a page that markup doesn't rule out, each with whether it settles that they are content."""
    return [(kind == "content", text) for kind, text in judged_blocks(page) if kind != "furniture"]


def _block_name(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the text of each page that is not settled as content, and the names of its blocks."""
    for batch in in_slices(batches):
        texts = [[t for kind, t in judged_blocks(page) if kind != "content"] for page in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(["\n\n".join(t).encode() for t in texts], pa.binary()),
             pa.array([[_block_name(x) for x in t] for t in texts], pa.list_(pa.int64()))], ["row", "scope", "data", "blocks"])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the blocks of each page and what markup says of them."""
    for batch in in_slices(batches):
        found = [judged_blocks(page) for page in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *[pa.array([[b[i] for b in page] for page in found], pa.list_(pa.string())) for i in (0, 1)]],
            ["row", "id", "url", "kinds", "texts"])


def unique_blocks(kinds: list[str], texts: list[str], spans: list[tuple[int, int]], repeated: set[int]) -> tuple[str, int]:
    """The main text, and how many characters of the page are boilerplate by repetition.

    ``spans`` are places in the blocks that are not settled as content, joined by an empty line.  Such a block
    is boilerplate when it is ``repeated``, or covered by ``spans`` for half or more.
    """
    kept, again, at = [], 0, 0
    for kind, text in zip(kinds, texts):
        if kind == "content":
            kept.append(text)
            continue
        end = at + len(text.encode())
        if _block_name(text) in repeated or 2 * sum(max(0, min(end, b) - max(at, a)) for a, b in spans) >= end - at:
            again += len(text)
        elif kind == "open":
            kept.append(text)
        at = end + 2
    return "\n\n".join(kept), again


def _unique_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the text of each page without furniture and boilerplate."""
    for batch in in_slices(batches):
        rows = [unique_blocks(kinds, texts, merge_spans([(s["begin"], s["end"]) for s in spans or []]), set(repeated or []))
                for kinds, texts, spans, repeated in zip(*(c.to_pylist() for c in batch.columns[2:]))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([r[0] for r in rows], pa.string()),
                                          pa.array([r[1] for r in rows], pa.int64())], ["id", "url", "text", "n_repeated"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col, url_col, text, n_repeated``, blocks being joined by an empty line.

    White space inside a block becomes one space and character references are decoded.  A null
    page, or one without any text, has an empty text.  ``n_repeated`` counts the characters that
    were found to be boilerplate by repetition on the host.  Pages with a null url form a host of
    their own.  Repeated rows come back as often as they occur; their open blocks repeat each other.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_col, url_col)}
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    pages = pages.withColumn("row", row_hash("id", "url", "html"))
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    searched = stored(pages.select("row", F.xxhash64(host).alias("scope"), "html").mapInArrow(
        _searched, "row long, scope long, data binary, blocks array<long>"), "searched-text")
    spans = repeated_spans(searched, REPEATED_BYTES).groupBy("row").agg(F.collect_set(F.struct(
        F.col("first").alias("begin"), (F.col("last") + REPEATED_BYTES).alias("end"))).alias("spans"))
    whole = searched.select("row", "scope", F.explode(F.array_distinct("blocks")).alias("block"))
    again = whole.groupBy("scope", "block").count().where("count > 1").select("scope", "block")
    repeated = whole.join(again, ["scope", "block"]).groupBy("row").agg(F.collect_set("block").alias("repeated"))
    split = pages.select("row", "id", "url", "html").mapInArrow(
        _split, f"row long, id {kinds[id_col]}, url {kinds[url_col]}, kinds array<string>, texts array<string>")
    found = split.join(spans.join(repeated, "row", "full"), "row", "left").select("id", "url", "kinds", "texts", "spans", "repeated")
    return found.mapInArrow(_unique_text, f"id {kinds[id_col]}, url {kinds[url_col]}, text string, n_repeated long").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_repeated")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
