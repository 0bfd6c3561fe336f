"""Main text of web pages, by markup and by comparing neighbouring pages.

Pages of a site repeat its frame: menus, notices, footers. Markup names most of
it. For the rest, pages are sorted by address within their host, each is paired
with the neighbour whose path is most like its own, and lines that both have in
the same order are deleted. A copy of a page is never its partner: copies share
their article too. Lines inside an article element stay even when shared, since
copied articles are still articles.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cepdim.llm.alignment import common_in_order, label_occurrences

# Pages with less text of their own than this, beside another page, are copies of it.
OWN_PART = 0.2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE)
    for tag in ("script", "style", "template", "noscript", "textarea", "title", "svg", "iframe")
}

# Elements that end the line before and after them.
_BLOCKS = set(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text. A header or footer inside an article is its own.
_FRAME = set("nav aside footer form menu dialog button select head".split())
_FRAME_ROLES = set("navigation banner complementary contentinfo search dialog alert form".split())
# Words of class names and ids that mark parts around the article.
_FRAME_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer login menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo related replies share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# A name such as "no-sidebar" or "has-sidebar" describes the element that holds the article.
_LAYOUT = set("no without has with".split())


def _names_frame(value: str) -> bool:
    words = (set(re.split(r"[^a-z]+", name)) for name in value.split())
    return any(_FRAME_NAMES & w and not _LAYOUT & w for w in words)


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FRAME or (tag == "header" and not in_article):
        return True
    if not attributes or attributes == "/":
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id") and _names_frame(value):
            return tag not in ("html", "body")
        if name == "role" and value in _FRAME_ROLES or name == "hidden":
            return True
        if name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def page_lines(page: str | None) -> tuple[list[str], bool]:
    """Lines of a page outside its marked frame, and whether they are an article's.

    When an ``article`` or ``main`` element holds text, only its lines count.
    """
    page = page or ""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, in frame, in article

    def end_line() -> None:
        if parts:
            line = " ".join(html.unescape("".join(parts)).split())
            if line:
                lines.append((line, open_tags[-1][2]))
            parts.clear()

    at = 0
    while True:
        m = _MARKUP.search(page, at)
        if not open_tags[-1][1]:
            parts.append(page[at : m.start() if m else None])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in _BLOCKS:
            end_line()
        if m[1]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
            continue
        if tag in _RAW:
            at = _RAW[tag].search(page, at).end()
            continue
        if tag in _VOID:
            continue
        if tag in _BLOCKS and open_tags[-1][0] == "p":
            open_tags.pop()
        _, in_frame, in_article = open_tags[-1]
        in_frame = in_frame or _is_frame(tag, m[3], in_article)
        if tag in _BLOCKS or in_frame:
            open_tags.append((tag, in_frame, in_article or tag in ("article", "main")))
    end_line()
    article = [line for line, inside in lines if inside]
    return (article, True) if article else ([line for line, _ in lines], False)


def _line_keys(lines: list[str]) -> np.ndarray:
    hashes = pd.util.hash_array(np.array(lines, dtype=object), categorize=False)
    return label_occurrences(hashes)


def without_shared(lines: list[str], other: list[str]) -> list[str] | None:
    """``lines`` less those on a longest common subsequence with ``other``.

    None when less than a fifth of the text would be left: the pages are then copies.
    """
    if not lines or not other:
        return lines
    shared, _ = common_in_order(_line_keys(lines), _line_keys(other))
    own = [lines[i] for i in np.delete(np.arange(len(lines)), shared)]
    return own if sum(map(len, own)) >= OWN_PART * sum(map(len, lines)) else None


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by host and path; each page sees the one before and after it."""

    def finish(page, before, after):
        lines = page["lines"]
        near = [
            p
            for p in (before, after)
            if p and p["host"] == page["host"] and p["path"] != page["path"]
        ]
        near.sort(key=lambda p: -len(os.path.commonprefix([p["path"], page["path"]])))
        compared = (without_shared(lines, p["lines"]) for p in near if not page["article"])
        own = next((left for left in compared if left is not None), lines)
        return page["page_id"], page["url"], " ".join(own)

    before = page = None
    for batch in batches:
        out = []
        for page_id, url, source, host, path in batch.itertuples(index=False, name=None):
            lines, article = page_lines(source)
            after = dict(
                page_id=page_id, url=url, host=host, path=path, lines=lines, article=article
            )
            if page:
                out.append(finish(page, before, after))
                # Of pages fetched several times, the page before them stays the partner.
                if (page["host"], page["path"]) != (host, path):
                    before = page
            page = after
        yield pd.DataFrame(out, columns=["page_id", "url", "text"], dtype=object)
    if page:
        last = [finish(page, before, None)]
        yield pd.DataFrame(last, columns=["page_id", "url", "text"], dtype=object)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page (``page_id, url, html``).

    White space within a line becomes one space, and lines are joined by one
    space. A null or empty page has an empty text. Pages without an address
    share the empty host; repeated pages each keep their text; other columns are
    ignored. Pages are sorted across tasks by host and path, so a host of any
    size is spread over many tasks.
    """
    address = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("string"),
        "url",
        "html",
        F.lower(F.regexp_extract(url, address, 1)).alias("host"),
        F.regexp_extract(url, address, 2).alias("path"),
    )
    keys = ["host", "path", "page_id"]
    texts = (
        keyed.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(_compare_neighbours, "page_id string, url string, text string")
    )
    return texts.select(
        F.col("page_id").cast(pages.schema["page_id"].dataType),
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
    )
