"""Main text of web pages: what neither their markup nor the other pages of their host show to be a frame.

Markup tells most frames: navigation, footers, asides, forms and elements named like adverts, notices
or comments. What remains may still hold text that a site puts on all of its pages. To find it, the
words of a host's pages are concatenated and their suffixes sorted. Suffixes that start with the same
words stand together, so each group of them tells on how many distinct pages these words occur. A block
of text goes if such repeated stretches cover it on more than half of the host's pages.

Only word hashes are shuffled for this, and the pages of a large host are dealt over several sorts
whose page counts are added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.common import mapped, stored

#: Characters of HTML whose words are sorted at once.
SORT_CHARS = 8 << 20
#: A table with so many values, of some 8 to 50 bytes, may be broadcast.
BROADCAST_VALUES = 1 << 20
#: Words that a repeated stretch has at least.
STRETCH = 4

#: Elements without text of the page itself.
_SILENT = {"script", "style", "template", "noscript", "svg", "math", "iframe", "object", "head", "title", "textarea", "select", "button", "canvas", "audio", "video"}
_FRAMES = _SILENT | {"nav", "footer", "aside", "form", "menu", "dialog"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
           "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
           "tfoot", "thead", "tr", "ul"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in an element's class, id or role that tell it is a frame.
_NAMES = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|advertising|alerts?|banners?|breadcrumbs?|captcha|comments?|consent|cookies?|copyright|disclaimers?|discussion|disqus|footers?|gdpr|headers?|"
    r"login|masthead|menus?|modals?|nav|navbar|navigation|newsletters?|notices?|notifications?|pager|pagination|popups?|promos?|promotions?|recommended|related|replies|respond|search|"
    r"share|sharing|sidebars?|signup|skip|social|sponsors?|sponsored|subscribe|subscription|tags|teasers?|toolbars?|widgets?)(?![a-z])")
_PAGE = {"html", "body", "main", "article"}
#: Elements whose content is no markup, and those that separate words.
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
_SPACES = {"br", "td", "th"}
#: A comment, a tag, or what starts like one and has no proper end.
_MARKUP = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([A-Za-z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[A-Za-z/!?][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FRAMES or tag == "header" and not in_article:
        return True
    named = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)} if attributes else {}
    if "hidden" in named or named.get("aria-hidden") == "true":
        return True
    names = " ".join(named.get(key, "") for key in ("class", "id", "role"))
    found = _NAMES.search(_CAMEL.sub("-", names).lower()) if names.strip() and tag not in _PAGE else None
    return found is not None and not (in_article and found[1].startswith("header"))  # an article's own header is text


def page_blocks(html: str) -> list[str]:
    """The blocks of text in a page's articles or, if it has none, in the whole page, without frames."""
    blocks: list[tuple[str, bool]] = []
    open_: list[tuple[str, bool, bool]] = []  # element, within a frame, within an article
    framed = article = False
    text: list[str] = []
    at = 0

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            if block:
                blocks.append((block, article))
            text.clear()

    while markup := _MARKUP.search(html, at):
        if not framed and markup.start() > at:
            text.append(html[at:markup.start()])
        at = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if any(element == tag for element, _, _ in open_):
                end_block()
                while open_.pop()[0] != tag:
                    pass
                framed, article = open_[-1][1:] if open_ else (False, False)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag in _SPACES and not framed:
            text.append(" ")
        frame = _is_frame(tag, attributes, article)
        if tag == "hr" or (tag in _BLOCKS or frame) and tag not in _VOID:
            end_block()
            if tag == "hr":
                continue
            if tag in ("p", "li") and open_ and open_[-1][0] == tag:  # these end where the next one starts
                open_.pop()
                framed, article = open_[-1][1:] if open_ else (False, False)
            framed, article = framed or frame, article or tag in ("article", "main")
            open_.append((tag, framed, article))
    if not framed:
        text.append(html[at:])
        end_block()
    return [block for block, within in blocks if within] or [block for block, _ in blocks]


def _hash(block: str) -> int:
    return xxh3_64_intdigest(block) - (1 << 63)


def repeated_blocks(pages: list[np.ndarray], lengths: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """On how many distinct pages the words of each block are repeated, and how many distinct pages there are.

    A page is its word hashes, and its blocks have the ``lengths``. Pages of equal words count once.
    """
    distinct = {page.tobytes(): i for i, page in reversed([*enumerate(pages)])}
    chosen = sorted(distinct.values())
    ends = 2**32 + np.arange(len(pages))  # a word of its own ends each page, so that no stretch crosses into the next
    words = np.concatenate([np.append(pages[i].astype(np.int64), ends[i]) for i in chosen])
    owner = np.repeat(np.arange(len(chosen)), [len(pages[i]) + 1 for i in chosen])
    rank = np.unique(words, return_inverse=True)[1]
    depth = 1
    while depth < STRETCH:  # rank the suffixes by twice as many words
        after = np.append(rank[depth:] + 1, np.zeros(min(depth, len(rank)), np.int64))
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        depth *= 2
    suffixes = np.lexsort((owner, rank))
    first_on_page = np.append(True, (np.diff(rank[suffixes]) != 0) | (np.diff(owner[suffixes]) != 0))
    spread = np.bincount(rank[suffixes], first_on_page).astype(np.int64)[rank]
    covered = spread.copy()
    for back in range(1, STRETCH):
        covered[back:] = np.maximum(covered[back:], spread[:-back])
    starts = dict(zip(chosen, np.searchsorted(owner, np.arange(len(chosen)))))
    out = []
    for page, sizes in zip(pages, lengths):
        start = starts[distinct[page.tobytes()]]
        out.append(np.minimum.reduceat(covered[start:start + len(page)], np.cumsum(sizes) - sizes) if len(sizes) else sizes)
    return out, len(chosen)


def _host(url: Column) -> Column:
    """The host in lower case; without a URL, or without a host in it, the empty string."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _small_or_not(table: DataFrame, values: Column) -> DataFrame:
    """The table, to be broadcast if it is small; a join with a large one shuffles the pages."""
    return F.broadcast(table) if (table.agg(F.sum(values)).first()[0] or 0) <= BROADCAST_VALUES else table


def host_frames(pages: DataFrame, share_percent: int = 50, least_pages: int = 4) -> DataFrame:
    """``host, frames``: hashes of the blocks that stand on more than so many percent of a host's distinct pages.

    These are at most a few times as many as an average page of the host has blocks.
    """
    sorts = pages.groupBy("host").agg(F.ceil(F.sum(F.length("html")) / SORT_CHARS).cast("int").alias("sorts")).where("sorts > 1")
    sorts = _small_or_not(stored(sorts, "large-hosts"), F.lit(1))

    def words(batch):
        out = {"host": batch["host"], "part": batch["part"], "words": [], "lengths": [], "hashes": []}
        for html in batch["html"]:
            blocks = page_blocks(html)
            split = [block.encode().split() for block in blocks]
            out["words"].append(np.array([crc32(word) for block in split for word in block], "<u4").tobytes())
            out["lengths"].append(np.array([len(block) for block in split], "<u4").tobytes())
            out["hashes"].append(np.array([_hash(block) for block in blocks], "<i8").tobytes())
        return out

    def spread(group: pa.Table) -> pa.Table:
        columns = group.to_pydict()
        lengths = [np.frombuffer(x, "<u4").astype(np.int64) for x in columns["lengths"]]
        counts, n = repeated_blocks([np.frombuffer(x, "<u4") for x in columns["words"]], lengths)
        hashes = np.concatenate([np.frombuffer(x, "<i8") for x in columns["hashes"]])
        hashes, inverse = np.unique(hashes, return_inverse=True)
        most = np.zeros(len(hashes), np.int64)
        np.maximum.at(most, inverse, np.concatenate(counts))
        own = most > 1
        # The row without a block carries the number of pages.
        return pa.table({"host": pa.array([columns["host"][0]] * (int(own.sum()) + 1), pa.string()), "block": pa.array([None, *hashes[own].tolist()], pa.int64()),
                         "pages": pa.array([n, *most[own].tolist()], pa.int64())})

    dealt = pages.join(sorts, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("sorts", F.lit(1))).cast("int"))
    parts = mapped(dealt.select("host", "part", "html"), words, "host string, part int, words binary, lengths binary, hashes binary")
    counts = parts.groupBy("host", "part").applyInArrow(spread, "host string, block bigint, pages bigint").groupBy("host", "block").agg(F.sum("pages").alias("pages"))
    counts = stored(counts, "page-blocks")
    total = counts.where("block is null").select("host", F.col("pages").alias("total")).where(F.col("total") >= least_pages)
    return (counts.where("block is not null").join(total, "host").where(F.col("pages") * 100 > F.col("total") * share_percent)
            .groupBy("host").agg(F.collect_list("block").alias("frames")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages``: its blocks of main text, one a line.

    Character references are decoded and white space within a block is one space. A page keeps its repeated blocks if they
    are most of its text, since it is then a copy of others. A NULL, empty or frame-only page has the empty text, and rows that
    repeat a ``page_id`` are read one by one. Pages without a host are taken as those of one.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _host(F.col("url")).alias("host"))
    frames = _small_or_not(stored(host_frames(own), "host-frames"), F.size("frames") + 1)

    def rows(batch):
        texts = []
        for html, repeated in zip(batch["html"], batch["frames"]):
            blocks = page_blocks(html)
            if repeated:
                repeated = set(repeated)
                unique = [block for block in blocks if _hash(block) not in repeated]
                if 2 * sum(map(len, unique)) >= sum(map(len, blocks)):
                    blocks = unique
            texts.append("\n".join(blocks))
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    return mapped(own.join(frames, "host", "left").select("page_id", "url", "html", "frames"), rows, "page_id bigint, url string, text string")
