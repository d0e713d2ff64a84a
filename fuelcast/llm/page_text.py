"""Main text of web pages by the consensus of each host's pages.

Every page names the container that holds most of its readable text. Containers are
described by the tags and classes on the way to them, with numbers left out, so that
pages of one template name the same path. The pages of a host vote, and each is then
read again at the winning path. So one odd page, such as an article that is shorter
than the advert beside it, is still read at the right place. A page that lacks the
winning path is read at its own container.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.tables import read_table
from fuelcast.session import checkpoint_root

MOST_TEXT = 0.7  # share of a page's text that its container holds at least
BROADCAST_HOSTS = 200_000

ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*"""
# Self-closing elements are empty. A button or select that is never closed ends at the next block.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:script|style|title|textarea|noscript|template|iframe|svg|select|button)\b{ATTRIBUTES}(?<=/)>"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<control>select|button)\b(?:(?!<(?P=control)\b).)*?</(?P=control)\s*>"
    r"|<(?:select|button)\b.*?(?=</?(?:p|div|h[1-6]|article|main|section|aside|nav|header|footer|form|figure|ul|ol|li|dl|table|"
    r"blockquote|pre|details|body|html)\b|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?/][^>]*>", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
CONTAINERS = frozenset("body div main article section aside nav header footer form figure ul ol dl table details".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr br del".split())
LEFT_OUT = frozenset("nav footer aside".split())
LINKED = 0.5  # share of text in links from which blocks beside the article count as a list of links
# Class names and ids made of these words name menus, adverts, notices and reader comments.
SIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|share|social|related", re.I)
# Words that may stand beside them: "site-footer" is a footer, but "has-sidebar" is no sidebar.
PLACE_WORD = re.compile(
    r"left|right|top|bottom|site|page|main|primary|secondary|list|box|wrap|wrapper|container|widget|area|section|bar|"
    r"body|links?|posts|articles|stories|buttons?|icons?|slot|unit|text|\d*", re.I)


def names_side_matter(names: str) -> bool:
    """Whether one of the class names and ids names side matter as a whole."""
    return any(any(SIDE_WORD.fullmatch(x) for x in parts) and all(SIDE_WORD.fullmatch(x) or PLACE_WORD.fullmatch(x) for x in parts)
               for parts in (re.split("[-_]", name) for name in names.split()))


class Block(NamedTuple):
    """A paragraph, heading or list entry with the number of the container it stands in.

    ``linked`` is the share of its characters that stand in links.
    """

    container: int
    text: str
    is_title: bool
    linked: float


class Page(NamedTuple):
    """A page's readable blocks; containers by number, each with its parent's number and its path."""

    parents: list[int]
    paths: list[str]
    blocks: list[Block]


def read_page(source: str) -> Page:
    """Split a page into blocks, without menus, footers, side matter, forms, scripts and comments."""
    parents, paths, tags, hidden, side = [-1], [""], [""], [False], [False]
    blocks: list[Block] = []
    parts: list[str] = []
    current, at, title = 0, 0, False
    in_link, link_chars = False, 0

    def close_block() -> None:
        joined = "".join(parts)
        text = " ".join(references.unescape(joined).split())
        if text and not hidden[current]:
            blocks.append(Block(current, text, title, link_chars / len(joined)))
        parts.clear()

    for m in MARKUP.finditer(source):
        parts.append(source[at:m.start()])
        link_chars += in_link * (m.start() - at)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                parts.append(" ")
            if tag == "a":
                in_link = not m["end"]
            continue
        close_block()
        link_chars = 0
        title = tag == "h1" and not m["end"]
        if tag not in CONTAINERS:
            continue
        if m["end"]:
            place = current
            while place > 0 and tags[place] != tag:
                place = parents[place]
            current = parents[place] if place > 0 else current
            continue
        names = " ".join(x.strip("\"'") for x in NAMED.findall(m["attributes"]))
        inside = any(f"/{t}" in paths[current] for t in ("article", "main"))
        drop = hidden[current] or tag in LEFT_OUT or tag == "header" and not inside
        parents.append(current)
        paths.append(f"{paths[current]}/{tag}" + "".join(f".{x}" for x in sorted(set(re.sub(r"\d+", "#", names.lower()).split()))))
        tags.append(tag)
        hidden.append(drop)
        side.append(tag == "form" or tag != "body" and names_side_matter(names))
        current = len(parents) - 1
    parts.append(source[at:])
    close_block()
    page = Page(parents, paths, blocks)
    if any(side):
        # A container that holds the article is no side matter, whatever its name.
        held = characters(page)
        articles = [int(t in ("article", "main") and n > 0 and not s) for t, n, s in zip(tags, held, side, strict=True)]
        for i in range(len(tags) - 1, 0, -1):
            articles[parents[i]] += articles[i]
        for i in range(1, len(tags)):
            whole = articles[i] == articles[0] if articles[0] else held[i] >= MOST_TEXT * held[0]
            hidden[i] = hidden[i] or hidden[parents[i]] or side[i] and not whole
    return page._replace(blocks=[b for b in blocks if not hidden[b.container]])


def characters(page: Page) -> list[int]:
    """The characters of text in each container, with all that it holds."""
    held = [0] * len(page.parents)
    for block in page.blocks:
        held[block.container] += len(block.text)
    for i in range(len(held) - 1, 0, -1):
        held[page.parents[i]] += held[i]
    return held


def own_container(page: Page) -> tuple[int, int]:
    """The container of the page's article, with its characters.

    It is the smallest one with most of the page's text, or the highest one around it
    that adds more text than links: sections, leads and headlines beside the longest part
    belong to the article. The search ends at an article or main element, and below the body.
    """
    held = characters(page)
    linked = characters(page._replace(blocks=[b._replace(text=b.text[:round(b.linked * len(b.text))]) for b in page.blocks]))
    best = place = max(i for i, n in enumerate(held) if n >= MOST_TEXT * held[0])
    around = above(page, best)
    ends = [i for i in around if last_tag(page, i) in ("article", "main")]
    while place > 0 and place not in ends[-1:] and last_tag(page, page.parents[place]) not in ("", "body"):
        place = page.parents[place]
        if ends or linked[place] - linked[best] <= LINKED * (held[place] - held[best]):
            best = place
    for block in page.blocks:
        if block.is_title:
            place = best
            while place > 0 and place not in above(page, block.container):
                place = page.parents[place]
            if place > 0 and page.paths[place].count("/") > 1:
                best = place
            break
    return best, held[best]


def last_tag(page: Page, container: int) -> str:
    return page.paths[container].rpartition("/")[2].partition(".")[0]


def above(page: Page, container: int) -> list[int]:
    """A container and all that it stands in."""
    out = []
    while container >= 0:
        out.append(container)
        container = page.parents[container]
    return out


def text_at(page: Page, path: str | None) -> str:
    """Blocks at ``path``, or at the page's own container if it has no such path, joined by an empty line."""
    chosen = {i for i, p in enumerate(page.paths) if p == path} or {own_container(page)[0]}
    return "\n\n".join(b.text for b in page.blocks if chosen.intersection(above(page, b.container)))


def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = []
        for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            page = read_page(source or "")
            if page.blocks:
                best, chars = own_container(page)
                votes.append({"host": host, "path": page.paths[best], "chars": chars})
        yield pa.RecordBatch.from_pylist(votes, pa.schema([("host", pa.string()), ("path", pa.string()), ("chars", pa.int64())]))


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_at(read_page(h or ""), p) for h, p in zip(batch["html"].to_pylist(), batch["path"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each row of ``pages`` (page_id, url, html).

    One row (page_id, url, text) per page. Pages without a readable host vote
    together; null or empty pages have an empty text.
    """
    checkpoint_root(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    votes = hosted.select("host", "html").mapInArrow(vote, "host string, path string, chars bigint")
    winners = (votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
               .groupBy("host").agg(F.max(F.struct("pages", "chars", "path")).alias("best"))
               .select("host", "best.path").checkpoint())
    # One short row per host; with very many hosts, the pages are shuffled instead.
    side = F.broadcast(winners) if winners.count() <= BROADCAST_HOSTS else winners
    return hosted.join(side, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
