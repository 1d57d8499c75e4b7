"""Extract the main text of web pages with a style tree per site.

The block elements of all pages of a host are merged by their path (tags and main
classes from the root). A node's importance is the entropy of its presentation and of
its content over the pages that hold it, less the share of its text inside links, and
weighted by the element's stated role: menus, adverts, footers and the like weigh
nothing, or less than other elements if they stand inside an article or if their name
only mentions such a word (``share-price``). What holds the article or nearly the whole
page is never such an element, whatever its name. Branches of low importance are removed
from every page; what is left is the page's text.

Parsing takes time in proportion to the page, however broken its markup is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_IMPORTANCE = 0.2
NODE_SCHEMA = "host string, page long, node long, role int, links double, style long, content long"
TEXT_SCHEMA = "page_id long, url string, text string, n_chars long"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    # A tag that is never closed ends where the next one starts.
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>]|<(?![a-zA-Z/!]))*+)(?:>|(?=<))""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NUMBER = re.compile(r"\d+")
_WORD_END = re.compile(r"[^a-z0-9]+")
#: Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
NOISE_TAGS = frozenset("head nav footer aside form button menu dialog".split())
#: Words in class, id or role values that name something other than the article.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs footer sidebar widget cookie cookies consent notice notices popup modal newsletter "
    "subscribe subscription share sharing social related recommended comment comments respond reply replies disqus "
    "form login search pagination pager copyright complementary contentinfo".split()
)
HEADER_NAMES = frozenset(["header", "masthead", "topbar"])
#: Words that say where or how large an element is, not what it holds.
LAYOUT_WORDS = frozenset(
    "site page top bottom left right primary secondary main inner outer wrap wrapper container content box block "
    "area section region slot unit bar panel list item items link links button buttons icons posts articles stories "
    "title text js".split()
)
PLAIN, NOISE, ARTICLE, DOUBTFUL, MENTIONED = 0, 1, 2, 3, 4
#: Weight of elements named as noise inside an article, or whose names mention noise among other things.
DOUBTFUL_WEIGHT = 0.3
#: An element with this share of a page's text is the page, not an addition to it.
WHOLE_PAGE = 0.8
PAGE_TAGS = frozenset(["html", "body", "main", "article"])


class Element(NamedTuple):
    """An open or closed element; ``parent`` is its parent's number in page order."""

    tag: str
    path: int
    words: frozenset[str]
    names_noise: bool
    number: int
    parent: int


class Block(NamedTuple):
    path: int
    role: int
    text: str
    linked: int


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2**63


def _names_noise(name: str) -> bool:
    """Whether one class, id or role says that the element is noise, as ``comment-list`` does."""
    words = {w for w in _WORD_END.split(name) if w and not w.isdigit()}
    return not words.isdisjoint(NOISE_NAMES) and words <= NOISE_NAMES | LAYOUT_WORDS


def _open(tag: str, attributes: str, parent: Element, number: int) -> Element:
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    words = frozenset(_WORD_END.split(names)) if names else frozenset()
    noise = not words.isdisjoint(NOISE_NAMES) and any(map(_names_noise, names.split()))
    # Numbers in names tell pages of one template apart, such as post-17 and post-18.
    path = _digest(f"{parent.path}/{tag}.{_NUMBER.sub('0', names)}")
    return Element(tag, path, words, noise, number, parent.number)


def _roles(elements: list[Element], sizes: list[int]) -> list[int]:
    """Role of every element; ``sizes`` has the characters directly in each."""
    sizes = sizes.copy()
    for e in reversed(elements[1:]):
        sizes[e.parent] += sizes[e.number]
    holders = set()
    articles = [e for e in elements if e.tag == "article"] or [e for e in elements if e.tag == "main" or "main" in e.words]
    if articles:
        number = max(articles, key=lambda e: sizes[e.number]).number
        while number:
            holders.add(number)
            number = elements[number].parent
    roles = [PLAIN]
    for e in elements[1:]:
        role = roles[e.parent]
        whole = e.tag in PAGE_TAGS or e.number in holders or sizes[e.number] >= WHOLE_PAGE * sizes[0]
        inside = role in (ARTICLE, DOUBTFUL)
        header = not inside and (e.tag == "header" or not HEADER_NAMES.isdisjoint(e.words))
        if e.tag == "head" or (not whole and e.tag in NOISE_TAGS and not (inside and e.tag == "form")):
            role = NOISE
        elif not whole and (header or e.tag == "form" or not NOISE_NAMES.isdisjoint(e.words)):
            if inside:
                role = DOUBTFUL
            elif role != NOISE:
                role = NOISE if header or e.names_noise else MENTIONED
        elif role in (PLAIN, MENTIONED) and (e.tag in ("article", "main") or "main" in e.words):
            role = ARTICLE
        roles.append(role)
    return roles


def parse_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; unclosed and stray tags are tolerated.

    References are decoded and white space becomes single spaces. Scripts, styles,
    comments and markup give no text; a null page has no blocks.
    """
    found: list[tuple[Element, str, int]] = []
    elements = [Element("", 0, frozenset(), False, 0, 0)]
    stack = elements[:]
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    size, linked, link_from = 0, 0, None

    def close(depth: int) -> None:
        is_open.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    def flush() -> None:
        nonlocal size, linked, link_from
        if link_from is not None:
            linked, link_from = linked + size - link_from, 0
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((stack[-1], text, min(linked, len(text))))
        parts.clear()
        size = linked = 0

    page, done = page or "", 0
    for token in _TOKEN.finditer(page):
        if token.start() > done:
            parts.append(page[done : token.start()])
            size += token.start() - done
        done = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
                size += 1
            elif tag == "a":
                if link_from is not None:
                    linked += size - link_from
                link_from = None if token[2] else size
            continue
        flush()
        if token[2]:
            if is_open[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag not in VOID:
            if stack[-1].tag == "p" or (stack[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
                close(len(stack) - 1)
            if tag == "body" and is_open["head"] > 0:
                close(next(i for i, e in enumerate(stack) if e.tag == "head"))
            elements.append(_open(tag, token[4], stack[-1], len(elements)))
            stack.append(elements[-1])
            is_open[tag] += 1
    parts.append(page[done:])
    size += len(page) - done
    flush()
    sizes = [0] * len(elements)
    for element, text, _ in found:
        sizes[element.number] += len(text)
    roles = _roles(elements, sizes)
    return [Block(element.path, roles[element.number], text, linked) for element, text, linked in found]


def host_of(url: str) -> Column:
    """Lower-case host of a URL; null and relative URLs share the empty host."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance (0 to 1) of every node of every host: ``host, node, role, importance``.

    Pages of a host with the same text count once, as copies do not show what its
    template is. A node that only one of them has is kept, unless its role is noise.
    """

    def nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, page in zip(frame["host"], frame["html"]):
                merged: dict[tuple[int, int], list[Block]] = {}
                blocks = parse_blocks(page)
                whole = _digest("\n".join(b.text for b in blocks))
                for block in blocks:
                    merged.setdefault((block.path, block.role), []).append(block)
                for (path, role), found in merged.items():
                    text = "\n".join(b.text for b in found)
                    links = sum(b.linked for b in found) / len(text)
                    rows.append((host, whole, _digest(f"{role} {path}"), role, links, len(found), _digest(text)))
            yield pd.DataFrame(rows, columns=["host", "page", "node", "role", "links", "style", "content"])

    n = F.col("n")
    found = pages.select(host_of("url").alias("host"), "html").mapInPandas(nodes, NODE_SCHEMA)
    found = found.dropDuplicates(["host", "page", "node", "role"])
    contents = found.groupBy("host", "node", "role", "style", "content").agg(
        F.count(F.lit(1)).alias("n"), F.sum("links").alias("links")
    )
    styles = contents.groupBy("host", "node", "role", "style").agg(
        F.sum("n").alias("n"), F.sum("links").alias("links"), F.sum(n * F.log(n)).alias("content")
    )
    merged = styles.groupBy("host", "node", "role").agg(
        F.sum("n").alias("n"), F.sum("links").alias("links"), F.sum("content").alias("content"),
        F.sum(n * F.log(n)).alias("style"),
    )

    def entropy(term: str) -> Column:
        return F.when(n > 1, 1 - F.col(term) / (n * F.log(n))).otherwise(1.0)

    varied = 0.9 * entropy("content") + 0.1 * entropy("style")
    weight = F.when(F.col("role") == NOISE, 0.0).when(F.col("role").isin(DOUBTFUL, MENTIONED), DOUBTFUL_WEIGHT).otherwise(1.0)
    importance = weight * F.when(n > 1, varied * (1 - F.col("links") / n)).otherwise(1.0)
    return merged.select("host", "node", "role", importance.alias("importance"))


def extract_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, broadcast_rows: int = 100_000) -> DataFrame:
    """Main text of every page row; blocks are joined by an empty line, in page order.

    A page without text, or null, gives an empty string. A host seen on one page only
    keeps all blocks that no role marks as noise. Repeated rows are extracted alike.
    The table of removed branches is broadcast when it is small, else joined by host.
    """
    # Branches that their role marks as noise are known without the tree, so the table leaves them out.
    low = style_tree(pages).where((F.col("importance") < min_importance) & (F.col("role") != NOISE))
    removed = low.groupBy("host").agg(F.collect_set("node").alias("removed")).checkpoint()
    size = removed.agg(F.coalesce(F.sum(F.size("removed")), F.lit(0))).first()[0]

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for page, nodes in zip(frame["html"], frame["removed"]):
                gone = set(nodes) if nodes is not None else set()
                digests: dict[tuple[int, int], int] = {}
                kept = []
                for block in parse_blocks(page):
                    if block.role == NOISE:
                        continue
                    node = (block.path, block.role)
                    if node not in digests:
                        digests[node] = _digest(f"{block.role} {block.path}")
                    if digests[node] not in gone:
                        kept.append(block.text)
                texts.append("\n\n".join(kept))
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    wanted = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    joined = wanted.join(F.broadcast(removed) if size <= broadcast_rows else removed, "host", "left")
    return joined.select("page_id", "url", "html", "removed").mapInPandas(keep, TEXT_SCHEMA)
