"""The main text of web pages, separated from the boilerplate by a minimum cut.

A page becomes a row of text blocks.  Simple classifier costs say how much each block looks
like content or like boilerplate: these are the capacities of its edges from the source and
to the sink.  Neighbouring blocks, and blocks under the same parent element, are joined by
smoothness edges, since content seldom changes sides from one paragraph to the next.  The
maximum flow then yields the cheapest labelling: blocks still reachable from the source are
the main text.

Names of elements are evidence as well.  Where nothing marks the article, an element with a
doubtful name ("legal", "widget") is a node of its own, tied to the sink and to its blocks:
a short notice goes with its name, but the prose of a whole article outweighs it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a value only after "=", so a stray one elsewhere hides no text.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|svg|select|textarea|button|iframe|object"
    rf"|annotation|annotation-xml)(?=[\s/>]){ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?/][^>]*+>", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label "
             "link mark meta nobr q rp rt ruby s samp small span strike strong sub sup time tt u var "
             "wbr math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot msub msup msubsup munder "
             "mover munderover mmultiscripts mprescripts mtable mtr mtd mstyle mpadded menclose merror".split())
EMPTY = {"img", "input", "meta", "link", "wbr", "mspace", "mprescripts"}
VOID = {"hr", "base", "col", "embed", "param", "source", "track", "area"}
# Elements that a new one of the key's kind closes.
CLOSED_BY = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
BORDERS = {"ul", "ol", "table", "dl", "div", "section", "article", "main", "body"}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])(?!\s*=\s*[\"']?until)|display\s*:\s*none"
                    r"|aria-hidden\s*=\s*[\"']?true", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments consent contentinfo cookie cookies copyright discussion disclaimer disqus dialog "
    "feedback footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "pagination pager paywall popup promo promotion promoted reactions recommended related replies "
    "reply respond responses search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags teaser toolbar topbar tracking widget widgets complementary".split())
# Names that articles carry too, as a topic or for their layout.
DOUBTFUL_NAMES = set(
    "alert banner copyright disclaimer feedback legal notice promotion reactions recommended related respond "
    "responses search share sharing social subscribe subscription tags teaser toolbar tracking widget "
    "widgets".split())
CONTENT_NAMES = set("article body content entry main post story text".split())
TOPIC = re.compile(r"(?:category|tag|topic|format|status|type)-", re.I)
ADVERT_NAMES = set("ad ads advert adverts advertisement advertising promo promoted sponsor sponsored".split())
PERHAPS_DROPPED = re.compile(r"\bads?\b|advert|promo|sponsor|hidden|display", re.I)

CONTENT, NEUTRAL, WRAPPER, BOILERPLATE, DOUBTFUL = 1, 0, -1, -2, -3
MARKED = 12.0       # cost of going against an element's own mark
DOUBTED = 9.0       # cost of going against an element with a doubtful name, as a whole
NAMED_WITH = 4.0    # smoothness between an element with a doubtful name and each of its blocks
NEXT_TO = 0.6       # smoothness between neighbouring blocks
SIBLING = 0.9       # smoothness between blocks of one parent element


@dataclass(slots=True)
class Block:
    text: str
    linked: int         # characters inside links
    mark: int           # what the elements around it say
    parent: int
    heading: bool
    item: bool          # a list item or table cell
    doubt: int          # number of the element with a doubtful name around it


def element_names(attributes: str) -> list[set[str]]:
    """Parts of each class, id and role in lower case, without the topics that blogs add as classes."""
    named = " ".join("".join(found) for found in NAMED.findall(attributes)).split()
    return [{p.lower() for p in PARTS.findall(name)} for name in named if not TOPIC.match(name)]


def inline_dropped(attributes: str) -> bool:
    """Whether an element within a line is hidden or an advert; other names say little there."""
    return bool(PERHAPS_DROPPED.search(attributes)
                and (HIDDEN.search(attributes) or ADVERT_NAMES & set().union(*element_names(attributes))))


@lru_cache(maxsize=4096)
def element_mark(tag: str, attributes: str) -> int:
    """What an element says about the text inside it."""
    if attributes and HIDDEN.search(attributes):
        return BOILERPLATE
    if tag in ("nav", "footer", "aside", "menu", "dialog"):
        return BOILERPLATE
    words = element_names(attributes)
    names = set().union(*words)
    if tag not in ("body", "html") and names & BOILERPLATE_NAMES:
        # "article-with-sidebar" names a layout around the text, not the sidebar.
        if tag in ("article", "main") or names & {"with", "has", "no", "wrapper"}:
            return WRAPPER
        if names & BOILERPLATE_NAMES <= DOUBTFUL_NAMES:
            # "post legal" is a post about law, "post-notice" a notice.
            return CONTENT if any(w & CONTENT_NAMES and not w & BOILERPLATE_NAMES for w in words) else DOUBTFUL
        return BOILERPLATE
    if tag in ("article", "main") or tag not in ("body", "html") and names & CONTENT_NAMES:
        return CONTENT
    return WRAPPER if tag in ("header", "form", "fieldset") else NEUTRAL


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order: white space collapsed, character references decoded."""
    found: list[Block] = []
    parts: list[str] = []
    linked = in_link = 0
    serial = 0
    stack = [("", NEUTRAL, 0, 0)]   # tag, mark of all elements so far, number, that of the doubtful one
    dropped, depth_dropped = "", 0  # an inline element whose text goes, and how many of its kind are open

    def close_block():
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                tag, mark, number, doubt = stack[-1]
                leaf = tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "dd", "dt")
                found.append(Block(text, linked, mark, stack[-2][2] if leaf else number, tag[:1] == "h",
                                   leaf and tag[:1] not in "ph", doubt))
            parts.clear()
        linked = 0

    def open_tags(closing: set[str]) -> int | None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in closing:
                return depth
            if stack[depth][0] in BORDERS:
                return None
        return None

    at = 0
    for token in TOKENS.finditer(page):
        start = token.start()
        if start > at and not dropped:
            parts.append(page[at:start])
            if in_link:
                linked += start - at
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not token["end"]
            if dropped:
                depth_dropped += (tag == dropped) * (-1 if token["end"] else 1)
                if not depth_dropped:
                    dropped = ""
            elif token["end"]:
                if stack[-1][0] == tag:
                    close_block()
                    stack.pop()
            elif token["attributes"] and tag not in EMPTY and inline_dropped(token["attributes"]):
                dropped, depth_dropped = tag, 1
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close_block()
        in_link = 0
        if dropped:     # it holds whole blocks, or was never closed
            if not token["end"]:
                stack.append((dropped, BOILERPLATE, stack[-1][2], 0))
            dropped = ""
        if token["end"]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), None)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            depth = open_tags({"p"} | CLOSED_BY.get(tag, set()))
            if depth:
                del stack[depth:]
            serial += 1
            own, around = element_mark(tag, token["attributes"] or ""), stack[-1][1]
            doubt = stack[-1][3] or (serial if own == DOUBTFUL else 0)
            # Nothing inside a menu, footer or comment section is content; a form or page
            # header may well hold the article.
            mark = around if around == BOILERPLATE or own == NEUTRAL else own
            if own == WRAPPER and around == CONTENT:
                mark = CONTENT if tag in ("header", "article", "main") else BOILERPLATE
            if own == DOUBTFUL and around == CONTENT:
                mark = BOILERPLATE
            elif around == DOUBTFUL and own != BOILERPLATE:
                mark = DOUBTFUL
            stack.append((tag, mark, serial, doubt))
    if not dropped:
        parts.append(page[at:])
    close_block()
    return found


def costs(block: Block) -> tuple[float, float]:
    """(cost of calling the block boilerplate, cost of calling it content)."""
    if block.mark == BOILERPLATE:
        return 0.0, MARKED
    words = block.text.count(" ") + 1
    links = min(1.0, block.linked / len(block.text))
    if block.mark == CONTENT:
        return MARKED / 2, 4 * links if words > 3 else 2 * links
    if block.item and not links:    # items are short in any text; only links speak against them
        return max(words / 8, 0.2), 0.1 + 1.5 * (block.mark == WRAPPER)
    like_prose = min(words / 8, 4.0) * (1 - links) + 0.8 * block.heading
    unlike = 1.0 + 4 * links + 1.5 * (block.mark == WRAPPER) + 0.5 * (block.text[-1] not in ".!?…:\"”»")
    return like_prose, unlike


def cut(sources: list[float], sinks: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: which nodes stay with the source.  `edges` join nodes both ways.

    What the source sends straight through a node to the sink is settled first; the rest
    flows along shortest paths of nodes until no path is left.
    """
    n = len(sources)
    spare = [a - b for a, b in zip(sources, sinks)]     # above 0: from the source, below: to the sink
    capacity: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        capacity[a][b] = capacity[a].get(b, 0.0) + weight
        capacity[b][a] = capacity[b].get(a, 0.0) + weight
    reached = [False] * n
    for origin in range(n):
        while spare[origin] > 1e-9:
            came = {origin: origin}
            queue, end = deque([origin]), None
            while queue and end is None:
                node = queue.popleft()
                for other, left in capacity[node].items():
                    if left > 1e-9 and other not in came and not reached[other]:
                        came[other] = node
                        if spare[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:     # all that can be reached from here stays with the source for good
                for node in came:
                    reached[node] = True
                break
            path = [end]
            while path[-1] != origin:
                path.append(came[path[-1]])
            flow = min(spare[origin], -spare[end], *(capacity[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                capacity[b][a] -= flow
                capacity[a][b] += flow
            spare[origin] -= flow
            spare[end] += flow
    return reached


def main_text(page: str | None) -> str:
    """Main text of one page, a line per block; empty for a null page or one without content."""
    blocks = blocks_of(page or "")
    if any(b.mark == CONTENT for b in blocks):      # the article is marked: names outside it hold
        for block in blocks:
            block.mark = BOILERPLATE if block.mark == DOUBTFUL else block.mark
    edges = [(i, i + 1, NEXT_TO) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    ends = [costs(b) for b in blocks]
    nodes: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.mark == DOUBTFUL:
            if block.doubt not in nodes:
                nodes[block.doubt] = len(ends)
                ends.append((0.0, DOUBTED))
            edges.append((i, nodes[block.doubt], NAMED_WITH))
    keep = cut([e[0] for e in ends], [e[1] for e in ends], edges)
    return "\n".join(b.text for b, k in zip(blocks, keep) if k)


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of `pages` (page_id, url, html).

    Null and empty pages have an empty text; repeated rows stay repeated.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])
    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
