"""Main text of web pages by minimum cut.

A page becomes a list of text blocks.  Where a block stands, and how it reads, give it a cost for being
called content and one for being called boilerplate; neighbours in the page and under the same element
pay for being called differently.  The cheapest labelling is a minimum cut.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from .shared import add_columns, text_column

STEP_ROWS = 500
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*'|<)*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style textarea title iframe noembed noframes xmp".split()}
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
UNREAD = set("head template noscript svg math canvas object audio video select datalist button".split())
FURNITURE = set("nav footer aside form menu dialog".split())
MAIN = {"article", "main"}
# An element is closed when one of these begins inside it.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "option": {"option"}}
SCOPE = set("ul ol dl table".split())
FURNITURE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notices pager pagination popup promo promoted promotion related replies reply respond search share
    sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets""".split())
MAIN_NAMES = set("article content main post story".split())

# A block's reading lies between -6 and 4.  An element for the main content adds MAIN_HINT to it.  An element marked
# as furniture costs FURNITURE_HINT once if it is content after all, and FURNITURE_TIE for each block told apart from
# it, so a wrapper of two long paragraphs or of an article is content, and a menu in it is not.
MAIN_HINT, FURNITURE_HINT, FURNITURE_TIE = 3.0, 5.0, 4.0


@dataclass
class Block:
    """A stretch of text without a block element's edge in it."""

    text: str
    linked: int         # characters inside links
    furniture: int      # number of the nearest element around it, or 0, that frames pages or holds notices, adverts, forms or comments
    main: bool          # inside an element for the main content
    parent: int         # the element that it stands in
    depth: int


@dataclass
class Element:
    tag: str
    number: int
    unread: bool
    furniture: int
    main: bool
    link: bool


def blocks_of(html: str) -> list[Block]:
    """Text blocks of a page in order; forgiving about elements that are never or wrongly closed."""
    out: list[Block] = []
    stack = [Element("", 0, False, 0, False, False)]
    open_tags: Counter = Counter()
    parts: list[tuple[str, bool]] = []
    at = count = 0
    last_tag = max(html.rfind(">"), html.rfind("<!--"))     # nothing after it can be markup

    def flush() -> None:
        text = " ".join("".join(p for p, _ in parts).split())
        if text:
            home = next(e for e in reversed(stack) if e.tag not in INLINE)
            linked = sum(len(p) for p, link in parts if link)
            out.append(Block(text, linked, home.furniture, home.main, home.number, len(stack)))
        parts.clear()

    def close(tag: str) -> None:
        while True:
            top = stack.pop()
            open_tags[top.tag] -= 1
            if top.tag == tag:
                return

    def read(text: str) -> None:
        if text and not stack[-1].unread:
            parts.append((unescape(text), stack[-1].link))

    while at < len(html):
        found = TAG.search(html, at) if at <= last_tag else None
        if not found:
            read(html[at:])
            break
        read(html[at:found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            read(" ")
        if found[1] or found[4]:
            if open_tags[tag] and tag not in VOID:
                close(tag)
            continue
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE and open_tags["p"]:
            close("p")
        for name, enders in ENDS_AT.items():
            if tag in enders and open_tags[name]:
                inner = next(e.tag for e in reversed(stack) if e.tag == name or e.tag in SCOPE)
                if inner == name:
                    close(name)
        above, count = stack[-1], count + 1
        names = {w for m in NAMES.finditer(found[3] or found[6] or "") for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
        whole = tag in {"html", "body"} or tag in MAIN
        marked = tag in FURNITURE or tag == "header" and not above.main or bool(names & FURNITURE_NAMES) and not whole
        furniture = count if marked else above.furniture
        stack.append(Element(tag, count, above.unread or tag in UNREAD, furniture,
                             above.main or tag in MAIN or bool(names & MAIN_NAMES), above.link or tag == "a"))
        open_tags[tag] += 1
    flush()
    return out


def leaning(block: Block) -> float:
    """Cost of calling the block boilerplate, less that of calling it content."""
    links = min(1.0, block.linked / len(block.text))
    words = block.text.count(" ") + 1
    reads = min(words, 40) / 10 + (block.text[-1] in ".!?:;\"'”»…。") - 1.0 - 5.0 * links
    return reads + MAIN_HINT * block.main


def ties(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """Cost of telling two blocks apart: page neighbours by nearness, and neighbours under one element."""
    out: dict[tuple[int, int], float] = defaultdict(float)
    last: dict[int, int] = {}
    for k, b in enumerate(blocks):
        if k:
            out[k - 1, k] += 1 / (1 + abs(b.depth - blocks[k - 1].depth))
        if b.parent in last:
            out[last[b.parent], k] += 0.5
        last[b.parent] = k
    return out


def cut(leanings: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels with the least total cost: True where the source side (content) keeps the node."""
    near: list[dict[int, float]] = [{} for _ in leanings]
    for (a, b), w in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + w
    # A node that leans further than all its ties can pull is settled, and its ties become its neighbours' leaning.
    lean, settled = list(leanings), [None] * len(leanings)
    todo = deque(range(len(lean)))
    while todo:
        k = todo.popleft()
        if settled[k] is None and abs(lean[k]) >= sum(near[k].values()):
            settled[k] = lean[k] > 0
            for j, w in near[k].items():
                lean[j] += w if settled[k] else -w
                del near[j][k]
                todo.append(j)
            near[k] = {}
    rest = [k for k, s in enumerate(settled) if s is None]
    if rest:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {source: {}, sink: {}} | {k: dict(near[k]) for k in rest}
        for k in rest:
            a, b = (source, k) if lean[k] > 0 else (k, sink)
            room[a][b] = abs(lean[k])
            room[b].setdefault(a, 0.0)
        while True:         # shortest augmenting paths
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                a = queue.popleft()
                for b, w in room[a].items():
                    if w > 1e-9 and b not in came:
                        came[b] = a
                        queue.append(b)
            if sink not in came:
                break
            path, b = [], sink
            while b != source:
                path.append((came[b], b))
                b = came[b]
            flow = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= flow
                room[b][a] = room[b].get(a, 0.0) + flow
        for k in rest:
            settled[k] = k in came
    return settled


def main_text(html: str) -> str:
    """Content blocks of a page, one a line."""
    blocks = blocks_of(html)
    leanings, edges = [leaning(b) for b in blocks], ties(blocks)
    marked: dict[int, int] = {}
    for k, b in enumerate(blocks):
        if b.furniture:
            if b.furniture not in marked:
                marked[b.furniture] = len(leanings)
                leanings.append(-FURNITURE_HINT)
            edges[k, marked[b.furniture]] = FURNITURE_TIE
    return "\n".join(b.text for b, content in zip(blocks, cut(leanings, edges), strict=False) if content)


def extract_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, white space inside a block becomes one space, blocks are joined by line
    breaks.  Null and empty pages, and pages without content, have an empty text.  Input columns with the
    new names are replaced; ``keep`` restricts the others.
    """
    def make(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list]]:
        html = text_column(batch, "html")
        for first in range(0, len(batch), STEP_ROWS):
            texts = [main_text(h) for h in html.slice(first, STEP_ROWS).to_pylist()]
            yield first, first + len(texts), [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, "text string, n_chars long", make, keep)
