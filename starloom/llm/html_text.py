"""Main text of web pages by minimum-cut labelling of text blocks.

A page becomes a row of text blocks. A linear classifier scores each block from
its surroundings (elements, class and id names) and its text (length, links,
punctuation); the score is the block's capacity to the content or to the
boilerplate terminal. Neighbours in the page and in the document tree are tied
by further edges, so an unclear block goes with the blocks around it. The
minimum cut, found by maximum flow, is the cheapest labelling of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import slices
from starloom.session import ship_library

#: Comments, elements whose content is no text, and tags. Only an svg can close itself; a longer name, such as svg-icon, is another element.
#: As in browsers, a quote opens a value only after an equals sign, and markup that never ends takes the rest of the page.
VALUES = r"""(?:=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)|[^>])*+"""
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<svg(?=[\s/])" + VALUES + r"(?<=/)>"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg)(?=[\s/>])" + VALUES + r"(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/)?(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>" + VALUES + r")(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names that tell what a container has or belongs to, not what it is.
TRAITS = re.compile(r"(?:has|with|without|no|is|category|tag)[-_]", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i ins del kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PARAGRAPHS = frozenset("p li h1 h2 h3 h4 h5 h6 dt dd td th blockquote pre".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu button select dialog".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
#: Parts of class, id and role names that mark menus, adverts, notices, side matter and reader comments.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription tags toolbar widget".split())

#: Score of a block: positive for content, negative for boilerplate.
IN_CONTENT, IN_BOILERPLATE, PER_WORD, MOST_WORDS, SENTENCE, LINKED, BIAS = 3.0, -6.0, 0.06, 30, 0.5, -3.0, -0.6
#: How much more a character counts inside an element that marks the article, when the container of the article is sought.
MARKED = 5
#: Capacity between blocks next to each other, and between successive blocks of one parent.
ADJACENT, SIBLINGS = 0.4, 0.8


class Side:
    """A container marked as boilerplate, inside another one (``outer``) or none."""

    def __init__(self, outer: Side | None, wrapper: bool):
        self.outer = outer
        self.wrapper = wrapper  # may as well hold the article: a form, or a name that only mentions a side part
        self.article = False  # an element in it marks the article
        self.weight = 0  # of its running text, without that of side parts inside it
        self.stands = True


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    parent: int  # the container that the block's paragraph belongs to
    content: bool  # inside an element that marks the article
    boilerplate: bool


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order. Unclosed and stray tags are tolerated; references are decoded.

    A boilerplate mark holds for all text below it, unless its container turns out to hold the article.
    """
    blocks: list[Block] = []
    around: list[Side | None] = []  # the innermost marked container of each block
    sides: list[Side] = []
    stack: list[tuple[str, int, bool, Side | None]] = [("", 0, False, None)]  # tag, number of the container, inside content, inside boilerplate
    parts: list[str] = []
    linked = count = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                _, parent, content, side = stack[-1]
                blocks.append(Block(text, linked, parent, content, side is not None))
                around.append(side)
            parts.clear()
            linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in INLINE:
            in_link = not m["close"] if tag == "a" else in_link
            continue
        if tag == "br":
            parts.append(" ")
            continue
        end_block()
        if m["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in EMPTY:
            if stack[-1][0] == tag and tag in ("p", "li", "option", "tr", "td", "th", "dt", "dd"):
                stack.pop()
            found = ["".join(x) for x in NAMES.findall(m["attributes"])] if "=" in m["attributes"] else []
            names = {part.lower() for x in found for part in NAME_PARTS.findall(x)}
            _, parent, content, side = stack[-1]
            article = tag in CONTENT_TAGS or not CONTENT_NAMES.isdisjoint(names)
            named = tag not in ("html", "body") and not BOILERPLATE_NAMES.isdisjoint(names)
            if named and content and tag in PARAGRAPHS:  # a paragraph of the article may be about anything
                named = any(map(names_side, " ".join(found).split()))
            if named or tag in BOILERPLATE_TAGS or tag == "header" and not content:
                side = Side(side, tag == "form" or tag not in BOILERPLATE_TAGS and tag != "header" and not any(map(names_side, " ".join(found).split())))
                sides.append(side)
            if side and (tag in CONTENT_TAGS or article and any(map(names_article, " ".join(found).split()))):
                side.article = True
            content |= article
            count += 1
            stack.append((tag, parent if tag in PARAGRAPHS else count, content, side))
    parts.append(page[at:])
    end_block()
    free_article(blocks, around, sides)
    return [b._replace(boilerplate=in_side_part(side)) for b, side in zip(blocks, around)]


def free_article(blocks: list[Block], around: list[Side | None], sides: list[Side]) -> None:
    """Lift the marks of containers that hold most of the page's running text outside further side parts."""
    total = 0
    for b, side in zip(blocks, around):
        weight = max(0, len(b.text) - b.linked) * (MARKED if b.content else 1)
        total += weight
        if side:
            side.weight += weight
    for side in reversed(sides):  # inner ones first
        if (side.wrapper or side.article) and 2 * side.weight > total:
            side.stands = False
            if side.outer:
                side.outer.weight += side.weight
                side.outer.article |= side.article
        else:
            total -= side.weight


def in_side_part(side: Side | None) -> bool:
    while side and not side.stands:
        side = side.outer
    return side is not None


def names_article(name: str) -> bool:
    """Whether a class, id or role name marks the article, as post-content does and footer-content does not."""
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    marks = sum(part in CONTENT_NAMES for part in parts)
    return marks > 1 or marks == 1 and BOILERPLATE_NAMES.isdisjoint(parts)


def names_side(name: str) -> bool:
    """Whether a class, id or role name calls its element a side part, as site-footer does and has-sidebar does not."""
    parts = NAME_PARTS.findall(name)
    return bool(parts) and parts[-1].lower() in BOILERPLATE_NAMES and not TRAITS.match(name)


def score(block: Block) -> float:
    words = block.text.count(" ") + 1
    value = BIAS + PER_WORD * min(words, MOST_WORDS) + LINKED * min(1.0, block.linked / len(block.text))
    value += SENTENCE * (block.text[-1] in ".!?:;…»”\"")
    return value + (IN_BOILERPLATE if block.boilerplate else IN_CONTENT if block.content else 0.0)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut separates it from the sink.

    A positive score ties a node to the source, a negative one to the sink;
    ``edges`` tie nodes to each other. Flow is pushed along shortest paths.
    """
    n = len(scores)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i, s in enumerate(scores):
        a, b = (source, i) if s > 0 else (i, sink)
        room[a][b], room[b][a] = abs(s), 0.0
    for a, b, capacity in edges:
        room[a][b] = room[b][a] = room[a].get(b, 0.0) + capacity
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(n)]
        ways = {a: list(room[a]) for a in level}  # a way that is full or leads nowhere is not tried again
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                flow = min(room[x][y] for x, y in zip(path, path[1:]))
                for x, y in zip(path, path[1:]):
                    room[x][y] -= flow
                    room[y][x] += flow
                full = next(i for i, (x, y) in enumerate(zip(path, path[1:])) if room[x][y] <= 1e-9)
                del path[full + 1 :]
                continue
            while ways[a] and not (room[a][ways[a][-1]] > 1e-9 and level.get(ways[a][-1]) == level[a] + 1):
                ways[a].pop()
            if ways[a]:
                path.append(ways[a][-1])
            else:
                level[a] = -1
                path.pop()


def cheapest_labels(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """A minimum cut, with most nodes decided beforehand: one whose score exceeds all its edges goes by its score."""
    scores, near = list(scores), [[] for _ in scores]
    for a, b, capacity in edges:
        near[a].append((b, capacity))
        near[b].append((a, capacity))
    tied = [sum(capacity for _, capacity in x) for x in near]
    labels: list[bool | None] = [None] * len(scores)
    waiting = list(range(len(scores)))
    while waiting:
        i = waiting.pop()
        if labels[i] is None and abs(scores[i]) > tied[i] + 1e-9:
            labels[i] = scores[i] > 0
            for j, capacity in near[i]:
                scores[j] += capacity if labels[i] else -capacity
                tied[j] -= capacity
                waiting.append(j)
    unclear = [i for i, label in enumerate(labels) if label is None]
    place = {i: k for k, i in enumerate(unclear)}
    rest = [(place[a], place[b], capacity) for a, b, capacity in edges if a in place and b in place]
    for i, label in zip(unclear, minimum_cut([scores[i] for i in unclear], rest)):
        labels[i] = label
    return labels


def largest_group(blocks: list[Block]) -> list[bool]:
    """The blocks of the container with the most running text outside links and side parts; none if there is no such text."""
    weights = Counter()
    for b in blocks:
        weights[b.parent] += 0 if b.boilerplate else max(0, len(b.text) - b.linked)
    parent, weight = max(weights.items(), key=itemgetter(1), default=(0, 0))
    return [weight > 0 and b.parent == parent and not b.boilerplate for b in blocks]


def main_text(page: str | None) -> str:
    """The page's article: its content blocks joined by spaces, or an empty text.

    If no block wins, as on a page of a few short lines, the largest group of blocks that share a container is taken.
    """
    blocks = blocks_of(page or "")
    scores = [score(b) for b in blocks]
    edges, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if b.parent in last:
            edges.append((last[b.parent], i, SIBLINGS))
        last[b.parent] = i
    labels = cheapest_labels(scores, edges)
    if not any(labels):
        labels = largest_group(blocks)
    return " ".join(b.text for b, keep in zip(blocks, labels) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All rows with the page's main text in ``text_col``, in place of ``html_col`` and of a column of that name.

    A null or empty page has an empty text. Every page is labelled whole.
    """
    ship_library(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts = pa.array([main_text(x.as_py()) for x in b.column(b.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], texts], names=[*b.schema.names[:-1], text_col])

    others = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*others, F.col(html_col).alias("_html"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(run, f"{schema}`{text_col}` string")
