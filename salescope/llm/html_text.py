"""Main text of web pages by minimum-cut labelling of their text blocks.

A page's blocks form a graph.  A classifier's log-odds for main text against boilerplate are the
capacities to the two terminals; neighbouring blocks, and blocks that follow each other in the same
container, are tied by edges that grow with the share of containers they have in common.  The
minimum cut is the cheapest labelling of all blocks together, so a short line in the middle of an
article stays with it.

The classifier adds fixed evidence from containers (an article, a menu, a form ...) to weights of
block features (length, link share, punctuation, tag, depth).  The weights are learned from blocks
whose containers are clear.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|svg|iframe|object|canvas)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>|([^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

# Elements that only style text; every other one ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
SPACED = frozenset("br td th".split())
CONTAINERS = frozenset(
    "article aside blockquote button details dialog div dl fieldset figure footer form header main menu nav ol "
    "section select table textarea ul".split())
# Containers, and words in their class, id or role, that mark text beside the article.
BESIDE = frozenset("aside button dialog fieldset footer form header menu nav select textarea".split())
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert author-box banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus dialog footer form header login masthead "
    "menu modal nav navbar navigation newsletter notice outbrain pagination popup promo promoted recommended "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar "
    "widget".split())
MAIN_WORDS = frozenset("article article-body content entry entry-content main post post-content story".split())

CLEAR = 3.0
HIDDEN = -2
#: An article within a container beside the main text: a comment or teaser, unless the page has no other main text.
NESTED = 2
TIE = 1.5
FEATURES = 1 << 10
TRAINING_PAGES = 5000


class Block(NamedTuple):
    text: str
    path: tuple[int, ...]
    side: int
    features: tuple[str, ...]


def _side(tag: str, attributes: str, outer: int) -> int:
    """Evidence of a container and those around it: 1 main text, -1 beside it, 0 unknown, `NESTED` or `HIDDEN`."""
    if outer == HIDDEN:
        return HIDDEN
    names: set[str] = set()
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            return HIDDEN
        if name in ("class", "id", "role"):
            names |= set(value.split())
    parts = names | {part for name in names for part in re.split(r"[^a-z]+", name)}
    if tag in ("article", "main"):
        return -1 if parts & {"comment", "comments", "reply", "related"} else NESTED if outer in (-1, NESTED) else 1
    if outer < 0 or tag in BESIDE and not (tag == "header" and outer > 0):
        return -1
    # A part such as `form` in `form-2` says little next to a whole name such as `article-body`.
    if parts & BESIDE_WORDS and not names & MAIN_WORDS:
        return -1
    return outer or int(bool(names & MAIN_WORDS))


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, white space made single; invisible elements are left out."""
    found: list[Block] = []
    stack = [("", 0, 0)]
    pieces: list[str] = []
    linked, in_link, tag_now, count = 0, False, "", 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text and stack[-1][2] != HIDDEN:
            words = text.count(" ") + 1
            share = min(4, 4 * linked // max(1, sum(map(len, pieces))))
            found.append(Block(text, tuple(x[1] for x in stack), stack[-1][2], (
                f"words {min(8, words.bit_length())}", f"links {share}", f"end {text[-1] in '.!?:;»”\"'}",
                f"tag {tag_now}", f"depth {min(8, len(stack))}")))
        pieces.clear()
        linked = 0

    for match in TOKEN.finditer(html):
        _, ending, tag, attributes, text = match.groups()
        if text:
            pieces.append(text)
            linked += len(text) * in_link
        elif tag:
            tag = tag.lower()
            if tag == "a":
                in_link = not ending
            if tag in SPACED:
                pieces.append(" ")
            elif tag not in INLINE:
                close()
                tag_now = "" if ending else tag
                if tag in CONTAINERS:
                    if not ending:
                        count += 1
                        stack.append((tag, count, _side(tag, attributes, stack[-1][2])))
                    elif any(x[0] == tag for x in stack):
                        while stack.pop()[0] != tag:
                            pass
    close()
    main = any(b.side == 1 for b in found)
    return _without_wrappers([b._replace(side=-1 if main else 1) if b.side == NESTED else b for b in found])


def _without_wrappers(page: list[Block]) -> list[Block]:
    """Drop the evidence against most of a page's text if nothing speaks for any other text.

    A form or a class such as `has-sidebar` around everything says nothing about the text in it.
    """
    against = [b for b in page if b.side < 0]
    if any(b.side > 0 for b in page) or 2 * sum(len(b.text) for b in against) <= sum(len(b.text) for b in page):
        return page
    return [b._replace(side=0) for b in page]


def ties(page: list[Block]) -> dict[tuple[int, int], float]:
    """Smoothness edges: page neighbours and container neighbours, by the share of common containers."""
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(page):
        for j in {i - 1, last.get(block.path[-1], i - 1)} - {-1}:
            other = page[j].path
            common = sum(a == b for a, b in zip(block.path, other))
            edges[j, i] = TIE * common / max(len(block.path), len(other))
        last[block.path[-1]] = i
    return edges


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels with the least total cost; true for the source side (main text).

    A false label costs max(0, cost), a true one max(0, -cost), and an edge its weight when its
    ends differ.  Blocks whose own cost outweighs all their edges are settled first; the maximum
    flow runs over the rest.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    costs = list(costs)
    label: list[bool | None] = [None] * len(costs)
    queue = deque(range(len(costs)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(costs[i]) >= sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                costs[j] += weight if label[i] else -weight
                near[j].pop(i)
                queue.append(j)
            near[i] = {}
    open_ = [i for i, x in enumerate(label) if x is None]
    if open_:
        reached = _flow(costs, near, open_)
        for i in open_:
            label[i] = i in reached
    return [bool(x) for x in label]


def _flow(excess: list[float], near: list[dict[int, float]], nodes: list[int]) -> set[int]:
    """Nodes on the source side once every shortest path from surplus to demand is full."""
    while True:
        came: dict[int, int | None] = {i: None for i in nodes if excess[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, room in near[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
                    if excess[j] < -1e-9:
                        end = j
                        break
        if end is None:
            return set(came)
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        amount = min(excess[path[-1]], -excess[end], *(near[b][a] for a, b in zip(path, path[1:])))
        excess[path[-1]] -= amount
        excess[end] += amount
        for a, b in zip(path, path[1:]):
            near[b][a] -= amount
            near[a][b] += amount


def _slot(feature: str) -> int:
    return crc32(feature.encode()) % FEATURES


def learn_weights(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> np.ndarray:
    """Log-odds of block features for main text, from the clear blocks of about `training_pages` pages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for html in batch.column("html"):
                for block in blocks(html.as_py()):
                    if block.side:
                        for feature in block.features:
                            total[int(block.side > 0), _slot(feature)] += 1
        side, slot = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"side": side, "slot": slot, "n": total[side, slot]})

    share = training_pages / max(1, pages.count())
    chosen = pages.where("html is not null").where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < share * 1_000_000)
    counts = np.ones((2, FEATURES))
    parts = chosen.select("html").mapInArrow(count, "side long, slot long, n long")
    for row in parts.groupBy("side", "slot").agg(F.sum("n").alias("n")).collect():
        counts[row.side, row.slot] += row.n
    odds = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    return np.clip(odds, -2, 2) / 2


def main_text(html: str | None, weights: np.ndarray) -> str:
    page = blocks(html or "")
    costs = [CLEAR * b.side + sum(weights[_slot(f)] for f in b.features) for b in page]
    return "\n\n".join(b.text for b, keep in zip(page, minimum_cut(costs, ties(page))) if keep)


def extract_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Main text of every page: `page_id, url, text, n_chars`.

    `pages` has `page_id, url, html`; other columns are ignored.  Each block is one paragraph,
    heading or list item with single spaces; blocks are joined by an empty line in page order.  A
    null or empty page, or one without main text, gives an empty text.  Repeated rows stay.  The
    block classifier is fitted on about `training_pages` pages (all, if there are fewer), chosen by a hash.
    """
    weights = learn_weights(pages, training_pages)
    schema = pages.select("page_id", "url").schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, schema.add("text", "string").add("n_chars", "long"))
