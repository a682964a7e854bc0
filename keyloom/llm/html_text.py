"""Main text of web pages by a minimum cut.

A page is split into text blocks.  A linear classifier scores each block by
where it stands and how it reads; the score becomes the capacity of an edge
to one of two terminals, "content" and "boilerplate".  Blocks that follow
each other, and blocks under the same parent, are joined by edges too.  The
minimum cut between the terminals is the labelling that contradicts scores
and neighbours least.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag that the page breaks off in; it is no text.
UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
#: Elements that do not end a text block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("script style template noscript head title textarea select button object iframe svg canvas datalist".split())
#: Elements that hold navigation or other matter around an article.
AROUND = frozenset("nav footer aside form menu dialog".split())
#: Words in a class, id or role that mark such matter.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "complementary contentinfo copyright disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Elements that hold the article itself.
WITHIN = frozenset(["article", "main"])
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Weights of the block classifier; a positive sum speaks for content.
BIAS, IN_ARTICLE, PER_WORD, MOST_WORDS, LINKED, AROUND_WEIGHT, HEADING = -1.5, 4.0, 0.1, 40, -4.0, -60.0, 0.5
#: Weight of a name that marks matter around the article, if none of the article is inside.
NAMED = -12.0
#: Weight of links inside an element made for the article, where they are often part of it.
LINKED_WITHIN = -2.0
#: Capacity below which an edge counts as full.
LEAST_ROOM = 1e-9
#: Cost of labelling two neighbours, or two blocks of one parent, differently.
NEXT_BLOCK, SAME_PARENT = 0.75, 1.0


@dataclass
class Block:
    text: str
    parent: int
    linked: float
    within: bool
    around: bool
    heading: bool
    named: int

    def score(self, outside: float, linked: float) -> float:
        """``outside`` is the share of the article outside the element whose name speaks against the block, ``linked``
        the weight of links."""
        words = min(self.text.count(" ") + 1, MOST_WORDS)
        return (
            BIAS
            + PER_WORD * words
            + IN_ARTICLE * self.within
            + linked * self.linked
            + AROUND_WEIGHT * self.around
            + HEADING * self.heading
            + NAMED * outside
        )


class BlockParser(HTMLParser):
    """Collects the text blocks of a page; unclosed tags do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # tag, number, hidden, within, around, number of the innermost named element
        self.open: list[tuple[str, int, bool, bool, bool, int]] = [("", 0, False, False, False, 0)]
        self.tags: Counter[str] = Counter()
        #: For each named element the named one around it, or 0.
        self.outer: dict[int, int] = {}
        self.parts: list[str] = []
        self.linked = 0
        self.elements = 0

    def end_block(self) -> None:
        if not self.parts:
            return
        raw = "".join(self.parts)
        if text := " ".join(raw.split()):
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] not in INLINE), 0)
            inner = self.open[at]
            heading = re.fullmatch("h[1-6]", inner[0]) is not None
            parent = inner[1] if not (heading or inner[0] in SELF_CLOSING) else self.open[max(0, at - 1)][1]
            self.blocks.append(Block(text, parent, self.linked / len(raw), inner[3], inner[4], heading, inner[5]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag in SELF_CLOSING:
                self.close_element(tag, keep=frozenset(["ul", "ol", "dl", "table", "div", "article", "section"]))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, _, hidden, within, around, named = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        marked = tag in AROUND or (tag == "header" and not within)
        self.elements += 1
        if names and tag not in ("html", "body"):
            found = AROUND_WORDS.intersection(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))
            if found - {"header"} if within else found:  # an article has a header of its own
                self.outer[self.elements], named = named, self.elements
        hidden |= tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        self.open.append((tag, self.elements, hidden, within or tag in WITHIN, around or marked, named))
        self.tags[tag] += 1

    def close_element(self, tag: str, keep: frozenset[str] = frozenset()) -> None:
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.tags.subtract(x[0] for x in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in keep:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            self.linked += len(data) if self.tags["a"] else 0


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it lies on the content side of a minimum cut.

    ``scores`` are capacities to the content terminal (positive) or to the
    other one (negative); ``edges`` are undirected.  Nodes whose own score
    outweighs all their edges are settled first, which leaves the result as
    it is and most pages without a flow to compute.
    """
    scores, near = list(scores), [{} for _ in scores]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    side: list[bool | None] = [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(scores[node]) >= sum(near[node].values()):
            side[node] = scores[node] > 0
            for other, weight in near[node].items():
                scores[other] += weight if side[node] else -weight
                del near[other][node]
                waiting.append(other)
    source, sink = len(scores), len(scores) + 1
    near += [{}, {}]
    for node, known in enumerate(side):
        if known is None:
            near[source][node], near[node][source] = max(scores[node], 0.0), 0.0
            near[node][sink], near[sink][node] = max(-scores[node], 0.0), 0.0
    while True:  # block all shortest paths at once
        level, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for other, room in near[node].items():
                if room > LEAST_ROOM and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if sink not in level:
            return [node in level if known is None else known for node, known in enumerate(side)]
        ways = {node: [x for x in near[node] if level.get(x) == level[node] + 1] for node in level}
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                flow = min(near[a][b] for a, b in pairwise(path))
                for a, b in pairwise(path):
                    near[a][b] -= flow
                    near[b][a] += flow
                del path[next(i for i, (a, b) in enumerate(pairwise(path), 1) if near[a][b] <= LEAST_ROOM) :]
            elif not ways[node]:
                path.pop()
                if path:
                    ways[path[-1]].pop()
            elif near[node][ways[node][-1]] > LEAST_ROOM:
                path.append(ways[node][-1])
            else:
                ways[node].pop()


def shares_outside(blocks: list[Block], outer: dict[int, int]) -> list[float]:
    """For each block the share of the article's unlinked text outside the
    innermost named element that holds the block.  A name on a wrapper of the
    article, such as "has-sidebar", says little.  ``outer`` gives the named
    element around each one."""
    inside = dict.fromkeys(outer, 0.0)
    total = 0.0
    for block in blocks:
        size = (1 - block.linked) * len(block.text) * (block.within and not block.around)
        total += size
        if block.named:
            inside[block.named] += size
    for element in reversed(outer):  # inner elements come after outer ones
        if outer[element]:
            inside[outer[element]] += inside[element]
    return [(1 - inside[block.named] / total if total else 1.0) if block.named else 0.0 for block in blocks]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by empty lines.  On a page
    without an element made for the article, every block may be part of it."""
    parser = BlockParser()
    parser.feed(UNFINISHED_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    blocks, linked = parser.blocks, LINKED_WITHIN
    if not any(block.within and not block.around and block.linked < 1 for block in blocks):
        linked = LINKED
        for block in blocks:
            block.within = True
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    scores = [block.score(outside, linked if block.within else LINKED) for block, outside in zip(blocks, shares_outside(blocks, parser.outer))]
    return "\n\n".join(block.text for block, keep in zip(blocks, minimum_cut(scores, edges)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.  A null or empty
    page, and one without an article, gives an empty text.  A column ``text``
    is replaced; a table without rows gives none."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extract("html"))
