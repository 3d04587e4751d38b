"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read as a row of text blocks. Each block gets two costs from what it
looks like: one for calling it content and one for calling it boilerplate.
They are the capacities of its edges to the two terminals of a flow network.
Blocks that follow each other are joined by edges that are stronger the closer
they stand in the document tree, so that neighbours tend to get the same label.
The maximum flow finds the labels with the lowest total cost. Since the blocks
form a row, one walk along it carries the whole flow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that stand inside a line of text; every other element begins a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas audio video select option "
                   "textarea button".split())
#: Elements that can stand in the head; any other, or text, ends a head that was not closed.
HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new element of the same kind ends.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that end an open paragraph when they begin.
SECTIONS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main menu nav ol p pre section table ul".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
CONTENT = frozenset("article main".split())
#: Words in class, id or role that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice outbrain pagination popup "
    "promo promoted promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription taboola toolbar widget".split())
NAME_WORD = re.compile("[a-z]+")
CERTAIN = 50.0


@dataclass
class Node:
    tag: str
    parent: Node | None
    depth: int
    hidden: bool = False
    #: The nearest element, this one included, that looks like boilerplate.
    mark: Node | None = None
    #: How many elements around this one, itself included, look like boilerplate.
    marks: int = 0
    #: The outermost article or main element around this one, or itself.
    article: Node | None = None


@dataclass
class Block:
    node: Node
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class PageReader(HTMLParser):
    """Cuts a page into blocks and notes for each where it stands in the tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.node = Node("", None, 0)
        self.open = Counter()
        self.links = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers read ``<![...>`` as a comment, whatever it holds."""
        return self.parse_bogus_comment(i, report)

    def leave(self) -> None:
        """Ends the innermost open element."""
        self.open[self.node.tag] -= 1
        self.node = self.node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.node.tag == "head" and tag not in HEAD:
            self.leave()
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            self.links += tag == "a"
            return
        self.fresh = True
        if tag in VOID:
            return
        ends = SELF_ENDING.get(tag, set()) | ({"p"} if tag in SECTIONS else set())
        if self.node.tag in ends:
            self.leave()
        up = self.node
        names = {w for key, value in attrs if key in ("class", "id", "role") and value for w in NAME_WORD.findall(value.lower())}
        page_header = tag == "header" and up.article is None
        self.node = node = Node(tag, up, up.depth + 1, up.hidden or tag in HIDDEN, up.mark, up.marks, up.article)
        self.open[tag] += 1
        if tag in BOILERPLATE or page_header or names & BOILERPLATE_NAMES and tag not in ("html", "body", "article", "main"):
            node.mark, node.marks = node, up.marks + 1
        if tag in CONTENT and up.article is None:
            node.article = node

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.fresh = True
        if self.open[tag]:
            while self.node.tag != tag:
                self.leave()
            self.leave()
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.node.tag == "head" and not data.isspace():
            self.leave()
        if self.node.hidden:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append(Block(self.node))
            self.fresh = False
        if self.blocks:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data) if self.links else 0


def outward(node: Node) -> Iterator[Node]:
    """The elements around ``node``, itself included, that look like boilerplate."""
    mark = node.mark
    while mark is not None:
        yield mark
        mark = mark.parent.mark


def page_wrappers(found: list[tuple[Block, str]]) -> set[int]:
    """Identities of the elements that look like boilerplate but wrap the page's
    main text, such as a form around the whole page or a frame named after its sidebar.

    The main text is the main element, or else the longest of the articles in the
    fewest such elements, if it is longer than the text that stands in fewer. A
    page that has neither, and all of its text in such elements, is wrapped by the
    form or named element that holds most of it.
    """
    articles: dict[int, tuple[Node, int]] = {}
    for block, text in found:
        if (top := block.node.article) is not None:
            articles[id(top)] = top, articles.get(id(top), (top, 0))[1] + len(text)
    if articles:
        node, size = min(articles.values(), key=lambda a: (a[0].tag != "main", a[0].marks, -a[1]))
        outside = sum(max(0, len(text) - b.linked) for b, text in found if b.node.marks < node.marks)
        if node.tag == "main" or size > outside:
            return {id(m) for m in outward(node)}
    # text by the innermost such element, then by all that hold it
    own: dict[int | None, int] = Counter()
    marks: dict[int, Node] = {}
    for block, text in found:
        own[id(block.node.mark) if block.node.mark else None] += max(0, len(text) - block.linked)
        for mark in outward(block.node):
            if id(mark) in marks:
                break
            marks[id(mark)] = mark
    sizes, inner = Counter(own), {}
    for mark in sorted(marks.values(), key=lambda m: -m.marks):
        around = mark.parent.mark
        inner.setdefault(id(around) if around else None, []).append(mark)
        if around:
            sizes[id(around)] += sizes[id(mark)]
    wrappers: set[int] = set()
    outermost: list[tuple[int, int, Node]] = []
    plain, opened = own[None], inner.get(None, [])
    while not plain:
        for mark in opened:
            heappush(outermost, (-sizes[id(mark)], id(mark), mark))
        if not outermost:
            break
        size, _, node = heappop(outermost)
        if not size or node.tag in BOILERPLATE - {"form"} or node.tag == "header":
            break
        wrappers.add(id(node))
        plain, opened = own[id(node)], inner.get(id(node), [])
    return wrappers


class Costs:
    """What it costs to call a block boilerplate, and to call it content."""

    def __init__(self, wrappers: set[int]):
        self.wrappers = wrappers
        self.known: dict[int, bool] = {}

    def in_boilerplate(self, node: Node) -> bool:
        """Whether an element that is no wrapper marks ``node`` as boilerplate."""
        passed, found = [], False
        for mark in outward(node):
            if id(mark) in self.known:
                found = self.known[id(mark)]
                break
            passed.append(id(mark))
            if id(mark) not in self.wrappers:
                found = True
                break
        self.known.update(dict.fromkeys(passed, found))
        return found

    def of(self, block: Block, text: str) -> tuple[float, float]:
        if self.in_boilerplate(block.node):
            return 0.0, CERTAIN
        if block.node.article is not None:
            return CERTAIN / 2, 0.0
        words = text.count(" ") + 1
        linked = min(1.0, block.linked / max(1, len(text)))
        heading = block.node.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        as_boilerplate = min(6.0, words / 8) * (1 - linked) + 2.0 * (block.node.tag == "p") + 1.5 * heading
        as_content = 2.0 + 5.0 * linked + 1.0 * (block.node.tag in ("li", "td"))
        return as_boilerplate, as_content


def closeness(a: Node, b: Node) -> float:
    """Strength of the edge between neighbouring blocks: halved for each step
    between them in the tree. Beyond 60 steps nothing is left of it."""
    steps = 0
    while a is not b and steps < 60:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return 4.0 / 2 ** max(0, steps - 2)


def source_side(source: list[float], sink: list[float], edges: list[float]) -> list[bool]:
    """Which nodes of a row stay with the source in a minimum cut. ``edges`` holds the
    capacities between each node and the next.

    The flow that a node gets from the source and cannot pass to the sink goes on to
    the next node, as far as their edge allows; a node that can take more asks for it
    in the same way. What is left at a node then tells its side, or else its neighbour does.
    """
    left, passed = [], 0.0
    for given, taken, edge in zip(source, sink, [*edges, 0.0]):
        left.append(given - taken + passed)
        passed = max(-edge, min(edge, left[-1]))
    sides, later = [], False
    for rest, edge in zip(reversed(left), reversed([*edges, 0.0])):
        later = rest > edge + 1e-9 or later and rest > 1e-9 - edge
        sides.append(later)
    return sides[::-1]


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    if not html:
        return ""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    found = [(b, text) for b in reader.blocks if (text := b.text())]
    if not found:
        return ""
    costs = Costs(page_wrappers(found))
    source, sink = zip(*(costs.of(b, text) for b, text in found))
    kept = source_side(source, sink, [closeness(a.node, b.node) for (a, _), (b, _) in zip(found, found[1:])])
    return "\n".join(text for (_, text), keep in zip(found, kept) if keep)


def extract_text(html: str = "html") -> Column:
    """The main text of a column of pages. Null and empty pages give empty text."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(F.col(html))
