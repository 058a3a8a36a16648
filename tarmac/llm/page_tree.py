"""Reading HTML into a tree of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements whose text is never shown as part of the page.
UNSEEN = frozenset("script style template head title noscript svg iframe object audio video canvas annotation annotation-xml".split())
# Elements that leave an open head open; any other one begins the body.
HEAD_PARTS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Elements that run along with the text around them, formulas included.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp
    small span strike strong sub sup time tt u var
    math merror mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr
    munder munderover semantics""".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open element of the listed kinds, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
HOLDERS = frozenset("ul ol dl table body html".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Node:
    """An element, or a text block when ``tag`` is ``#text``."""

    tag: str
    parent: int
    traits: tuple[str, ...] = ()
    mark: str | None = None
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        """The block's text with every run of white space as one space."""
        return " ".join("".join(self.pieces).split())


class PageTree(HTMLParser):
    """Nodes of a page in page order, parents before their children; the first is the root.

    Text that inline elements hold belongs to the block around them.  ``mark``
    carries the attribute ``data-main`` of labelled pages.
    """

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1)]
        self._open = [0]
        self._block: Node | None = None
        # The element that hides the present text, and what was opened inside it.
        self._unseen: list[str] = []
        # How many elements of each kind are open outside of it.
        self._opened: Counter[str] = Counter()
        self.feed(html or "")
        self.close()

    def _end_head(self) -> None:
        """End a head whose end tag was left out."""
        while self._unseen and self._unseen[-1] == "head":
            self._unseen.pop()

    def _close_from(self, depth: int) -> None:
        """End the open block elements from ``depth`` inwards."""
        self._opened.subtract(self.nodes[at].tag for at in self._open[depth:])
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self._end_head()
        if tag == "br":
            self.handle_data(" ")
        elif self._unseen or tag in UNSEEN:
            if tag not in VOID:
                self._unseen.append(tag)
        elif tag in INLINE:
            self._opened[tag] += 1
        else:
            self._block = None
            if tag in VOID:
                return
            self._end_implied(tag)
            values = dict(attrs)
            names = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
            traits = tuple(sorted({part.lower() for part in _NAME_PART.findall(names)}))
            self.nodes.append(Node(tag, self._open[-1], traits, values.get("data-main")))
            self._open.append(len(self.nodes) - 1)
            self._opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self._end_head()
        if tag not in UNSEEN and not self._unseen:
            self.handle_starttag(tag, attrs)

    def _end_implied(self, tag: str) -> None:
        if self.nodes[self._open[-1]].tag == "p":
            self._close_from(len(self._open) - 1)
        ended = ENDS.get(tag, ())
        if not any(self._opened[kind] for kind in ended):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self.nodes[self._open[depth]].tag
            if open_tag in ended:
                self._close_from(depth)
            elif open_tag in HOLDERS:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
            return
        if not self._opened[tag]:
            return
        # The end of an element around it also ends an unseen element that was left open.
        self._unseen.clear()
        if tag in INLINE:
            self._opened[tag] -= 1
            return
        self._block = None
        depth = len(self._open) - 1
        while self.nodes[self._open[depth]].tag != tag:
            depth -= 1
        self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self._unseen:
            return
        if self._block is None:
            if data.isspace():
                return
            self._block = Node("#text", self._open[-1])
            self.nodes.append(self._block)
        self._block.pieces.append(data)
        if self._opened["a"]:
            self._block.linked += len(data)
