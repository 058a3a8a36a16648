"""Main text of web pages, by message passing over the page's tree.

Every node of a page is in one of four states: around the article, a wrapper
that holds the article and more, an article with foreign parts inside, or main
text throughout.  A node's own signs (element,
names, and for text its length, links and punctuation) speak for a state, and
a table of parent-child potentials says how states follow each other down the
tree.  One pass of messages from the leaves to the root and one back give each
text block the probability, given the whole page, that it is main text.

Signs and potentials are counted on labelled pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.page_examples import example_pages
from tarmac.llm.page_tree import Node, PageTree
from tarmac.llm.words import text_slices

AROUND, WRAPPER, ARTICLE, MAIN = range(4)
STATES = (AROUND, WRAPPER, ARTICLE, MAIN)
# A page is, holds or wraps an article.
_PAGE = (0.0, 0.3, 0.2, 0.5)
_SMOOTHING = 0.5
# Neighbours resemble each other; what an element holds weighs no more than this many parts.
_VOICES = 6
# Inside an article or a menu nothing changes state; small values keep odd pages possible.
_RARE = 1e-4

_TEXT_SCHEMA = "page_id long, url string, text string"


def signs_of(node: Node, parent: Node) -> list[str]:
    """What speaks for a node's state."""
    if node.tag != "#text":
        return [f"tag {node.tag}", *(f"name {t}" for t in node.traits)]
    text = "".join(node.pieces)
    size = len(text)
    return [f"length {min(9, size.bit_length())}", f"links {min(3, 4 * node.linked // max(1, size))}",
            f"ends {text.rstrip()[-1:] in '.!?'}", f"in {parent.tag}"]


def states_of(nodes: list[Node]) -> list[int]:
    """States of a labelled page's nodes; text follows the nearest mark above it."""
    marks = [False] * len(nodes)
    kinds: list[set[bool]] = [set() for _ in nodes]
    for i, node in enumerate(nodes[1:], 1):
        marks[i] = node.mark == "yes" if node.mark else marks[node.parent]
        if node.tag == "#text":
            kinds[i].add(marks[i])
    for i in range(len(nodes) - 1, 0, -1):
        kinds[nodes[i].parent] |= kinds[i]
    return [(ARTICLE if m else WRAPPER) if len(k) == 2 else MAIN if True in k or (not k and m) else AROUND
            for k, m in zip(kinds, marks)]


def _scaled(values: list[float]) -> list[float]:
    whole = sum(values)
    return [v / whole for v in values]


class PageModel:
    """Potentials of a page's tree, counted on labelled pages."""

    def __init__(self, labelled: Iterable[str]) -> None:
        seen = [Counter() for _ in STATES]
        total = {"#text": [0] * len(STATES), "element": [0] * len(STATES)}
        steps = [[_RARE] * len(STATES) for _ in STATES]
        for html in labelled:
            nodes = PageTree(html).nodes
            states = states_of(nodes)
            for node, state in zip(nodes[1:], states[1:]):
                seen[state].update(signs_of(node, nodes[node.parent]))
                total["#text" if node.tag == "#text" else "element"][state] += 1
                steps[states[node.parent]][state] += 1
        self.steps = [[n / sum(row) for n in row] for row in steps]
        self.columns = list(zip(*self.steps))
        self.signs: dict[str, tuple[float, ...]] = {}
        for sign in set().union(*seen):
            text = sign.split()[0] in ("length", "links", "ends", "in")
            of = total["#text" if text else "element"]
            self.signs[sign] = tuple((seen[s][sign] + _SMOOTHING) / (of[s] + 2 * _SMOOTHING) for s in STATES)

    def _evidence(self, node: Node, parent: Node) -> list[float]:
        found = [1.0] * len(STATES)
        for sign in signs_of(node, parent):
            if sign in self.signs:
                found = _scaled([f * s for f, s in zip(found, self.signs[sign])])
        if node.tag == "#text":
            found[WRAPPER] = found[ARTICLE] = 0.0
        return _scaled(found)

    def main_probability(self, nodes: list[Node]) -> list[float]:
        """Probability of being main text for each node, by sum-product over the tree."""
        belief = [list(_PAGE)] + [self._evidence(n, nodes[n.parent]) for n in nodes[1:]]
        message = [[1.0] * len(STATES) for _ in nodes]
        parts = Counter(n.parent for n in nodes)
        for i in range(len(nodes) - 1, 0, -1):
            own, parent = belief[i], belief[nodes[i].parent]
            voice = min(1.0, _VOICES / parts[nodes[i].parent])
            message[i] = up = [sum(map(mul, row, own)) ** voice for row in self.steps]
            parent[:] = _scaled([p * u for p, u in zip(parent, up)])
        for i in range(1, len(nodes)):
            rest = [p / u for p, u in zip(belief[nodes[i].parent], message[i])]
            belief[i] = _scaled([own * sum(map(mul, column, rest)) for own, column in zip(belief[i], self.columns)])
        return [b[MAIN] for b in belief]

    def main_text(self, html: str | None) -> str:
        """Main text blocks in page order, one per line."""
        nodes = PageTree(html).nodes
        chance = self.main_probability(nodes)
        return "\n".join(t for n, c in zip(nodes, chance) if n.tag == "#text" and c >= 0.5 and (t := n.text()))


def extract_main_text(pages: DataFrame, labelled: Iterable[str] | None = None) -> DataFrame:
    """Main text of every page of ``pages``.

    Reads ``page_id``, ``url`` and ``html``.  ``labelled`` are pages to learn
    from, marked with ``data-main``; by default those of ``page_examples``.
    Returns ``page_id``, ``url`` and ``text``, one row per row of ``pages``;
    text is empty for a missing, empty or text-free page.  Character
    references are decoded.  An empty table gives an empty result.
    """
    model = pages.sparkSession.sparkContext.broadcast(PageModel(labelled or example_pages()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "html"):
                texts = [model.value.main_text(h) for h in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("page_id").cast(pa.int64()), rows.column("url"), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, _TEXT_SCHEMA)
