"""The main text of web pages by a graphical model over the element tree.

Every block element is either main text or not.  Its tag, class names and text
speak for one or the other, and so does its parent: what stands inside an
article is usually part of it.  The model is a tree-shaped conditional random
field.  Sum-product messages travel from the leaves up and from the root down,
which gives the exact probability of each element in time proportional to the
size of the page.  Weights are learned from labelled pages by gradient ascent on
their likelihood.

Text outside of all elements belongs to the root, so plain text is a page like any
other.  Missing and empty pages, and those without main text, give an empty text.
Repeated pages are read one by one; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from math import exp, log1p

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.llm.labelled_pages import PAGES
from stratus.llm.page_tree import Node, read_page

# Words in class names, ids and roles, by what they usually say about an element.
HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager",
    "header": "header masthead banner topbar logo",
    "footer": "footer copyright legal colophon",
    "sidebar": "sidebar aside widget related recommended popular trending complementary",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe paywall gdpr overlay",
    "comments": "comment comments disqus reply replies respond discussion",
    "share": "share sharing social follow",
    "form": "form search login signup survey",
    "main": "article content main post entry story text",
}
_HINT_OF = {word: name for name, words in HINTS.items() for word in words.split()}
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
Pair = tuple[float, float]


def features(node: Node) -> list[str]:
    """What can be seen of one element by itself."""
    names = " ".join(node.attributes.get(k, "") for k in ("class", "id", "role"))
    found = {f"hint:{_HINT_OF[w]}" for w in map(str.lower, _WORD.findall(names)) if w in _HINT_OF}
    size = "none" if not node.chars else "short" if node.chars < 30 else "medium" if node.chars < 120 else "long"
    found.update(("any", f"tag:{node.tag}", f"size:{size}"))
    if node.sentence:
        found.add("sentence")
    if 2 * node.link_chars > node.chars:
        found.add("links")
    return sorted(found)


def page_features(nodes: list[Node]) -> list[list[str]]:
    """The features of all elements of a page.

    A page whose text stands in no element that is named for the main text may
    be main text as a whole, which the root and the body then show.
    """
    seen = [features(n) for n in nodes]
    filled = [n.chars > 0 for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        filled[nodes[i].parent] |= filled[i]
    outer = [i for i, n in enumerate(nodes) if n.tag in ("html", "body")]
    if not any(filled[i] and nodes[i].tag != "body" and _names_main_text(found) for i, found in enumerate(seen)):
        for i in outer:
            seen[i] = ["bare"]
    return seen


def _names_main_text(found: list[str]) -> bool:
    hints = [f for f in found if f.startswith("hint:")]
    return hints == ["hint:main"] or not hints and ("tag:article" in found or "tag:main" in found)


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


@dataclass
class PageModel:
    """Log-potentials: weights of features for main text, and of (parent, child) label pairs."""

    weights: dict[str, float]
    pairs: list[list[float]]

    def marginals(self, nodes: list[Node], seen: list[list[str]] | None = None) -> tuple[list[float], list[list[float]]]:
        """P(main text) of each node, and the expected number of each (parent, child) label pair."""
        seen = seen or page_features(nodes)
        pairs = self.pairs
        below = [[0.0, sum(self.weights.get(f, 0.0) for f in found)] for found in seen]
        up: list[Pair] = [(0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            off, on = below[i]
            up[i] = _log_sum(pairs[0][0] + off, pairs[0][1] + on), _log_sum(pairs[1][0] + off, pairs[1][1] + on)
            parent = below[nodes[i].parent]
            parent[0] += up[i][0]
            parent[1] += up[i][1]
        belief, expected = [tuple(b) for b in below], [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(nodes)):
            parent = belief[nodes[i].parent]
            rest = parent[0] - up[i][0], parent[1] - up[i][1]  # the parent without what this child told it
            off, on = below[i]
            joint = [[rest[p] + pairs[p][0] + off, rest[p] + pairs[p][1] + on] for p in (0, 1)]
            belief[i] = _log_sum(joint[0][0], joint[1][0]), _log_sum(joint[0][1], joint[1][1])
            total = _log_sum(*belief[i])
            for p in (0, 1):
                for c in (0, 1):
                    expected[p][c] += exp(joint[p][c] - total)
        return [exp(on - _log_sum(off, on)) for off, on in belief], expected


def marked_labels(nodes: list[Node]) -> list[int]:
    """1 for the elements of a labelled page that are main text, else 0."""
    whole = int(not any("data-main" in n.attributes for n in nodes))
    labels: list[int] = []
    for node in nodes:
        inherited = labels[node.parent] if node.parent >= 0 else whole
        labels.append(1 if "data-main" in node.attributes else 0 if "data-other" in node.attributes else inherited)
    return labels


def train(pages: Iterable[str] = PAGES, steps: int = 800, rate: float = 0.5, decay: float = 0.002) -> PageModel:
    """Fit the model to pages whose main text is marked (see ``labelled_pages``)."""
    known = []
    for html in pages:
        nodes = read_page(html).nodes
        known.append((nodes, page_features(nodes), marked_labels(nodes)))
    model = PageModel(defaultdict(float), [[0.0, 0.0], [0.0, 0.0]])
    for _ in range(steps):
        slope: dict[str, float] = defaultdict(float)
        pair_slope = [[0.0, 0.0], [0.0, 0.0]]
        for nodes, seen, labels in known:
            marginals, expected = model.marginals(nodes, seen)
            for found, label, p in zip(seen, labels, marginals):
                for f in found:
                    slope[f] += label - p
            for node, label in zip(nodes[1:], labels[1:]):
                pair_slope[labels[node.parent]][label] += 1
            for p in (0, 1):
                for c in (0, 1):
                    pair_slope[p][c] -= expected[p][c]
        for f, g in slope.items():
            model.weights[f] += rate * (g / len(known) - decay * model.weights[f])
        for p in (0, 1):
            for c in (0, 1):
                model.pairs[p][c] += rate * (pair_slope[p][c] / len(known) - decay * model.pairs[p][c])
    return PageModel(dict(model.weights), model.pairs)


def main_text(html: str | None, model: PageModel, threshold: float = 0.5) -> str:
    """Main-text blocks in page order, separated by an empty line."""
    page = read_page(html)
    marginals, _ = model.marginals(page.nodes)
    return "\n\n".join(text for node, text in page.blocks if marginals[node] >= threshold)


def main_text_column(html: Column, model: PageModel) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, model))

    return extract(html)
