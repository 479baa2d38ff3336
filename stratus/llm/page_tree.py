"""The block elements of an HTML page as a tree, with the text that each holds."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

_START = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
_QUOTE_OR_END = re.compile("[>\"']")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# Elements whose content is no text of the page: raw text up to the end tag, or further elements.
RAW = frozenset("script style title noscript iframe textarea".split())
FOREIGN = frozenset(("svg", "math"))
NESTED = FOREIGN | {"template", "object", "select"}
UNREAD = RAW | NESTED
_NESTED_START = re.compile(rf"<(?:{'|'.join(sorted(NESTED))})\b", re.IGNORECASE)
# Unread elements and parts of drawings and formulas that hold HTML; anywhere else in those, some start tags end them.
_HOLDS_HTML = (NESTED - FOREIGN) | frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
_LEAVES_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
# A start tag that ends an open element of these kinds, up to the nearest element that holds such a list.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
_HOLDERS = frozenset("ul ol menu dl table select body html".split())


@dataclass
class Node:
    tag: str
    parent: int
    attributes: dict[str, str]
    chars: int = 0
    link_chars: int = 0
    sentence: bool = False


class Tag(NamedTuple):
    start: int
    end: int
    name: str = ""  # empty for comments and declarations
    ends: bool = False
    attributes: str = ""


@dataclass
class Page:
    """Nodes in page order (parents first) and blocks of text as (node, text)."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, {})])
    blocks: list[tuple[int, str]] = field(default_factory=list)


class Markup:
    """The tags and comments of a page, found in time proportional to its length however broken they are."""

    def __init__(self, html: str):
        self.html = html
        self.last = html.rfind(">")
        self.ends: dict[int, int] = {}  # by position of an opening quote: where the tag around it ends, or -1

    def _tag_end(self, at: int) -> int:
        """Behind the first ``>`` outside of quotes, or behind the very first one if quotes are left open."""
        html, quotes, end, look = self.html, [], -1, at
        while stop := _QUOTE_OR_END.search(html, look):
            opened = stop.start()
            if stop[0] == ">":
                end = stop.end()
                break
            if opened in self.ends:
                end = self.ends[opened]
                break
            quotes.append(opened)
            look = html.find(stop[0], opened + 1) + 1
            if not look:
                break
        self.ends.update(dict.fromkeys(quotes, end))
        return end if end >= 0 else html.find(">", at) + 1

    def next(self, at: int) -> Tag | None:
        """The first tag or comment from a position on."""
        while start := _START.search(self.html, at):
            at = start.end()
            if start[0] == "<!--":
                end = self.html.find("-->", at)
                return Tag(start.start(), end + 3 if end >= 0 else len(self.html))
            if at <= self.last:
                if not start[2]:
                    return Tag(start.start(), self.html.index(">", at) + 1)
                end = self._tag_end(at)
                return Tag(start.start(), end, start[2].lower(), bool(start[1]), self.html[at:end - 1])
        return None


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(source)}


def _raw_end(html: str, tag: str, at: int) -> int:
    over = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
    return over.end() if over else len(html)


def _unread_parts(markup: Markup) -> dict[int, int]:
    """Where to read on after an unread element, by the position behind its start tag.

    As in browsers, a drawing or formula may close itself and ends where HTML
    goes on.  Other elements that are never closed are missing here, since what
    follows them is still shown; only an open template hides the rest.
    """
    html, parts = markup.html, {}
    inside: list[tuple[str, int]] = []  # open unread elements, and all that is open in drawings and formulas
    held, around, at = Counter(), Counter(), 0

    def leave(end: int) -> str:
        tag, start = inside.pop()
        held[tag] -= 1
        parts[start] = end
        return tag

    while token := markup.next(at):
        at, tag, ends = token.end, token.name, token.ends
        foreign = bool(inside) and inside[-1][0] not in _HOLDS_HTML
        if not tag:
            continue
        if foreign and (around[tag] and not held[tag] if ends else tag in _LEAVES_FOREIGN):
            while inside and inside[-1][0] not in _HOLDS_HTML:
                leave(token.start)
            foreign = False
        if ends:
            if held[tag]:
                while leave(at) != tag:
                    pass
            elif around[tag]:
                around[tag] -= 1
        elif (foreign or tag in FOREIGN) and html[at - 2] == "/":
            parts[at] = at
        elif foreign or tag in NESTED:
            inside.append((tag, at))
            held[tag] += 1
        elif tag in RAW:
            end = _raw_end(html, tag, at)
            parts[at], at = end, end
        elif tag not in EMPTY:
            around[tag] += 1
    parts.update((start, len(html)) for tag, start in inside if tag == "template")
    return parts


def read_page(html: str | None) -> Page:
    """Parse a page; missing end tags are implied and stray ones ignored."""
    page, html = Page(), html or ""
    markup = Markup(html)
    open_nodes, text, links, at = [0], [], 0, 0
    depths: dict[str, list[int]] = defaultdict(list)  # where in open_nodes each kind of element stands
    holders = [0]
    linked = 0
    unread = _unread_parts(markup) if _NESTED_START.search(html) else {}

    def finish_block() -> None:
        nonlocal text, linked
        joined = " ".join("".join(text).split())
        if joined:
            node = page.nodes[open_nodes[-1]]
            node.chars += len(joined)
            node.link_chars += min(linked, len(joined))
            node.sentence |= joined[-1] in ".!?:;\"'”»…)" and len(joined) > 20
            page.blocks.append((open_nodes[-1], joined))
        text, linked = [], 0

    def open_node(tag: str, attributes: str) -> None:
        page.nodes.append(Node(tag, open_nodes[-1], _attributes(attributes)))
        depths[tag].append(len(open_nodes))
        if tag in _HOLDERS:
            holders.append(len(open_nodes))
        open_nodes.append(len(page.nodes) - 1)

    def close(kinds: tuple[str, ...], above: int) -> None:
        """Close the innermost element of these kinds, and all in it, if it stands deeper than ``above``."""
        depth = max((depths[kind][-1] for kind in kinds if depths[kind]), default=0)
        while above < depth < len(open_nodes):
            tag = page.nodes[open_nodes.pop()].tag
            depths[tag].pop()
            if tag in _HOLDERS:
                holders.pop()

    while at < len(html):
        token = markup.next(at)
        piece = unescape(html[at:token.start if token else len(html)])
        text.append(piece)
        linked += len(piece) if links else 0
        if not token:
            break
        at, tag, ends = token.end, token.name, token.ends
        if not tag:
            continue
        if tag in UNREAD and not ends:
            at = unread.get(at, at if tag in NESTED else _raw_end(html, tag, at))
        elif tag == "a":
            links = 0 if ends else 1
        elif tag in BLOCKS:
            finish_block()
            links = 0
            if ends:
                close((tag,), 0)
            elif tag != "html":
                close(("p",), holders[-1])
                close(_ENDS.get(tag, ()), holders[-1])
                open_node(tag, token.attributes)
        elif tag in EMPTY:
            text.append(" ")
    finish_block()
    return page
