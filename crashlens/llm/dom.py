"""A small page tree and the features of its nodes."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements whose text no reader sees, or that only take input.  All need a closing tag; head and option, which
#: do not, hold nothing to see outside these.
UNSEEN = {"script", "style", "noscript", "template", "title", "svg", "math", "iframe", "object", "canvas",
          "select", "button", "textarea", "datalist", "audio", "video"}
#: Those that may hold others of their kind.
NESTED = {"template", "svg", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var"}
#: An opening tag ends an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}

#: Words in class, id and role that tell what an element is for.
NOISE_WORDS = {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar",
               "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "aside",
               "widget", "related", "recommended", "share", "social", "comment", "comments", "respond", "reply",
               "disqus", "cookie", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup",
               "login", "search", "form", "pagination", "pager", "tags", "copyright", "legal", "complementary",
               "contentinfo"}
TEXT_WORDS = {"article", "content", "main", "post", "entry", "story", "text", "body", "prose", "page"}

_TAGS = ["p", "li", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "table"]
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Node:
    """A block of the page; ``parts`` holds its own text and its child blocks in order."""

    tag: str
    marks: set[str] = field(default_factory=set)
    parts: list[str | Node] = field(default_factory=list)
    link_chars: int = 0

    def children(self) -> Iterator[Node]:
        return (p for p in self.parts if isinstance(p, Node))


class _Builder(HTMLParser):
    """Builds the tree from markup as it comes, closed properly or not."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open = [self.root]
        self.unseen = ""  # the outermost open element of UNSEEN
        self.depth = 0  # how many of its kind are open
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.unseen = ""
        elif self.unseen:
            self.depth += tag == self.unseen and tag in NESTED
        elif tag in UNSEEN:
            self.unseen, self.depth = tag, 1
        elif tag == "a":
            self.links += 1
        elif tag in VOID:
            self.handle_data(" ")
        elif tag not in INLINE and tag not in ("html", "head"):
            ended = ENDS.get(tag, set()) | {"p"}
            if self.open[-1].tag in ended and len(self.open) > 1:
                self.open.pop()
            marks = {w for name, value in attrs if name in ("class", "id", "role") for w in
                     _WORDS.findall((value or "").lower())}
            node = Node(tag, marks)
            self.links = 0
            self.open[-1].parts.append(node)
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.depth -= tag == self.unseen
            if not self.depth:
                self.unseen = ""
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            node = self.open[-1]
            if node.parts and isinstance(node.parts[-1], str):
                node.parts[-1] += data
            else:
                node.parts.append(data)
            if self.links:
                node.link_chars += len(data.strip())


def parse(html: str) -> Node:
    """The tree of a page; broken markup gives the best guess, never an error."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def block_text(part: str) -> str:
    """The text of one block with each run of white space as one space."""
    return " ".join(part.split())


@dataclass
class Measured:
    """A node with the totals of its subtree."""

    node: Node
    parent: int
    chars: int = 0
    links: int = 0
    blocks: int = 0
    stops: int = 0


def walk(root: Node) -> list[Measured]:
    """All nodes, parents first, with their subtree totals."""
    nodes, todo = [], [(root, -1)]
    while todo:
        node, parent = todo.pop()
        own = [p for p in node.parts if isinstance(p, str) and not p.isspace()]
        chars = sum(map(len, own))
        stops = sum(p.count(".") + p.count(",") for p in own)
        nodes.append(Measured(node, parent, chars, node.link_chars, 1, stops))
        todo += [(child, len(nodes) - 1) for child in reversed(list(node.children()))]
    for m in reversed(nodes[1:]):
        up = nodes[m.parent]
        up.chars, up.links, up.blocks, up.stops = (
            up.chars + m.chars, up.links + m.links, up.blocks + m.blocks, up.stops + m.stops)
    return nodes


def features(nodes: list[Measured]) -> list[list[float]]:
    """For each node: its tag, marks, subtree density, depth and how it compares with its siblings."""
    total = max(1, nodes[0].chars)
    siblings: dict[int, list[int]] = {}
    for i, m in enumerate(nodes[1:], 1):
        siblings.setdefault(m.parent, []).append(i)
    place = {i: (n, len(group)) for group in siblings.values() for n, i in enumerate(group)}
    rows, depth, noisy, texty = [], [0], [0], [0]
    for i, m in enumerate(nodes):
        node, up = m.node, max(m.parent, 0)
        noise = len(node.marks & NOISE_WORDS) + (node.tag in NOISE_WORDS)
        text = len(node.marks & TEXT_WORDS) + (node.tag in TEXT_WORDS)
        if i:
            depth.append(depth[up] + 1)
            noisy.append(noisy[up] + noise)
            texty.append(texty[up] + text)
        at, beside = place.get(i, (0, 1))
        rows.append([
            *(float(node.tag == t) for t in _TAGS),
            float(node.tag in _HEADINGS),
            float(noise), float(text), float(noisy[i]), float(texty[i]),
            float(depth[i]),
            math.log1p(m.chars), m.chars / total, m.chars / max(1, nodes[up].chars),
            m.links / max(1, m.chars), m.chars / m.blocks, m.stops / max(1, m.chars),
            float(beside), at / beside,
        ])
    return rows
