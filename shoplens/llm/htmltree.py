"""A tolerant reader of HTML that keeps what text extraction needs: a tree of blocks and their text.

Inline markup such as links or bold type joins the text around it. Scripts, styles, form controls and other elements
without readable text are dropped. Missing end tags and stray ones do no harm.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Start tags that end an open paragraph are all blocks; these also end an open element of their own kind.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset("ul ol menu dl table".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"  # closed in itself, so nothing after it belongs to it
    r"|<(script|style|noscript|template|title|textarea|select|button|iframe|object|svg|math|canvas|audio|video)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_PART = re.compile(r"""\bdata-part\s*=\s*["']?(\w+)""")


@dataclass(slots=True)
class Node:
    """A block element, or (tag ``#text``) a run of text directly inside one."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    part: str = ""
    text: str = ""
    linked: int = 0


def parse(page: str) -> list[Node]:
    """Nodes in page order, parents before children; the first one stands for the page."""
    nodes = [Node("#page", -1)]
    open_nodes, parts, links, linked, at = [0], [], 0, 0, 0

    def close_text() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            nodes.append(Node("#text", open_nodes[-1], text=text, linked=min(linked, len(text))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        between = page[at:token.start()]
        at = token.end()
        if between:
            parts.append(between)
            linked += len(between) if links else 0
        tag = (token[3] or token[6] or "").lower()
        if tag not in BLOCKS:
            if tag == "a":
                links = 0 if (token[2] or token[5]) else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close_text()
        links = 0
        if token[2] or token[5]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if nodes[open_nodes[depth]].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        if nodes[open_nodes[-1]].tag == "p":
            open_nodes.pop()
        for depth in range(len(open_nodes) - 1, 0, -1):
            above = nodes[open_nodes[depth]].tag
            if above in _CLOSES.get(tag, ()):
                del open_nodes[depth:]
                break
            if above in _SCOPES:
                break
        if tag == "hr":
            continue
        attributes = token[4] or token[7] or ""
        node = Node(tag, open_nodes[-1])
        if attributes:
            node.names = _WORDS.findall(" ".join("".join(m) for m in _NAMES.findall(attributes)).lower())
            found = _PART.search(attributes)
            node.part = found[1] if found else ""
        nodes.append(node)
        open_nodes.append(len(nodes) - 1)
    parts.append(page[at:])
    close_text()
    return nodes
