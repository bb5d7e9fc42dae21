"""Blocks of text in HTML: what stands between block elements, and on which path.

The reader follows browsers where markup is broken: a paragraph ends where the next block
begins, unknown end tags are passed over, and an unclosed comment or script runs to the end.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements that only style the text inside a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd
label mark meta link nobr q s samp small source span strike strong sub sup time tt u var wbr
input area base col embed param track""".split())
#: Elements whose content is no markup, and is no text of the page.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that end when one of the same set begins beside them.
SIBLINGS = tuple(frozenset(s.split()) for s in
                 ("li", "dt dd", "tr", "td th", "option", "thead tbody tfoot"))
#: Elements that no end tag of an outer inline element can close.
SCOPES = frozenset("table ul ol dl article main section aside nav header footer body".split())

ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 p dt".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?|"""
                 r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]{0,4000}"|'[^']{0,4000}'|[^>])*+)>?""",
                 re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""",
                   re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)


class Block(NamedTuple):
    """Text of one block, the elements around it, and whether all of it is links."""

    path: str
    text: str
    linked: bool


def _element(tag: str, attributes: str) -> str:
    """An element as a step of a path: its tag, and its class, id and role names.

    The id of a title or paragraph is left out: it is an anchor that says what the text is about.
    """
    names = {n for kind, *values in NAMES.findall(attributes) for v in values
             if tag not in ANCHORS or kind.lower() != "id"
             for n in unescape(v).lower().replace("/", " ").split()} if attributes else ()
    hidden = ["hidden"] if attributes and HIDDEN.search(attributes) else []
    return ".".join([tag, *sorted(names), *hidden])


def read_blocks(html: str | None) -> list[Block]:
    """All blocks with text, in page order; white space in a block becomes single spaces."""
    html = html or ""
    found: list[Block] = []
    stack: list[tuple[str, str]] = []
    text: list[str] = []
    plain, link, place, size = False, False, 0, len(html)

    def close_block() -> None:
        nonlocal plain
        if text:
            if words := " ".join("".join(text).split()):
                found.append(Block("/".join(step for _, step in stack), words, not plain))
            text.clear()
        plain = False

    while place < size:
        tag = TAG.search(html, place)
        data = unescape(html[place:tag.start() if tag else size])
        if data:
            text.append(data)
            plain = plain or not link and not data.isspace()
        if not tag:
            break
        place = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        closing = bool(tag[1])
        if name in RAW and not closing:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, place)
            place = end.end() if end else size
        elif name in INLINE:
            if name == "a":
                link = not closing
            elif name == "br":
                text.append(" ")
        elif closing:
            close_block()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if stack[k][0] in SCOPES and name not in SCOPES:
                    break
        else:
            close_block()
            if stack and stack[-1][0] == "p":
                stack.pop()
            for group in SIBLINGS:
                if name in group:
                    for k in range(len(stack) - 1, -1, -1):
                        if stack[k][0] in group:
                            del stack[k:]
                            break
                        if stack[k][0] in SCOPES:
                            break
            if name != "hr":
                stack.append((name, _element(name, tag[3])))
    close_block()
    return found
