"""HTML pages cut into blocks of text, each with the path of tags above it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# A "<" outside quotes ends a tag that was never closed, so broken pages aren't read over and over.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>"
    r"|<[!?][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
_SPACE = re.compile(r"\s+")

# Tags that run within a block; all others end it.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these closes an open one of the same kind.
_SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = [tag]
    for match in _NAMED.finditer(attributes) if attributes else ():
        value = match[2] or match[3] or match[4] or ""
        found += [f".{w.lower()}" for w in _WORDS.findall(value)]
    return tuple(found)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. Scripts, styles, comments and controls are left out,
    character references are decoded and white space is one space. `linked` is the share of
    characters inside links."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = total = 0
    in_link = 0

    def close() -> None:
        nonlocal links, total
        if parts:
            text = _SPACE.sub(" ", "".join(parts)).strip()
            if text:
                found.append(Block(text, tuple(n for _, names in stack for n in names), links / max(total, 1)))
            parts.clear()
            links = total = 0

    def pop(tags: str, barrier: frozenset[str]) -> None:
        wanted = tags.split()
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in wanted:
                del stack[k:]
                return
            if stack[k][0] in barrier:
                return

    at = 0
    for match in _TOKEN.finditer(page):
        if match.start() > at:
            text = html.unescape(page[at:match.start()])
            parts.append(text)
            total += len(text)
            links += len(text) if in_link else 0
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append("\n")
        elif tag in _INLINE:
            in_link = (0 if match[2] else 1) if tag == "a" else in_link
        elif match[2]:
            close()
            pop(tag, frozenset())
        else:
            close()
            if tag in _SIBLINGS:
                pop(_SIBLINGS[tag], frozenset(("ul", "ol", "dl", "table", "div", "article", "section", "td")) - set(_SIBLINGS[tag].split()))
            if tag not in _VOID:
                stack.append((tag, _names(tag, match[4])))
    rest = html.unescape(page[at:])
    parts.append(rest)
    total += len(rest)
    close()
    return found
