"""Leaf blocks of a web page: the pieces of text between block-level tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements whose content is no text of the page, elements that stay inside a line of
# text, and elements without an end tag.
HIDDEN = "script|style|template|noscript|svg|iframe|textarea|title|object"
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Paragraph-like elements end where the next one of their kind begins.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# The elements beyond which such an end does not reach.
HOLDERS = set("ul ol dl table tbody thead div section article main aside nav form body select blockquote".split())

# Of the hidden elements only svg can close itself; it then hides nothing after it.
TAG = re.compile(
    r"""(?is)<svg(?=[\s/])(?>(?:[^<>"']|"[^"]*"|'[^']*')*+>|[^>]*>)(?<=/>)|"""
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+|[^>]*)>""")
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
# Classes such as no-sidebar tell how a part looks, not what it is.
LOOKS = re.compile(r"(?:no|has|with|without|is|hide|show)-")
WORD = re.compile(r"[a-z]+")


class Element:
    """An open element: its tag, the names from its class, id and role, and the element around
    it.  ``memo`` is free for whoever reads the blocks."""

    __slots__ = ("tag", "names", "outer", "memo")

    def __init__(self, tag: str, names: tuple[str, ...], outer: Element | None):
        self.tag, self.names, self.outer, self.memo = tag, names, outer, None


class LeafBlock(NamedTuple):
    """Text of a block, the innermost element around it that breaks lines, and the share of the
    text that lies in links."""

    text: str
    inside: Element | None
    linked: float

    @property
    def ancestors(self) -> tuple:
        """Tag and names of the elements around the block, from outside in."""
        found, element = [], self.inside
        while element:
            found.append((element.tag, *element.names))
            element = element.outer
        return tuple(reversed(found))


def _names(attributes: str) -> tuple[str, ...]:
    """Names in class, id and role, and their words: site-footer also counts as footer."""
    whole = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower().split()
    words = [word for name in whole if not LOOKS.match(name) for word in WORD.findall(name)]
    return tuple(dict.fromkeys([*words, *whole]))


def leaf_blocks(page: str) -> list[LeafBlock]:
    """Blocks with text in page order.  Character references are decoded and white space
    inside a block becomes one space.  Unclosed and stray tags are taken as browsers do."""
    found: list[LeafBlock] = []
    around: list[tuple[str, Element | None]] = []  # tag and innermost element that breaks lines
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0

    def finish() -> None:
        nonlocal linked
        raw = "".join(pieces)
        text = " ".join(html.unescape(raw).split())
        if text:
            found.append(LeafBlock(text, around[-1][1] if around else None, linked / len(raw)))
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        while len(around) > depth:
            open_tags[around.pop()[0]] -= 1

    for tag in TAG.finditer(page):
        if tag.start() > at:
            pieces.append(page[at:tag.start()])
            linked += (tag.start() - at) * (open_tags["a"] > 0)
        at = tag.end()
        if tag[3] is None:
            continue
        name = tag[3].lower()
        if name == "br":
            pieces.append(" ")
        if name not in INLINE:
            finish()
        if tag[2]:
            if open_tags[name]:
                while around[-1][0] != name:
                    close(len(around) - 1)
                close(len(around) - 1)
        elif name not in VOID:
            ends = SIBLINGS.get(name, ())
            for k in range(len(around) - 1, -1, -1) if ends else ():
                if around[k][0] in ends:
                    close(k)
                    break
                if around[k][0] in HOLDERS:
                    break
            outer = around[-1][1] if around else None
            around.append((name, outer if name in INLINE else Element(name, _names(tag[4]) if tag[4] else (), outer)))
            open_tags[name] += 1
    pieces.append(page[at:])
    finish()
    return found
