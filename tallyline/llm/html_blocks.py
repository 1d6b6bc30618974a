"""Text blocks of web pages, with what the markup around them says.

A block is a run of text without a block-level tag inside. Pages are read in one pass and may be broken anywhere:
unclosed and stray tags are put right as browsers do, an unclosed comment, script or quote runs to the end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

_VALUES = r"""(?:=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+"""
TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|template|noscript|iframe|noembed|noframes|svg|math)(?=[\s/>]){_VALUES}(?:>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_VALUES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*|'[^']*|[^\s>]+))?""", re.IGNORECASE)

BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup html label legend li main menu nav ol optgroup option p pre search section select
summary table tbody td tfoot th thead tr ul""".split())
BREAKS = frozenset(["br", "hr", "img", "input", "video", "audio", "object", "embed"])
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset(["nav", "footer", "aside", "menu", "dialog", "search", "button", "select", "label", "legend", "fieldset"])
# An element that starts where one of these is open closes it, unless one of the others lies between.
CLOSED_BY_ITSELF = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
KEEPS_PARAGRAPH_OPEN = frozenset(["button", "label", "legend", "option", "optgroup", "select"])
# Words of class, id and role that name a part of a page.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
BOILERPLATE_WORDS = frozenset("""ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices
notification pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor
sponsored subscribe subscription tags toolbar widget widgets""".split())
LAYOUT_WORDS = frozenset(["has", "is", "no", "with"])  # has-sidebar says nothing about the element itself
KINDS = {**dict.fromkeys(["h1", "h2", "h3", "h4", "h5", "h6", "caption"], 1), "p": 2, "blockquote": 2, "pre": 2, "li": 3, "dt": 3, "dd": 3, "td": 4, "th": 4}


@dataclass(frozen=True)
class Block:
    """kind: 0 other, 1 heading, 2 paragraph, 3 list item, 4 table cell. hint: 1 in the main part of the page, -1 in
    another part, by the markup; 0 unknown. linked: characters in links. element: number of the element that holds it."""

    text: str
    kind: int
    hint: int
    linked: int
    element: int
    depth: int


@lru_cache(maxsize=1 << 14)
def own_hint(name: str, attributes: str) -> int:
    """What an element says of itself: 1 main part, -1 another part, -2 a part that may still hold the main part, 0 nothing."""
    if name in BOILERPLATE_TAGS:
        return -1
    words: set[str] = set()
    for key, value in ATTRIBUTE.findall(attributes):
        if key.lower() in ("class", "id", "role", "itemprop"):
            for part in value.strip("\"'").split():
                found = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", part)]
                words.update(found if not LAYOUT_WORDS & set(found) else ())
        elif key.lower() == "hidden" or "true" in value.lower() or re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return -1
    if name not in ("html", "body"):
        if words & BOILERPLATE_WORDS:
            return -1
        if name in ("form", "header") or "header" in words:
            return -2
    return 1 if name in CONTENT_TAGS or (words & CONTENT_WORDS and name not in ("html", "body")) else 0


@dataclass
class _Reader:
    names: list[str] = field(default_factory=lambda: [""])
    hints: list[int] = field(default_factory=lambda: [0])
    elements: list[int] = field(default_factory=lambda: [0])
    open: Counter = field(default_factory=Counter)
    n_elements: int = 1
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: bool = False

    def add(self, text: str) -> None:
        text = unescape(text) if "&" in text else text
        self.pieces.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def block(self) -> Iterator[Block]:
        text = " ".join("".join(self.pieces).split())
        if text:
            yield Block(text, KINDS.get(self.names[-1], 0), max(self.hints[-1], -1), self.linked, self.elements[-1], len(self.names))
        self.pieces, self.linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if self.open["p"] and name not in KEEPS_PARAGRAPH_OPEN:
            self.end("p")
        if self.open[name] and name in CLOSED_BY_ITSELF:
            for other in reversed(self.names):
                if other == name:
                    self.end(name)
                if other == name or other in CLOSED_BY_ITSELF[name]:
                    break
        hint, around = own_hint(name, attributes), self.hints[-1]
        if around == -1 or hint == 0 or (hint == -2 and around == 1):
            hint = around
        self.names.append(name)
        self.hints.append(hint)
        self.elements.append(self.n_elements)
        self.n_elements += 1
        self.open[name] += 1

    def end(self, name: str) -> None:
        while self.open[name]:
            last = self.names.pop()
            self.hints.pop()
            self.elements.pop()
            self.open[last] -= 1
            if last == name:
                break


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single."""
    reader, out, at = _Reader(), [], 0
    for tag in TAG.finditer(html):
        if tag.start() > at:
            reader.add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in BLOCK_TAGS:
            out += reader.block()
            if tag[2]:
                reader.end(name)
                reader.in_link = False
            else:
                reader.start(name, tag[4])
        elif name in BREAKS:
            out += reader.block()
        elif name == "a":
            reader.in_link = not tag[2]
    reader.add(html[at:])
    return out + list(reader.block())
