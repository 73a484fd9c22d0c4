"""Cutting a web page into text blocks, each with its place in the page and some features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements without text of their own or with text that is never shown as running text.
UNSEEN = frozenset("script style template noscript title svg annotation annotation-xml iframe object textarea select option datalist".split())
#: Elements that never hold anything.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block; all others run along inside one.
BLOCK = frozenset(
    "html head body article main section nav aside header footer div p ul ol li dl dt dd h1 h2 h3 h4 h5 h6 table caption thead tbody "
    "tfoot tr td th form fieldset legend button label blockquote pre figure figcaption address details summary dialog hr center".split())
#: A new element of the first kind ends an open one of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
#: Elements that divide a page into parts.
PART = frozenset("body article main section nav aside header footer div form dialog details".split())
LABEL = "data-main"


@dataclass
class Block:
    """One block of text.

    ``ancestors`` are tags and names of everything around it, ``part`` those of
    the innermost part of the page, ``linked`` the share of linked text, and
    ``main`` its label if known.
    """

    text: str
    ancestors: tuple[str, ...]
    part: tuple[str, ...]
    linked: float
    main: bool | None


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Open elements: tag, its words, the words of the innermost part of the page, and the label that holds inside.
        self._open: list[tuple[str, tuple[str, ...], tuple[str, ...], bool | None]] = []
        self._words: Counter[str] = Counter()
        self._tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._unseen = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            _, _, part, label = self._open[-1] if self._open else ("", (), (), None)
            self.blocks.append(Block(text, tuple(self._words), part, min(1.0, self._linked / len(text)), label))
        self._parts, self._linked = [], 0

    def _pop_to(self, at: int) -> None:
        for tag, words, _, _ in self._open[at:]:
            self._unseen -= tag in UNSEEN
            for counts, names in ((self._tags, (tag,)), (self._words, words)):
                for name in names:
                    counts[name] -= 1
                    if not counts[name]:
                        del counts[name]
        del self._open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.finish_block()
            ends = {"p"} | CLOSES.get(tag, set())
            for at in range(len(self._open) - 1, -1, -1):
                if self._open[at][0] in ends:
                    self._pop_to(at)
                    break
                if self._open[at][0] in BLOCK:
                    break
        elif tag == "br":
            self._parts.append(" ")
        if tag in EMPTY:
            return
        given = dict(attrs)
        words = ["<" + tag]
        for name in ("class", "id", "role"):
            words += re.findall(r"[a-z]{2,}", re.sub(r"([a-z])([A-Z])", r"\1 \2", given.get(name) or "").lower())
        label = given.get(LABEL)
        _, _, part, outer = self._open[-1] if self._open else ("", (), (), None)
        self._open.append((tag, tuple(words), tuple(words) if tag in PART else part, outer if label is None else label == "1"))
        self._words.update(words)
        self._tags[tag] += 1
        self._unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and tag not in BLOCK:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.finish_block()
        if tag not in self._tags:
            return
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._pop_to(at)
                break
            if self._open[at][0] in BLOCK and tag not in BLOCK:
                break

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            if any(tag == "a" for tag, *_ in self._open[-4:]):
                self._linked += len(data.strip())


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order; none for null or empty pages. Broken markup is read as far as it goes."""
    if not html:
        return []
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish_block()
    return parser.blocks


def features(block: Block) -> list[str]:
    """Names of the features that a block has: its ancestors, how long, how linked and how sentence-like it is."""
    words = block.text.count(" ") + 1
    size = next(name for most, name in ((2, "words 1-2"), (6, "words 3-6"), (15, "words 7-15"), (40, "words 16-40"), (1 << 60, "words 41-")) if words <= most)
    linked = "linked" if block.linked > 0.6 else "some links" if block.linked > 0.1 else "no links"
    ending = "sentence" if block.text[-1] in ".!?:;…\"”»" else "no sentence"
    return ["any", size, linked, ending, *(["copyright"] if "©" in block.text else []), *block.ancestors, *(f"in {word}" for word in block.part)]
