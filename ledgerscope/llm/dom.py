"""A small tolerant reader of HTML into the block tree that text extraction works on.

Only what decides about text is kept: block elements and runs of text, each a node with its measures. Inline
elements are part of their run, and elements that are never read (scripts, styles, titles) leave nothing.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np

#: Elements whose contents are never read. Without an end tag, the first two hide the rest of the page, as in browsers;
#: the others then hide nothing.
_HIDING = ("script", "style")
_SILENT = frozenset((*_HIDING, *"template noscript textarea select iframe object svg canvas title audio video math".split()))
_SELF_CLOSING = ("svg", "math")
_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in _SILENT}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|$)|<[/!?a-z][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br img nobr ruby rt rp input button html".split())
#: Elements without contents, and the head, whose contents are all silent or empty: any other element begins the body.
_VOID = frozenset("head area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}

#: Element names that are features of their own; a run of text counts as the last.
TAGS = ("body article main section div p h1 h2 h3 h4 li ul ol nav header footer aside form table tr td blockquote pre "
        "figure figcaption dl dd details address fieldset #text").split()
#: Words of class, id, role and itemprop values that pages use to name their parts.
WORDS = ("ad ads advert advertisement sponsor sponsored promo banner article articlebody author byline body breadcrumb "
         "breadcrumbs comment comments commentlist disqus reply content entry post story text main page cookie consent "
         "notice alert gdpr footer copyright legal header masthead menu nav navbar navigation topbar form login signup "
         "newsletter subscribe search related recommended more popular share social sidebar widget rail tags meta popup "
         "modal overlay pagination pager skip complementary contentinfo").split()
_TAG_BIT = {name: 1 << i for i, name in enumerate(TAGS)}
_WORD_BIT = {name: 1 << len(TAGS) + i for i, name in enumerate(WORDS)}
FLAGS = len(TAGS) + len(WORDS)
MEASURES = 14


@dataclass
class Page:
    """Nodes in page order; a node's parent comes before it. ``text`` is empty for elements."""

    parent: list[int]
    flags: list[int]
    depth: list[int]
    text: list[str]
    linked: list[int]  # characters of a run inside links

    @classmethod
    def read(cls, source: str | None) -> Page:
        page = cls([-1], [0], [0], [""], [0])
        stack: list[tuple[str, int]] = [("", 0)]  # open elements, inline ones with the node around them
        run: list[str] = []
        links = linked = at = 0
        source = source or ""

        def end_run() -> None:
            nonlocal linked
            text = _SPACES.sub(" ", html.unescape("".join(run))).strip() if run else ""
            if text:
                page._add(stack[-1][1], _TAG_BIT["#text"], text, min(linked, len(text)))
            run.clear()
            linked = 0

        unclosed: set[str] = set()  # silent elements that have no end tag any more
        while token := _TOKEN.search(source, at):
            if token.start() > at:
                run.append(source[at : token.start()])
                linked += (token.start() - at) * (links > 0)
            at = token.end()
            name = token[2]
            if not name:
                continue
            name = name.lower()
            if name in _SILENT:
                if token[1] or name in unclosed or (name in _SELF_CLOSING and token[3].endswith("/")):
                    continue
                if end := _END[name].search(source, at):
                    at = end.end()
                else:
                    unclosed.add(name)
                    at = len(source) if name in _HIDING else at
                continue
            if name in _VOID:
                if name == "br":
                    run.append(" ")
                elif name == "hr":
                    end_run()
                continue
            if name == "a":
                links = max(0, links + (-1 if token[1] else 1))
            if token[1]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == name:
                        if name not in INLINE:
                            end_run()
                        del stack[i:]
                        break
                    if name in INLINE and stack[i][0] not in INLINE:
                        break  # a stray end inside another block
                continue
            if name in INLINE:
                stack.append((name, stack[-1][1]))
                continue
            end_run()
            closes = _CLOSED_BY.get(name, ())
            for i in range(len(stack) - 1, 0, -1):
                open_ = stack[i][0]
                if open_ == "p" or open_ in closes:
                    del stack[i:]
                    break
                if open_ not in INLINE:
                    break
            links = 0
            flags = _TAG_BIT.get(name, 0)
            if token[3]:
                for value in _ATTRIBUTE.findall(token[3]):
                    for word in _WORD.findall(value.lower()):
                        flags |= _WORD_BIT.get(word, 0)
            stack.append((name, page._add(stack[-1][1], flags, "", 0)))
        if at < len(source):
            run.append(source[at:])
        end_run()
        return page

    def _add(self, parent: int, flags: int, text: str, linked: int) -> int:
        self.parent.append(parent)
        self.flags.append(flags)
        self.depth.append(self.depth[parent] + 1)
        self.text.append(text)
        self.linked.append(linked)
        return len(self.parent) - 1


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags, as rows of little-endian 16-byte numbers, spread into one column for each."""
    return np.unpackbits(flags, axis=1, bitorder="little")[:, :FLAGS]


def node_features(page: Page) -> np.ndarray:
    """One row for each node: own names, names it lies within, and measures of its subtree, its siblings and its place."""
    n = len(page.parent)
    chars, linked, elements, runs = [len(t) for t in page.text], page.linked[:], [1] * n, [1 if t else 0 for t in page.text]
    parent, within, children = page.parent, [0] * n, [0] * n
    place, before, seen = [0] * n, [0] * n, 0
    for i in range(1, n):
        p = parent[i]
        within[i] = within[p] | page.flags[i]
        place[i] = children[p]
        children[p] += 1
        before[i] = seen
        seen += len(page.text[i])
    for i in range(n - 1, 0, -1):
        p = parent[i]
        chars[p] += chars[i]
        linked[p] += linked[i]
        elements[p] += elements[i]
        runs[p] += runs[i]
    size = 16
    own, up = (np.frombuffer(b"".join([f.to_bytes(size, "little") for f in flags]), np.uint8).reshape(n, size)
               for flags in (page.flags, within))
    p = np.maximum(parent, 0)
    chars, linked, elements, runs, children, place = (np.array(a, float) for a in (chars, linked, elements, runs, children, place))
    measures = np.stack([
        np.log1p(chars), linked / np.maximum(chars, 1), np.log1p(chars / elements), np.log1p(chars / np.maximum(runs, 1)),
        np.array(page.depth, float), place, children[p] - place, np.log1p(children), np.log1p(children[p]),
        chars / np.maximum(chars[p], 1), linked[p] / np.maximum(chars[p], 1), np.log1p(chars[p] / np.maximum(children[p], 1)),
        np.array(before, float) / max(seen, 1), np.log1p(np.full(n, float(seen))),
    ], axis=1)
    return np.hstack([measures, _bits(own), _bits(up)])
