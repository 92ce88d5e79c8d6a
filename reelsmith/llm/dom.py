"""Parse possibly malformed HTML into a tree of block elements whose leaves are the visible text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Block-level tags for each node kind. Other elements are inline unless treated as a generic container ("box").
TAGS_BY_KIND = {
    "text": "",
    "page": "html body",
    "main": "main",
    "article": "article",
    "section": "section",
    "box": "div center details hgroup",
    "paragraph": "p pre summary",
    "title": "h1",
    "heading": "h2",
    "subheading": "h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quote": "blockquote figure figcaption",
    "header": "header",
    "furniture": "nav footer aside form fieldset dialog menu address",
}
KIND_IDS = {name: kind_id for kind_id, name in enumerate(TAGS_BY_KIND)}

# Hints derived from an element's class, id or role, or from a custom element's tag name.
NO_HINT, CONTENT_HINT, BOILERPLATE_HINT = range(3)
CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus
    foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond search share sharing side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar trending widget
    """.split())

# Raw text elements (not parsed as markup), elements that render no body text, and void elements.
_RAW_TAGS = "script style title textarea noscript noframes iframe".split()
_HIDDEN_TAGS = frozenset(
    "template svg canvas object video audio select datalist button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A block-level start tag implicitly closes an open paragraph or heading, plus any tags it maps to below.
_AUTO_CLOSED_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_KIND_BY_TAG = {
    tag: KIND_IDS[name] for name, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


class Nodes(NamedTuple):
    """The nodes of a batch of pages in document order. Each root has parent -1. Only leaves contain text."""

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hint: np.ndarray
    n_chars: np.ndarray
    n_link_chars: np.ndarray
    leaf_texts: list[str]


def _parse_attributes(source: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether the element is hidden."""
    attributes = {name.lower(): value for name, value in _ATTRIBUTE.findall(source)}
    hint_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return {word.lower() for word in _NAME_WORD.findall(hint_text)}, is_hidden


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    if not attributes.endswith("/"):
        return False
    return all(
        match.end() < len(attributes) for match in _ATTRIBUTE.finditer(attributes)
    )


class _PageParser:
    """Parses one page and appends its nodes to shared lists. Hidden elements go on the stack with node ``None``."""

    def __init__(self, nodes: list[tuple[int, ...]], leaf_texts: list[str]) -> None:
        self._nodes, self._leaf_texts = nodes, leaf_texts
        self._open: list[tuple[str, int | None]] = [("", len(nodes))]
        self._n_open: dict[str, int] = defaultdict(int)
        self._pending: list[str] = []
        self._n_link_chars = self._link_depth = 0
        nodes.append((-1, 0, KIND_IDS["page"], NO_HINT, 0, 0))

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif closing:
                self._end_tag(tag)
            elif tag in _RAW_END:
                pos = (
                    pos
                    if _is_self_closing(attributes)
                    else _RAW_END[tag].search(html, pos).end()
                )
            elif tag and tag not in _VOID_TAGS:
                self._start_tag(tag, attributes)
        self._text(html[pos:])
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def _text(self, source: str) -> None:
        if self._open[-1][1] is not None and (self._pending or not source.isspace()):
            text = (
                unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", source))
                if "&" in source
                else source
            )
            self._pending.append(text)
            self._n_link_chars += len(text.strip()) if self._link_depth else 0

    def _end_block(self) -> None:
        parent = self._open[-1][1]
        if self._pending and parent is not None:
            if text := " ".join("".join(self._pending).split()):
                char_counts = len(text), min(self._n_link_chars, len(text))
                self._nodes.append(
                    (parent, len(self._open), KIND_IDS["text"], NO_HINT, *char_counts)
                )
                self._leaf_texts.append(text)
            self._pending, self._n_link_chars = [], 0

    def _in_running_text(self) -> bool:
        return self._open[-1][0] in _AUTO_CLOSED_TAGS or bool(self._pending)

    def _acts_as_box(self, tag: str, hint_words: set[str]) -> bool:
        """Return whether to treat an inline element as a block container.

        It must be a custom element or have a boilerplate hint. Within running text, both are required.
        """
        signals = "-" in tag, tag != "a" and not hint_words.isdisjoint(
            BOILERPLATE_WORDS
        )
        return all(signals) if self._in_running_text() else any(signals)

    def _start_tag(self, tag: str, attributes: str) -> None:
        hint_words, is_hidden = (
            _parse_attributes(attributes) if attributes else (set(), False)
        )
        if "-" in tag:
            hint_words.update(tag.split("-"))
        kind = _KIND_BY_TAG.get(tag)
        if kind is None and (self._n_open[tag] or self._acts_as_box(tag, hint_words)):
            kind = KIND_IDS["box"]
        while kind is not None and (
            self._open[-1][0] in _AUTO_CLOSED_TAGS
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        parent = self._open[-1][1]
        if (
            parent is None
            or tag in _HIDDEN_TAGS
            or is_hidden
            and kind != KIND_IDS["page"]
        ):
            if not _is_self_closing(attributes):
                self._push(tag, None)
        elif kind is not None:
            self._end_block()
            hint = (
                BOILERPLATE_HINT
                if hint_words & BOILERPLATE_WORDS
                else CONTENT_HINT if hint_words & CONTENT_WORDS else NO_HINT
            )
            if kind == KIND_IDS["box"] and "header" in hint_words:
                kind = KIND_IDS["header"]
            self._nodes.append((parent, len(self._open), kind, hint, 0, 0))
            self._push(tag, len(self._nodes) - 1)
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._n_open[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag


def parse_pages(pages: Iterable[str | None]) -> Nodes:
    """Parse each page into a tree in linear time. A null page yields only a root node."""
    nodes, leaf_texts = [], []
    for html in pages:
        _PageParser(nodes, leaf_texts).read(html or "")
    return Nodes(
        *np.array(nodes, np.int64).reshape(-1, len(Nodes._fields) - 1).T, leaf_texts
    )
