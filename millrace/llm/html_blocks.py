"""Parse HTML, including malformed HTML, into a flat list of text blocks in a single pass."""

import re
from collections import Counter
from html import unescape

from millrace.llm.html_regions import (
    Block,
    Element,
    is_inline_boilerplate,
    has_boilerplate_name,
    assign_block_regions,
)

BLOCKS_SCHEMA = (
    "array<struct<text: string, n_words: int, link_density: double, is_heading: boolean,"
    " in_article: boolean, in_furniture: boolean, beside_article: boolean>>"
)

# In order: tags that start a new block, block tags never treated as containers, tags whose content
# is not readable text, and inline tags that can embed ads or hidden text in a block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY_TAGS = frozenset(["hr", "html", "head", "body"])
_SKIPPED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg|select|button"
_INLINE_BOILERPLATE_TAGS = frozenset(["a", "ins", "small", "span"])

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    r"([^<]++|<(?![a-z!?/]))"
    rf"|<({_SKIPPED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\2\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<!--.*?(?:-->|\Z)|<[^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_OVERLONG_CHAR_REF = re.compile(r"&#0*+\d{8,}")
_LEADING_ZEROS = re.compile(r"(?<=&#)0+(?=\d)")


def extract_text_blocks(
    html: str,
) -> list[tuple[str, int, float, bool, bool, bool, bool]]:
    """Return a page's non-empty text blocks in order, as tuples matching :data:`BLOCKS_SCHEMA`."""
    parser = _PageParser()
    for text, _, closing_slash, tag, attributes in _TOKEN.findall(
        html.removeprefix("\ufeff")
    ):
        if text:
            parser.add_text(_decode_entities(text) if "&" in text else text)
        elif closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.finish()
    return [
        (
            block.text,
            block.n_words,
            block.n_linked / block.n_words,
            block.is_heading,
            *region_flags,
        )
        for block, region_flags in zip(
            parser.blocks, assign_block_regions(parser.blocks, parser.elements)
        )
    ]


class _PageParser:
    """An incremental parser that collects a page's text blocks and block-level elements."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0)]
        self._innermost = self.elements[0]
        self._n_open = Counter([""])
        self._parts, self._linked_parts = [], []
        self._in_link = False
        # Tag stack for the inline boilerplate element being skipped, one entry per nesting level.
        self._insert: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._insert:
            self._parts.append(text)
            if self._in_link:
                self._linked_parts.append(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or ("-" in tag and has_boilerplate_name(tag, attributes)):
            self._end_block()
            if tag not in _EMPTY_TAGS:
                self._enter(tag, attributes)
        elif tag == "br":
            self._parts.append(" ")
        elif tag in _INLINE_BOILERPLATE_TAGS:
            if tag == "a":
                self._in_link = "href" in attributes.lower()
            if (
                self._insert[-1] == tag
                if self._insert
                else is_inline_boilerplate(attributes)
            ):
                self._insert.append(tag)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or self._n_open[tag]:
            self._end_block()
            self._leave(tag)
            self._in_link = False
        elif tag == "a":
            self._in_link = False
        if self._insert[-1:] == [tag]:
            self._insert.pop()

    def finish(self) -> None:
        self.close("")

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            n_linked = min(len(" ".join(self._linked_parts).split()), len(words))
            self.blocks.append(
                Block(" ".join(words), len(words), n_linked, self._innermost)
            )
        self._parts, self._linked_parts, self._insert = [], [], []

    def _enter(self, tag: str, attributes: str) -> None:
        # Implied end tags: any block closes a paragraph, and an item or cell closes the previous one.
        if self._innermost.tag == "p":
            self._leave("p")
        if self._innermost.tag == tag and tag in ("li", "dd", "dt", "td", "th"):
            self._leave(tag)
        self._innermost = Element(tag, attributes, self._innermost, len(self.blocks))
        self.elements.append(self._innermost)
        self._n_open[tag] += 1

    def _leave(self, tag: str) -> None:
        while self._n_open[tag]:
            closed, self._innermost = self._innermost, self._innermost.parent
            closed.end = len(self.blocks)
            self._n_open[closed.tag] -= 1
            if closed.tag == tag:
                return


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Python rejects integers with thousands of digits; such values decode to U+FFFD anyway.
        text = _LEADING_ZEROS.sub("", _OVERLONG_CHAR_REF.sub("&#65533", text))
    return unescape(text)
