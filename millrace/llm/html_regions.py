"""Assign each text block to a page region: in the article, outside it, or in boilerplate.

Markup alone is unreliable. A page-wide wrapper may be named ``content-sidebar``, and ``main`` may
also contain the comments. Markup hints are therefore combined with the location of the headline
and most of the prose. This yields three features per block; the classifier makes the final call.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

# Forms are boilerplate too, but some sites wrap the entire page in one, including the article.
_PLAIN, _ARTICLE, _FORM, _FURNITURE = range(4)

# Tags and class, id or role keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo "
    "cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup related replies reply respond share sharing side sidebar "
    "signup social subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Class names with these prefixes describe a layout or a topic, not the element's role.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display:\s*none""", re.IGNORECASE
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)[ :(\d)]*"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)


class Element:
    """A block-level element spanning the page's text blocks in the range ``[start, end)``.

    ``article`` is the nearest element marked as an article, either this one or an ancestor. An
    article tag takes precedence over keyword matches nested in it, and boilerplate elements do not
    inherit an article.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None", start: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = self.end = start
        words = _extract_name_words(tag, attributes)
        self.is_header = tag == "header" or "header" in words
        self.is_furniture = tag in _BOILERPLATE_TAGS or _has_keyword_or_is_hidden(
            _BOILERPLATE_WORDS, words, attributes
        )
        self.article = None if self.is_furniture or not parent else parent.article
        in_article_tag = self.article and self.article.tag == "article"
        if tag in ("article", "main") or not (
            in_article_tag or words.isdisjoint(_ARTICLE_WORDS)
        ):
            self.article = self
        self.zone = _PLAIN

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of text and its innermost enclosing block-level element."""

    text: str
    n_words: int
    n_linked: int
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS

    @property
    def n_prose(self) -> int:
        """The word count, excluding links and headings."""
        return 0 if self.is_heading else self.n_words - self.n_linked


def has_boilerplate_name(tag: str, attributes: str) -> bool:
    """Whether an element's names make it furniture, as those of ``<cookie-banner>`` do."""
    return _has_keyword_or_is_hidden(
        _BOILERPLATE_WORDS, _extract_name_words(tag, attributes), attributes
    )


def is_inline_boilerplate(attributes: str) -> bool:
    """Return whether an inline element is an ad or hidden, and thus not part of its sentence."""
    return _has_keyword_or_is_hidden(
        _ADVERT_WORDS, _extract_name_words("", attributes), attributes
    )


def assign_block_regions(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> list[tuple[bool, bool, bool]]:
    """Return three flags per block: in the article, in boilerplate, and outside the article.

    ``elements`` must be in document order, starting with a root that represents the whole page.
    """
    prose_prefix_sums = list(accumulate((block.n_prose for block in blocks), initial=0))

    def count_prose(element: Element | None) -> int:
        return (
            prose_prefix_sums[element.end] - prose_prefix_sums[element.start]
            if element
            else 0
        )

    _mark_comment_sections(blocks)
    _assign_zones(elements)
    _unmark_wrappers(blocks, elements, count_prose)

    candidates = {
        i: block for i, block in enumerate(blocks) if block.element.zone < _FORM
    }
    article_blocks = [
        b for b in candidates.values() if b.element.zone == _ARTICLE and b.n_prose
    ]
    headlines = {
        i: block.element for i, block in candidates.items() if block.element.tag == "h1"
    }
    titled_articles = [
        h1.article for h1 in headlines.values() if count_prose(h1.article)
    ]
    headline_index, content_root = min(headlines, default=None), elements[0]
    if articles := [element for element in titled_articles if element.tag == "article"]:
        content_root = _expand_to_common_ancestor(
            articles[0], articles[-1].start, elements
        )
    elif headlines:
        content_root = _expand_to_common_ancestor(
            _find_main_element(article_blocks or list(candidates.values()), elements),
            headline_index,
            elements,
        )

    def get_region_flags(index: int, zone: int) -> tuple[bool, bool, bool]:
        in_content = content_root.start <= index < content_root.end
        is_unmarked = (
            bool(article_blocks) and zone != _ARTICLE and index != headline_index
        )
        return (
            in_content and zone == _ARTICLE,
            zone >= _FORM,
            is_unmarked or not in_content,
        )

    return [get_region_flags(i, block.element.zone) for i, block in enumerate(blocks)]


def _mark_comment_sections(blocks: Sequence[Block]) -> None:
    """Mark any element that starts with a heading like "3 comments" as boilerplate."""
    for i, block in enumerate(blocks):
        opens_section = i > 0 and block.is_heading and block.element.parent.start == i
        if (
            opens_section
            and block.element.tag != "h1"
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            block.element.parent.is_furniture = True


def _assign_zones(elements: Sequence[Element]) -> None:
    for element in elements[1:]:
        parent_zone = element.parent.zone
        # A header inside an article contains its title, so it is not boilerplate.
        is_page_header = element.is_header and parent_zone != _ARTICLE
        if element.tag == "main":
            element.zone = _ARTICLE
        elif parent_zone == _FURNITURE or element.is_furniture or is_page_header:
            element.zone = _FURNITURE
        elif element.tag == "form":
            element.zone = _FURNITURE if parent_zone == _ARTICLE else _FORM
        else:
            element.zone = _ARTICLE if element.article is element else parent_zone


def _unmark_wrappers(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    count_prose: Callable[[Element | None], int],
) -> None:
    """Unmark boilerplate around a titled article with more prose than all non-boilerplate text."""
    headlines = (block.element for block in blocks if block.element.tag == "h1")
    wrapped_articles = [
        h1.article for h1 in headlines if h1.article and h1.article.zone >= _FORM
    ]
    article = max(wrapped_articles, key=count_prose, default=None)
    if count_prose(article) > sum(
        block.n_prose for block in blocks if block.element.zone < _FORM
    ):
        for wrapper in article.lineage():
            wrapper.is_furniture = wrapper.is_header = False
        _assign_zones(elements)


def _find_main_element(blocks: Sequence[Block], elements: Sequence[Element]) -> Element:
    """Return the element with the most prose in its own paragraphs, regardless of their tags."""
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        containers[element] = (
            element if element.end - element.start > 1 else containers[element.parent]
        )
    prose_counts = Counter()
    for block in blocks:
        prose_counts[containers[block.element]] += block.n_prose
    return max(prose_counts, key=prose_counts.get)


def _expand_to_common_ancestor(
    body: Element, block_index: int, elements: Sequence[Element]
) -> Element:
    """Return the element containing ``body``, the given block and the article's other sections."""
    ancestor = next(
        elem for elem in body.lineage() if elem.start <= block_index < elem.end
    )
    ancestor = ancestor.article or ancestor
    signature = ancestor.parent, ancestor.tag, ancestor.attributes
    n_matching = sum(
        (elem.parent, elem.tag, elem.attributes) == signature for elem in elements
    )
    is_section = ancestor.tag == "section" or bool(ancestor.attributes.strip())
    return ancestor.parent if is_section and n_matching > 1 else ancestor


def _has_keyword_or_is_hidden(
    keywords: frozenset[str], words: set[str], attributes: str
) -> bool:
    """Return whether an element has one of the keywords in its names, or is hidden."""
    return not words.isdisjoint(keywords) or bool(
        attributes and _HIDDEN.search(attributes)
    )


def _extract_name_words(tag: str, attributes: str) -> set[str]:
    names = [
        name
        for value in _NAME_ATTRIBUTES.findall(attributes)
        for name in value.strip("\"'").split()
    ]
    names += [tag] if "-" in tag else []
    semantic_names = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    return {
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    }
