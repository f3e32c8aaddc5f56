"""Parse a web page into a flat list of text blocks, each with features for boilerplate detection.

Word count and link density of a block and its neighbours are the features of Kohlschütter et al. (2010).
They cannot distinguish a short sentence from an advert, or a paragraph from a reader's comment, so each block
also has features from the surrounding markup. Malformed markup is tolerated, and parsing takes linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

FEATURES = (
    "n_words",
    "link_density",
    "previous_n_words",
    "previous_link_density",
    "next_n_words",
    "next_link_density",
    "is_heading",
    "is_paragraph",
    "container_share",
    "container_link_density",
    "in_furniture",
    "in_header",
    "in_article",
    "with_title",
)

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1\s*+>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# A numeric character reference with too many digits for Python to convert.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tag categories.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
SIBLING_TAGS = frozenset("dd dt li td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN_CONTENT_TAGS = frozenset("article h1 main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Keywords commonly used in class, id and role attributes.
COMMENT_NAMES = frozenset("comment comments discussion replies reply respond".split())
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie"
    " cookies copyright dialog foot footer gdpr legal login menu modal nav navbar navigation newsletter notice"
    " pagination popup promo recommended related search share sharing side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
HEADER_NAMES = frozenset("header masthead".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
BYLINE_WORDS = 15


@dataclass(slots=True)
class _Element:
    """An HTML element spanning the text blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    names: frozenset[str]
    container: _Element | None
    """The nearest block-level ancestor."""
    in_link: bool
    is_unread: bool
    first: int
    end: int = 0
    holds: tuple[str, ...] = ()
    """The ``MAIN_CONTENT_TAGS`` found on this element or its descendants."""

    def sum(self, prefix_sums: list[float]) -> float:
        """Sum a per-block value over this element's blocks, given its ``prefix_sums`` for the whole page."""
        return prefix_sums[self.end] - prefix_sums[self.first]


class ParsedPage:
    """A parsed page. ``texts`` holds its blocks in order, with character references decoded and whitespace collapsed.

    A single ``<br>`` is treated as whitespace, and two in a row end a block.
    """

    def __init__(self, html: str) -> None:
        self.texts: list[str] = []
        self._sizes: list[tuple[int, float]] = []
        self._owners: list[_Element] = []
        self._elements = [_Element("html", frozenset(), None, False, False, 0)]
        self._open = self._elements[:]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._n_linked, self._after_break = 0, False
        parts = MARKUP_PATTERN.split(OVERLONG_CHAR_REF_PATTERN.sub("&#xFFFD;", html))
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._read(text)
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._read(parts[-1])
        self._end_block()
        for element in self._open:
            element.end = len(self.texts)

    def features(self) -> list[tuple[float, ...]]:
        """Return each block's ``FEATURES``. The last two are 1 inside the section, -1 outside, and 0 if there is none."""
        non_link_counts = [
            n_words * (1 - link_density) for n_words, link_density in self._sizes
        ]
        word_prefix_sums = [0, *accumulate(n_words for n_words, _ in self._sizes)]
        non_link_prefix_sums = [0, *accumulate(non_link_counts)]
        in_boilerplate = self._covered(self._furniture(non_link_prefix_sums))
        in_header = self._covered(
            [element for element in self._elements if _is_header(element)]
        )
        content_prefix_sums = [
            0,
            *accumulate(
                0 if is_boilerplate else count
                for count, is_boilerplate in zip(non_link_counts, in_boilerplate)
            ),
        ]
        content_elements = [
            element
            for element in self._elements
            if element.sum(content_prefix_sums) > 0
        ]
        in_article = self._sides(
            [element for element in content_elements if element.tag == "article"]
            or [
                element
                for element in content_elements
                if element.tag == "main" or element.names & CONTENT_NAMES
            ]
        )
        title_sections = [
            _find_title_section(element, content_prefix_sums)
            for element in content_elements
            if element.tag == "h1"
        ]
        # Skip sections that span the whole page, since the site name is often an <h1> too.
        in_title_section = self._sides(
            [
                element
                for element in title_sections
                if element.end - element.first < len(self.texts)
            ]
        )
        padded_sizes = [(0, 0.0), *self._sizes, (0, 0.0)]
        feature_rows = []
        for i, owner in enumerate(self._owners):
            container = owner.container or owner
            tag_features = owner.tag in HEADING_TAGS, owner.tag == "p"
            container_share = container.sum(content_prefix_sums) / (
                content_prefix_sums[-1] or 1
            )
            link_density = 1 - container.sum(non_link_prefix_sums) / container.sum(
                word_prefix_sums
            )
            markup_features = (
                in_boilerplate[i],
                in_header[i],
                in_article[i],
                in_title_section[i],
            )
            feature_rows.append(
                (
                    *padded_sizes[i + 1],
                    *padded_sizes[i],
                    *padded_sizes[i + 2],
                    *tag_features,
                    container_share,
                    link_density,
                    *markup_features,
                )
            )
        return feature_rows

    def _furniture(self, word_prefix_sums: list[float]) -> list[_Element]:
        """Return the elements marked up as boilerplate (menus, adverts, etc.), except wrappers of the main content."""

        def wraps_main_content(element: _Element) -> bool:
            # Teasers and comments often use <article> too.
            is_aside_or_comment = (
                element.tag == "aside" or element.names & COMMENT_NAMES
            )
            has_content_tag = (
                "h1" in element.holds
                or "article" in element.holds
                and not is_aside_or_comment
            )
            return (
                "main" in element.holds
                or has_content_tag
                and 2 * element.sum(word_prefix_sums) > word_prefix_sums[-1]
            )

        candidates = (
            element
            for element in self._elements
            if element.tag in BOILERPLATE_TAGS or element.names & BOILERPLATE_NAMES
        )
        return [element for element in candidates if not wraps_main_content(element)]

    def _covered(self, elements: list[_Element]) -> list[bool]:
        depth_deltas = [0] * (len(self.texts) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas)]

    def _sides(self, elements: list[_Element]) -> list[int]:
        return (
            [1 if is_inside else -1 for is_inside in self._covered(elements)]
            if elements
            else [0] * len(self.texts)
        )

    def _innermost_block(self) -> _Element:
        return (
            self._open[-1]
            if self._open[-1].tag in BLOCK_TAGS
            else self._open[-1].container
        )

    def _read(self, text: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(unescape(text))
            self._after_break &= text.isspace()
            if self._open[-1].in_link:
                self._n_linked += len(text.split())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS and not self._open[-1].is_unread:
            self._end_block()
            if (
                (unclosed_tag := self._innermost_block().tag) == "p"
                or unclosed_tag == tag
                and tag in SIBLING_TAGS
            ):
                self._close(unclosed_tag)
        if tag in VOID_TAGS or tag in IGNORED_TAGS and attributes.endswith("/"):
            return
        parent, (names, is_hidden) = self._open[-1], _parse_attributes(tag, attributes)
        in_link = parent.in_link or tag == "a"
        is_ignored = parent.is_unread or is_hidden or tag in IGNORED_TAGS
        element = _Element(
            tag, names, self._innermost_block(), in_link, is_ignored, len(self.texts)
        )
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in BLOCK_TAGS:
            self._elements.append(element)
        while (
            tag in MAIN_CONTENT_TAGS
            and element is not None
            and tag not in element.holds
        ):
            element.holds += (tag,)
            element = element.container

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].is_unread:
                self._end_block()
            element = self._open.pop()
            element.end = len(self.texts)
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            self.texts.append(" ".join(words))
            self._sizes.append((len(words), min(self._n_linked / len(words), 1.0)))
            self._owners.append(self._innermost_block())
        self._pieces, self._n_linked, self._after_break = [], 0, False


def _parse_attributes(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's semantic attributes, and whether the element is hidden."""
    if not attributes or tag in ("html", "body"):
        return frozenset(), False
    attributes_lower = attributes.lower()
    is_hidden = ("hidden" in attributes_lower or "none" in attributes_lower) and (
        "hidden" in re.split(r"[\s=]", QUOTED_VALUE_PATTERN.sub("", attributes_lower))
        or HIDDEN_STYLE_PATTERN.search(attributes_lower) is not None
    )
    if tag not in BLOCK_TAGS:
        return frozenset(), is_hidden
    names = frozenset(
        part.lower()
        for part in NAME_PART_PATTERN.findall(
            " ".join(SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes))
        )
    )
    # Article classes and heading ids usually describe the topic rather than the element's role.
    return (
        names & COMMENT_NAMES if tag == "article" or tag in HEADING_TAGS else names
    ), is_hidden


def _is_header(element: _Element) -> bool:
    return element.tag == "header" or bool(element.names & HEADER_NAMES)


def _find_title_section(title: _Element, word_prefix_sums: list[float]) -> _Element:
    """Return the nearest ancestor that is an article, or a non-header with more than a byline after ``title``.

    The search covers at most four ancestors and falls back to the outermost one visited.
    """
    section = title
    for _ in range(4):
        section = section.container or section
        n_words_after_title = (
            word_prefix_sums[section.end] - word_prefix_sums[title.end]
        )
        if (
            section.tag == "article"
            or n_words_after_title > BYLINE_WORDS
            and not _is_header(section)
        ):
            break
    return section
