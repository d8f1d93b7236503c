"""Parse HTML into lines, one per block of text, using the standard library's HTML parser.

Source line breaks are insignificant in HTML, and many pages have none, so lines are split at block boundaries.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by category.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset(
    "article aside body center dialog div footer form header html main menu nav section td".split()
)
_BLOCKS = (HEADINGS | _CONTAINERS).union(
    """address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary table th tr
    ul""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {"li": ("li",), "tr": ("td", "th", "tr")} | {
    tag: pair for pair in (("dd", "dt"), ("td", "th")) for tag in pair
}

# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu menubar modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its nearest enclosing block, container and article, each of which may be itself."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False
    holds_title: bool = False
    n_chars: int = 0


class Line(NamedTuple):
    """A block's text, its non-link character count, and the number of tags since the previous line."""

    text: str
    n_plain_chars: int
    n_tags: int
    block: Element


def read_lines(html: str) -> list[Line]:
    """Parse a page into lines of visible text, tolerating missing and unmatched end tags."""
    reader = _LineReader()
    reader.feed(html)
    reader.close()
    return reader.lines


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html")
        root.parent = root.block = root.container = root
        self.lines: list[Line] = []
        self._elements = [root]
        self._current = root
        self._open = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_plain_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_line()
            while (
                enclosing_tag := self._current.block.tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(enclosing_tag)
        self._n_tags += 1
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID:
            self._current = _build_element(tag, dict(attrs), self._current)
            self._elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open[tag] and (
            tag in _BLOCKS
            or tag in _NON_TEXT_TAGS
            or self._current.block is not self._current
        ):
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            self._n_plain_chars += 0 if self._current.is_link else len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        root = self._elements[0]
        while self._current is not root:
            self._close_through(self._current.tag)
        self._end_line()
        for element in self._elements:
            may_wrap_page = (
                element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
            )
            wraps_page = (
                may_wrap_page
                and element.holds_title
                and 2 * element.n_chars > root.n_chars
            )
            element.is_furniture = element.parent.is_furniture or (
                element.is_furniture and not wraps_page
            )
            if element.tag == "h1" and element.article:
                element.is_furniture = element.article.is_furniture

    def _close_through(self, tag: str) -> None:
        while True:
            closed = self._current
            if closed.block is closed:
                self._end_line()
            self._current = closed.parent
            self._current.n_chars += closed.n_chars
            self._current.holds_title |= closed.holds_title
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            n_plain_chars = min(self._n_plain_chars, len(text))
            self.lines.append(
                Line(text, n_plain_chars, self._n_tags, self._current.block)
            )
            self._current.n_chars += n_plain_chars
            self._n_tags = 0
        self._parts, self._n_plain_chars = [], 0


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(tag, "", parent, parent.block, parent.container, parent.article)
    is_hidden = has_boilerplate_name = False
    if attributes and tag not in ("html", "body", "main"):
        element.names = attributes.get("class") or ""
        element_id = "" if tag in HEADINGS else attributes.get("id")
        has_boilerplate_name = _has_boilerplate_name(
            f"{element.names} {element_id or ''} {attributes.get('role') or ''}"
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    if tag in _BLOCKS:
        element.block = element
    if tag in _CONTAINERS:
        element.container = element
    if tag in ("article", "main") or attributes.get("role") in ("article", "main"):
        element.article = element
    element.is_furniture = has_boilerplate_name or tag in _BOILERPLATE_TAGS
    element.is_unseen = parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS
    element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    element.holds_title = tag in ("h1", "main")
    return element


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    """Check for boilerplate words, ignoring names like `has-sidebar` and `tag-social` that describe the content."""
    relevant_names = (
        name
        for name in names.split()
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    return any(
        word.lower() in _BOILERPLATE_WORDS
        for name in relevant_names
        for word in _NAME_WORDS.findall(name)
    )
