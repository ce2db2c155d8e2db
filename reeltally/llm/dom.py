"""Parse HTML into a flat list of elements in document order, using the standard library parser."""

import re
from html.parser import HTMLParser

from reeltally.llm.page_marks import (
    BOILERPLATE_ROLES,
    BOILERPLATE_TAGS,
    NAMED,
    UNMARKED,
    get_boilerplate_hint,
)

# Inline elements do not break the text flow; void elements have no end tag.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe input noscript object script select style svg template "
    "textarea title video".split()
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Start tag -> (tags it implicitly closes, scope boundary tags that prevent this if nested deeper).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


class Element:
    """A DOM element. Its counts exclude descendants until densities are computed.

    Attributes:
        index: Position in document order. The next `tags` elements are its descendants.
        name: The class attribute, falling back to the id without trailing digits.
        framing: Whether it is in or is itself a menu, header, footer or aside, by tag or role.
        hint: How strongly its name, or being a form, suggests that it is boilerplate.
    """

    __slots__ = (
        "tag parent index name in_link in_main unseen framing hint article chars own_chars "
        "link_chars tags link_tags density density_sum weight"
    ).split()

    def __init__(self, tag: str, parent: "Element | None", index: int) -> None:
        self.tag = tag
        self.parent = parent
        self.index = index
        self.name = ""
        self.in_link = parent is not None and parent.in_link
        self.in_main = tag == "main" or (parent is not None and parent.in_main)
        self.unseen = tag in _NON_TEXT_TAGS or (parent is not None and parent.unseen)
        self.article = self if tag == "article" else parent and parent.article
        self.framing = False
        self.hint = UNMARKED
        self.weight = 1.0
        self.chars = self.own_chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0

    def holds(self, other: "Element") -> bool:
        """Return whether `other` is this element or a descendant. Requires computed densities."""
        return self.index <= other.index <= self.index + self.tags


class Page(HTMLParser):
    """A parsed page, with `elements` (body first) and `texts` as (block number, element, text).

    Any input parses to a tree: unmatched end tags are ignored, and unclosed elements are closed
    with their parent.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body", None, 0)]
        self.texts: list[tuple[int, Element, str]] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        self._block = 0
        self.feed(html)
        self.close()
        _propagate_boilerplate(self.elements)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            depth, boundary = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if depth > boundary:
                self._close_from(depth)
        if (
            tag not in INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open[-1].unseen
        ):
            self._close_from(self._depth("p"))
            self._block += 1
        element = Element(tag, self._open[-1], len(self.elements))
        self.elements.append(element)
        if attrs or tag in BOILERPLATE_TAGS or tag == "form":
            _read_attributes(element, dict(attrs))
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close_from(self._depth(tag))

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self.texts.append((self._block, element, data))
            element.own_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on a keyword unknown to SGML."""
        return self.parse_bogus_comment(start, report)

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self._open.pop()
            self._depths[element.tag].pop()
            self._block += element.tag not in INLINE_TAGS and not element.unseen


def _read_attributes(element: Element, attributes: dict[str, str | None]) -> None:
    """Set the element's name and its link, visibility and boilerplate markers."""
    element.in_link |= element.tag == "a" and "href" in attributes
    element.unseen |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
    element.unseen |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    is_article_header = element.tag == "header" and (element.article or element.in_main)
    element.framing = element.tag in BOILERPLATE_TAGS and not is_article_header
    element.framing |= attributes.get("role") in BOILERPLATE_ROLES

    classes = attributes.get("class") or ""
    element_id = attributes.get("id") or ""
    element.name = classes or element_id.rstrip("0123456789")
    if element.tag == "form":
        element.hint = NAMED
    elif element.name and element.tag != "main" and element.tag not in HEADING_TAGS:
        names = [*classes.split(), element_id]
        element.hint = max(
            get_boilerplate_hint(name, element.tag in INLINE_TAGS) for name in names
        )


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Propagate boilerplate flags to descendants, exempting unclosed headers around main content."""
    content_ancestors = set()
    for element in reversed(elements):
        if (
            element.tag == "main"
            or (element.tag == "h1" and element.article)
            or element in content_ancestors
        ):
            content_ancestors.add(element.parent)
    for element in elements[1:]:
        is_unclosed_header = element.tag == "header" and element in content_ancestors
        element.framing = element.parent.framing or (
            element.framing and not is_unclosed_header
        )
