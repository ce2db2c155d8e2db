"""Compute structural statistics for a page's elements and detect its title heading."""

from collections import Counter
from itertools import pairwise
from typing import NamedTuple

from reeltally.llm.dom import HEADING_TAGS, INLINE_TAGS, Element
from reeltally.llm.page_marks import MENTIONED

# Character thresholds for a sentence, and for a passage that counts as prose without paragraphs.
SENTENCE_CHARS = 80
_PASSAGE_CHARS = 400

_PARAGRAPH_TAGS = frozenset("blockquote dd li p pre td".split())
_CONTROL_TAGS = frozenset("button input select textarea".split())
_ENTRY_TAGS = frozenset("article div li".split())


class _Heading(NamedTuple):
    """A heading, with the counts of non-boilerplate prose characters and links that precede it."""

    element: Element | None
    prose: int
    links: int


class Outline:
    """Aggregate counts for each element's subtree, excluding boilerplate.

    Attributes:
        prose: Number of characters outside links and headings.
        blocks: Number of blocks containing prose, plus headings.
        headings, controls: Number of non-empty headings and of form controls.
        entries: Number of child containers with nested elements, such as the posts in a thread.
        title: The heading of the page's article, if one is detected.
    """

    def __init__(self, elements: list[Element]) -> None:
        self.prose = Counter()
        self.blocks = Counter()
        self.headings = Counter()
        self.controls = Counter()
        self.entries = Counter()
        self._in_paragraphs = Counter()
        subtree_counters = (
            self.prose,
            self.blocks,
            self.headings,
            self.controls,
            self._in_paragraphs,
        )
        inline_chars = Counter()
        for node in reversed(elements):
            if node.framing:
                continue
            prose_chars = inline_chars[node] + count_direct_prose_chars(node)
            if node.tag in INLINE_TAGS:
                inline_chars[node.parent] += prose_chars
            elif node.tag in HEADING_TAGS:
                self.headings[node] = self.blocks[node] = int(node.chars > 0)
            else:
                self.prose[node] += prose_chars
                self.blocks[node] += prose_chars > 0
                self._in_paragraphs[node] += prose_chars * (node.tag in _PARAGRAPH_TAGS)
                self.controls[node] += node.tag in _CONTROL_TAGS
                self.entries[node.parent] += node.tag in _ENTRY_TAGS and node.tags > 1
            for counts in subtree_counters:
                if count := counts.get(node):
                    counts[node.parent] += count
        self.title = self._find_title(elements)

    def reads_as_text(self, node: Element, min_chars: int) -> bool:
        """Check for low link density and either `min_chars` in paragraphs or a long passage."""
        has_text = (
            self._in_paragraphs[node] >= min_chars or self.prose[node] >= _PASSAGE_CHARS
        )
        return has_text and 2 * node.link_chars < node.chars

    def _find_title(self, elements: list[Element]) -> Element | None:
        """Return the first heading of the highest rank, preferring one inside an `article`.

        Skips headings in minor containers hinted as boilerplate, and the site name (a heading with
        only a menu before the next one). Except for an `h1`, the title must precede most prose.
        """
        hinted_nodes, excluded_nodes, headings, prose_chars, link_count = (
            set(),
            set(),
            [],
            0,
            0,
        )
        for node in elements[1:]:
            if node.parent in hinted_nodes or node.hint > MENTIONED:
                hinted_nodes.add(node)
                is_minor = (
                    node.hint > MENTIONED
                    and 2 * self.prose[node] <= self.prose[elements[0]]
                )
                if node.parent in excluded_nodes or is_minor:
                    excluded_nodes.add(node)
            if (
                node.tag in HEADING_TAGS
                and self.headings[node]
                and node not in excluded_nodes
            ):
                headings.append(_Heading(node, prose_chars, link_count))
            elif node not in hinted_nodes:
                prose_chars += count_direct_prose_chars(node)
            link_count += node.tag == "a"

        def is_title_candidate(heading: _Heading, next_heading: _Heading) -> bool:
            precedes_menu = (
                next_heading.links - heading.links > 2
                and next_heading.prose - heading.prose < SENTENCE_CHARS
            )
            is_site_name = (
                precedes_menu
                and next_heading.element
                and heading.element not in hinted_nodes
            )
            return not is_site_name and (
                heading.element.tag == "h1" or 2 * heading.prose <= prose_chars
            )

        pairs = pairwise([*headings, _Heading(None, prose_chars, link_count)])
        candidates = (
            heading.element
            for heading, next_heading in pairs
            if is_title_candidate(heading, next_heading)
        )
        return min(
            candidates, key=lambda title: (title.tag, not title.article), default=None
        )


def count_direct_prose_chars(node: Element) -> int:
    """Count the characters directly inside an element, excluding link text and boilerplate."""
    return 0 if node.in_link or node.framing else node.own_chars
