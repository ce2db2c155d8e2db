"""Composite text density, density sums and the body-path threshold (Sun, Song and Liao, 2011).

Main content has many characters per tag and little link text. Each element is assigned a density
and the sum of its children's densities. The container with the highest sum is taken as the core of
the article. The minimum density on its path to the body is the threshold for other regions.

Text in a menu, header, footer or aside counts as link text. An element whose name suggests such
boilerplate contributes only a fraction of its density to its parent.
"""

from math import e, log

from reeltally.llm.dom import HEADING_TAGS, INLINE_TAGS, Element
from reeltally.llm.page_marks import HINT_WEIGHTS

# Tags that appear within an article but are never its container.
CONTENT_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | set("blockquote dd dl dt figcaption figure li ol p pre ul".split())
)

# Multiplier for a favoured container's density sum.
_BOOST_FACTOR = 4

# Added to every density sum so that containers with very little text are ranked by weight.
_SCORE_BONUS = 20


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted by the ratios of all text and tags to link text and tags.

    Zero divisors are treated as 1, as is the link character count of a page without link text.
    """
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = log(chars / (chars - link_chars) * link_chars + page_link_ratio * chars + e)
    return (
        chars / tags * log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def compute_densities(elements: list[Element]) -> None:
    """Compute each element's counts, density and density sum in place, bottom-up.

    Text directly inside an element is treated as an additional child.
    """
    for element in elements:
        element.chars = element.own_chars
        element.link_chars = (
            element.own_chars if element.in_link or element.framing else 0
        )
    link_chars = max(sum(element.link_chars for element in elements), 1)
    link_ratio = link_chars / max(sum(element.chars for element in elements), 1)

    for node in reversed(elements):
        if node.chars > node.link_chars:
            counts = node.chars, node.tags, node.link_chars, node.link_tags
            node.density = composite_density(*counts, link_ratio)
            node.density_sum += composite_density(node.own_chars, 0, 0, 0, link_ratio)
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (node.tag == "a" and node.in_link)
            parent.density_sum += node.density * HINT_WEIGHTS[node.hint]


def find_densest_container(
    elements: list[Element], favoured: Element | None = None
) -> Element | None:
    """Return the container with the highest weighted density sum, taking the first on a tie.

    Densities must already be computed. Boilerplate hints lower the weight of an element's whole
    subtree, while `article` elements and `favoured` boost it.
    """
    for node in elements[1:]:
        num_boosts = (node is favoured) + (
            node.tag == "article" and not node.parent.article
        )
        node.weight = (
            node.parent.weight * HINT_WEIGHTS[node.hint] * _BOOST_FACTOR**num_boosts
        )
    containers = (
        elem
        for elem in elements
        if elem.chars > elem.link_chars and elem.tag not in CONTENT_TAGS
    )
    return max(
        containers,
        key=lambda elem: (elem.density_sum + _SCORE_BONUS) * elem.weight,
        default=None,
    )


def path_to_body(node: Element) -> list[Element]:
    """Return the element and its ancestors, ending with the body."""
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def density_threshold(densest_container: Element) -> float:
    """Return the minimum density on the path from the densest container to the body."""
    return min(node.density for node in path_to_body(densest_container))
