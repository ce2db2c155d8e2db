"""Extract the main text of web pages using composite text density.

Selects the subtree with the highest density sum (see `text_density`), plus the branches along its
path to the body that meet the threshold. The page title bounds the article: content starts at the
title, and outside the common ancestor of the title and the densest subtree, only containers of the
same kind are included. Within the selection, an element whose name suggests boilerplate is dropped
only if its structure also differs from prose.
"""

from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from reeltally.llm.dom import Element, Page
from reeltally.llm.page_marks import MENTIONED, NAMED, TOPICAL, UNMARKED
from reeltally.llm.page_outline import SENTENCE_CHARS, Outline, count_direct_prose_chars
from reeltally.llm.text_density import (
    CONTENT_TAGS,
    path_to_body,
    find_densest_container,
    compute_densities,
    density_threshold,
)

# Tags treated as a continuation of adjacent content, regardless of their text density.
_FLOW_TAGS = CONTENT_TAGS | set("caption table tbody tfoot thead tr".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Map each (`page_id`, `url`, `html`) row to (`page_id`, `url`, `text`, `n_chars`).

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are separated by a blank line. Null HTML, or HTML without main text, yields an empty string.
    Pages are never truncated by length or depth, and density ties are broken by document order.
    Null IDs, null URLs and duplicate rows are preserved. Other columns are ignored, and empty input
    yields empty output. No shuffle is required.
    """
    texts = pages.select("page_id", "url", main_text_column(col("html")).alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def main_text_column(html: Column) -> Column:
    """Apply `parse_main_text` to an HTML column using an Arrow UDF."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (parse_main_text(page.as_py() or "") for page in pages), pa.string()
        )

    return extract(html.cast("string"))


def parse_main_text(html: str) -> str:
    """Return the text blocks of a page's main content, joined in document order."""
    page = Page(html)
    selected = _select_main_content(page.elements)
    chunks = (chunk for chunk in page.texts if selected[chunk[1].index])
    blocks = (
        "".join(chunk[2] for chunk in block)
        for _, block in groupby(chunks, itemgetter(0))
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _select_main_content(elements: list[Element]) -> list[bool]:
    """Return a mask of the elements whose direct text is main content."""
    compute_densities(elements)
    outline = Outline(elements)
    title_path = path_to_body(outline.title) if outline.title else []
    for ancestor in title_path:
        ancestor.hint = UNMARKED
    title_container = next(
        (el for el in title_path if outline.prose[el] >= SENTENCE_CHARS), None
    )
    densest = find_densest_container(elements, favoured=title_container)
    if densest is None:
        return [False] * len(elements)
    threshold = density_threshold(densest)
    selected = _select_content_branches(densest, threshold, elements, outline)
    _drop_boilerplate(selected, densest, threshold, elements, outline)
    return selected


def _select_content_branches(
    densest: Element, threshold: float, elements: list[Element], outline: Outline
) -> list[bool]:
    """Select the densest container and the branches along its path that continue its content."""
    path, body, title = path_to_body(densest), elements[0], outline.title
    if title and title.index > densest.index + densest.tags:
        title = None
    scope = densest.article or next(
        (node for node in path if title and node.holds(title)), body
    )
    child_on_path = {parent: child for child, parent in pairwise(path)}

    def is_content_branch(branch: Element, sibling: Element) -> bool:
        is_dense = branch.density >= threshold
        similar = branch.tag == sibling.tag and (
            branch.tag == "section" or branch.name == sibling.name
        )
        follows = branch.index > sibling.index
        is_single_block = outline.blocks[branch] < 2
        if not scope.holds(branch):
            if densest.article:
                return branch is title and not outline.headings[scope]
            return is_dense and similar and follows and not is_single_block
        if densest.article or branch.tag in _FLOW_TAGS:
            return True
        if title and not follows:
            return branch.index + branch.tags >= title.index
        if similar and (branch.name or branch.tag == "section"):
            return True
        is_notice = is_single_block and branch.parent.chars == body.chars
        return is_dense and not is_notice

    selected = [scope is body] * len(elements)
    for node in elements[1:]:
        if node.holds(densest):
            selected[node.index] = scope.holds(node)
        elif node.parent in child_on_path:
            selected[node.index] = is_content_branch(node, child_on_path[node.parent])
        else:
            selected[node.index] = selected[node.parent.index]
    return selected


def _drop_boilerplate(
    selected: list[bool],
    densest: Element,
    threshold: float,
    elements: list[Element],
    outline: Outline,
) -> None:
    """Deselect boilerplate, link lists and elements whose structure confirms a boilerplate hint."""
    hinted, prose_indices = set(), []
    for node in elements:
        if node.parent in hinted or (node.hint and not node.holds(densest)):
            hinted.add(node)
        elif selected[node.index] and count_direct_prose_chars(node):
            prose_indices.append(node.index)

    def is_boilerplate(node: Element) -> bool:
        if node.holds(densest):
            return node.hint > MENTIONED and not outline.reads_as_text(
                densest, SENTENCE_CHARS
            )
        if outline.controls[node]:
            return True
        at_edge = (
            not prose_indices or not prose_indices[0] < node.index < prose_indices[-1]
        )
        is_section = node.tag == "section" or outline.headings[node]
        if node.hint == NAMED or (node.hint == TOPICAL and not is_section):
            return at_edge or not outline.reads_as_text(node, SENTENCE_CHARS)
        return (at_edge and outline.entries[node] > 1) or not outline.reads_as_text(
            node, 1
        )

    dropped = set()
    for node in elements[1:]:
        mostly_links = node.link_tags > 2 and 4 * node.link_chars > 3 * node.chars
        is_menu = mostly_links and node.tag != "p" and node.density < threshold
        if (
            node.framing
            or node.parent in dropped
            or is_menu
            or (node.hint and is_boilerplate(node))
        ):
            dropped.add(node)
            selected[node.index] = False
