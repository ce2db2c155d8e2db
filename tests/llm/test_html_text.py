"""Test main text extraction on synthetic pages, with and without semantic markup."""

import html
import math
import random
import re
from itertools import product

import pytest

from reeltally.llm import queries
from reeltally.llm.dom import Page
from reeltally.llm.html_text import extract_main_text, parse_main_text
from reeltally.llm.text_density import (
    composite_density,
    find_densest_container,
    compute_densities,
    density_threshold,
)
from tests.llm.corpus import read_sample_rows, with_extra_columns
from tests.support import assert_same_rows

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after a winter of repairs to its outer wall. " * 3
    + "So."
)
SECOND_PARAGRAPH = (
    "Boats came back within hours, and the market sold fish again by the evening. " * 3
    + "Yes."
)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
HEADER_HTML = f"<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header>"
COMMENTS_HTML = f"<div><b>A reader</b><p>{SECOND_PARAGRAPH}</p></div>" * 6


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><div>© Us {LINKS_HTML}</div>",
        f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<td>{LINKS_HTML}</table>",
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1><div>{ARTICLE_HTML}</div></div>",
        f"<header>Site</header><div class='cookie-bar'>{FIRST_PARAGRAPH}</div><main><article><header>"
        f"<h1>Title</h1></header><p>{FIRST_PARAGRAPH}<div class=ad>Buy</div><form>Your name<input></form>"
        f"<p>{SECOND_PARAGRAPH}{LINKS_HTML}<footer>Tags</footer></article><section id='comments'>"
        f"<article>{ARTICLE_HTML * 5}</article></section></main><aside>{ARTICLE_HTML}</aside>",
        f"<form class='sidebar-left'><div>{FIRST_PARAGRAPH}</div><article><h1>Title</h1><section><p>{FIRST_PARAGRAPH}"
        f"</section><section><p>{SECOND_PARAGRAPH}<p hidden>Unseen</section></article></form>",
    ],
    ids=[
        "plain divs",
        "layout table",
        "title beside the text",
        "full frame",
        "wrapped",
    ],
)
def test_extracts_article_text(page):
    assert parse_main_text(page) == f"Title\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


MISLEADING_PAGES = {
    "page in a form": f"<form><div class=menu>Hello</div><div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
    "layout class": f"<div class=sidebar-right><div><h1>Title</h1>{ARTICLE_HTML}</div>"
    f"<div class=sidebar>{FIRST_PARAGRAPH}</div></div>",
    "state class": f"{LINKS_HTML}<article class='post comments-open'><h2>Title</h2>{ARTICLE_HTML}</article>",
    "anchor": f"<article><h2 id=related-work>Title</h2>{ARTICLE_HTML}</article>",
    "header of the post": f"<div><div class=post-header><h1>Title</h1></div>{ARTICLE_HTML}</div>",
    "boxed title": f"{LINKS_HTML}<div><div class=post-header><h1>Title</h1></div><div>{ARTICLE_HTML}",
    "header in main": f"<header>Site</header><main><header><h1>Title</h1></header>{ARTICLE_HTML}</main>",
    "inline advert": f"<article><h1>Title</h1><ins class=ad>Buy now</ins>{ARTICLE_HTML}</article>",
    "long comments": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div id=comments><h2>Said</h2>{ARTICLE_HTML * 9}",
    "titled comments": f"<div><h1>Title</h1>{ARTICLE_HTML}</div><div id=comments><h1>Said</h1>{ARTICLE_HTML * 9}",
    **{
        f"unmarked notices of {size}": f"{LINKS_HTML}<div>{FIRST_PARAGRAPH[:size]}</div><div><h1>Title</h1>{ARTICLE_HTML}"
        f"</div><div><p>© {SECOND_PARAGRAPH[:size]}</p></div>"
        for size in (75, 150, 230)
    },
    **{
        f"body in {name}": f"{LINKS_HTML}<{tag}><h1>Title</h1><div class='{name}'>{ARTICLE_HTML}</div></{tag}>"
        for tag, name in (
            ("article", "entry-content share-enabled"),
            ("div", "article-body ad-free"),
        )
    },
    "site name and wrapper": f"{HEADER_HTML}<div class=content-sidebar-wrap><article><h2>Title</h2>{ARTICLE_HTML}"
    f"</article><div class=sidebar><h3>About</h3><p>{FIRST_PARAGRAPH}</div></div>",
    "site name and state": f"{HEADER_HTML}<article class='post comments-open'><h2>Title</h2>{ARTICLE_HTML}",
    "unmarked site name": f"<div><h1>Site</h1></div>{LINKS_HTML}<div><h2>Title</h2>{ARTICLE_HTML}</div>",
    "form and second rank": f"<form><input>{LINKS_HTML}<div><h2>Title</h2>{ARTICLE_HTML}</div></form>",
    **{
        f"comments in {name}, {tag}": f"{HEADER_HTML}<main><{tag}><h1>Title</h1>{ARTICLE_HTML}</{tag}>"
        f"<div id={name}><h2>Said</h2>{COMMENTS_HTML}</div></main>"
        for name in ("discussion", "disqus_thread", "kommentare", "reacties")
        for tag in ("article", "div")
    },
    **{
        f"{name} within the article": f"<article><h1>Title</h1>{ARTICLE_HTML}<div id={name}>{COMMENTS_HTML}"
        for name in ("discussion", "comments")
    },
    "teasers as articles": f"<article><h1>Title</h1>{ARTICLE_HTML}</article>"
    + f"<article><h3>Also</h3><p>{FIRST_PARAGRAPH}</p></article>" * 3,
    "long advert in the text": f"<article><h1>Title</h1><p>{FIRST_PARAGRAPH}</p><div class=ad>{FIRST_PARAGRAPH}</div>"
    f"<p>{SECOND_PARAGRAPH}</p><div class=share-this>Share this</div></article>",
}


@pytest.mark.parametrize("layout", MISLEADING_PAGES)
def test_extracts_exact_text_despite_misleading_or_missing_markup(layout):
    assert (
        parse_main_text(MISLEADING_PAGES[layout])
        == f"Title\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    "name",
    [
        "market-share",
        "related-work",
        "social-impact",
        "the-menu",
        "cookies",
        "discussion",
    ],
)
def test_keeps_content_section_with_boilerplate_keyword_in_id_or_class(box, name):
    for tag, attr, text in product(
        ("section", "div"), ("id", "class"), (SECOND_PARAGRAPH, "Sales rose.")
    ):
        section = f"<{tag} {attr}={name}><h2>More</h2><p>{text}</p></{tag}>"
        page = f"{HEADER_HTML}<{box}><h1>Title</h1><p>{FIRST_PARAGRAPH}</p>{section}</{box}>"
        assert parse_main_text(page) == f"Title\n\n{FIRST_PARAGRAPH}\n\nMore\n\n{text}"


def test_density_threshold_filters_sibling_containers():
    sparse = "<div><span>Home</span></div>" * 3
    page = f"{LINKS_HTML}<div><h1>Title</h1>{ARTICLE_HTML}</div><div>{ARTICLE_HTML}</div><div>{sparse}</div>"
    assert parse_main_text(page) == "\n\n".join(
        ["Title", FIRST_PARAGRAPH, SECOND_PARAGRAPH, FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    )


def test_density_sum_tie_selects_first_container():
    assert (
        parse_main_text("<article><p>one two</article><article><p>six ten</article>")
        == "one two"
    )


def generate_random_tree(rng: random.Random, depth: int) -> tuple:
    """Return a random node, either (tag, text) or (tag, children)."""
    if not depth or rng.random() < 0.3:
        return rng.choice("ppa"), rng.choice("xyz") * rng.choice(
            [5, 30, rng.randrange(1, 600)]
        )
    return "div", [
        generate_random_tree(rng, depth - 1) for _ in range(rng.randint(1, 5))
    ]


def list_node_paths(node: tuple, ancestors: tuple = ()) -> list[tuple]:
    """Return the path from the root to each node, in document order."""
    children = node[1] if isinstance(node[1], list) else []
    return [
        (*ancestors, node),
        *(
            path
            for child in children
            for path in list_node_paths(child, (*ancestors, node))
        ),
    ]


def markup(node: tuple) -> str:
    inner = node[1] if isinstance(node[1], str) else "".join(map(markup, node[1]))
    return f"<{node[0]} href=x>{inner}</{node[0]}>"


@pytest.mark.parametrize("seed", range(60))
def test_densities_threshold_and_text_match_recursive_reference(seed):
    rng = random.Random(seed)
    body = "body", [("p", "first"), *(generate_random_tree(rng, 3) for _ in range(3))]

    def get_leaf_texts(node, tags="pa"):
        return [
            path[-1][1] for path in list_node_paths(node) if path[-1][0] in tuple(tags)
        ]

    def count_chars(node, tags="pa"):
        return sum(map(len, get_leaf_texts(node, tags)))

    def density(node):
        link_count = len(get_leaf_texts(node, "a")) - (node[0] == "a")
        link_ratio = max(count_chars(body, "a"), 1) / count_chars(body)
        return composite_density(
            count_chars(node),
            len(list_node_paths(node)) - 1,
            count_chars(node, "a"),
            link_count,
            link_ratio,
        )

    def extract_text(node, selected):
        is_menu = len(get_leaf_texts(node, "a")) > 2 and count_chars(
            node, "a"
        ) > 0.75 * count_chars(node)
        if is_menu and density(node) < threshold:
            return ""
        if isinstance(node[1], str):
            return node[1]
        if not selected and not any(node is other for other in densest_path):
            parent = next(path[-2] for path in paths if path[-1] is node)
            is_notice = len(get_leaf_texts(node, "p")) < 2 and count_chars(
                parent
            ) == count_chars(body)
            return (
                extract_text(node, True)
                if density(node) >= threshold and not is_notice
                else ""
            )
        return "".join(
            extract_text(child, selected or node is densest_path[-1])
            for child in node[1]
        )

    paths = list_node_paths(body)
    container_paths = [path for path in paths if isinstance(path[-1][1], list)]
    densest_path = max(container_paths, key=lambda path: sum(map(density, path[-1][1])))
    threshold = min(map(density, densest_path))
    elements = Page(markup(body)).elements
    compute_densities(elements)

    assert [element.density for element in elements] == pytest.approx(
        [density(p[-1]) for p in paths]
    )
    assert paths[find_densest_container(elements).index] is densest_path
    assert density_threshold(find_densest_container(elements)) == pytest.approx(
        threshold
    )
    assert parse_main_text(markup(body)).replace("\n", "") == extract_text(body, False)


def test_boilerplate_only_page_returns_empty_text():
    page = f"<header><h1>Site</h1>{ARTICLE_HTML}</header><div class=cookie>Accept</div><footer>Us</footer>"
    assert parse_main_text(page) == ""


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a &amp;\n\t<b>b</b>c<br>d&#33; </p>", "a & bc d!"),
        (
            "<title>t</title><script>x='</p>'</script><p>a<!-- b --><style>p{}</style>c",
            "ac",
        ),
        ("<p>See <a href=x>this page</a>.</p></i></div><![odd]>", "See this page."),
        ("bare text", "bare text"),
        (LINKS_HTML, ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(6),
)
def test_blocks_are_decoded_and_cleaned(page, text):
    assert parse_main_text(page) == text


def test_density_matches_published_formula():
    base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.3) == pytest.approx(
        25 * math.log(10, base)
    )


def extract_reference_article(page: str) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_query_extracts_exact_articles_from_sample_pages(spark, large_sample):
    pages = read_sample_rows(large_sample, "pages", "page_id", "url", "html")
    articles = [
        (page_id, url, extract_reference_article(page)) for page_id, url, page in pages
    ]

    result = queries.page_texts(spark, str(large_sample))

    assert result.columns == ["page_id", "url", "text", "n_chars"]
    assert_same_rows(result.collect(), [(*row, len(row[2])) for row in articles])


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n\n".join([FIRST_PARAGRAPH] * 5000)
    rows = [
        (None, None, "<p>😀"),
        (1, "u", None),
        (1, "u", None),
        (2, "u", f"<p>{FIRST_PARAGRAPH}" * 5000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = with_extra_columns(pages, "text n_chars")
    expected = [
        (None, None, "😀", 1),
        (1, "u", "", 0),
        (1, "u", "", 0),
        (2, "u", long_text, len(long_text)),
    ]

    assert_same_rows(extract_main_text(pages).collect(), expected)
    assert extract_main_text(pages.limit(0)).collect() == []
