"""Tests for HTML main text extraction. All pages and hosts are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from starforge.llm import queries, wrappers
from starforge.llm.page_trees import PageTree
from starforge.llm.wrappers import extract_main_text, extract_site_texts, match_trees
from starforge.sources.tables import create_small_df
from tests.llm.corpora import prose, read_stored_rows, with_clashing_columns
from tests.support import collect_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"


def unmarked_page(lines, motto="The finest news since yesterday"):
    """Build an HTML page with no semantic markup identifying the article."""
    body = "".join(f"<p>{line}" for line in lines[1:])
    return (
        f"<div><div>{motto}</div><div><a href=/a>More on {lines[0]}</a></div></div>"
        f"<table><tr><td>Opening hours<td><h2>{lines[0]}</h2>{body}</table><center>Imprint</center>"
    )


def generate_articles(count, seed=0):
    rng = random.Random(seed)
    return [[prose(rng, 12) for _ in range(rng.randrange(2, 7))] for _ in range(count)]


def test_tree_matching_preserves_sibling_order_and_ancestry():
    a = PageTree(0, "<h1>a</h1><div><p>b</p><ul><li>c</ul></div><pre>d</pre>").root
    b = PageTree(1, "<pre>e</pre><div><ul><li>f</ul></div><p>g</p>").root
    size, pairs = match_trees(a, b)
    assert (size, [pair[:2] for pair in pairs]) == (5, [(1, 1)])


def test_removes_constant_nodes_and_keeps_varying_content():
    articles = generate_articles(4)
    assert extract_site_texts(list(map(unmarked_page, articles))) == [
        "\n".join(lines) for lines in articles
    ]
    assert "Imprint" in extract_site_texts([unmarked_page(articles[0])])[0]


def test_removes_site_wide_boilerplate_but_keeps_common_sentence():
    articles = [
        article + ["So it goes."] * (n % 2)
        for n, article in enumerate(generate_articles(8))
    ]
    pages = [
        f"<article><p>{'<p>'.join(article)}<p>Please donate.</article>"
        for article in articles
    ]
    assert extract_site_texts(pages) == ["\n".join(article) for article in articles]


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_template():
    article = [line for lines in generate_articles(2) for line in lines][:5]
    versions = [
        [*article, *extra_lines[:1]] for extra_lines in generate_articles(9, seed=1)
    ]
    for articles in ([article] * 9, versions):
        pages = [
            f"<article><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}</article>"
            for lines in articles
        ]
        assert extract_site_texts(pages) == ["\n".join(lines) for lines in articles]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<title>t</title><script>x='<p>no</p>'</script><p> a\n &amp;&#233;<b>b</b><br>c",
            "a &éb c",
        ),
        (
            "<header>h</header><article><header><h1>T</h1></header>x<aside>no</aside>y",
            "T\nx\ny",
        ),
        (
            "<article><p>a <span class='ad'>buy</span>b<form><p>Name</form></article>else",
            "a b",
        ),
        (
            "<main><p>Story</p><div id=comments><article>First!</article></div></main>",
            "Story",
        ),
        (
            "<div class='has-sidebar'><p>Story<div hidden>no</div><!-- no --></div>",
            "Story",
        ),
        (
            "<div class=sidebar-left><div class=sidebar>no</div><h1>Title</h1>Story",
            "Title\nStory",
        ),
        ("<div class=header><h1>Site</h1></div><p>Story", "Story"),
        ("<form><article><p>Story</article></form>", "Story"),
        ("<pre><span class=comment># why</span> code</pre>", "# why code"),
        ("</div><p><b>open<p>next</i><![bad]><div", "open\nnext"),
        ("<P title='a > b'>1 < 2<svg/> <SCRIPT>if (a<b) {}</Script >ok", "1 < 2 ok"),
        (
            "&#" + "9" * 5000 + "; kept" + "<a" * 100_000,
            "\N{REPLACEMENT CHARACTER} kept",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article></article><div>elsewhere</div>", "elsewhere"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_site_texts([page]) == [text]


def test_long_pages_are_aligned_without_truncation():
    articles = [
        [f"line {page} {n}" for n in range(6000 + 2 * page)] for page in range(2)
    ]
    bodies = [
        "".join(f"<h2>{a}</h2><p>{b}</p>" for a, b in zip(lines[::2], lines[1::2]))
        for lines in articles
    ]
    texts = extract_site_texts(
        [f"<div>Top</div>{body}<div>End</div>" for body in bodies]
    )
    assert texts == ["\n".join(article) for article in articles]


def test_removes_entire_template_from_long_pages_of_unequal_length():
    template = [f"Menu {n}" for n in range(30)]
    articles = [[f"line {size} {n}" for n in range(size)] for size in (20, 170)]
    pages = [
        "".join(f"<h2>{a}</h2><p>{b}</p>" for a, b in zip(lines[::2], lines[1::2]))
        for lines in (template + article for article in articles)
    ]
    assert extract_site_texts(pages) == ["\n".join(article) for article in articles]


def test_splitting_long_child_lists_preserves_match_size(monkeypatch):
    rng = random.Random(0)

    def generate_markup(depth):
        tags = rng.choices(
            ["div", "section", "pre"], k=rng.randrange(8) if depth else 0
        )
        return (
            "".join(f"<{tag}>{generate_markup(depth - 1)}</{tag}>" for tag in tags)
            or "text"
        )

    tree_pairs = [
        [PageTree(page, generate_markup(3)).root for page in range(2)]
        for _ in range(100)
    ]
    expected_sizes = [match_trees(a, b)[0] for a, b in tree_pairs]
    monkeypatch.setattr(wrappers, "STRETCH", 2)
    assert [match_trees(a, b)[0] for a, b in tree_pairs] == expected_sizes


def test_infers_template_per_host_and_handles_edge_case_rows(spark, many_partitions):
    articles = generate_articles(120)
    urls = [
        f"https://Big.example/{n}" if n % 10 else f"//small.example:80/{n}"
        for n in range(120)
    ]
    rows = [
        (n, urls[n], unmarked_page(article, urls[n][:10]))
        for n, article in enumerate(articles)
    ]
    edge_case_rows = [
        rows[1],
        (None, None, "<p>Alone"),
        (200, "x", None),
        (201, "", ""),
    ]
    pages_df = with_clashing_columns(
        create_small_df(spark, rows + edge_case_rows, PAGES_SCHEMA)
    )

    extracted_df = extract_main_text(pages_df, cohort_pages=30).select(
        "page_id", "text", "host"
    )

    expected = [(n, "\n".join(article)) for n, article in enumerate(articles)]
    expected += [expected[1], (None, "Alone"), (200, ""), (201, "")]
    assert collect_multiset(extracted_df) == Counter((*row, "host") for row in expected)
    assert extract_main_text(create_small_df(spark, [], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "repeated, text", [("", ""), ("<pre>Not found</pre>", "Not found")]
)
def test_heavily_duplicated_page_does_not_affect_template_detection(
    spark, many_partitions, settings, repeated, text
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    pages = [
        (unmarked_page(article), "\n".join(article))
        for article in generate_articles(100)
    ]
    pages += pages[:20] + [(repeated, text)] * 4900
    rows = [(n, f"https://news.example/{n}", page) for n, (page, _) in enumerate(pages)]

    extracted_df = extract_main_text(create_small_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )

    assert collect_multiset(extracted_df) == Counter(
        (n, expected) for n, (_, expected) in enumerate(pages)
    )


def test_query_extracts_article_text_blocks(spark, large_dir):
    expected = Counter()
    for page_id, url, page in read_stored_rows(
        large_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_multiset(queries.html_extraction(spark, large_dir)) == expected
