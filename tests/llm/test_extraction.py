"""Tests for main-text extraction on synthetic sites."""

import random
from collections import Counter
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm import extraction
from gridloom.llm.extraction import extract_main_text
from gridloom.llm.page_tree import article_mask, parse_page
from tests.llm.corpus import collect_sorted, prose, with_clashing_columns
from tests.support import make_df, collect_tuples, without_broadcasts

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = prose(1, 60)


def pages(spark, rows):
    return make_df(
        spark,
        PAGE_SCHEMA,
        [
            {"page_id": n, "url": url, "html": html}
            for n, (url, html) in enumerate(rows)
        ],
    )


def collect_texts(df) -> list[str]:
    return [row.text for row in collect_sorted(df, "page_id")]


def make_page_with_unmarked_boilerplate(body: str) -> str:
    """Wrap the body in boilerplate that cannot be identified by tag or class."""
    return f"<div><ul><li>Home<li>Shop</ul></div><div>{body}</div><div>We use biscuits.</div><p>All rights reserved"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "plain &amp; simple &#x1F600;&nbsp;&eacute; &unknown; 1 < 2",
            ["plain & simple 😀 é &unknown; 1 < 2"],
        ),
        (
            "<title>t</title><script>var t='</p>';</script><style>p{}</style><p>a<!-- <p>b --></p>",
            ["a"],
        ),
        (
            "<p><b>un<i>closed<br>line<p> next \n\t one </b>goes on",
            ["unclosed line", "next one goes on"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "<header>site</header><nav>menu</nav><p>a</p><aside>side</aside><form>Find</form><footer>foot",
            ["a"],
        ),
        (
            "<div>teaser</div><article><header><h1>a</h1></header>b<article>comment</article></article>",
            ["a", "b"],
        ),
        (
            "<main>outside<article>a<div class='adSlot'>buy</div><section id=comments><p>me</section>b",
            ["a", "b"],
        ),
        (
            "<form><div class='has-sidebar'><nav>menu</nav><main><p>a <button>Like</button>b</p></main></form>",
            ["a b"],
        ),
        (
            "<p class='shadow reading'>a<p hidden>x<p style='display: none'>y<h2 id=related-work>b",
            ["a", "b"],
        ),
        ("</div></p><![if x]><?php ?>a<![bogus[ x ]]><div/>b", ["a", "b"]),
        (
            "<form><div class=sidebar-left><nav>menu</nav><article><h1>a</h1>b<p class=ad>buy",
            ["a", "b"],
        ),
        ("<p>a<div class=related><article><h2>teaser</h2></article></div>", ["a"]),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            f"<main><p>{ARTICLE_TEXT}</main><article><h2>Next</h2><p>{prose(2, 12)}</article>",
            [ARTICLE_TEXT],
        ),
        (
            f"<main><article><h1>a</h1>{ARTICLE_TEXT}</article><article>teaser</article><p>{prose(2, 200)}",
            ["a", ARTICLE_TEXT],
        ),
        (
            f"<article>{ARTICLE_TEXT}</article><article>{prose(2, 30)}</article>",
            [ARTICLE_TEXT, prose(2, 30)],
        ),
        (
            "<div class='post comments-open'><p>a</div><div class='comment-list'>me</div>",
            ["a"],
        ),
        (
            f"<div class=comments-open>{ARTICLE_TEXT}</div><div class=cookie-law-info>Accept all</div>",
            [ARTICLE_TEXT],
        ),
        (
            "<article>a<section id=related-work>b</section><section id=binary-search>c</section>",
            ["a", "b", "c"],
        ),
        (
            "<article>a<div class=related-by-topic><a href=x>Read this</a> too</div></article>",
            ["a"],
        ),
        (
            "<p>The <span class=search-term>wind</span> farm<span class=ad>buy</span>",
            ["The wind farm"],
        ),
        (
            f"<article>a</article><h2>3 Comments</h2><article>{ARTICLE_TEXT}</article><p>me too",
            ["a"],
        ),
        (
            "<article><h2>Comments</h2>Python's start with #.</article>",
            ["Comments", "Python's start with #."],
        ),
    ],
    ids=range(24),
)
def test_extracts_article_blocks_from_markup(html, blocks):
    page = parse_page(html)
    assert (
        list(
            compress(page.blocks, article_mask(page.layout, [True] * len(page.blocks)))
        )
        == blocks
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <article> <svg> <!-- <![ < > &# x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks_and_valid_subtree_ranges(fragments):
    _, blocks, _, subtrees = parse_page(" ".join(fragments))
    assert all(text and text == " ".join(text.split()) for text in blocks)
    assert all(0 <= start < end <= len(blocks) for _, start, end, _ in subtrees)


def test_template_is_removed_only_on_host_where_it_recurs(spark):
    rows = [
        (
            f"http://{'www.' * (n % 2)}big.example/{n}",
            make_page_with_unmarked_boilerplate(f"<p>{prose(n)}</p>"),
        )
        for n in range(200)
    ]
    rows.append(
        ("http://other.example/", make_page_with_unmarked_boilerplate("<p>alone</p>"))
    )
    with without_broadcasts(spark):
        result = collect_sorted(
            extract_main_text(pages(spark, rows), use_markup=False), "page_id"
        )
    assert [(row.text, row.n_template_blocks) for row in result[:-1]] == [
        (prose(n), 4) for n in range(200)
    ]
    assert (
        result[-1].text
        == "Home\n\nShop\n\nalone\n\nWe use biscuits.\n\nAll rights reserved"
    )


def test_common_sentences_and_duplicate_articles_are_not_templates(spark):
    articles = [[prose(n), "It was a fine day."][: 1 + n % 2] for n in range(20)] + [
        ["Often fetched."]
    ] * 200
    rows = [
        (
            f"https://news.example/{n}",
            f"<article><p>{'<p>'.join(blocks)}<p>Sign up for more!</article>",
        )
        for n, blocks in enumerate(articles)
    ]
    assert collect_texts(extract_main_text(pages(spark, rows))) == [
        "\n\n".join(blocks) for blocks in articles
    ]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_preserves_text_shared_by_article_versions(spark, tag):
    versions = [[prose(90, 30), prose(91, 50), f"Updated 12:0{n}"] for n in range(5)]
    articles = [*versions, *([prose(n)] for n in range(9))]
    bodies = [
        f"<{tag}><div><p>{'<p>'.join(blocks[:2])}</div>{''.join(blocks[2:])}</{tag}>"
        for blocks in articles
    ]
    rows = [("http://alone.example/", body) for body in bodies[:5]]
    rows += [
        ("http://news.example/", make_page_with_unmarked_boilerplate(body))
        for body in bodies
    ]
    assert collect_texts(extract_main_text(pages(spark, rows))) == [
        "\n\n".join(blocks) for blocks in versions + articles
    ]


def test_template_removal_matches_reference_on_random_unmarked_sites(spark):
    """A tree is a block's text or a tuple of trees. Widgets come from a shared pool with per-host probabilities."""

    def list_subtrees(tree) -> list:
        return [tree] + (
            []
            if isinstance(tree, str)
            else [node for child in tree for node in list_subtrees(child)]
        )

    def extract_blocks(tree, templates=()) -> list[str]:
        if tree in templates or isinstance(tree, str):
            return [] if tree in templates else [tree]
        return [text for child in tree for text in extract_blocks(child, templates)]

    def render_html(tree) -> str:
        return (
            f"<p>{tree}</p>"
            if isinstance(tree, str)
            else f"<div>{''.join(map(render_html, tree))}</div>"
        )

    def make_widget(depth: int):
        is_block = depth == 0 or rng.random() < 0.3
        return (
            f"w{rng.randrange(60)}"
            if is_block
            else tuple(make_widget(depth - 1) for _ in range(rng.randint(1, 3)))
        )

    rng, rows, expected = random.Random(3), [], []
    widgets = [make_widget(3) for _ in range(14)]
    thresholds = extraction.TemplateThresholds(share=0.2, pages_on_any_host=40)
    for host, n_pages in enumerate([1, 4, 5, 12, 30, 90]):
        widget_probs, trees = [
            rng.choice([0.05, 0.2, 0.5, 0.85, 1]) for _ in widgets
        ], []
        for n in range(n_pages):
            children = [
                widget
                for widget, prob in zip(widgets, widget_probs)
                if rng.random() < prob
            ]
            children.insert(
                rng.randint(0, len(children)), (prose(n, 20), prose(100 + n, 20))
            )
            trees.append(tuple(children))
        counts = Counter(node for tree in trees for node in set(list_subtrees(tree)))
        min_pages = {
            node: min(n_pages * (0.8 if len(extract_blocks(node)) == 1 else 0.2), 40)
            for node in counts
        }
        templates = {
            node for node, count in counts.items() if count >= max(min_pages[node], 5)
        }
        rows += [(f"http://{host}.example/", render_html(tree)) for tree in trees]
        expected += ["\n\n".join(extract_blocks(tree, templates)) for tree in trees]
    result = extract_main_text(pages(spark, rows), thresholds)
    assert (
        collect_texts(result) == expected
        and result.where("n_template_blocks > 0").count() > 130
    )


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    section_layout = "<div><p>Chess<p>Go</div><p>story {}<p>Closed on Sundays."
    main_layout = "<main><p>story {}<div><p>Rules<p>Clubs</div></main>"
    article_layout = "<article><p>story {}<p>A fine day."
    layouts = [section_layout, main_layout, article_layout] * 1000 + [
        "<p>story {}"
    ] * 48_000
    rows = [
        (f"http://big.example/{n}", layout.format(n))
        for n, layout in enumerate(layouts)
    ]
    texts = collect_texts(extract_main_text(pages(spark, rows)))
    assert texts[:3] == ["story 0", "story 1", "story 2\n\nA fine day."]
    assert texts == [
        f"story {n}" + "\n\nA fine day." * (layout == article_layout)
        for n, layout in enumerate(layouts)
    ]


def test_output_is_unchanged_when_template_list_limit_is_exceeded(spark, monkeypatch):
    bodies = ["<p>{}<p>Notice", "<article><p>{}<p>Notice</article>", "<p>{}"] * 4
    rows = [
        (
            f"http://big.example/{n}",
            make_page_with_unmarked_boilerplate(body.format(prose(n))),
        )
        for n, body in enumerate(bodies)
    ]
    pages_df = pages(spark, [*rows, (None, "<p>Notice")] * 2).selectExpr(
        "bigint(NULL) AS page_id", "url", "html"
    )
    thresholds = extraction.TemplateThresholds(pages_on_any_host=8)
    baseline = collect_tuples(extract_main_text(pages_df, thresholds))
    monkeypatch.setattr(extraction, "_LISTED_TEMPLATES", 1)
    with without_broadcasts(spark):
        assert collect_tuples(extract_main_text(pages_df, thresholds)) == baseline
    articles = [
        prose(n) + "\n\nNotice" * ("<article>" in body) for n, body in enumerate(bodies)
    ]
    assert sorted(text for _, _, text, _ in baseline) == sorted(
        [*articles, "Notice"] * 2
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(n, 5) for n in range(30_000)]
    rows = [
        (None, None),
        ("", ""),
        ("no url", "<nav>menu</nav>"),
        (None, "<p>" + "<p>".join(paragraphs)),
    ]
    pages_df = with_clashing_columns(pages(spark, rows))
    assert (
        collect_texts(extract_main_text(pages_df.union(pages_df)))
        == [""] * 6 + ["\n\n".join(paragraphs)] * 2
    )
    assert collect_tuples(extract_main_text(pages_df.limit(0))) == []
