"""Tests for main text extraction on layouts that the decision tree was not trained on. All pages here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.decision_tree import Split, fit_tree
from larder.llm.labelled_pages import generate_labelled_pages
from larder.llm.main_text import extract_main_text, train_block_tree
from larder.llm.page_blocks import flatten
from larder.llm.queries import page_main_texts
from tests.llm.documents import read_sample_rows, with_conflicting_columns

TITLE = "How rye bread keeps"
FIRST_PARAGRAPH = "Rye bread keeps for a week because its sour dough holds water and keeps mould away from the crumb for longer."
SECOND_PARAGRAPH = "Wrap the loaf in linen, stand it on its cut side, and keep it well away from the cold air of the fridge door."
COMMENT = "I have baked this for twenty years and never once thought of standing the loaf on its cut side, thank you."
COOKIE_NOTICE = "We use cookies to improve your visit. By going on you agree to that."
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ["Home", "Recipes", "About us", "Shop"]
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>Storing</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Linen</li><li>A box</ul><p>Enjoy.</p>"
EXPECTED_LINES = [
    TITLE,
    FIRST_PARAGRAPH,
    "Storing",
    SECOND_PARAGRAPH,
    "Linen",
    "A box",
    "Enjoy.",
]

HTML_FRAGMENTS = "<p>|</p>|<a href=x>|</a>|<li>|<td>|<nav>|</div>|<div>|<svg>|<svg/>|<b>|<![|<!--|&|<|>|x| ".split(
    "|"
)

LAYOUTS = {
    "semantic": f"<header><h1>The Bakery</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}</article>"
    f"<section class='comments'><article><p>{COMMENT}</p></article></section></main><aside><p>{COMMENT}</p></aside>"
    f"<footer>{COOKIE_NOTICE}</footer>",
    "class names": f"<body class='has-sidebar'><div id='cookieBar'>{COOKIE_NOTICE}</div><div id='top-menu'>{LINKS}</div>"
    f"<div class='entry-content'>{BODY}<div class='ad-slot'>{COOKIE_NOTICE}</div></div><ol class='commentlist'>"
    f"<li><div class='content'><p>{COMMENT}</p></div></ol><div id='foot'>{COOKIE_NOTICE}</div>",
    "roles": f"<div role='banner'>{COOKIE_NOTICE}</div><div role='main'>{BODY}</div><div role='contentinfo'>{COMMENT}</div>",
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{COOKIE_NOTICE}</div><div>{BODY}</div><div><div><a href='/u'>Ann</a></div>"
    f"<p>{COMMENT}</p></div><div>All rights reserved.</div>",
    "flat": f"<p>Fresh daily</p><ul>{LINKS}</ul><p>{COOKIE_NOTICE}</p>{BODY}<ul>{LINKS}</ul><p>All rights reserved.</p>",
    "further reading": f"<article>{BODY}<h3>Read on</h3><ul>{LINKS}</ul></article>",
    "teaser marked as an article": f"<main>{BODY}</main><article><h3><a href=/>Buns</a></h3><p>Also good.</article>",
    "only the title marked": f"<main>{BODY.replace('<h1>', '<h1 class=post-title>')}</main>",
    "long comments": f"<article>{BODY}</article><div id='comments'>{f'<p>{COMMENT * 20}</p>' * 5}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>All rights reserved.</table>",
    "page in a form": f"<form><nav>{LINKS}</nav><article>{BODY}<form><label>Mail</label></form></article></form>",
    "misleading wrapper": f"<div class='sidebar-layout'><article>{BODY}</article><aside>{COOKIE_NOTICE}</aside></div>",
    "sections": f"<nav>{LINKS}</nav><article><header><h1>{TITLE}</h1><p class='byline'>By Ann</p></header><section>"
    f"<p>{FIRST_PARAGRAPH}</section><section><h2>Storing</h2><p>{SECOND_PARAGRAPH}<ul><li>Linen<li>A box</ul><p>Enjoy.</section></article>",
    "unread parts": f"<title>{COOKIE_NOTICE}</title><style>p {{}}</style><article>{BODY}<script>a = '</p><p>b';</script>"
    f"<!-- <p>{COOKIE_NOTICE}</p> --><p hidden>{COOKIE_NOTICE}</p><div style='display: none'><p>{COOKIE_NOTICE}</p></div>"
    f"<noscript>{COOKIE_NOTICE}</noscript><button>Share</button><span class='sponsored'>{COOKIE_NOTICE}</span></article>",
    "linked title": f"<nav>{LINKS}</nav><article>{BODY.replace(TITLE, f'<a href=/>{TITLE}</a>')}</article>{COOKIE_NOTICE}",
    "form without a title": f"<form><div>{LINKS}</div><div>{BODY.replace('h1', 'h3')}</div></form>",
    "body in two boxes": "<div class='story-text'>"
    + BODY.replace(
        "<ul>",
        f"</div><div class='promo'><p>{COMMENT}</p></div><div class='story-text'><ul>",
    ),
    "only the article": BODY,
    "menu left open": f"<nav><ul>{LINKS}</ul>{COOKIE_NOTICE}<article>{BODY}</article><footer>{COOKIE_NOTICE}</footer>",
    "header left open": f"<header><div>{COOKIE_NOTICE}</div><main>{BODY}</main><footer>{COOKIE_NOTICE}</footer>",
    "state as a class": f"<article class='post comments-open'>{BODY}</article><div id=comments>{COMMENT * 9}</div>",
    "misleading wrapper without a title": f"<nav>{LINKS}</nav><div class='content-sidebar-wrap'><main>"
    f"{BODY.replace('h1', 'h2')}</main><aside>{COOKIE_NOTICE}</aside></div>",
    "joined names": f"<div id=maincontent>{BODY}<div class=adbox>{COOKIE_NOTICE}</div><p id=usercomments>{COMMENT}</div>",
    "aria marks": f"<main>{BODY}<p aria-hidden=true>{COOKIE_NOTICE}<div aria-label='Reader comments'>{COMMENT}</main>",
    "articles within the article": f"<article>{BODY}<section><article><p>{COMMENT}</article></section></article>",
    "longer articles after it": f"<article>{BODY}</article><div><article><p>{COMMENT * 9}</article></div>",
    "longer notice before it": f"<div>{COOKIE_NOTICE * 9}</div><article>{BODY}</article>",
    "comments under their heading": f"<div>{BODY}<h3>2 Comments</h3><p>{COMMENT}<p>{COMMENT}</div>",
    "longer thread without hints": f"<div>{BODY}</div><div><h3>Your say</h3>{f'<p>{COMMENT}</p>' * 9}</div>",
    "logo as a title": f"<div><h1><a href=/>The Bakery</a></h1>{LINKS}</div><div>{BODY.replace('h1', 'h2')}</div>",
    "titled teaser in an aside": f"<aside><article><h1>Buns</h1><p>{COMMENT * 9}</article></aside><div>{BODY}</div>",
    "copyright line": f"<ul>{LINKS}</ul>{BODY}<hr><p>&copy; The Bakery and its many friends</p>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def collect_main_texts(spark, tree, pages: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    )
    return [
        row.text
        for row in extract_main_text(pages_df, tree).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layout(spark, tree, layout):
    assert collect_main_texts(spark, tree, [LAYOUTS[layout]]) == [
        "\n".join(EXPECTED_LINES)
    ]


def test_preserves_article_section_titled_comments(spark, tree):
    page = f"<article>{BODY.replace('<h2>', f'<h2>Comments</h2><p>{COMMENT}</p><h2>')}</article>"
    assert collect_main_texts(spark, tree, [page]) == [
        "\n".join([*EXPECTED_LINES[:2], "Comments", COMMENT, *EXPECTED_LINES[2:]])
    ]


def test_decodes_entities_and_collapses_whitespace(spark, tree):
    page = "<article><p> Salt &amp;\n\t pep<b>per</b>&nbsp;&#233; &lt;p&gt; <a href=/>and</a> oil<br>to taste<p><i>Mix"
    assert collect_main_texts(spark, tree, [page]) == [
        "Salt & pepper é <p> and oil\nto taste\nMix"
    ]


def test_handles_edge_case_pages(spark, tree):
    deeply_nested_page = "<article>" + f"<div><p>{FIRST_PARAGRAPH}" * 20_000
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{LINKS}",
        "<![what]><p>&#" + "9" * 5000 + ";",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        deeply_nested_page,
    ]
    assert collect_main_texts(spark, tree, pages) == [
        "",
        "",
        "",
        "",
        "\ufffd",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    assert collect_main_texts(spark, tree, []) == []


def test_preserves_other_columns(spark, tree):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([("old", BODY)], "text string, html string")
    )
    row = extract_main_text(pages_df, tree).first()
    assert (row.text, row.blocks, row.page) == (
        "\n".join(EXPECTED_LINES),
        "extra",
        "extra",
    )


def test_held_out_accuracy(spark, tree):
    pages = extract_main_text(generate_labelled_pages(spark, seed=1), tree).collect()
    actual_count, expected_count = (
        sum(page[name].count("main") for page in pages)
        for name in ["text", "main_text"]
    )
    assert (
        actual_count > 0.98 * expected_count
        and sum(page.text.count("other") for page in pages) < 0.02 * expected_count
    )


def test_tree_learns_from_custom_labels(spark):
    labelled_rows = [(BODY, f"{TITLE}\nStoring")] * 10 + [(BODY, None), (None, "")]
    headings_tree = train_block_tree(
        spark.createDataFrame(labelled_rows, "html string, main_text string")
    )
    assert collect_main_texts(spark, headings_tree, [BODY]) == [f"{TITLE}\nStoring"]
    assert (
        train_block_tree(spark.createDataFrame([], "html string, main_text string"))
        is True
    )


def test_tree_splits_on_informative_feature():
    features = np.array([[1, 0], [2, 4], [3, 0], [4, 4]], float)
    assert fit_tree(features, features[:, 1] > 0, ["noise", "sign"], 3, 1) == Split(
        "sign", 2.0, False, True
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        block.text and block.text == " ".join(block.text.split())
        for block in flatten("".join(fragments))
    )


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", '<p a="', "</", "<script></s", "<b>", "<div><a href=x>"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert [
        block.text for block in flatten(f"<p>{FIRST_PARAGRAPH}</p>" + opening * 30_000)
    ] == [FIRST_PARAGRAPH]


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in page_main_texts(spark, sample_dir).collect()
    }
    expected_texts = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_sample_rows(sample_dir, "pages")
    }
    assert actual == {
        page_id: (text, len(text)) for page_id, text in expected_texts.items()
    }
