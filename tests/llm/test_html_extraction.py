"""Tests for main text extraction. Pages are synthetic, except those read from the test dataset."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.decision_tree import Split, fit_tree
from millrace.llm.html_blocks import extract_text_blocks
from millrace.llm.html_examples import generate_example_pages
from millrace.llm.html_extraction import extract_main_text, train_block_classifier
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_normalized_rows,
    make_dataframe,
)

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
COMMENT = generate_text(3, 60)
LINKS = "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(5))


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_classifier(generate_example_pages(spark))


def extract(spark, tree, pages):
    extracted_df = extract_main_text(
        make_dataframe(spark, "n long, html string", enumerate(pages)), tree
    )
    return [row.text for row in extracted_df.orderBy("n").collect()]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("a<b>b</b>c<br>d \n&nbsp; e<P>f", ["abc d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#x41;&#0066; 1 < 2 <3", ["<p> &amp; AB 1 < 2 <3"]),
        ("<script>a='</p>'</SCRIPT >x<!-- <p>y -->z<style>p{}", ["xz"]),
        ("""<p title="a > b" lang=it's>x</p><svg/>y<title>t</title><p""", ["x", "y"]),
        ("&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "65;", ["\ufffdA"]),
        (
            "<div>" * 50_000 + "</span></p>" * 50_000 + "deep" + "<a b='" * 50_000,
            ["deep"],
        ),
    ],
    ids=range(6),
)
def test_splits_malformed_html_into_text_blocks(page, texts):
    assert [block[0] for block in extract_text_blocks(page)] == texts


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &#;!-x1", "<p", "<a href", "<script", "</p>", "<!--"]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    for text, n_words, link_density, *_ in extract_text_blocks("".join(fragments)):
        assert (
            text == text.strip()
            and n_words == len(text.split(" "))
            and 0 <= link_density <= 1
        )


def test_decision_tree_learns_xor():
    a = np.array([0, 0, 2, 2])
    b = np.array([0, 2, 0, 2])
    expected = Split("a", 1, Split("b", 1, False, True), Split("b", 1, True, False))
    assert fit_tree({"a": a, "b": b}, a != b, max_depth=3, min_leaf=1) == expected


def test_extracts_articles_from_unseen_layouts(spark, tree):
    pages = [
        f"<body class=has-sidebar><div role=banner>Site</div>"
        f"<div class='cookie-bar'>{COMMENT}</div><main>"
        f"<article><header><h1>Title</h1></header><p>{FIRST}<div class=shareBox>Tell all</div>"
        f"<p>Yes.<p>{SECOND}<form><p>{COMMENT}</form><p hidden>{COMMENT}</p></article>"
        f"<div id=comments><article><p>{COMMENT}</article></div></main><p>{COMMENT}",
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}"
        f"<tr><td><ul>{LINKS}</ul><div>Made by <a href=/>us</a></div></table>",
        f"<form><p>{COMMENT}<div id=story><h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</div></form>",
    ]
    assert extract(spark, tree, pages) == [f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}"] * 3


ARTICLE = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
MENU = f"<ul>{LINKS}</ul>"
THREAD = f"<div><p>{COMMENT}</p></div>" * 4
MISLEADING_PAGES = {
    "a wrapper named like a sidebar": f"<div class=content-sidebar><article>{ARTICLE}</article>"
    f"<aside>{COMMENT}</aside></div>",
    "an article named like comments": f"<article class='post comments-open'>{ARTICLE}</article>"
    f"<div id=comments><article>{THREAD}</article></div>",
    "a menu that never closes": f"<nav>{MENU}<article>{ARTICLE}</article><footer>{COMMENT}",
    "a titled box in a sidebar": f"<div class=sidebar-content><h1>About</h1><p>{COMMENT}</div>"
    f"<div>{ARTICLE}</div>",
    "inserts within blocks": f"<article><h1>Title</h1><p>{FIRST}<span class=ad><span>Buy</span> now"
    f"</span></p><ins class=adsbygoogle>{COMMENT}</ins><p>Y<span hidden>no</span>es.<p>{SECOND}",
    "custom elements": f"<cookie-banner>{COMMENT}</cookie-banner><article>{ARTICLE}"
    f"<newsletter-signup>{COMMENT}</newsletter-signup></article>",
    "more than the article in main": f"<main><p>{COMMENT}<article>{ARTICLE}</article>{THREAD}",
    "teasers": f"<article>{ARTICLE}</article><article><h2>More</h2><p>{COMMENT}</article>",
    "comments known by their heading": f"<div>{ARTICLE}</div><div><h3>4 Comments</h3>{THREAD}",
    "notices without a name": f"<div>{COMMENT}</div>{MENU}<div>{ARTICLE}</div><p>{generate_text(4, 30)}",
    "a table for a layout": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{COMMENT}</table>",
    "a headline above the marked text": f"{MENU}<h1>Title</h1><div class=entry><p>{FIRST}<p>Yes."
    f"<p>{SECOND}</div><p>{COMMENT}",
    "an article in parts": f"<div class=story><h1>Title</h1><p>{FIRST}<p>Yes.</div><p>{COMMENT}"
    f"<div class=story><p>{SECOND}</div>",
    "bare sections": f"<div><section><h1>Title</h1><p>{FIRST}</section>"
    f"<section><p>Yes.<p>{SECOND}</section></div><p>{COMMENT}",
    "a lead apart from the body": f"<article><div class=post-lead><h1>Title</h1><p>{FIRST}</div>"
    f"<div class=post-body><p>Yes.<p>{SECOND}</div></article><p>{COMMENT}",
}


def test_extracts_exact_article_from_misleading_markup(spark, tree):
    actual = dict(
        zip(MISLEADING_PAGES, extract(spark, tree, MISLEADING_PAGES.values()))
    )
    assert actual == dict.fromkeys(
        MISLEADING_PAGES, f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}"
    )


def test_holdout_exact_match_rate_meets_threshold(spark, tree):
    holdout_df = generate_example_pages(spark, 800).exceptAll(
        generate_example_pages(spark)
    )
    extracted_df = extract_main_text(holdout_df, tree)
    assert extracted_df.filter("text = main_text").count() >= 0.97 * 400


def test_extracts_articles_from_pages_table_without_shuffle(spark, tree, test_data):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages_df = spark.read.parquet(str(test_data / "sf0.1" / "pages.parquet")).drop(
        "url"
    )
    expected = [
        (n, extract_article_text(page), len(extract_article_text(page)))
        for n, page in collect_normalized_rows(pages_df)
    ]
    extracted_df = extract_main_text(pages_df, tree)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert_rows_equal(extracted_df, expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tree):
    long_text = generate_text(4, 100_000)
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, f"<article>{long_text}" + "<p>x" * 20_000),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "text long, html string", rows)
    )
    full_text = long_text + "\n\nx" * 20_000
    expected = [("", 0, "extra")] * 3 + [(full_text, len(full_text), "extra")]
    assert_rows_equal(
        extract_main_text(pages_df, tree).select("text", "n_chars", "blocks"), expected
    )
    assert extract(spark, tree, []) == []
    assert train_block_classifier(generate_example_pages(spark).limit(0)) is True
