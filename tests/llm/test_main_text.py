import html
import random
import re

import pyarrow.parquet as pq
import pytest

from borrowdesk.llm import queries
from borrowdesk.llm.main_text import extract_main_text, fit_block_tree, sample_pages
from borrowdesk.llm.main_text.blocks import text_blocks
from tests.llm.corpus import get_executed_plan, table, words

ONE, TWO, NOISE = (" ".join(words(30, seed)) for seed in range(3))
LINKS = "<ul>" + "<li><a href='/x'>Some page</a>" * 3 + "</ul>"
ARTICLE = f"<h1>A title</h1><p>{ONE}<p>Short.<p>{TWO}</p>"

# Layouts absent from the tree's training data, all containing the same article.
UNSEEN_LAYOUTS = [
    f"<header>{NOISE}</header><nav>{LINKS}</nav><article>{ARTICLE}</article><aside>{NOISE}</aside><footer>{NOISE}",
    f"<body class='has-sidebar'><div id=cookieBanner>{NOISE}</div><div class='entry-content'>{ARTICLE}</div>"
    f"<div id='comments'><article><div class='content'>{NOISE}</div></article></div>",
    f"<form><main>{ARTICLE}<div class='advert'>{NOISE}</div><form>{NOISE}</form></main>{LINKS}</form>",
    f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}</div><div>All rights reserved</div>",
    f"<p>{NOISE}</p><article>{ARTICLE}<p hidden>{NOISE}<section class='comments'>{NOISE}</section></article><p>{NOISE}",
    f"<div class=q><p>{NOISE}</div><div class=r>{LINKS}</div><div class=s>{ARTICLE}</div><div class=t><p>{NOISE}</div>",
    f"<div>{NOISE}</div><section>{ARTICLE}</section><div><h3>Replies</h3>"
    + f"<div><b>Reader</b><p>{NOISE}</div>" * 9,
    f"<table><tr><td>{LINKS}<p>{NOISE}</td><td>{ARTICLE}</td></tr></table><p>{NOISE}",
    f"<nav>{LINKS}</nav><article><h1><a href=x>A title</a></h1><p>{ONE}<p><a href=y>Short.</a><p>{TWO}</article>",
    f"<article><h1>A title</h1><section><p>{ONE}</section><div><p>Short.</div><section><p>{TWO}</section></article>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(sample_pages(spark))


def extract_texts(spark, tree, pages) -> list[str]:
    return [
        row.text
        for row in extract_main_text(
            table(spark, "html string", zip(pages)), tree
        ).collect()
    ]


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, UNSEEN_LAYOUTS) == [
        f"A title {ONE} Short. {TWO}"
    ] * len(UNSEEN_LAYOUTS)


def random_page(seed: int) -> tuple[str, list[str]]:
    """Return a random page and its article's words. The seed selects semantic tags, CSS classes or plain divs."""
    rng, article_words = random.Random(seed), []

    def random_text(
        min_words: int, max_words: int, collected: list[str] | None = None
    ) -> str:
        generated = words(rng.randint(min_words, max_words), rng.random())
        if collected is not None:
            collected += generated
        return " ".join(generated)

    def wrap(tag: str, css_class: str, content: str) -> str:
        return [
            f"<{tag}>{content}</{tag}>",
            f"<div class={css_class}>{content}</div>",
            f"<div>{content}</div>",
        ][seed % 3]

    body = f"<h1>{random_text(2, 12, article_words)}</h1><p>{random_text(15, 90, article_words)}"
    body += "".join(
        f"<p>{random_text(1, rng.choice([4, 30, 90]), article_words)}"
        for _ in range(rng.randint(0, 6))
    )
    boilerplate = [
        wrap("nav", "menu", LINKS),
        wrap(
            "aside",
            "sidebar",
            f"<h3>{random_text(1, 3)}</h3><p>{random_text(5, 40)}</p>{LINKS}",
        ),
        wrap("dialog", "cookie-notice", f"<p>{random_text(10, 40)}"),
        wrap(
            "aside",
            "comments",
            "".join(
                f"<div><p>{random_text(2, 60)}</div>" for _ in range(rng.randint(1, 6))
            ),
        ),
        wrap("footer", "footer", random_text(3, 20)),
    ]
    return (
        "".join(
            rng.sample([wrap("article", "post", body), *rng.sample(boilerplate, 3)], 4)
        ),
        article_words,
    )


def test_word_precision_and_recall_on_random_layouts(spark, tree):
    pages, articles = zip(*map(random_page, range(300)))
    extracted = [text.split() for text in extract_texts(spark, tree, pages)]
    true_positives = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(extracted, articles)
    )
    assert true_positives >= 0.98 * sum(
        map(len, extracted)
    ) and true_positives >= 0.98 * sum(map(len, articles))
    assert all(
        actual == expected
        for seed, (actual, expected) in enumerate(zip(extracted, articles))
        if seed % 3 != 2
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>un<b>bro</b>ken<br>line\n\t end<P>next", ["unbroken line end", "next"]),
        ("&lt;p&gt; &amp;amp; &#233;&euro; a < b", ["<p> &amp; é€ a < b"]),
        (
            "<script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>no --><title>no</title>yes",
            ["yes"],
        ),
        (
            "<!DOCTYPE html><![odd]><a title='a > b' href=x>link</a></div></p>after<svg/>!",
            ["link", "after!"],
        ),
        ("<div style='display: none'><p>no</div>yes<p unfinished='", ["yes"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in text_blocks(markup)] == blocks


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "</b>",
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script>",
        "<svg ",
        "&",
        "&#" + "9" * 50,
    ],
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert len(text_blocks(unit * 100_000 + "&#" + "1" * 5000)) <= 1


def test_handles_edge_case_pages_and_column_name_collisions(spark, tree):
    long_page = "<article>" + f"<p>{ONE}" * 5000
    assert extract_texts(spark, tree, [None, "", LINKS, LINKS, long_page]) == [
        "",
        "",
        "",
        "",
        " ".join([ONE] * 5000),
    ]
    assert extract_texts(spark, tree, []) == []
    result = extract_main_text(
        table(spark, "html string, text int, page int", [(f"<article>{ONE}", 1, 2)]),
        tree,
    )
    assert result.first()[1:] == (2, ONE) and "Exchange" not in get_executed_plan(
        result
    )


def test_rejects_labelled_pages_without_text(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(
            table(
                spark,
                "html string, content array<string>",
                [(None, []), ("<p>unlabelled", None)],
            )
        )


def test_query_extracts_articles_from_sample(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_main_text(spark, sample_dir).collect()) == sorted(
        expected
    )
