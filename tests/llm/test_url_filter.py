import random
import re

import pytest

from borrowdesk.llm import queries
from borrowdesk.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from tests.llm.corpus import get_executed_plan, table, words

LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate benign URLs and three kinds of abusive URL, each distinguished by a different feature."""
    rng, urls = random.Random(seed), []
    for site, page in zip(words(count, seed), words(count, -seed)):
        suffix = rng.choice(["com", "org", "co.uk"])
        abusive_urls = [
            f"http://{rng.getrandbits(80):x}.{suffix}/{page}",
            f"https://{site}.{suffix}/{page}?"
            + "&".join(f"{param}=1" for param in "abcdef"[: rng.randint(4, 6)]),
            f"https://{site}.zip/{page}",
        ]
        benign_url = (
            f"https://{site}.{suffix}/{page}{rng.choice(['', '/2', '?page=3'])}"
        )
        urls.append(
            (rng.choice(abusive_urls), True)
            if rng.random() < 0.3
            else (benign_url, False)
        )
    return urls


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_url_model(table(spark, LABELLED_SCHEMA, []))


def test_held_out_accuracy_without_python_udfs(spark, many_tasks):
    train_df = table(
        spark,
        LABELLED_SCHEMA,
        [*make_labelled_urls(900, 1), (None, True), ("http://a.org/", None)],
    )
    result = classify_urls(
        table(spark, LABELLED_SCHEMA, make_labelled_urls(400, 2)),
        fit_url_model(train_df, trees=5, sample_rows=600),
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    assert sum((row.verdict == BLOCK) == row.blocked for row in result.collect()) >= 392


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untaught):
    long_path = "/" + "ab1/" * 50_000
    expected = [
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/a", "example.net", "/EN/a", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("://net/a://b.org/fr/", "net", "/a://b.org/fr/", "net/", BLOCK),
        ("http://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", ALLOW),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("http://a.net" + long_path, "a.net", long_path, "net/", BLOCK),
        *[(url, "", "", None, ALLOW) for url in ("example.net/", "", "", None)],
    ]
    df = table(spark, "url string", expected).selectExpr(
        "*", "1 AS host", "2 AS suffix", "3 AS entropy"
    )
    classified_rows = classify_urls(df, untaught, queries.URL_RULES).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified_rows
    ] == expected
    assert {(row.suffix, row.entropy) for row in classified_rows} == {(2, 3)}


def test_tied_rules_block_and_single_class_model_predicts_that_class(spark, untaught):
    df = table(spark, LABELLED_SCHEMA, [("http://a.org/", True)])
    assert (
        classify_urls(df, untaught, [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "org")])
        .first()
        .verdict
        == BLOCK
    )
    assert classify_urls(df, fit_url_model(df)).first().verdict == BLOCK
    assert classify_urls(df.limit(0), untaught).collect() == []


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = [
        ("http://Best-Casino7.example/",),
        ("http://roads.example/casino",),
        (None,),
    ]
    labelled_df = label_by_host_words(table(spark, "url string", urls))
    assert [row.blocked for row in labelled_df.collect()] == [True, False, False]


def test_query_learns_abusive_hosts_in_sample(spark, sample_dir):
    unmatched_rows = [
        row
        for row in queries.url_verdicts(spark, sample_dir).collect()
        if row.rule is None
    ]
    is_abusive = [
        bool(re.search(r"\b(ads|adult|bets|casino|pills|spam)\b", row.host))
        for row in unmatched_rows
    ]
    assert (
        any(is_abusive)
        and [row.verdict == BLOCK for row in unmatched_rows] == is_abusive
    )
