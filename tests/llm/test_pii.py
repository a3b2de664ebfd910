"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from borrowdesk.llm import pii, queries
from borrowdesk.llm.pii.candidates import find_base_spans
from borrowdesk.llm.pii.model import estimate_accuracies
from tests.llm.corpus import documents, get_executed_plan

MASKING_CASES = {
    "Write to jo.1@mail.example.org or call +1 (555) 010-9999.": "Write to <EMAIL> or call <PHONE>.",
    "🙂 from 192.0.2.7, card 4111 1111 1111 1111": "🙂 from <IP>, card <CARD>",
    "mistyped 4111111111111112 here": "mistyped <ACCOUNT> here",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "<SECRET>"',
    "Dear Mrs. Quillfeather, meet John Smith at 12 Elm Street.": "Dear <PERSON>, meet <PERSON> at <ADDRESS>.",
    "SSN 123-45-6789, phone (555) 010-1234, born 1980-02-03": "SSN <SSN>, phone <LOCAL_PHONE>, born <BIRTH_DATE>",
    "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN <IBAN> please",
    "both at once +378282246310005": "both at once <PHONE>",
}
NON_PII_TEXTS = [
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 of 2020-02-03",
    "order 9999888877776 holds 0.1234567890123456 of version 1.2.3.400",
    "They met near Paul Mill Road and The Old Bridge.",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(reversed_digits(value))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(reversed_digits(value)) <= 19
            and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(reversed_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return pii.fit_span_classifier(
        documents(spark, [*MASKING_CASES, *NON_PII_TEXTS, None])
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*"aé@._- +(0", "@b.c", "25", "256", "1.2.", "000000"]))
)
def test_linear_time_search_matches_reference_regexes(parts):
    assert list(find_base_spans("".join(parts))) == reference_pii_spans("".join(parts))


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], size=(40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, labels, -labels) * (
        rng.random((40_000, 4)) < 0.7
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_redacts_pii_and_preserves_similar_non_pii(spark, classifier):
    df = documents(spark, [*MASKING_CASES, *NON_PII_TEXTS, "", None, None]).selectExpr(
        "*", "1 AS spans", "2 AS row"
    )
    result = pii.redact(df, classifier)
    assert result.columns == df.columns and "Exchange" not in get_executed_plan(result)
    assert [row.text for row in result.collect()] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
        "",
        None,
        None,
    ]


def test_finds_pii_after_long_repetitive_prefix(spark, classifier):
    texts = [
        fragment * 200_000 + " , a@b.c"
        for fragment in ("a", "1", "a-", "@", "1 ", "+1")
    ]
    texts += ["9" * 5000 + ".1.1.1 , a@b.c"]
    rows = pii.find_personal_data(documents(spark, texts), classifier).collect()
    assert [row.spans for row in rows] == [
        [("email", len(text) - 5, len(text))] for text in texts
    ]


def test_empty_corpus_falls_back_to_unweighted_vote(spark):
    untrained_classifier = pii.fit_span_classifier(documents(spark, []))
    assert set(untrained_classifier.accuracies) == {0.8}
    assert (
        pii.redact(documents(spark, ["ask John Smith"]), untrained_classifier)
        .first()
        .text
        == "ask <PERSON>"
    )


def test_query_preserves_all_base_spans_in_sample(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(reference_pii_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in pii.BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == len(
            re.findall(r'token = "\w{20}', texts[row.doc_id])
        )
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])


def test_redacts_every_line_of_large_log(spark, classifier):
    # Synthetic addresses. The email address contains an IP address, so their spans overlap.
    log = "é 10.0.0.1 wrote to a@10.0.0.2 🙂\n" * 10_000
    assert (
        pii.redact(documents(spark, [log]), classifier).first().text
        == "é <IP> wrote to <EMAIL> 🙂\n" * 10_000
    )
