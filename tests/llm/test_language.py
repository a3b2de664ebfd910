import math
import re
from collections import Counter

import pytest

from borrowdesk.llm import queries
from borrowdesk.llm.language import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import documents, get_executed_plan, table

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("The weather is nothing like the weather there.", "en"),
    ("With this thing, they thought, anything goes.", "en"),
    ("Die schöne Küche ist nicht so schlecht.", "de"),
    ("Это очень хорошая погода.", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [*EXAMPLES, (None, "fr"), ("", "es"), ("sans étiquette", None)],
        )
    )


def ngrams(text: str) -> list[str]:
    normalised = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
    return [
        normalised[i : i + n]
        for n in (1, 2, 3, 4)
        for i in range(len(normalised) - n + 1)
    ]


def test_scores_match_naive_bayes_posteriors(spark, model):
    texts = ["so", "ist", "e", "Die, the!"]
    for row, text in zip(
        identify_languages(documents(spark, texts), model).collect(), texts, strict=True
    ):
        joint_probs = {}
        for language in ("de", "en", "ru"):
            language_examples = [
                example for example, label in EXAMPLES if label == language
            ]
            counts = Counter(
                ngram for example in language_examples for ngram in ngrams(example)
            )
            likelihoods = [
                0.9 * counts[ngram] / counts.total() + 0.1 / 2**16
                for ngram in ngrams(text)
            ]
            joint_probs[language] = (
                len(language_examples) / len(EXAMPLES) * math.prod(likelihoods)
            )
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        unknown_prob = 1e-3 * 2 ** (-16 * len(ngrams(text)))
        assert row.score == pytest.approx(
            max(joint_probs.values()) / (sum(joint_probs.values()) + unknown_prob)
        )


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    long_text = "the weather " * 200 + "schöne Küche " * 60_000
    texts = [None, "", "12 + 3 = 15 ½ 🙂", "погода", "погода", long_text]
    df = documents(spark, texts).selectExpr(
        "*", "'x' AS row", "'y' AS guess", "'z' AS score"
    )
    result = identify_languages(df, model)
    assert "Exchange" not in get_executed_plan(result)
    predictions = result.collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "ru",
        "ru",
        "de",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert {(row.row, row.guess) for row in predictions} == {("x", "y")}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        table(spark, LABELLED_SCHEMA, [("same", "b"), ("same", "a")])
    )
    assert identify_languages(documents(spark, ["same"]), tied_model).first()[2:] == (
        "a",
        pytest.approx(0.5),
    )


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    untrained_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(documents(spark, ["text"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            table(
                spark,
                LABELLED_SCHEMA,
                [("a", str(n)) for n in range(MAX_LANGUAGES + 1)],
            )
        )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    held_out_df = queries.document_languages(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    ).collect()
    assert 200 < len(rows) < 300
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_unseen_scripts_score_near_zero_but_corpus_and_mixed_text_score_high(
    spark, sample_dir
):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = fit_language_model(sample_df)
    unseen_texts = [
        "Это язык, которого модель не видела.",
        "这是一种模型从未见过的语言",
        "Αυτή είναι μια άλλη γλώσσα.",
    ]
    mixed_text = f"{EXAMPLES[0][0]} {unseen_texts[0]} {EXAMPLES[1][0]}"
    scores = [
        row.score
        for row in identify_languages(
            documents(spark, [*unseen_texts, mixed_text]), model
        ).collect()
    ]
    assert max(scores[:-1]) < 1e-6 and scores[-1] > 0.99
    assert identify_languages(sample_df, model).filter("score < 0.5").isEmpty()
