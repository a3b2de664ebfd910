import pytest

import corpus_pipeline
from borrowdesk.llm.inputs import read_vocabulary
from tests.llm.corpus import replace_words, table, words

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def write_inputs(spark, data_dir, document_rows, benchmark_items) -> str:
    table(spark, DOCUMENTS_SCHEMA, document_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "item_id long, text string", enumerate(benchmark_items)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    original = words(200, "original")
    item = " ".join(words(20, "item"))
    texts = {
        1: " ".join(original),
        2: " ".join(replace_words(original, [100], 0)),
        3: f"it quotes {item} in full",
        # Synthetic email address.
        4: "write to someone@example.org today",
        5: "12345 !!!",
        6: None,
        7: "",
        8: " ".join(words(60_000, "long")),
        9: "Этого языка никто не учил.",
        None: "this one has no id",
    }
    languages = dict.fromkeys([1, 3, None], "xx")
    rows = [
        (doc_id, text, languages.get(doc_id), None, None, "mine")
        for doc_id, text in texts.items()
    ]
    data_dir = write_inputs(spark, tmp_path, [*rows, rows[0]], [item])
    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_by_stage = [
        sorted(row.doc_id or 0 for row in stage_rows) for stage_rows in stage_outputs
    ]
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 8],
        [0, 1, 3, 4, 8],
        [0, 1, 4, 8],
        [0, 1, 4, 8],
    ]
    assert (4, "write to <EMAIL> today", "xx", None, 22, "mine") in stage_outputs[-1]

    tokens_by_id = {rank: token for token, rank in read_vocabulary().items()}
    decoded = {
        row.doc_id: b"".join(map(tokens_by_id.get, row.token_ids)).decode()
        for row in result
    }
    assert decoded == {row.doc_id: row.text for row in stage_outputs[-1]}
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)


def test_empty_inputs_return_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    df = table(
        spark,
        "doc_id long, text string, lang string",
        [(1, "é", None), (2, "42", None), (3, None, None)],
    )
    assert corpus_pipeline.keep_known_languages(spark, df, "").collect() == [
        (1, "é", None)
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [0, 3, 3]),
        ("near_dedup", [0, 0, 1, 2, 3]),
        ("decontamination", [0, 0, 1, 2, 3, 3]),
        ("pii", [0, 0, 1, 2, 3, 3]),
        ("bpe", [0, 0, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, tmp_path, name, kept
):
    rows = [
        (None,) * 6,
        (1, None, "xx"),
        (2, "", "xx"),
        *[(3, "plain words", "xx")] * 2,
        (None, "more words", "xx"),
    ]
    data_dir = write_inputs(spark, tmp_path, rows, [None, ""])
    colliding_cols = (
        "row",
        "key",
        "text_key",
        "lang_pred",
        "spans",
        "masked",
        "offset",
        "token_ids",
        "decoded",
        "a.b",
    )
    df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", *(f"map(1, 2) `{c}`" for c in colliding_cols)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, df, data_dir)
    assert sorted(row.doc_id or 0 for row in result.collect()) == kept
    assert name == "bpe" or result.dtypes == df.dtypes
