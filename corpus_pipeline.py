"""Convert raw documents to training tokens in five stages, materializing each before the next begins.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All but the last
preserve their input columns. Every stage accepts null and duplicate IDs, extra columns and empty tables. Handling
of null or empty text is documented per stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from borrowdesk.llm import bpe, pii
from borrowdesk.llm.columns import pack_columns, unpack_columns
from borrowdesk.llm.decontamination import drop_contaminated
from borrowdesk.llm.inputs import read_corpus_table, read_vocabulary
from borrowdesk.llm.language import fit_language_model, identify_languages
from borrowdesk.llm.near_duplicates import drop_near_duplicates
from borrowdesk.sources.scratch import scratch_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and keep documents that score at least ``MIN_LANGUAGE_SCORE``.

    This drops null texts, texts with no letters or in an unseen script, and ambiguous texts. A null ``lang`` is filled
    with the prediction. If no document has a ``lang`` to train on, only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(pack_columns(docs, text=col("text")), model)
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return unpack_columns(
        predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE).withColumn(
            "row", labelled_row
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity, 5-word shingles) and all texts without words."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted_df = pii.redact(docs, pii.fit_span_classifier(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a decode round-trip flag per document. Null text yields no tokens."""
    return bpe.round_trip(docs, read_vocabulary()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet and read back. It goes to a new subdirectory of ``out_dir`` named after
    the stage or, by default, to the cluster's shared directory, where it is kept until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        if out_dir is None:
            docs = scratch_table(result_df)
        else:
            result_df.write.parquet(f"{out_dir}/{name}")
            docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
