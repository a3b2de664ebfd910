"""Queries that run each corpus operator on a full table. Each takes a SparkSession and a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, size

from borrowdesk.llm import bpe, pii
from borrowdesk.llm.columns import text_key
from borrowdesk.llm.decontamination import flag_contamination
from borrowdesk.llm.inputs import read_corpus_table, read_vocabulary
from borrowdesk.llm.language import fit_language_model, identify_languages
from borrowdesk.llm.main_text import extract_main_text, fit_block_tree, sample_pages
from borrowdesk.llm.near_duplicates import Similarity, near_duplicate_groups
from borrowdesk.llm.neighbours import nearest_neighbours
from borrowdesk.llm.sharding import assign_shards
from borrowdesk.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with a few words changed."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(documents, benchmark)


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(documents, read_vocabulary(rank_file)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), fit_block_tree(sample_pages(spark))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), Similarity(percent)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by 20, excluding the vector itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_personal_data(documents, pii.fit_span_classifier(documents)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(pii.span_list(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        pii.span_list(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "text",
        "lang",
        "coalesce(crc32(string(doc_id)) % 4 = 2, false) AS held_out",
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        expr("bigint(octet_length(coalesce(text, ''))) + 1 AS size"),
        expr("crc32(coalesce(text, '')) AS text_crc32"),
        text_key("text").alias("text_key"),
    )
    assigned = assign_shards(
        doc_sizes, shards, group=col("text_key"), size=col("size"), order=col("doc_id")
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on labels from abusive host keywords."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, fit_url_model(label_by_host_words(pages)), URL_RULES
    ).drop("url")
