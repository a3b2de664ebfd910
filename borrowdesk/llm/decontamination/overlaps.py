"""Join the corpus with the benchmark to report overlaps and to flag or drop contaminated documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, explode, inline, lit

from borrowdesk.llm.batches import map_texts
from borrowdesk.llm.columns import document_key, pack_columns, text_key, unpack_columns
from borrowdesk.llm.decontamination.alignment import find_verified_spans
from borrowdesk.llm.decontamination.seeds import (
    OverlapRule,
    build_bloom_filter,
    extract_seed_excerpts,
)
from borrowdesk.llm.prefilter import probably_among
from borrowdesk.operators.intervals import merge_intervals
from borrowdesk.operators.skew import broadcast_or_salted_join, salted_join
from borrowdesk.sources.scratch import scratch_table

_SPANS_SCHEMA = "array<struct<start: long, end: long, words: long, substituted: long>>"
_EXCERPT_KEY = ["key", "offset"]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document span that overlaps an item of ``benchmark`` (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, the span's ``start`` and exclusive ``end`` in code points, its length in
    ``words`` and its ``substituted`` word count. Null and empty texts never match, IDs may be null, rows are
    deduplicated on both sides, and other columns are ignored.
    """
    return _find_overlap_spans(
        _with_document_key(docs, doc_id, text), benchmark, rule
    ).drop("key", "item_key")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a summary of ``find_overlaps`` for each input row.

    ``n_items`` counts the overlapping items and ``first_item_id`` is their minimum ID. ``longest_words`` is the length
    of the longest span and ``substituted_words`` sums the substitutions across all spans. Clean rows have zero counts
    and a null ``first_item_id``.
    """
    keyed_docs = _with_document_key(docs, doc_id, text)
    summary = (
        _find_overlap_spans(keyed_docs, benchmark, rule)
        .groupBy("key")
        .agg(
            count_distinct("item_key").alias("n_items"),
            F.max("words").alias("longest_words"),
            F.sum("substituted").alias("substituted_words"),
            F.min("item_id").alias("first_item_id"),
        )
    )
    counts = [
        coalesce(name, lit(0)).alias(name)
        for name in ("n_items", "longest_words", "substituted_words")
    ]
    flagged = broadcast_or_salted_join(
        keyed_docs.select("key", "doc_id"), scratch_table(summary), ["key"]
    )
    return flagged.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *counts,
        "first_item_id"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows with no benchmark overlap, preserving all columns and duplicate rows."""
    keyed_docs = _with_document_key(docs, doc_id, text)
    contaminated_keys = scratch_table(
        _find_overlap_spans(keyed_docs, benchmark, rule).select("key").distinct()
    )
    flagged = probably_among(keyed_docs, contaminated_keys, "key", "suspect")
    false_positives = flagged.filter("suspect").join(
        contaminated_keys, "key", "left_anti"
    )
    return unpack_columns(flagged.filter("NOT suspect")).unionByName(
        unpack_columns(false_positives)
    )


def _with_document_key(df: DataFrame, row_id: str, text: str) -> DataFrame:
    return pack_columns(
        df,
        key=document_key(col(row_id), text_key(text)),
        doc_id=col(row_id),
        text=col(text),
    )


def _find_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = (
        _with_document_key(benchmark, "item_id", "text")
        .drop("row")
        .toDF("item_key", "item_id", "item_text")
    )
    items = scratch_table(items.distinct())
    item_seeds = extract_seed_excerpts(items, "item_text", rule).select(
        "item_key", explode("seeds").alias("seed")
    )
    item_seeds = scratch_table(item_seeds.distinct())
    excerpts = extract_seed_excerpts(
        docs.drop("row"), "text", rule, build_bloom_filter(item_seeds, rule.filter_bits)
    )
    excerpts = scratch_table(excerpts.distinct())

    doc_seeds = excerpts.selectExpr(
        *_EXCERPT_KEY, "inline(arrays_zip(seeds, starts, ends)) AS (seed, low, high)"
    )
    hits = salted_join(doc_seeds, item_seeds, ["seed"], ["key", "low"], "inner")
    # Compare each item only with the words around its own hits, even if the document quotes the whole benchmark.
    intervals = merge_intervals(
        hits, [*_EXCERPT_KEY, "item_key"], "low", "high", 0
    ).join(excerpts, _EXCERPT_KEY)
    context_expr = (
        "substring(excerpt, int(low - offset) + 1, int(high - low)) AS around"
    )
    candidates = scratch_table(
        intervals.selectExpr("key", "doc_id", "item_key", "low", context_expr)
    )

    def verify_candidates(texts: list[str], item_texts: list[str]) -> list[list[tuple]]:
        return [
            find_verified_spans(text, item_text, rule)
            for text, item_text in zip(texts, item_texts)
        ]

    id_cols = ("key", "item_key", "doc_id", "item_id")
    return (
        salted_join(candidates, items, ["item_key"], ["key", "low"], "inner")
        .select(
            *id_cols,
            "low",
            map_texts(verify_candidates, _SPANS_SCHEMA, "around", "item_text").alias(
                "spans"
            )
        )
        .select(*id_cols, "low", inline("spans"))
        .selectExpr(
            *id_cols, "low + start AS start", "low + end AS end", "words", "substituted"
        )
    )
