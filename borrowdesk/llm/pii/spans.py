"""PII detection and redaction with a fitted classifier. Neither operation triggers a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    size,
    struct,
    substr,
    transform,
    upper,
    when,
)

from borrowdesk.llm.columns import pack_columns, unpack_columns
from borrowdesk.llm.pii.candidates import BASE_KINDS, split_at_candidates, candidates
from borrowdesk.llm.pii.model import SpanClassifier

_THRESHOLD = 0.6


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    threshold: float = _THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``spans``, an array of ``kind``, ``start`` and exclusive ``end`` in code points.

    The array contains all base spans, plus any other candidates with a probability above ``threshold``. Spans are
    sorted by start, then kind, and may overlap. Null or empty text has no spans. All rows are preserved, including
    duplicates.
    """

    def to_output_span(span: Column) -> Column:
        return struct(*(span[field].alias(field) for field in ("kind", "start", "end")))

    spans = transform(
        _filter_accepted_spans(col("candidates"), classifier, threshold), to_output_span
    )
    return unpack_columns(
        pack_columns(docs, candidates=candidates(text_col)).withColumn("spans", spans),
        "spans",
    )


def redact(
    docs: DataFrame,
    classifier: SpanClassifier,
    threshold: float = _THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Replace each PII span in ``text_col`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder that uses the first span's kind. Text without spans (including
    null) and all other columns are left unchanged.
    """
    masked = transform(
        "pieces",
        lambda chunk: _mask_spans(
            chunk, _filter_accepted_spans(chunk["candidates"], classifier, threshold)
        ),
    )
    redacted_text = when(size("pieces") > 0, array_join(masked, "")).otherwise(
        col("row")[text_col]
    )
    chunked_df = pack_columns(docs, pieces=split_at_candidates(text_col))
    return unpack_columns(
        chunked_df.withColumn(
            "row", col("row").withField(f"`{text_col}`", redacted_text)
        )
    )


def span_list(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _filter_accepted_spans(
    spans: Column, classifier: SpanClassifier, threshold: float
) -> Column:
    return F.filter(
        spans,
        lambda span: span["kind"].isin(*BASE_KINDS)
        | (classifier.probability(span) > threshold),
    )


def _mask_spans(chunk: Column, spans: Column) -> Column:
    """Mask the sorted spans in a chunk. The accumulator holds the output ``text`` and the consumed offset, ``done``."""

    def make_accumulator(text: Column, offset: Column) -> Column:
        return struct(text.alias("text"), offset.alias("done"))

    def remaining_text(acc: Column) -> Column:
        return substr(chunk["text"], acc["done"] - chunk["offset"] + 1)

    def mask_span(acc: Column, span: Column) -> Column:
        gap = span["start"] - acc["done"]
        masked = concat(
            acc["text"],
            left(remaining_text(acc), gap),
            lit("<"),
            upper(span["kind"]),
            lit(">"),
        )
        return make_accumulator(
            when(gap >= 0, masked).otherwise(acc["text"]),
            greatest(acc["done"], span["end"]),
        )

    initial_acc = make_accumulator(lit(""), chunk["offset"])
    return aggregate(
        spans,
        initial_acc,
        mask_span,
        lambda acc: concat(acc["text"], remaining_text(acc)),
    )
