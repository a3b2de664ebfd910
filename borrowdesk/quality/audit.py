"""Audits of the raw feed and the effects of cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, expr, when

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.borrow import axes_held, date_if_reported, pool_remainder
from borrowdesk.operators.numbering import number_rows
from borrowdesk.operators.reshape import union_labelled
from borrowdesk.operators.skew import with_group_aggregates
from borrowdesk.panel.cleaning import (
    HAS_KEY,
    fill_gaps,
    first_rows,
    null_non_finite,
    repair_panel,
)
from borrowdesk.panel.metrics import borrow_metrics
from borrowdesk.schemas import FEED, PANEL_KEY

_REPORTED_VALUE_COLUMNS = [
    name for name in FEED.names if name not in (*PANEL_KEY, "data_quality_note")
]


def stage_row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stage's row count, distinct symbol count (null without a symbol column) and latest date."""

    def summarize(df: DataFrame) -> DataFrame:
        symbol_count = (
            "count(DISTINCT symbol)" if "symbol" in df.columns else "bigint(NULL)"
        )
        return df.selectExpr(
            "count(*) AS row_count",
            f"{symbol_count} AS symbol_count",
            "max(date) AS latest_date",
        )

    return union_labelled(
        {stage: summarize(df) for stage, df in stages.items()}, "stage"
    )


def quality_note_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per stage and data quality note, with the note's frequency rank within the stage in ``place``.

    Notes can be free text, with up to one distinct value per row, so the ranking is distributed across tasks.
    """
    notes = union_labelled(
        {stage: df.select("data_quality_note") for stage, df in stages.items()}, "stage"
    )
    counts = (
        notes.dropna()
        .groupBy("stage", "data_quality_note")
        .agg(count("*").alias("row_count"))
    )
    return number_rows(
        counts, [desc("row_count"), "data_quality_note"], "place", by=["stage"]
    )


def cleaning_audit_trail(raw: DataFrame) -> DataFrame:
    """Return each raw row's cleaning ``outcome`` and, for retained rows, the source dates of the fee and rate."""
    missing_key_rows = raw.filter(f"NOT ({HAS_KEY})").selectExpr(
        "ingest_seq", "'no_key' AS outcome"
    )
    duplicate_groups = with_group_aggregates(
        raw.filter(HAS_KEY),
        PANEL_KEY,
        [F.min("ingest_seq").alias("duplicate_of"), count("*").alias("copies")],
        spread_by=["ingest_seq"],
        having="copies > 1",
    )
    duplicates = duplicate_groups.filter("ingest_seq > duplicate_of").selectExpr(
        "ingest_seq", "'duplicate' AS outcome", "duplicate_of"
    )
    dropped = duplicates.unionByName(missing_key_rows, allowMissingColumns=True)
    return dropped.unionByName(_first_row_outcomes(raw), allowMissingColumns=True)


def _first_row_outcomes(raw: DataFrame) -> DataFrame:
    source_dates = {
        "fee_source_date": date_if_reported("borrow_fee_bps"),
        "rate_source_date": date_if_reported("lending_rate_pct"),
    }
    filled = fill_gaps(first_rows(raw).withColumns(source_dates), list(source_dates))
    has_fee_and_rate = expr(
        "fee_source_date IS NOT NULL AND rate_source_date IS NOT NULL"
    )
    return filled.select(
        "ingest_seq",
        when(has_fee_and_rate, "kept").otherwise("unfillable").alias("outcome"),
        *(when(has_fee_and_rate, col(column)).alias(column) for column in source_dates),
        when(
            has_fee_and_rate, ~pool_remainder().eqNullSafe(col("available_borrow_qty"))
        ).alias("available_changed"),
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return the number of distinct versions and the fee range for each duplicated (symbol, date) key.

    Map-side aggregation collapses exact duplicates before the first shuffle, so they do not inflate its size.
    """
    versions = (
        null_non_finite(raw.filter(HAS_KEY))
        .groupBy(*PANEL_KEY, *_REPORTED_VALUE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("ingest_seq").alias("first"),
            F.max("ingest_seq").alias("last"),
        )
    )
    key_stats = versions.groupBy("symbol", "date").agg(
        expr("sum(copies) AS row_count"),
        expr("count(*) AS version_count"),
        expr("min(first) AS first_seq"),
        expr("max(last) AS last_seq"),
        expr("min_by(borrow_fee_bps, first) AS first_fee_bps"),
        expr("max_by(borrow_fee_bps, last) AS last_fee_bps"),
        expr("min(borrow_fee_bps) AS min_fee_bps"),
        expr("max(borrow_fee_bps) AS max_fee_bps"),
    )
    return key_stats.filter("row_count > 1")


def carried_fee_spells(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize each run of a symbol's rows whose fee was forward- or back-filled from the same ``source_date``.

    Filling has no age limit. ``max_age_days`` is the maximum distance from the source date, and ``dependent_flags``
    counts the run's hard-to-borrow rows that would not be flagged without the filled fee.
    """
    reported = first_rows(raw).withColumn(
        "source_date", date_if_reported("borrow_fee_bps")
    )
    metrics = borrow_metrics(
        repair_panel(fill_gaps(reported, ["source_date"])), thresholds
    )
    non_fee_axes = tuple(
        axis for axis in thresholds.axes if axis.column != "borrow_fee_bps"
    )
    flag_depends_on_fee = col("hard_to_borrow_flag") & (
        axes_held(non_fee_axes) < thresholds.axes_required
    )
    runs = metrics.filter("date != source_date").groupBy(
        "symbol", "source_date", expr("date < source_date AS back")
    )
    return runs.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("row_count"),
        F.max("borrow_fee_bps").alias("borrow_fee_bps"),
        F.max(F.abs(datediff("date", "source_date"))).alias("max_age_days"),
        count_if(flag_depends_on_fee).alias("dependent_flags"),
    ).drop("back")
