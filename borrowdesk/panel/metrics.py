"""Daily metrics per symbol: supply, cost, crowding and hard-to-borrow status."""

from pyspark.sql import DataFrame

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions import borrow
from borrowdesk.panel.cleaning import recompute_availability
from borrowdesk.panel.eligibility import short_eligibility
from borrowdesk.schemas import METRICS


def compute_metrics(
    cleaned: DataFrame,
    eligibility_lists: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute all 23 metrics columns. When run directly after cleaning, the panel is not shuffled again."""
    return with_eligibility(borrow_metrics(cleaned, thresholds), eligibility_lists)


def borrow_metrics(
    cleaned: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the metrics that depend only on the feed: all except ``short_eligible``."""
    return with_htb_flag(with_levels(with_daily_changes(cleaned)), thresholds)


def with_eligibility(metrics: DataFrame, eligibility_lists: DataFrame) -> DataFrame:
    """Add ``short_eligible`` to the result of ``borrow_metrics`` and select the 23 metrics table columns."""
    return short_eligibility(metrics, eligibility_lists).selectExpr(*METRICS.names)


def repartition_by_date(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Rebalance metrics computed with ``thresholds`` so each date spans as few partitions as its size allows.

    Row-level derived columns are recomputed afterwards to keep them out of the shuffle.
    """
    rebalanced = recompute_availability(metrics.hint("rebalance", "date"))
    return with_htb_flag(with_levels(rebalanced), thresholds)


def with_daily_changes(cleaned: DataFrame) -> DataFrame:
    """Add the changes since each symbol's previous row. Filter by date only after this step."""
    return cleaned.withColumns(
        {
            "daily_available_change_pct": borrow.daily_available_change(),
            "daily_fee_change_bps": borrow.daily_fee_change(),
        }
    )


def with_levels(df: DataFrame) -> DataFrame:
    """Add the metrics that depend only on the current row."""
    return df.withColumns(
        {
            "utilization_pct": borrow.utilization(),
            "available_borrow_value": borrow.available_value(),
            "borrowed_value": borrow.borrowed_value(),
            "days_to_cover_proxy": borrow.days_to_cover(),
            "lending_rate_bps": borrow.lending_rate_bps(),
            "intermediary_spread_bps": borrow.intermediary_spread(),
        }
    )


def with_htb_flag(
    df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the hard-to-borrow flag and reason. ``df`` must already have the level and daily change columns."""
    return df.withColumns(
        {
            "hard_to_borrow_flag": borrow.htb_flag(thresholds),
            "hard_to_borrow_reason": borrow.htb_reason(thresholds),
        }
    )
