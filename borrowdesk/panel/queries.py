"""Panel queries over a folder of input tables or the metrics table in a ``published`` output folder."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import Settings
from borrowdesk.panel import deliveries, snapshots
from borrowdesk.panel.inputs import Inputs, open_inputs
from borrowdesk.schemas import METRICS

YEAR_END = datetime.date(2025, 12, 31)


def latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return all metrics for every symbol present on the latest trading date."""
    return open_inputs(spark, data_dir, settings, published).snapshot(*METRICS.names)


def snapshot_on_date(
    spark: SparkSession,
    data_dir: str,
    on_date: datetime.date = YEAR_END,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return all metrics for ``on_date``, with eligibility as of that date."""
    return open_inputs(spark, data_dir, settings, published).snapshot(
        *METRICS.names, on_date=on_date
    )


def first_observations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return each symbol's metrics on its first date in the feed."""
    return snapshots.first_observation(
        open_inputs(spark, data_dir, settings, published).metrics()
    ).select(
        "symbol",
        "date",
        "sector",
        "available_borrow_qty",
        "borrow_fee_bps",
        "utilization_pct",
        "hard_to_borrow_flag",
        "daily_available_change_pct",
        "daily_fee_change_bps",
    )


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted line count and rejection counts by reason for each delivered file."""
    return deliveries.file_report(
        deliveries.validate_lines(Inputs(spark, data_dir).table("feed_lines"))
    )


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its reason, for reporting back to the sender."""
    return deliveries.rejected_lines(
        deliveries.validate_lines(Inputs(spark, data_dir).table("feed_lines"))
    )
