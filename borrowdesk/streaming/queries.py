"""Run streaming jobs over all available input data. A later call with the same ``out_dir`` resumes the job."""

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import Settings
from borrowdesk.sources.outputs import OutputFolder, resolve_and_save_settings
from borrowdesk.sources.tables import read_table, stream_table
from borrowdesk.streaming.boards import LatestQuotes, WeeklySectorComponents
from borrowdesk.streaming.corrections import CorrectionMatches, union_feed_and_updates
from borrowdesk.streaming.monitors import FeedHealth, HtbAlerts, ResendBursts
from borrowdesk.streaming.panel import DailyMetrics, FirstRows


def stream_first_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed to one row per symbol and date."""
    return FirstRows(spark, _folder(spark, out_dir, "first_rows")).catch_up(
        _feed(spark, data_dir)
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Return the full metrics table, updated as late and duplicate rows arrive."""
    output = OutputFolder.at(spark, out_dir)
    lists = read_table(spark, data_dir, "eligibility_lists")
    job = DailyMetrics(
        spark,
        f"{output.streams}/daily_metrics",
        lists,
        resolve_and_save_settings(spark, output, settings).thresholds,
    )
    return job.catch_up(_feed(spark, data_dir))


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest lending pool values and last reported fee for each symbol."""
    return LatestQuotes(spark, _folder(spark, out_dir, "latest_quotes")).catch_up(
        _feed(spark, data_dir)
    )


def stream_sector_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the mean reported utilization and fee per sector and week."""
    job = WeeklySectorComponents(spark, _folder(spark, out_dir, "sector_components"))
    return job.catch_up(_feed(spark, data_dir))


def stream_htb_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Return the first hard-to-borrow quote per short-eligible symbol and date."""
    output = OutputFolder.at(spark, out_dir)
    lists = read_table(spark, data_dir, "eligibility_lists")
    job = HtbAlerts(
        spark,
        f"{output.streams}/htb_alerts",
        lists,
        resolve_and_save_settings(spark, output, settings).thresholds,
    )
    return job.catch_up(_feed(spark, data_dir))


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly row counts and data quality metrics for the feed."""
    return FeedHealth(spark, _folder(spark, out_dir, "feed_health")).catch_up(
        _feed(spark, data_dir)
    )


def stream_resend_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of rows sent in quick succession for the same symbol."""
    return ResendBursts(spark, _folder(spark, out_dir, "resend_bursts")).catch_up(
        _feed(spark, data_dir)
    )


def stream_correction_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each correction to the feed row it supersedes."""
    combined_df = union_feed_and_updates(
        _feed(spark, data_dir), stream_table(spark, data_dir, "feed_updates")
    )
    return CorrectionMatches(
        spark, _folder(spark, out_dir, "correction_matches")
    ).catch_up(combined_df)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "lending_feed")


def _folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    return f"{OutputFolder.at(spark, out_dir).streams}/{job_name}"
