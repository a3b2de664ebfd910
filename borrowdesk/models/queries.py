"""Queries that fit models to a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import DEFAULT_SETTINGS, Settings
from borrowdesk.models import anomalies, fee_forecast, onset, profiles, regressions
from borrowdesk.panel.inputs import Inputs
from borrowdesk.sources.outputs import OutputFolder, write_report
from borrowdesk.sources.scratch import checkpoint

HOLDOUT_START_DATE = datetime.date(2026, 3, 1)


def predict_htb_onset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = HOLDOUT_START_DATE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each unflagged symbol's probability of a flag within five observations, and report holdout metrics."""
    predictions = onset.predict_htb_onset(
        Inputs(spark, data_dir, settings).metrics(), cutoff, settings.thresholds
    )
    holdout_metrics = predictions.described(onset.onset_quality(predictions.rows))
    write_report(holdout_metrics, OutputFolder.at(spark, out_dir), "onset_quality")
    return predictions.rows


def forecast_next_fee(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Return each symbol's forecast and actual next fee, and report holdout metrics."""
    predictions = fee_forecast.forecast_next_fee(
        Inputs(spark, data_dir).metrics(), cutoff
    )
    holdout_metrics = predictions.described(
        fee_forecast.forecast_quality(predictions.rows)
    )
    write_report(holdout_metrics, OutputFolder.at(spark, out_dir), "forecast_quality")
    return predictions.rows


def utilization_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's long-run utilization and speed of mean reversion."""
    return regressions.utilization_mean_reversion(Inputs(spark, data_dir).metrics())


def fee_utilization_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fee sensitivity to utilization and fee persistence for each sector."""
    return regressions.fee_utilization_coupling(Inputs(spark, data_dir).metrics())


def sector_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly each symbol's utilization tracks its sector peers."""
    return regressions.sector_factor_loadings(Inputs(spark, data_dir).metrics())


def borrow_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster symbol profiles into four borrow regimes, and report the cluster centres and sizes."""
    clustered = profiles.cluster_profiles(_load_profiles(spark, data_dir))
    write_report(
        profiles.cluster_centres(clustered),
        OutputFolder.at(spark, out_dir),
        "borrow_regimes",
    )
    return clustered


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each symbol, across all markets."""
    return profiles.find_similar_names(_load_profiles(spark, data_dir))


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned row's deviation from its symbol's normal behaviour, and identify the anomalous value."""
    return anomalies.anomaly_scores(Inputs(spark, data_dir).cleaned())


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(profiles.build_borrow_profiles(Inputs(spark, data_dir).metrics()))
