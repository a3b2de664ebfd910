"""Tests for model accuracy on held-out data and the absence of look-ahead bias."""

import datetime
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from borrowdesk.models import queries
from borrowdesk.models.anomalies import anomaly_scores
from borrowdesk.models.fee_forecast import forecast_next_fee, forecast_quality
from borrowdesk.models.onset import onset_quality, predict_htb_onset
from borrowdesk.models.profiles import (
    LEVELS,
    build_borrow_profiles,
    cluster_centres,
    cluster_profiles,
    refine_centres,
    find_similar_names,
)
from borrowdesk.models.regressions import sector_factor_loadings
from borrowdesk.panel.inputs import Inputs
from borrowdesk.sources.scratch import checkpoint
from tests.comparison import assert_same_rows
from tests.tables import day, feed, with_ingest_seq, quote, values, write_tables

CUTOFF = datetime.date(2026, 3, 2)


def test_onset_model_beats_base_rate_on_held_out_dates(sample_metrics):
    predictions = predict_htb_onset(sample_metrics, CUTOFF).rows
    holdout_df = sample_metrics.where(
        (col("date") >= CUTOFF) & ~col("hard_to_borrow_flag")
    )
    assert predictions.count() == holdout_df.count()
    labelled_pdf = predictions.dropna().toPandas()
    probabilities = labelled_pdf["probability"].to_numpy()
    labels = labelled_pdf["becomes_htb"].to_numpy()
    roc_auc = (probabilities[labels][:, None] > probabilities[~labels]).mean()
    brier_score = ((probabilities - labels) ** 2).mean()
    assert roc_auc >= 0.9 and brier_score <= 0.7 * labels.var()
    expected = [len(labelled_pdf), labels.sum(), roc_auc, brier_score, labels.var()]
    assert list(onset_quality(predictions).first()) == pytest.approx(expected, rel=1e-9)


def test_fee_forecast_beats_naive_baseline_on_held_out_dates(sample_metrics):
    forecasts = forecast_next_fee(sample_metrics, CUTOFF).rows
    assert forecasts.count() == sample_metrics.where(col("date") >= CUTOFF).count()
    labelled_pdf = forecasts.dropna().toPandas()
    predictions = (labelled_pdf["forecast_fee_bps"], labelled_pdf["borrow_fee_bps"])
    rmses = [
        np.sqrt(((prediction - labelled_pdf["next_fee_bps"]) ** 2).mean())
        for prediction in predictions
    ]
    assert rmses[0] <= 0.98 * rmses[1]
    assert list(forecast_quality(forecasts).first()) == pytest.approx(
        [len(labelled_pdf), *rmses, rmses[0] / rmses[1]]
    )


@pytest.mark.parametrize(
    "model, output",
    [(predict_htb_onset, "probability"), (forecast_next_fee, "forecast_fee_bps")],
)
def test_future_rows_do_not_leak_into_predictions(awkward_metrics, model, output):
    def predict_at_cutoff(metrics):
        return (
            model(metrics, CUTOFF)
            .rows.where(col("date") == CUTOFF)
            .select("symbol", output)
        )

    assert_same_rows(
        predict_at_cutoff(awkward_metrics.where(col("date") <= CUTOFF)),
        predict_at_cutoff(awkward_metrics),
        1e-6,
    )


@pytest.mark.parametrize(
    "cutoff", [day(0), day(-500)], ids=["with history", "without history"]
)
def test_predictions_are_finite_on_null_and_infinite_metrics(awkward_metrics, cutoff):
    assert all(
        0 <= prob <= 1
        for prob in values(
            predict_htb_onset(awkward_metrics, cutoff).rows, "probability"
        )
    )
    assert np.isfinite(
        values(forecast_next_fee(awkward_metrics, cutoff).rows, "forecast_fee_bps")
    ).all()


def load_report(out_dir: Path, name: str) -> list[dict]:
    return json.loads((out_dir / "reports" / f"{name}.json").read_text())


@pytest.mark.parametrize(
    "bad_fee, date",
    [(14_020, "2025-12-10"), (99_999, "2025-10-01"), (999_999, "2026-02-27")],
)
def test_fee_forecast_is_robust_to_single_training_outlier(
    spark, sample_dir, tmp_path, bad_fee, date
):
    raw = Inputs(spark, sample_dir).feed()
    target_symbol = (
        raw.where(f"date = '{date}' AND borrow_fee_bps BETWEEN 100 AND 200")
        .agg(F.min("symbol"))
        .first()[0]
    )
    # Inject a synthetic data entry error into one symbol's fee on one date.
    corrupted_fee = when(
        (col("symbol") == target_symbol) & (col("date") == date), bad_fee
    ).otherwise(col("borrow_fee_bps"))
    raw.withColumn("borrow_fee_bps", corrupted_fee).write.parquet(
        f"{tmp_path}/lending_feed.parquet"
    )
    queries.forecast_next_fee(spark, tmp_path, tmp_path)
    [quality] = load_report(tmp_path, "forecast_quality")
    assert (
        target_symbol
        and quality["method"] == "ridge_regression"
        and quality["forecast_count"] >= 1000
    )
    assert quality["error_ratio"] <= 0.98


@pytest.mark.parametrize(
    "fees, method", [([50, 50, 50], "no_change"), ([50, 60, 50], "ridge_regression")]
)
def test_fee_forecast_trains_on_single_change_or_reports_fallback(
    spark, tmp_path, fees, method
):
    rows = [quote("A", offset, borrow_fee_bps=fee) for offset, fee in enumerate(fees)]
    forecasts = queries.forecast_next_fee(
        spark,
        write_tables(tmp_path, lending_feed=with_ingest_seq(rows)),
        tmp_path,
        day(2),
    )
    assert [
        (row["method"], row["training_rows"])
        for row in load_report(tmp_path, "forecast_quality")
    ] == [(method, 1)]
    assert 50 <= forecasts.first().forecast_fee_bps <= 60


def test_onset_report_matches_returned_predictions(spark, sample_dir, tmp_path):
    labelled_pdf = (
        queries.predict_htb_onset(spark, sample_dir, tmp_path).dropna().toPandas()
    )
    [quality] = load_report(tmp_path, "onset_quality")
    assert (quality["case_count"], quality["onset_count"]) == (
        len(labelled_pdf),
        labelled_pdf["becomes_htb"].sum(),
    )
    assert quality["method"] == "logistic_regression" and quality["roc_area"] >= 0.9


def test_regime_report_matches_returned_clusters(spark, sample_dir, tmp_path):
    fees_by_cluster = (
        queries.borrow_profile_clusters(spark, sample_dir, tmp_path)
        .toPandas()
        .groupby("cluster_no")["fee_level"]
    )
    regimes = load_report(tmp_path, "borrow_regimes")
    assert [
        regime["symbol_count"] for regime in regimes
    ] == fees_by_cluster.size().tolist()
    assert [regime["fee_level"] for regime in regimes] == pytest.approx(
        fees_by_cluster.mean().tolist()
    )


def test_fit_raises_on_non_convergence(sample_metrics, monkeypatch):
    monkeypatch.setattr("borrowdesk.models.onset._MAX_STEPS", 2)
    monkeypatch.setattr("borrowdesk.models.profiles._MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="onset"):
        predict_htb_onset(sample_metrics, CUTOFF)
    with pytest.raises(ArithmeticError, match="regimes"):
        refine_centres(build_borrow_profiles(sample_metrics), [[0.0, 0.0, 0.0]], 4)


def test_empty_cluster_is_reinitialized_from_farthest_profile(spark):
    profiles = spark.createDataFrame(
        [(0.0, fee, 0.0) for fee in (1.0, 2.0, 9.0)], list(LEVELS)
    )
    assert refine_centres(
        checkpoint(profiles), [[0.0, 4.0, 0.0], [0.0, -99.0, 0.0]], 2
    ) == [[0, 1.5, 0], [0, 9, 0]]


@pytest.mark.parametrize("huge", [1e12, 1e15, -1e17])
def test_factor_loadings_with_extreme_outlier_match_direct_leave_one_out_fit(
    spark, huge
):
    levels = np.random.default_rng(1).uniform(20, 80, size=(5, 40))
    levels[0, 17] = huge
    rows = [
        (f"S{symbol_idx}", day(offset), "Mills", float(level))
        for (symbol_idx, offset), level in np.ndenumerate(levels)
    ]
    loadings = sector_factor_loadings(
        spark.createDataFrame(rows, ["symbol", "date", "sector", "utilization_pct"])
    )
    diffs = np.diff(levels)
    expected = [
        np.polyfit(
            np.delete(diffs, symbol_idx, axis=0).mean(axis=0), diffs[symbol_idx], 1
        )[0]
        for symbol_idx in range(5)
    ]
    assert [
        loading for _, loading in values(loadings, "symbol", "loading")
    ] == pytest.approx(expected, rel=1e-9, abs=0)


def test_profiles_and_similar_names_match_brute_force(any_metrics):
    by_symbol = (
        any_metrics.toPandas().replace([np.inf, -np.inf], np.nan).groupby("symbol")
    )
    expected_profiles = (
        by_symbol[["utilization_pct", "borrow_fee_bps", "days_to_cover_proxy"]].mean()
        / [85, 300, 2]
    ).dropna()
    distances = np.linalg.norm(
        expected_profiles.to_numpy()[:, None] - expected_profiles.to_numpy(), axis=2
    )
    actual = values(
        find_similar_names(checkpoint(build_borrow_profiles(any_metrics))),
        "symbol",
        "place",
        "distance",
    )
    assert [distance for *_, distance in actual] == pytest.approx(
        np.sort(distances)[:, 1:6].ravel()
    )


def test_clusters_are_compact_converged_and_numbered_by_fee(any_metrics):
    clustered_df = cluster_profiles(checkpoint(build_borrow_profiles(any_metrics)))
    clustered_pdf = clustered_df.toPandas()
    points = clustered_pdf[list(LEVELS)].to_numpy()
    centres = clustered_pdf.groupby("cluster_no")[list(LEVELS)].mean()
    sq_distances = ((points[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(clustered_pdf)), clustered_pdf["cluster_no"] - 1
    ]
    assert (
        centres.index.tolist() == [1, 2, 3, 4]
        and centres["fee_level"].is_monotonic_increasing
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert values(cluster_centres(clustered_df), "fee_level") == pytest.approx(
        centres["fee_level"].tolist()
    )


@pytest.mark.parametrize("fees", [[1.0], [1.0, 2.0], [1.0, 1.001, 1e6, 1e12]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, fees):
    rows = [(0.5, fee, 0.5) for fee in fees + fees[:1] * 30]
    clustered_df = cluster_profiles(
        checkpoint(spark.createDataFrame(rows, list(LEVELS)))
    )
    assert values(clustered_df.distinct(), "cluster_no", "fee_level") == list(
        enumerate(fees, start=1)
    )


def test_injected_price_errors_are_detected_with_few_false_positives(sample_metrics):
    # Inject synthetic data entry errors: shift the decimal point in about 1 in 200 prices.
    is_corrupted = pmod(xxhash64("symbol", "date"), 200) == 0
    priced_df = sample_metrics.where("close_price IS NOT NULL")
    corrupted_df = priced_df.withColumn(
        "close_price", col("close_price") * when(is_corrupted, 10).otherwise(1)
    )
    scores_pdf = (
        anomaly_scores(corrupted_df).withColumn("planted", is_corrupted).toPandas()
    )
    assert len(scores_pdf) == priced_df.count()
    assert (
        scores_pdf.query("planted")
        .eval("is_anomaly and suspect == 'close_price'")
        .mean()
        >= 0.97
    )
    assert scores_pdf.query("not planted")["is_anomaly"].mean() <= 0.01


def test_level_shift_and_short_history_are_not_anomalies(spark):
    split_rows = [
        quote("SPLIT", offset, close_price=100.0 if offset < 6 else 10.0)
        for offset in range(12)
    ]
    rows_with_outlier = [
        quote("SLIP", offset, avg_daily_value=0.0 if offset == 4 else 500.0)
        for offset in range(5)
    ]
    scores = anomaly_scores(
        feed(
            spark,
            *split_rows,
            *rows_with_outlier,
            quote("NEW", 0),
            quote("NEW", 1, close_price=1e6),
        )
    )
    assert values(
        scores.where("is_anomaly"), "symbol", "date", "suspect", "observed", "expected"
    ) == [("SLIP", day(4), "avg_daily_value", 0, pytest.approx(500))]
