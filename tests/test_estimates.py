"""Tests comparing sketches and indexes with exact results computed in pandas."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import length

from borrowdesk import Thresholds
from borrowdesk.panel.inputs import Inputs
from borrowdesk.research import distributions
from borrowdesk.research.fees import fee_level_index
from borrowdesk.research.sensitivity import get_invalid_rule_sets, threshold_sensitivity
from tests.tables import values


def test_approx_quantiles_are_observed_values_within_rank_error(any_metrics):
    metrics_pdf = any_metrics.toPandas().replace([np.inf, -np.inf], np.nan)
    values_by_group = {
        (sector, axis.name): np.sort(group[axis.column].dropna())
        for sector, group in metrics_pdf.groupby("sector")
        for axis in Thresholds().axes
    }
    actual = distributions.approx_axis_quantiles(any_metrics.repartition(5)).collect()
    assert len(actual) == 6 * sum(
        len(sorted_values) > 0 for sorted_values in values_by_group.values()
    )
    for row in actual:
        sorted_values = values_by_group[row.sector, row.axis]
        ranks = np.flatnonzero(sorted_values == row.estimate) + 1
        assert row.value_count == len(sorted_values)
        assert (
            np.abs(ranks - row.percent_point * len(sorted_values) / 100).min()
            <= 0.002 * len(sorted_values) + 1
        )


def test_approx_distinct_names_is_exact_at_low_cardinality(any_metrics):
    metrics_pdf = any_metrics.toPandas()
    actual = distributions.approx_distinct_names(any_metrics).collect()
    assert sorted(row.date for row in actual) == sorted(metrics_pdf["date"].unique())
    for row in actual:
        window_pdf = metrics_pdf[
            metrics_pdf["date"].between(
                row.date - datetime.timedelta(days=27), row.date
            )
        ]
        flagged = window_pdf.query("hard_to_borrow_flag")
        declining = window_pdf.query("daily_available_change_pct <= -15")
        assert tuple(row)[1:] == (
            len(window_pdf),
            flagged["symbol"].nunique(),
            declining["symbol"].nunique(),
        )


def test_approx_distinct_names_is_accurate_and_deterministic_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "date_add(DATE '2026-01-05', int(id DIV 100000)) AS date",
        "string(id % 150000) AS symbol",
        "true AS hard_to_borrow_flag",
        "double(NULL) AS daily_available_change_pct",
    )
    estimates = [
        values(
            distributions.approx_distinct_names(input_df),
            "htb_names",
            "declining_names",
        )
        for input_df in (df, df.repartition(3))
    ]
    assert (
        estimates[0]
        == estimates[1]
        == [(pytest.approx(n, rel=0.05), 0) for n in (100_000, 150_000, 150_000)]
    )


def test_heavy_hitters_are_detected_in_long_tailed_data(spark):
    symbol_expr = "CASE WHEN id % 3 = 1 THEN 'flood' WHEN id % 3 = 0 AND id < 900 THEN 'on the line' ELSE string(id) END"
    raw = spark.range(61_000).selectExpr(
        f"if(id < 60000, {symbol_expr}, NULL) AS symbol"
    )
    assert values(
        distributions.heavy_symbols(raw), "symbol", "estimated_rows", "total_rows"
    ) == [
        ("flood", 20_000, 60_000),
        ("on the line", 300, 60_000),
    ]


def test_fee_index_matches_least_squares_solution(any_metrics):
    metrics_pdf = any_metrics.where("borrow_fee_bps > 0").toPandas()
    log_fees = np.log(metrics_pdf["borrow_fee_bps"])
    design = pd.get_dummies(metrics_pdf["date"], drop_first=True, dtype=float)
    effects = np.linalg.lstsq(
        design - design.groupby(metrics_pdf["symbol"]).transform("mean"), log_fees
    )[0]
    index_pdf = fee_level_index(any_metrics).toPandas().sort_values("date")
    assert index_pdf["fee_index"].tolist() == pytest.approx(
        [100, *100 * np.exp(effects)], rel=1e-9
    )
    assert (
        index_pdf["name_count"].tolist()
        == log_fees.groupby(metrics_pdf["date"]).size().tolist()
    )
    assert index_pdf["geometric_mean_bps"].tolist() == pytest.approx(
        np.exp(log_fees.groupby(metrics_pdf["date"]).mean()).tolist()
    )


def test_fee_index_of_constant_fees_is_flat(awkward_metrics):
    constant_fee_df = awkward_metrics.withColumn(
        "borrow_fee_bps", length("symbol") + 0.1
    )
    assert all(
        level == pytest.approx(100)
        for level in values(fee_level_index(constant_fee_df), "fee_index")
    )


def test_invalid_rule_sets_include_rejection_reason(spark, awkward_dir):
    assert values(
        get_invalid_rule_sets(Inputs(spark, awkward_dir).table("rule_sets")),
        "rule_set",
        "refusal",
    ) == [
        ("four axes", "a weight is negative"),
        ("no axes", "a weight is not finite"),
        ("rounded", "the weights do not sum to 1"),
    ]
