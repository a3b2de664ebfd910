"""Tests for the physical plan properties that let the jobs scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from borrowdesk.cli import discover_queries
from borrowdesk.panel import inputs
from borrowdesk.panel.inputs import Inputs
from borrowdesk.plans.publication import publish
from borrowdesk.sources.scratch import checkpoint
from tests.sessions import settings
from tests.tables import values

pytestmark = pytest.mark.usefixtures("many_tasks")


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return re.sub(r"#\d+L?", "", buffer.getvalue())


def shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partitioning keys of each shuffle, in reverse execution order."""
    return re.findall(
        r"Exchange (?:hashpartitioning\((.*), \d+\)|SinglePartition)", explain_plan(df)
    )


def test_partial_deduplication_runs_before_first_of_two_shuffles(spark, sample_dir):
    metrics = Inputs(spark, sample_dir).metrics()
    assert shuffle_keys(metrics) == ["symbol", "date, symbol"]
    assert re.search(
        r"hashpartitioning\(date, symbol.*\n.*WindowGroupLimit.*Partial",
        explain_plan(metrics),
    )
    assert explain_plan(metrics).count("Sort [symbol") == 1


def test_eligibility_join_shuffles_only_eligibility_lists(spark, sample_dir):
    keys = shuffle_keys(Inputs(spark, sample_dir).full_metrics())
    assert keys == ["symbol", "date, symbol", "symbol", "symbol, valid_from"]


@pytest.mark.parametrize(
    "name",
    [
        "htb_episodes",
        "rolling_borrow_baselines",
        "sector_membership_history",
        "utilization_mean_reversion",
        "feed_anomaly_scores",
        "inject_feed_faults",
    ],
)
def test_per_symbol_queries_add_no_shuffle(spark, sample_dir, name):
    assert shuffle_keys(discover_queries()[name](spark, sample_dir)) == [
        "symbol",
        "date, symbol",
    ]


def test_query_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = explain_plan(
        discover_queries()["sector_membership_history"](spark, sample_dir), "formatted"
    )
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert read_columns == [
        "ingest_seq",
        "date",
        "symbol",
        "sector",
        "borrow_fee_bps",
        "lending_rate_pct",
    ]
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(date)]" in plan


def test_latest_snapshot_reads_one_partition(spark, worked_metrics, tmp_path):
    publish(worked_metrics, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*date = Subquery",
        explain_plan(spark.table("v_latest_snapshot"), "formatted"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "sector_pressure",
        "sector_pressure_inputs",
        "desk_memo",
        "htb_watchlist",
        "monitor_rankings",
        "market_overview",
        "stock_cards",
        "sector_weight_sensitivity",
    ],
)
def test_latest_date_report_scans_feed_once_and_prunes_unused_columns(
    spark, one_week_dir, monkeypatch, name
):
    plans = []
    monkeypatch.setattr(
        inputs,
        "checkpoint",
        lambda df: plans.append(explain_plan(df, "formatted")) or checkpoint(df),
    )
    discover_queries()[name](spark, one_week_dir)
    [scan] = re.findall(r"ReadSchema: struct<ingest_seq.*", "".join(plans))
    assert "data_quality_note" not in scan and ("collateral" in scan) == (
        name == "stock_cards"
    )


@pytest.mark.parametrize(
    "name, hot_key, salt",
    [
        ("daily_percentile_ranks", "date, _band", "_tie_salt"),
        ("surviving_symbols", "final", "_salt"),
    ],
)
def test_hot_key_is_salted_in_last_shuffle(spark, one_week_dir, name, hot_key, salt):
    keys = shuffle_keys(discover_queries()[name](spark, one_week_dir))
    assert next(key for key in keys if key.startswith(hot_key)) == f"{hot_key}, {salt}"


def test_market_coverage_does_not_broadcast_symbol_joins(spark, one_week_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        coverage = discover_queries()["market_coverage"](spark, one_week_dir)
        assert coverage.collect()
        assert set(re.findall(r"(\w+Join) \[symbol", explain_plan(coverage))) == {
            "SortMergeJoin"
        }
