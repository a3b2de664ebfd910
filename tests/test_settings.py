"""Tests for consistent settings across outputs and for reports built from published tables."""

import json

import pytest

from borrowdesk import SectorWeights, Settings, Thresholds
from borrowdesk.cli import discover_queries
from borrowdesk.desk.queries import htb_watchlist
from borrowdesk.plans import publication, queries
from borrowdesk.sources.outputs import OutputFolder, save_settings
from borrowdesk.streaming.queries import stream_daily_metrics
from tests.comparison import assert_same_rows
from tests.tables import day, values, write_tables
from tests.worked_market import one_week

# On the last day, these settings flag both A and B (at 80% utilization). The defaults flag only A.
LOOSE_SETTINGS = Settings(
    Thresholds(utilization_pct=80, axes_required=1), SectorWeights(0.25, 0.25, 0.5)
)

PUBLISHED_QUERIES = [
    "latest_snapshot",
    "sector_pressure",
    "sector_pressure_inputs",
    "desk_memo",
    "htb_watchlist",
    "htb_diagnostics",
    "monitor_rankings",
    "market_overview",
    "market_kpis",
    "stock_cards",
    "htb_colours",
    "htb_trend",
]


@pytest.fixture(scope="module")
def published(spark, one_week_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("published"))
    queries.daily_batch_run(spark, one_week_dir, output_dir, LOOSE_SETTINGS)
    return output_dir


@pytest.fixture
def only_desks(tmp_path) -> str:
    return write_tables(tmp_path / "desks", desk_sectors=one_week()["desk_sectors"])


def flagged_today(metrics) -> list[str]:
    return values(
        metrics.filter(f"hard_to_borrow_flag AND date = '{day(7)}'"), "symbol"
    )


def test_batch_and_streaming_outputs_match_saved_settings(
    spark, one_week_dir, published
):
    publication.attach(
        spark, OutputFolder(published).metrics_table, LOOSE_SETTINGS.weights
    )
    assert values(spark.table("v_hard_to_borrow"), "symbol") == ["A", "B"]
    assert values(
        queries.sector_pressure(spark, one_week_dir, published), "sector_pressure_score"
    ) == [0, 50]
    assert queries.desk_memo(spark, one_week_dir, published).first().htb_names == 2
    assert values(htb_watchlist(spark, one_week_dir, LOOSE_SETTINGS), "symbol") == [
        "A",
        "B",
    ]
    assert flagged_today(stream_daily_metrics(spark, one_week_dir, published)) == [
        "A",
        "B",
    ]


@pytest.mark.parametrize("name", PUBLISHED_QUERIES)
def test_report_from_published_tables_matches_report_from_raw_inputs(
    spark, one_week_dir, published, name
):
    report = discover_queries()[name]
    assert_same_rows(
        report(spark, "no/such/folder", published=published),
        report(spark, one_week_dir, settings=LOOSE_SETTINGS),
    )


@pytest.mark.parametrize(
    "name", ["daily_batch_run", "refresh_metrics_after_updates", "stream_daily_metrics"]
)
def test_conflicting_settings_are_rejected(spark, one_week_dir, published, name):
    with pytest.raises(ValueError, match="apply_new_settings"):
        discover_queries()[name](spark, one_week_dir, published, settings=Settings())


def test_apply_new_settings_updates_all_stored_metrics_and_is_idempotent(
    spark, one_week_dir, tmp_path
):
    queries.daily_metrics(spark, one_week_dir, tmp_path)
    assert flagged_today(stream_daily_metrics(spark, one_week_dir, tmp_path)) == ["A"]
    first_run = queries.apply_new_settings(
        spark, one_week_dir, tmp_path, LOOSE_SETTINGS
    )

    assert "≥ 1 of utilization ≥ 80%" in (tmp_path / "desk_memo.md").read_text(
        encoding="utf-8"
    )
    assert 80 in [
        row["threshold"]
        for row in json.loads((tmp_path / "reports" / "diagnostics.json").read_text())
    ]
    for job in (stream_daily_metrics, queries.resume_from_saved_stage):
        assert flagged_today(job(spark, one_week_dir, tmp_path)) == ["A", "B"]

    files = sorted(tmp_path.glob("tables/daily_metrics/*/*.parquet"))
    second_run = queries.apply_new_settings(
        spark, one_week_dir, tmp_path, LOOSE_SETTINGS
    )
    assert_same_rows(
        second_run.drop("phase").distinct(),
        first_run.filter("phase = 'refreshed'").drop("phase"),
    )
    assert sorted(tmp_path.glob("tables/daily_metrics/*/*.parquet")) == files


def test_store_rejects_partially_applied_settings_and_changed_lists_until_restated(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **one_week())
    output_dir = str(tmp_path / "out")
    queries.refresh_metrics_after_updates(spark, data_dir, output_dir)
    save_settings(spark, OutputFolder(output_dir), LOOSE_SETTINGS)
    with pytest.raises(ValueError, match="other thresholds or lists"):
        queries.refresh_metrics_after_updates(spark, data_dir, output_dir)

    save_settings(spark, OutputFolder(output_dir), Settings())
    eligibility_row = {
        "list_name": "late",
        "symbol": "B",
        "valid_from": day(0),
        "valid_to": day(0),
    }
    write_tables(tmp_path / "data", eligibility_lists=[eligibility_row])
    with pytest.raises(ValueError, match="other thresholds or lists"):
        queries.refresh_metrics_after_updates(spark, data_dir, output_dir)
    queries.apply_new_settings(spark, data_dir, output_dir, Settings())
    assert values(
        spark.table("daily_metrics").filter("short_eligible AND symbol = 'B'"), "date"
    ) == [day(0)]


def test_desk_views_filter_by_sector_and_keep_market_wide_scores_and_date(
    spark, published, only_desks, tmp_path
):
    summary = queries.desk_sector_slices(
        spark, only_desks, tmp_path / "out", desk="north", published=published
    )
    assert values(summary, "desk", "sector") == [("north", "Inns"), ("north", "Mills")]
    north, east = (
        publication.read_for_desks(spark, desk) for desk in ("north", "east")
    )
    assert [values(df, "sector") for df in north.values()] == [
        ["Inns"] * 2 + ["Mills"] * 5
    ] + [["Mills"]] * 4
    # Mills would score 0 against only this desk's sectors. The last date for Inns must not become the latest date.
    assert values(north["v_sector_pressure"], "sector_pressure_score") == [50]
    assert [df.count() for df in east.values()] == [2, 0, 0, 0, 0]
    assert values(
        spark.sql("SELECT * FROM v_latest_snapshot_by_desk WHERE desk = 'north'"),
        "date",
    ) == [day(7)]
