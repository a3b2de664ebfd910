"""Tests for sector scores, the watchlist, the desk memo and the dashboard pages."""

import pytest

from borrowdesk import SectorWeights, Thresholds
from borrowdesk.dashboard import measures, pages
from borrowdesk.dashboard.queries import stock_histories
from borrowdesk.desk import memo, sectors, watchlist
from borrowdesk.panel.snapshots import latest_snapshot, snapshot_on
from borrowdesk.plans.queries import desk_memo
from tests.tables import day, values


def test_sector_scores_match_worked_example(worked_metrics):
    scores = dict(
        values(
            sectors.sector_pressure(latest_snapshot(worked_metrics)),
            "sector",
            "sector_pressure_score",
        )
    )
    assert scores == pytest.approx({"Alpha": 76.190476, "Beta": 67.948718, "Gamma": 0})


def test_date_and_weights_are_configurable(worked_metrics):
    scores = sectors.sector_pressure(
        snapshot_on(worked_metrics, day(-3)), SectorWeights(0, 0, 1)
    )
    assert values(scores, "sector", "sector_pressure_score") == [
        ("Alpha", 0),
        ("Beta", 100),
        ("Gamma", 0),
    ]


def test_single_sector_scores_zero(worked_metrics):
    single_sector_df = latest_snapshot(worked_metrics).filter("symbol = 'AAA'")
    assert values(
        sectors.sector_pressure(single_sector_df), "sector_pressure_score"
    ) == [0]


def test_minmax_normalize_does_not_amplify_floating_point_error(spark):
    df = spark.createDataFrame(
        [(1, 0.1 + 0.2), (1, 0.3), (1, None)], "date int, mean double"
    )
    assert values(
        sectors.minmax_normalize(df, {"scaled": "mean"}, ["date"]), "scaled"
    ) == [0, 0, 0]


def test_watchlist_matches_worked_example(worked_metrics):
    snapshot = latest_snapshot(worked_metrics)
    assert values(
        watchlist.htb_watchlist(snapshot), "place", "symbol", "actionability"
    ) == [
        (1, "CCC", "informational"),
        (2, "AAA", "actionable"),
    ]


def test_memo_contains_all_expected_facts(worked_metrics):
    text = (
        memo.desk_memo(latest_snapshot(worked_metrics), disclaimer="100% {made up}")
        .first()
        .memo
    )
    expected = [
        "2026-01-06",
        "100% {made up}",
        "**3**",
        "**2**",
        "**Alpha**",
        "≤ -15%",
        "≥ 85%",
        "≥ 300 bps",
        "≥ 2.0",
    ]
    expected += [
        "CCC (Beta) — supply tight (util 110%)",
        "**AAA** (+100 bps)",
        "**CCC** (-100%)",
        "Execution notes",
    ]
    assert [fact for fact in expected if fact not in text] == []


def test_memo_handles_first_day_without_flags(worked_metrics):
    first_day = snapshot_on(worked_metrics, day(-3)).filter("symbol != 'CCC'")
    memo_row = memo.desk_memo(first_day, Thresholds(fee_bps=412.5)).first()
    assert (memo_row.top_name, memo_row.fee_mover, memo_row.fee_change_bps) == (
        "none flagged today",
        "AAA",
        None,
    )
    assert "no earlier figure" in memo_row.memo and "≥ 412.5 bps" in memo_row.memo


def test_memo_archive_is_partitioned_by_date(worked_metrics, tmp_path):
    memos = memo.desk_memo(worked_metrics)
    memo.write_memo_archive(memos, str(tmp_path))
    archived_memos = {
        path.parent.name: path.read_bytes().decode("utf-8")
        for path in tmp_path.glob("*/part-*")
    }
    assert archived_memos == {
        f"date={date}": text for date, text in values(memos, "date", "memo")
    }


def test_htb_colour_is_red_only_when_all_rows_are_flagged(worked_metrics):
    colours = dict(
        values(measures.htb_colour(worked_metrics, ["symbol"]), "symbol", "colour")
    )
    assert colours == {"AAA": "Amber", "CCC": "Red", "DDD": "Green", "FALSE": "Green"}


def test_unfiltered_measures_count_distinct_symbols(worked_metrics):
    assert values(
        measures.market_kpis(worked_metrics), "htb_names", "declining_names"
    ) == [(2, 3)]


def test_stock_card_uses_latest_date_across_all_symbols(worked_metrics):
    assert values(
        pages.build_stock_card(worked_metrics, "AAA"), "in_snapshot", "borrow_fee_bps"
    ) == [(True, 300)]
    assert values(
        pages.build_stock_card(worked_metrics, "DDD"), "in_snapshot", "borrow_fee_bps"
    ) == [(False, None)]


def test_stock_histories_filters_to_requested_symbols(spark, awkward_dir):
    histories = stock_histories(
        spark, awkward_dir, symbols=["ONEFEE", "ONEFEE", "UNHEARD OF"]
    )
    assert values(histories, "symbol", "point_no") == [("ONEFEE", 1), ("ONEFEE", 2)]
