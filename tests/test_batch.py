"""Tests for the daily batch, its stages, sorted export and publication."""

import csv
import json
import logging
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from borrowdesk import SectorWeights, Settings, Thresholds
from borrowdesk.desk.sectors import COMPONENTS, sector_pressure, sector_pressure_inputs
from borrowdesk.desk.watchlist import WATCHLIST_COLUMNS
from borrowdesk.panel.snapshots import latest_snapshot
from borrowdesk.plans import publication
from borrowdesk.plans.daily_batch import run_daily_batch
from borrowdesk.plans.stages import Stages, export_sorted
from borrowdesk.schemas import FEED
from borrowdesk.sources.outputs import OutputFolder
from tests.comparison import assert_same_rows
from tests.sessions import settings
from tests.tables import day, feed, quote, table, values


@pytest.fixture
def raw(spark):
    rows = [
        quote("A", 0),
        quote("A", 1),
        quote("A", 1),
        quote("B", 1, sector="Inns", borrow_fee_bps=20.0),
    ]
    return feed(spark, *rows)


@pytest.fixture
def lists(spark):
    return table(spark, "eligibility_lists", [])


def read_csv_rows(stage_dir: str | Path) -> list[dict]:
    """Read a stage's CSV rows without Spark, ordered by file name and then by line."""
    rows = []
    for path in sorted(Path(stage_dir).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_second_batch_overwrites_all_outputs(spark, raw, lists, tmp_path):
    batch_settings = Settings(
        Thresholds(fee_bps=40, axes_required=1), SectorWeights(0.5, 0.5, 0)
    )
    run_daily_batch(
        feed(spark, quote("OLD", 9, sector="Gone")),
        lists,
        str(tmp_path),
        batch_settings,
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        counts = run_daily_batch(raw, lists, str(tmp_path), batch_settings)
    expected = {
        "raw": 4,
        "cleaned": 3,
        "metrics": 3,
        "table": 3,
        "sector_pressure": 2,
        "watchlist": 1,
    }
    assert dict(values(counts, "stage", "row_count")) == expected
    scores = [
        (row["sector"], row["sector_pressure_score"])
        for row in read_csv_rows(tmp_path / "sector_pressure")
    ]
    assert scores == [("Mills", "50.0"), ("Inns", "0.0")]
    assert values(spark.table("v_sector_pressure"), "sector_pressure_score") == [0, 50]
    assert "A (Mills) — expensive (50 bps)" in (tmp_path / "desk_memo.md").read_text(
        encoding="utf-8"
    )
    diagnostics = json.loads((tmp_path / "reports" / "diagnostics.json").read_text())
    firing_rates = {row["axis"]: row["firing_latest"] for row in diagnostics}
    assert firing_rates == {"utilization": 0, "fee": 0.5, "days_to_cover": 0}
    assert Stages(spark, OutputFolder(str(tmp_path))).resume() == []


def test_cleaning_reports_input_and_output_row_counts(spark, raw, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="borrowdesk"):
        assert Stages(spark, OutputFolder(str(tmp_path))).save_cleaned(raw) == (4, 3)
    assert "read 4 rows and kept 3" in caplog.text


def test_resume_skips_completed_stages_and_reruns_the_rest(spark, raw, lists, tmp_path):
    stages = Stages(spark, OutputFolder(str(tmp_path)))
    assert stages.resume(raw, until="cleaned") == ["cleaned"]
    with pytest.raises(ValueError, match="eligibility lists"):
        stages.resume()
    assert stages.resume(lists=lists) == ["metrics", "reports"]
    assert stages.resume() == []

    (tmp_path / "metrics" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        stages.metrics()
    assert stages.resume(lists=lists, until="metrics") == ["metrics"]
    assert stages.resume() == ["reports"]
    assert len(read_csv_rows(tmp_path / "metrics")) == 3


@pytest.mark.usefixtures("many_tasks")
def test_export_is_globally_sorted_across_files(awkward_metrics, tmp_path):
    numbered_rows = values(
        export_sorted(awkward_metrics.select(*FEED.names), str(tmp_path)),
        "row_no",
        "symbol",
        "date",
    )
    exported_keys = [(row["symbol"], row["date"]) for row in read_csv_rows(tmp_path)]
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert exported_keys == sorted(exported_keys)
    assert [
        (row_no, (symbol, str(date))) for row_no, symbol, date in numbered_rows
    ] == list(enumerate(exported_keys, start=1))


def test_views_match_dataframe_functions_after_table_insert(
    spark, awkward_metrics, tmp_path
):
    weights = SectorWeights(0.6, 0.3, 0.1)
    metrics = awkward_metrics.filter(col("date").between(day(0), day(3)))
    publication.publish(metrics.filter(col("date") < day(3)), str(tmp_path), weights)
    columns = spark.table("daily_metrics").columns
    metrics.filter(col("date") == day(3)).select(*columns).write.insertInto(
        "daily_metrics"
    )

    scores = sector_pressure(latest_snapshot(metrics), weights)
    expected = {
        "daily_metrics": metrics,
        "v_latest_snapshot": latest_snapshot(metrics),
        "v_sector_pressure_inputs": sector_pressure_inputs(latest_snapshot(metrics)),
        "v_sector_pressure": scores.select(
            "sector", *COMPONENTS, "sector_pressure_score"
        ),
        "v_hard_to_borrow": latest_snapshot(metrics)
        .filter("hard_to_borrow_flag")
        .select(*WATCHLIST_COLUMNS),
    }
    for name, published_df in publication.read_published(spark).items():
        assert_same_rows(published_df, expected[name])


def test_publish_table_resolves_relative_path(worked_metrics, tmp_path):
    publication.publish_table(worked_metrics, os.path.relpath(tmp_path / "my table"))
    assert len(list(tmp_path.glob("my table/date=*"))) == 3


def test_desk_views_filter_by_sector_without_changing_scores(
    spark, worked_metrics, tmp_path
):
    publication.publish(worked_metrics, str(tmp_path / "metrics"))
    desk_sectors = [
        ("north", "Beta"),
        ("north", "Beta"),
        ("north", "alpha"),
        ("south", "Gamma"),
    ]
    selections = table(
        spark,
        "desk_sectors",
        [{"desk": desk, "sector": sector} for desk, sector in desk_sectors],
    )
    publication.serve_desks(selections, str(tmp_path / "selections"))
    desk_views = publication.read_for_desks(spark, "north")
    assert [values(df, "sector") for df in desk_views.values()] == [["Beta"] * 4] + [
        ["Beta"]
    ] * 4
    assert values(desk_views["v_sector_pressure"], "sector_pressure_score") == [
        pytest.approx(67.948718)
    ]
