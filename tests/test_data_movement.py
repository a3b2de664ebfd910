"""Tests that jobs writing the full panel minimize the number of shuffles and the columns shuffled."""

import csv
import gzip
from pathlib import Path

import pytest

from borrowdesk import SectorWeights, Thresholds
from borrowdesk.operators.prefilter import prefiltered_semi_join
from borrowdesk.panel.cleaning import first_rows, repair_panel
from borrowdesk.panel.inputs import Inputs
from borrowdesk.panel.metrics import compute_metrics
from borrowdesk.plans import queries
from borrowdesk.plans.store import PanelStore
from borrowdesk.schemas import METRICS
from borrowdesk.sources.keyed_table import KeyedTable
from borrowdesk.streaming.queries import stream_daily_metrics
from tests.comparison import assert_same_rows
from tests.sessions import settings
from tests.shuffles import (
    PANEL_ROWS,
    shuffled_by_writes,
    count_shuffled_values,
    make_synthetic_feed,
)
from tests.tables import day, feed, quote, table, update, values, write_tables

pytestmark = pytest.mark.usefixtures("many_tasks")

FEW_ROWS = PANEL_ROWS // 10


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs(
        spark, write_tables(tmp_path / "data", lending_feed=make_synthetic_feed())
    )


def init_store(inputs: Inputs, store_dir: Path) -> PanelStore:
    store = PanelStore(inputs.spark, str(store_dir))
    store.initialize(inputs.feed())
    store.metrics.refresh(inputs.lists(), Thresholds())
    return store


def read_gzip_rows(stage_dir: Path) -> list[dict]:
    rows = []
    for path in stage_dir.glob("part-*"):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_prefiltering_does_not_change_deduplication_result(spark, awkward_dir):
    raw = Inputs(spark, awkward_dir).feed()
    assert_same_rows(first_rows(raw, sift=True), first_rows(raw), tolerance=0)


def test_store_restate_and_publish_shuffle_panel_once(spark, inputs, tmp_path):
    thresholds = Thresholds(fee_bps=40, axes_required=1)
    with shuffled_by_writes() as shuffle_counts:
        store = init_store(inputs, tmp_path / "store")
        store.metrics.refresh(inputs.lists(), thresholds, restate=True)
        store.publish(str(tmp_path / "table"), SectorWeights())
    assert PANEL_ROWS <= shuffle_counts["close_price"] < PANEL_ROWS + FEW_ROWS
    assert len(list(tmp_path.glob("table/*/*.parquet"))) <= 2 * len(
        list(tmp_path.glob("table/date=*"))
    )
    assert store.metrics.table.read(gathered=True).rdd.getNumPartitions() > 1
    expected_df = compute_metrics(
        repair_panel(store.reported()), inputs.lists(), thresholds
    )
    assert_same_rows(
        spark.table("daily_metrics").select(*METRICS.names), expected_df, tolerance=0
    )


def test_corrections_on_all_dates_shuffle_only_affected_rows(spark, inputs, tmp_path):
    store = init_store(inputs, tmp_path / "store")
    updates = [
        update(offset, f"S{offset}", offset, borrow_fee_bps=70.0)
        for offset in range(12)
    ]
    store.merge_updates(table(spark, "feed_updates", updates))
    with shuffled_by_writes() as shuffle_counts:
        store.metrics.refresh(inputs.lists(), Thresholds())
    assert 0 < shuffle_counts["close_price"] < 2 * FEW_ROWS
    assert (
        0 < count_shuffled_values(store.metrics.table.read())["close_price"] < FEW_ROWS
    )
    assert_same_rows(
        store.metrics.table.read(),
        compute_metrics(repair_panel(store.reported()), inputs.lists()),
    )


def test_semi_join_and_upsert_are_exact_when_keys_exceed_broadcast_limit(
    spark, tmp_path
):
    df = spark.range(300_000).selectExpr("id", "string(id) AS text")
    changes = spark.range(0, 300_000, 5).selectExpr("id", "'new' AS text")
    matches = prefiltered_semi_join(df, changes.union(changes), ["id"])
    assert values(matches, "id") == list(range(0, 300_000, 5))
    assert 60_000 <= count_shuffled_values(matches)["text"] < 65_000

    keyed_table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    keyed_table.overwrite(0, df)
    keyed_table.upsert(1, changes)
    assert_same_rows(keyed_table.read(), df.filter("id % 5 != 0").union(changes))


def test_batch_compresses_panels_and_does_not_shuffle_derived_levels(
    spark, inputs, tmp_path
):
    with shuffled_by_writes() as shuffle_counts:
        queries.daily_batch_run(spark, inputs.data_dir, tmp_path / "out")
    assert (
        0 < shuffle_counts["close_price"] < 2 * PANEL_ROWS + FEW_ROWS
        and shuffle_counts["borrowed_value"] == 0
    )
    row_counts = [
        len(read_gzip_rows(tmp_path / "out" / stage))
        for stage in ("raw", "cleaned", "metrics")
    ]
    assert row_counts == [PANEL_ROWS + 1, PANEL_ROWS, PANEL_ROWS]


def test_batch_publishes_exact_values_and_supports_uncompressed_csv(
    spark, awkward_dir, tmp_path
):
    queries.daily_batch_run(spark, awkward_dir, tmp_path, compression="none")
    assert {path.suffix for path in tmp_path.glob("*/part-*")} == {".csv"}
    published_df = spark.table("daily_metrics").select(*METRICS.names)
    assert_same_rows(
        published_df, Inputs(spark, awkward_dir).full_metrics(), tolerance=0
    )


def test_late_deliveries_on_all_dates_do_not_shuffle_stored_panel(
    spark, inputs, tmp_path
):
    store = PanelStore(spark, str(tmp_path / "store"))
    store.initialize(inputs.feed())
    late_df = feed(
        spark, quote("S1", 3), *(quote("LATE", offset) for offset in range(12))
    )
    with shuffled_by_writes() as shuffle_counts:
        store.append_deliveries(
            late_df.selectExpr("*", "'late.csv' AS file_name", "ingest_seq AS line_no")
        )
    assert 0 < shuffle_counts["symbol"] < FEW_ROWS
    assert values(store.panel.changed_keys(after=0), "symbol", "date") == [
        ("LATE", day(n)) for n in range(12)
    ]


def test_resumed_batch_compresses_panels_and_shuffles_each_once(
    spark, inputs, tmp_path
):
    with shuffled_by_writes() as shuffle_counts:
        metrics = queries.resume_from_saved_stage(
            spark, inputs.data_dir, tmp_path / "out"
        )
    assert 0 < shuffle_counts["close_price"] < 2 * PANEL_ROWS + FEW_ROWS
    assert [
        len(read_gzip_rows(tmp_path / "out" / stage))
        for stage in ("cleaned", "metrics")
    ] == [PANEL_ROWS] * 2
    assert_same_rows(metrics, inputs.full_metrics(), tolerance=0)


def test_stream_shuffles_backlog_once(spark, inputs, tmp_path):
    with shuffled_by_writes() as shuffle_counts:
        metrics = stream_daily_metrics(spark, inputs.data_dir, tmp_path / "out")
    assert PANEL_ROWS <= shuffle_counts["close_price"] < PANEL_ROWS + FEW_ROWS
    assert_same_rows(metrics, inputs.full_metrics(), tolerance=0)
