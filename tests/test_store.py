"""Tests that incremental refreshes match a full rebuild regardless of batching, interruptions or replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from borrowdesk import SectorWeights, Thresholds
from borrowdesk.panel.cleaning import repair_panel
from borrowdesk.panel.metrics import compute_metrics
from borrowdesk.plans.queries import append_delivered_days
from borrowdesk.plans.store import PanelStore
from borrowdesk.sources.keyed_table import KeyedTable
from tests.awkward_market import HEADER
from tests.comparison import assert_same_rows
from tests.tables import (
    day,
    feed,
    with_ingest_seq,
    quote,
    table,
    update,
    values,
    write_tables,
)

THRESHOLDS = Thresholds()


@pytest.fixture
def lists(spark):
    return table(spark, "eligibility_lists", [])


@pytest.fixture
def store(spark, lists, tmp_path) -> PanelStore:
    """Return a store where symbol A has fees on days 0, 1 and 4, with days 2 and 3 forward-filled from day 1."""
    fees = [10.0, 20.0, None, None, 50.0]
    rows = [quote("A", offset, borrow_fee_bps=fee) for offset, fee in enumerate(fees)]
    panel_store = PanelStore(spark, str(tmp_path))
    panel_store.initialize(feed(spark, *rows, quote("A", 7), quote("B", 0)))
    panel_store.metrics.refresh(lists, THRESHOLDS)
    return panel_store


def test_fee_correction_rewrites_only_affected_rows(spark, store, lists):
    store.merge_updates(
        table(spark, "feed_updates", [update(1, "A", 1, borrow_fee_bps=None)])
    )
    store.metrics.refresh(lists, THRESHOLDS)
    assert values(
        store.metrics.table.changed_rows(after=0),
        "date",
        "borrow_fee_bps",
        "daily_fee_change_bps",
    ) == [
        (day(1), 10, 0),
        (day(2), 10, 0),
        (day(3), 10, 0),
        (day(4), 50, 40),
    ]


def test_append_deliveries_inserts_rows_updates_later_rows_and_is_idempotent(
    spark, store, lists
):
    df = feed(
        spark,
        quote("A", 5, borrow_fee_bps=80.0),
        quote("A", 5),
        quote("A", 0, borrow_fee_bps=999.0),
    )
    delivered = df.withColumnRenamed("ingest_seq", "line_no")
    for file_name in ("first.csv", "again.csv"):
        store.append_deliveries(delivered.withColumn("file_name", lit(file_name)))
        store.metrics.refresh(lists, THRESHOLDS)
    assert values(store.metrics_added_since(0), "date") == [day(5)]
    changed_rows = store.metrics.table.changed_rows(after=0)
    assert values(changed_rows, "date", "daily_fee_change_bps") == [
        (day(5), 30),
        (day(7), -30),
    ]
    assert store.metrics.table.changed_keys(after=1).isEmpty()


def test_incremental_loads_preserve_previously_rejected_lines(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", lending_feed=with_ingest_seq([quote("A", 0)])
    )
    for offset in (1, 2):
        landing_dir = tmp_path / f"inbox{offset}"
        landing_dir.mkdir()
        # Synthetic input: one row with a missing fee and one truncated line.
        lines = [
            HEADER,
            f"{day(offset)},A,Mills,1,2,1,,,105,10,100,missing_fee",
            "cut,short",
        ]
        (landing_dir / f"day{offset}.csv").write_text("\n".join(lines))
        added = append_delivered_days(
            spark, data_dir, tmp_path / "out", str(landing_dir)
        )
        assert values(added, "date", "borrow_fee_bps") == [(day(offset), 50)]
    quarantined = PanelStore(
        spark, str(tmp_path / "out" / "store")
    ).rejected_lines.read()
    assert values(quarantined, "file_name", "line_no", "reason") == [
        ("day1.csv", 3, "shape"),
        ("day2.csv", 3, "shape"),
    ]


def test_symbol_is_forward_filled_from_history_after_long_gap(spark, store, lists):
    updates = [
        update(1, "A", 200, borrow_fee_bps=None),
        update(2, "B", 200, borrow_fee_bps=70.0),
    ]
    store.merge_updates(table(spark, "feed_updates", updates))
    store.metrics.refresh(lists, THRESHOLDS)
    changed_rows = store.metrics.table.changed_rows(after=0)
    assert values(changed_rows, "symbol", "borrow_fee_bps", "daily_fee_change_bps") == [
        ("A", 50, 0),
        ("B", 70, 20),
    ]
    assert store.metrics.table.read().count() == 9


def test_each_incremental_refresh_matches_full_rebuild_on_sparse_data(
    spark, lists, tmp_path
):
    rng = random.Random(3)

    def make_row(symbol_id: int, offset: int) -> dict:
        # The probability of reporting a fee or rate varies by symbol and is zero for some.
        fee, rate = (
            rng.uniform(1, 400) if rng.random() < (symbol_id % 5 / 5) ** 2 else None
            for _ in range(2)
        )
        return quote(
            f"S{symbol_id}",
            offset,
            borrow_fee_bps=fee,
            lending_rate_pct=rate,
            borrowed_qty=rng.randrange(999),
        )

    history = [
        make_row(symbol_id, offset)
        for symbol_id in range(90)
        for offset in rng.sample(range(0, 120, 5), symbol_id % 9)
    ]
    store = PanelStore(spark, str(tmp_path))
    store.initialize(feed(spark, *history))
    store.metrics.refresh(lists, THRESHOLDS)
    for batch in range(3):
        keys = [
            (rng.randrange(99), rng.randrange(-10, 150 + 20 * batch, 5))
            for _ in range(150)
        ]
        updates = [
            make_row(rng.choice([symbol_id, 4]), offset)
            | {
                "symbol": f"S{symbol_id}",
                "update_id": 1000 * batch + index,
                "withdrawn": rng.random() < 0.3,
            }
            for index, (symbol_id, offset) in enumerate(keys)
        ]
        store.merge_updates(table(spark, "feed_updates", updates))
        store.metrics.refresh(lists, THRESHOLDS)
        assert_same_rows(
            store.metrics.table.read(),
            compute_metrics(repair_panel(store.reported()), lists),
        )


def test_incremental_scan_size_is_independent_of_history_length(
    spark, lists, tmp_path, monkeypatch
):
    original_scan = KeyedTable._scan
    scanned_files = set()

    def scan_spy(table, folders):
        df = original_scan(table, folders)
        scanned_files.update(df.inputFiles())
        return df

    def count_scanned_rows(store: PanelStore, updates: list[dict]) -> int:
        scanned_files.clear()
        store.merge_updates(table(spark, "feed_updates", updates))
        store.metrics.refresh(lists, THRESHOLDS)
        return sum(
            pq.read_metadata(path.removeprefix("file:")).num_rows
            for path in scanned_files
        )

    def measure_scan_costs(num_days: int) -> tuple[int, int]:
        store = PanelStore(spark, str(tmp_path / str(num_days)))
        store.initialize(
            feed(
                spark,
                *(
                    quote(symbol, offset)
                    for symbol in "ABCDE"
                    for offset in range(num_days)
                ),
            )
        )
        store.metrics.refresh(lists, THRESHOLDS)
        new_day = [
            update(index, symbol, num_days, borrow_fee_bps=None)
            for index, symbol in enumerate("ABCDE")
        ]
        return count_scanned_rows(store, new_day), count_scanned_rows(
            store, [update(9, "A", 9, borrow_fee_bps=75.0)]
        )

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    short_history_costs = measure_scan_costs(28)
    long_history_costs = measure_scan_costs(280)
    # Appending a day scans its five new rows plus the latest stored row for each of the five symbols.
    assert short_history_costs == long_history_costs and short_history_costs[0] == 10


def test_republishing_rewrites_only_changed_partitions(
    spark, store, lists, tmp_path_factory
):
    output_dir = tmp_path_factory.mktemp("it's published")

    def publish() -> set[Path]:
        store.publish(str(output_dir), SectorWeights())
        assert_same_rows(
            spark.table("daily_metrics").select(store.metrics.table.columns),
            store.metrics.table.read(),
        )
        return set(output_dir.glob("*/*.parquet"))

    files_before = publish()
    updates = [
        update(1, "A", 4, borrow_fee_bps=55.0),
        update(2, "A", 7, withdrawn=True),
    ]
    store.merge_updates(table(spark, "feed_updates", updates))
    store.metrics.refresh(lists, THRESHOLDS)
    assert {path.parent.name for path in files_before - publish()} == {
        f"date={day(4)}",
        f"date={day(7)}",
    }
    assert values(spark.table("v_latest_snapshot"), "date", "borrow_fee_bps") == [
        (day(4), 55)
    ]
