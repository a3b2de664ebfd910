"""Tests that streaming results match batch after each micro-batch, regardless of arrival order, restarts or crashes."""

import math
import os
import random

import pytest

from borrowdesk.cli import discover_queries
from borrowdesk.sources.tables import stream_table
from borrowdesk.streaming import queries
from borrowdesk.streaming.monitors import FeedHealth
from borrowdesk.streaming.panel import FirstRows
from tests.tables import (
    day,
    with_ingest_seq,
    utc_timestamp,
    quote,
    values,
    write_tables,
)

STREAMING_QUERIES = [name for name in discover_queries() if name.startswith("stream_")]


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data [1]")
    job = FeedHealth(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, data_dir, "lending_feed", bytes_per_batch=1),
        processingTime="0 seconds",
    )
    try:
        for expected_count, row in enumerate(
            with_ingest_seq([quote("A", 0), quote(None, 0)]), start=1
        ):
            write_tables(tmp_path / "data [1]", lending_feed=[row])
            query.processAllAvailable()
            assert values(job.result(), "row_count") == [expected_count]
    finally:
        query.stop()


def test_null_key_rows_are_quarantined_regardless_of_file_age(spark, tmp_path):
    rows = with_ingest_seq([quote("A", 0), quote(None, 0), quote("B", 0, date=None)])
    job = FirstRows(spark, str(tmp_path / "job"))
    data_dir = tmp_path / "data"
    job.catch_up(
        stream_table(
            spark, write_tables(data_dir, lending_feed=rows[:2]), "lending_feed"
        )
    )
    write_tables(data_dir, lending_feed=rows[2:])
    os.utime(
        max(data_dir.glob("lending_feed.parquet/*"), key=os.path.getmtime), (1e9, 1e9)
    )
    assert values(
        job.catch_up(stream_table(spark, str(data_dir), "lending_feed")), "ingest_seq"
    ) == [1]
    assert values(job.quarantine.read(), "ingest_seq") == [2, 3]


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "lending_feed")


@pytest.fixture
def after_each_batch(spark, tmp_path):
    """Return a helper that runs a streaming query batch by batch and collects the given columns after each batch."""

    def run(query, batches: list[list[dict]], *columns: str) -> list[list]:
        data_dirs = (
            write_tables(tmp_path / "data", lending_feed=rows) for rows in batches
        )
        return [
            values(query(spark, data_dir, tmp_path / "out"), *columns)
            for data_dir in data_dirs
        ]

    return run


def test_out_of_order_duplicate_can_retract_latest_fee(after_each_batch):
    first_batch = with_ingest_seq(
        [quote("A", 0, borrow_fee_bps=10.0), quote("A", 3, borrow_fee_bps=20.0)]
    )
    second_batch = [quote("A", 3, ingest_seq=0, borrow_fee_bps=math.nan)]
    results = after_each_batch(
        queries.stream_latest_quotes,
        [first_batch, second_batch],
        "last_fee_bps",
        "fee_age_days",
    )
    assert results == [[(20, 0)], [(10, 3)]]


def test_out_of_order_duplicate_can_retract_weekly_sector_aggregate(after_each_batch):
    duplicates = [(2, "Mills"), (3, "Farms"), (1, "Inns")]
    batches = [
        [quote("A", 0, ingest_seq=seq, sector=sector)] for seq, sector in duplicates
    ]
    assert after_each_batch(queries.stream_sector_components, batches, "sector") == [
        ["Mills"],
        ["Mills"],
        ["Inns"],
    ]


def test_late_row_merges_two_resend_bursts(after_each_batch):
    rows = with_ingest_seq(
        [
            quote("A", 0, received_at=utc_timestamp(day(0), minutes=minute))
            for minute in (0, 20, 30.001, 10)
        ]
    )
    assert after_each_batch(
        queries.stream_resend_bursts, [rows[:3], rows[3:]], "row_count"
    ) == [[], [3]]


def test_resend_burst_can_span_midnight(after_each_batch):
    rows = with_ingest_seq(
        [
            quote("A", 0, received_at=utc_timestamp(day(7), minutes=minute))
            for minute in (-19, -9, 11, 1)
        ]
    )
    assert after_each_batch(
        queries.stream_resend_bursts, [rows[:3], rows[3:]], "row_count"
    ) == [[], [4]]
