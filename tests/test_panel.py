"""Tests for cleaning, metrics and snapshots on datasets small enough to verify by hand."""

import math
import random
import sys

import pytest
from pyspark.sql.functions import lit

from borrowdesk import FaultRates, SectorWeights, Thresholds
from borrowdesk.functions.dates import weekday_from_number, weekday_number
from borrowdesk.functions.text import format_fixed_point, format_signed_integer
from borrowdesk.panel.cleaning import clean, fill_gaps
from borrowdesk.panel.eligibility import short_eligibility
from borrowdesk.panel.inputs import Inputs
from borrowdesk.panel.metrics import borrow_metrics
from borrowdesk.panel.snapshots import latest_snapshot, snapshot_on
from tests.comparison import assert_same_rows
from tests.tables import day, feed, quote, table, values


def test_metrics_match_worked_example(worked_metrics):
    base_columns = (
        "symbol",
        "date",
        "available_borrow_qty",
        "borrow_fee_bps",
        "utilization_pct",
        "days_to_cover_proxy",
    )
    signal_columns = (
        "daily_available_change_pct",
        "daily_fee_change_bps",
        "hard_to_borrow_flag",
    )
    assert values(worked_metrics, *base_columns, *signal_columns) == [
        ("AAA", day(-3), 500, 200, 50, 0.5, None, None, False),
        ("AAA", day(0), 400, 200, 60, 0.6, pytest.approx(-20), 0, False),
        ("AAA", day(1), 150, 300, 85, 2, -62.5, 100, True),
        ("CCC", day(-3), 0, 300.5, 100, 0.1, None, None, True),
        ("CCC", day(0), 135, 300.5, 86.5, 0.0865, math.inf, 0, True),
        ("CCC", day(1), 0, 50, 110, math.inf, -100, -250.5, True),
        ("DDD", day(-3), 0, 20, None, 0, None, None, False),
        ("FALSE", day(-3), 900, 40, 10, 0.1, None, None, False),
        ("FALSE", day(1), 250, 40, 75, 0.75, pytest.approx(-72.222222), 0, False),
    ]


def test_htb_reasons_match_worked_example(worked_metrics):
    assert [
        reason
        for *_, reason in values(
            worked_metrics, "symbol", "date", "hard_to_borrow_reason"
        )
    ] == [
        "normal",
        "availability dropping fast",
        "supply tight (util 85%); expensive (300 bps); crowded (DTC 2.0); availability dropping fast; "
        "fee spiking",
        "supply tight (util 100%); expensive (300 bps)",
        "supply tight (util 86%); expensive (300 bps)",
        "supply tight (util 110%); crowded (DTC inf); availability dropping fast",
        "normal",
        "normal",
        "availability dropping fast",
    ]


def test_snapshot_does_not_fall_back_to_earlier_dates(worked_metrics):
    assert values(latest_snapshot(worked_metrics), "symbol") == ["AAA", "CCC", "FALSE"]
    assert values(snapshot_on(worked_metrics, day(0)), "symbol") == ["AAA", "CCC"]
    assert values(snapshot_on(worked_metrics, day(-1)), "symbol") == []


def test_deduplication_keeps_lowest_ingest_seq_regardless_of_note_or_values(spark):
    raw = feed(
        spark,
        quote("A", 0, borrow_fee_bps=10.0),
        quote("A", 1, ingest_seq=9, borrow_fee_bps=20.0),
        quote(
            "A", 1, ingest_seq=8, borrow_fee_bps=math.nan, data_quality_note="duplicate"
        ),
    )
    assert values(clean(raw), "date", "borrow_fee_bps", "data_quality_note") == [
        (day(0), 10.0, "clean"),
        (day(1), 10.0, "duplicate"),
    ]


def test_cleaning_is_idempotent_and_order_independent(spark, awkward_dir):
    raw = Inputs(spark, awkward_dir).feed()
    assert_same_rows(
        clean(clean(raw.repartition(7)).withColumn("ingest_seq", lit(0))),
        clean(raw),
        tolerance=0,
    )


def test_extreme_quantities_do_not_overflow(spark):
    raw = feed(
        spark, quote("A", 0, total_lendable_qty=-(2**63), borrowed_qty=2**63 - 1)
    )
    assert values(
        borrow_metrics(clean(raw)), "available_borrow_qty", "utilization_pct"
    ) == [(0, -100.0)]


def test_fill_gaps_forward_fills_then_backfills_within_each_symbol(spark):
    fees = [("A", None), ("A", 5.0), ("A", None), ("A", 7.0), ("B", None)]
    raw = feed(
        spark,
        *(
            quote(symbol, offset, borrow_fee_bps=fee)
            for offset, (symbol, fee) in enumerate(fees)
        ),
    )
    filled = values(fill_gaps(raw, ["borrow_fee_bps"]), "date", "borrow_fee_bps")
    assert [fee for _, fee in filled] == [5.0, 5.0, 5.0, 7.0, None]


def test_negative_and_inconsistent_availability_is_recomputed(spark):
    raw = feed(
        spark,
        quote("A", 0, available_borrow_qty=-1),
        quote("B", 0, available_borrow_qty=7),
    )
    assert values(clean(raw), "symbol", "available_borrow_qty") == [
        ("A", 500),
        ("B", 500),
    ]


def test_thresholds_are_configurable(spark):
    metrics = borrow_metrics(
        clean(feed(spark, quote("A", 0))), Thresholds(fee_bps=50, axes_required=1)
    )
    assert values(metrics, "hard_to_borrow_flag", "hard_to_borrow_reason") == [
        (True, "expensive (50 bps)")
    ]


def test_eligibility_respects_validity_periods_without_duplicating_rows(spark):
    panel = feed(spark, *(quote("A", offset) for offset in range(5)), quote("a", 1))
    periods = [(1, 2), (1, 2), (2, 3), (4, 0)]
    entries = [
        {"symbol": "A", "valid_from": day(start), "valid_to": day(end)}
        for start, end in periods
    ]
    lists = table(spark, "eligibility_lists", entries)

    def get_eligibility_flags(lists_df):
        return [
            flag
            for _, flag in values(
                short_eligibility(panel, lists_df), "ingest_seq", "short_eligible"
            )
        ]

    assert get_eligibility_flags(lists) == [False, True, True, True, False, False]
    assert get_eligibility_flags(lists.select("symbol")) == [True] * 5 + [False]


def test_number_formatting_uses_exact_binary_value(spark):
    rng = random.Random(1)
    numbers = [
        0.5,
        2.15,
        2.25,
        2.45,
        86.5,
        1234567.5,
        2.0**62 + 1024,
        -72.5,
        math.inf,
        -math.inf,
    ]
    numbers += [
        2.0**53,
        2.0**70,
        -1e23,
        sys.float_info.max,
        *(10 ** rng.uniform(15, 308) for _ in range(20)),
    ]
    numbers += [rng.randrange(40_000) / 20 for _ in range(2000)]
    df = spark.createDataFrame([(number,) for number in numbers], "x double")
    for x, *formatted in df.select(
        "x",
        format_fixed_point("x"),
        format_fixed_point("x", 1),
        format_signed_integer("x"),
    ).collect():
        assert formatted == [f"{x:.0f}", f"{x:.1f}", f"{x:+.0f}"]


@pytest.mark.parametrize("weeks", [0, -4000])
def test_weekday_numbers_skip_weekends(spark, weeks):
    dates_df = spark.createDataFrame(
        [(day(7 * weeks + offset),) for offset in range(3, 8)], "date date"
    )
    next_weekday_df = dates_df.withColumn(
        "following", weekday_from_number(weekday_number("date") + 1)
    )
    assert values(next_weekday_df, "following") == [
        day(7 * weeks + offset) for offset in (4, 7, 8, 8, 8)
    ]


@pytest.mark.parametrize(
    "kind, settings",
    [
        (SectorWeights, (0.33, 0.33, 0.33)),
        (SectorWeights, (0.8, 0.5, -0.3)),
        (SectorWeights, (0.5, math.nan, 0.5)),
        (Thresholds, (85, 300, 2, 4)),
        (Thresholds, (math.nan,)),
        (FaultRates, (1.5,)),
    ],
)
def test_invalid_settings_are_rejected(kind, settings):
    with pytest.raises(ValueError):
        kind(*settings)
