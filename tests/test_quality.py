"""Tests for data quality audits and deterministic fault injection."""

import math

import pytest
from pyspark.sql.functions import expr

from borrowdesk import FaultRates
from borrowdesk.desk.sectors import sector_pressure
from borrowdesk.panel.cleaning import clean
from borrowdesk.panel.snapshots import latest_snapshot
from borrowdesk.quality.faults import inject_faults
from borrowdesk.quality.reconciliation import reconcile, score_parity
from borrowdesk.schemas import FEED, PANEL_KEY
from tests.comparison import assert_same_rows
from tests.tables import table, values


@pytest.fixture(scope="module")
def cleaned(sample_metrics):
    return sample_metrics.select(*FEED.names)


def test_score_parity_detects_drift_and_missing_sector(worked_metrics):
    batch = sector_pressure(latest_snapshot(worked_metrics))
    drifted_score = expr("sector_pressure_score + if(sector = 'Beta', 1e-5, 1e-7)")
    view = batch.filter("sector != 'Gamma'").withColumn(
        "sector_pressure_score", drifted_score
    )
    assert values(score_parity(batch, view), "sector", "view_place", "agrees") == [
        ("Alpha", 1, True),
        ("Beta", 2, False),
        ("Gamma", None, False),
    ]


def test_faults_are_injected_independently_at_configured_rates(cleaned):
    rates = FaultRates(missing=0.3, negative=0.2, duplicate=0.1)
    counts = inject_faults(cleaned, 5, rates).selectExpr(
        "count_if(NOT is_copy)",
        "count_if(NOT is_copy AND borrow_fee_bps IS NULL AND lending_rate_pct IS NULL)",
        "count_if(data_quality_note = 'negative_qty' AND coalesce(available_borrow_qty, 0) <= 0)",
        "count_if(data_quality_note = 'missing_fee')",
        "count_if(is_copy AND data_quality_note = 'duplicate')",
        "count_if(is_copy AND borrow_fee_bps IS NULL)",
    )
    row_count, *fault_counts = counts.first()
    assert row_count == cleaned.count()
    for fault_count, rate in zip(
        fault_counts, [0.3, 0.2, 0.3 * 0.8, 0.1, 0.1 * 0.3], strict=True
    ):
        assert abs(fault_count - row_count * rate) <= 5 * math.sqrt(row_count * rate)


def test_fault_injection_depends_on_seed_not_row_order(cleaned):
    assert_same_rows(
        inject_faults(cleaned.repartition(5), 1), inject_faults(cleaned, 1), tolerance=0
    )
    assert not inject_faults(cleaned, 2).exceptAll(inject_faults(cleaned, 1)).isEmpty()


def test_cleaning_reverts_all_faults_except_missing_fees(cleaned):
    repaired = clean(inject_faults(cleaned, 3), arrival_order=["is_copy"])
    reconciled = reconcile(
        cleaned, repaired, PANEL_KEY, {"available_borrow_qty": 0, "borrow_fee_bps": 0}
    )
    assert set(values(reconciled, "status", "differing_columns")) == {
        ("agrees", None),
        ("differs", "borrow_fee_bps"),
    }
