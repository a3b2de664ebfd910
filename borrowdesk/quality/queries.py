"""Data quality audits computed from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import (
    DEFAULT_FAULT_RATES,
    DEFAULT_SETTINGS,
    FaultRates,
    Settings,
)
from borrowdesk.operators.reshape import union_labelled
from borrowdesk.panel.inputs import Inputs
from borrowdesk.quality import audit, coverage, faults, reconciliation
from borrowdesk.schemas import PANEL_KEY
from borrowdesk.sources.scratch import checkpoint


def reconcile_custody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned feed against the custodian's statements and return all key and value mismatches."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.custody_breaks(
        inputs.cleaned(), inputs.table("custody_statements")
    )


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of weekdays on which a listed symbol is missing from the cleaned panel."""
    inputs = Inputs(spark, data_dir)
    return coverage.panel_gaps(_cleaned_keys(inputs), inputs.table("stock_universe"))


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of listed symbols reported per market and weekday, distinguishing outages from holidays."""
    inputs = Inputs(spark, data_dir)
    universe = inputs.table("stock_universe")
    holidays = inputs.table("market_holidays")
    return coverage.market_coverage(_cleaned_keys(inputs), universe, holidays)


def universe_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols with mismatches between the cleaned feed and the manually maintained universe."""
    inputs = Inputs(spark, data_dir)
    return coverage.universe_mismatches(
        inputs.cleaned(), inputs.table("stock_universe")
    )


def quality_note_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source-provided data quality note, before and after cleaning."""
    return audit.quality_note_counts(_raw_and_cleaned(Inputs(spark, data_dir)))


def cleaning_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning outcome for every raw row."""
    return audit.cleaning_audit_trail(Inputs(spark, data_dir).feed())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated (symbol, date) keys and whether their values conflict."""
    return audit.duplicate_conflicts(Inputs(spark, data_dir).feed())


def carried_fee_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return date ranges where cleaning filled a missing fee, with the number of flags that depend on it."""
    return audit.carried_fee_spells(Inputs(spark, data_dir).feed(), settings.thresholds)


def inject_feed_faults(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    rates: FaultRates = DEFAULT_FAULT_RATES,
) -> DataFrame:
    """Return the cleaned panel with deterministically injected faults."""
    return faults.inject_faults(Inputs(spark, data_dir).cleaned(), seed, rates)


def _raw_and_cleaned(inputs: Inputs) -> dict[str, DataFrame]:
    return {"raw": inputs.feed(), "cleaned": inputs.cleaned()}


def _cleaned_keys(inputs: Inputs) -> DataFrame:
    return checkpoint(inputs.cleaned().select(*PANEL_KEY))
