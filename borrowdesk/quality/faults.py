"""Inject faults into a clean panel to test cleaning jobs.

Rows are sampled by hashing the seed, step name and row key. This makes the steps independent and the sample
deterministic for a given seed, regardless of row order, cluster size or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, when, xxhash64

from borrowdesk.config import DEFAULT_FAULT_RATES, FaultRates

_DRAW_RANGE = 2**53


def inject_faults(
    panel: DataFrame, seed: int, rates: FaultRates = DEFAULT_FAULT_RATES
) -> DataFrame:
    """Inject missing values, negative quantities, then duplicates. Later quality notes overwrite earlier ones."""
    corrupted = inject_negative(
        inject_missing(panel, rates.missing, seed), rates.negative, seed
    )
    return inject_duplicates(corrupted, rates.duplicate, seed)


def inject_missing(panel: DataFrame, rate: float, seed: int) -> DataFrame:
    """Set both the fee and the lending rate to null in sampled rows."""
    return _corrupt(
        panel,
        "missing_fee",
        rate,
        seed,
        borrow_fee_bps=lit(None),
        lending_rate_pct=lit(None),
    )


def inject_negative(panel: DataFrame, rate: float, seed: int) -> DataFrame:
    """Make the available quantity negative in sampled rows."""
    return _corrupt(
        panel,
        "negative_qty",
        rate,
        seed,
        available_borrow_qty=-F.abs("available_borrow_qty"),
    )


def inject_duplicates(panel: DataFrame, rate: float, seed: int) -> DataFrame:
    """Duplicate sampled rows, flagging the copies with ``is_copy``."""
    copy_flags = when(
        _is_sampled("duplicate", rate, seed), lit([False, True])
    ).otherwise(lit([False]))
    note = expr("if(is_copy, 'duplicate', data_quality_note)")
    return panel.withColumn("is_copy", explode(copy_flags)).withColumn(
        "data_quality_note", note
    )


def _corrupt(
    panel: DataFrame, note: str, rate: float, seed: int, **values: Column
) -> DataFrame:
    sampled = _is_sampled(note, rate, seed)
    overrides = values | {"data_quality_note": lit(note)}
    return panel.withColumns(
        {
            name: when(sampled, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def _is_sampled(step: str, rate: float, seed: int) -> Column:
    hash_bucket = pmod(xxhash64(lit(f"{seed}/{step}"), "symbol", "date"), _DRAW_RANGE)
    return hash_bucket < rate * _DRAW_RANGE
