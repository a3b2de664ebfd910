"""Diagnostics for checking that the three hard-to-borrow axes are distinct signals.

The axes are expected to be correlated in stressed stocks. If two became redundant, however, the two-of-three
rule would no longer provide independent confirmation.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from borrowdesk.config import DEFAULT_THRESHOLDS, Axis, Thresholds
from borrowdesk.functions.borrow import axis_holds
from borrowdesk.functions.numeric import finite
from borrowdesk.functions.stats import pearson, has_variation
from borrowdesk.operators.reshape import explode_records

_AXES = DEFAULT_THRESHOLDS.axes
AXIS_PAIRS = {
    f"{left.name}_vs_{right.name}": (left, right)
    for left, right in combinations(_AXES, 2)
}


def pair_correlations(metrics: DataFrame) -> DataFrame:
    """Return one row with each axis pair's Pearson correlation over finite values, and whether each axis varies."""
    finite_values = metrics.select(
        *(finite(axis.column).alias(axis.name) for axis in _AXES)
    )
    return finite_values.agg(
        *(
            pearson(left.name, right.name).alias(pair_name)
            for pair_name, (left, right) in AXIS_PAIRS.items()
        ),
        *(has_variation(axis.name).alias(f"{axis.name}_varies") for axis in _AXES),
    )


def axis_correlations(metrics: DataFrame) -> DataFrame:
    """Return the symmetric correlation matrix of the axes, one row per ``axis``."""

    def get_corr(left: Axis, right: Axis) -> Column:
        if left == right:
            return when(col(f"{left.name}_varies"), 1.0)
        return col(
            next(
                name for name, pair in AXIS_PAIRS.items() if set(pair) == {left, right}
            )
        )

    matrix = (
        {"axis": left.name}
        | {f"corr_{right.name}": get_corr(left, right) for right in _AXES}
        for left in _AXES
    )
    return pair_correlations(metrics).select(explode_records(matrix))


def axis_firing_rates(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the fraction of rows meeting each ``axis`` threshold, over the whole panel and on its latest date."""
    daily_counts = metrics.groupBy("date").agg(
        count("*").alias("names"),
        *(count_if(axis_holds(axis)).alias(axis.name) for axis in thresholds.axes),
    )
    rates = (
        {
            "axis": axis.name,
            "threshold": axis.threshold,
            "firing_panel": expr(f"sum({axis.name}) / sum(names)"),
            "firing_latest": expr(f"max_by({axis.name} / names, date)"),
            "latest_date": F.max("date"),
        }
        for axis in thresholds.axes
    )
    return daily_counts.agg(explode_records(rates)).filter("latest_date IS NOT NULL")


def htb_diagnostics(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Join correlations and firing rates into one row per axis. An empty panel returns no rows."""
    joined = axis_firing_rates(metrics, thresholds).join(
        axis_correlations(metrics), "axis"
    )
    corr_columns = (f"corr_{axis.name}" for axis in _AXES)
    return joined.select(
        "axis",
        "threshold",
        *corr_columns,
        "firing_panel",
        "firing_latest",
        "latest_date",
    )
