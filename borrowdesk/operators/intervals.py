"""Run numbering and interval merging (gaps and islands) along an ordered axis such as dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def number_runs(
    df: DataFrame, is_run_start: Column, window: WindowSpec, output_col: str
) -> DataFrame:
    """Number the runs in each window partition from 1. A run begins at every row where ``is_run_start`` is true."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(output_col, is_run_start).withColumn(
        output_col, count_if(output_col).over(running_window).cast("int")
    )


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column | int,
    *aggregates: Column
) -> DataFrame:
    """Merge the closed intervals of each group that overlap or are at most ``max_gap`` apart.

    Returns ``by``, ``start_col``, ``end_col`` and the ``aggregates`` of each merged interval. Each group is
    sorted in a single task, so pre-aggregate it to one row per start day or time slot.
    """
    window = Window.partitionBy(*by).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = previous_max_end.isNull() | (
        col(start_col) > previous_max_end + max_gap
    )
    runs = number_runs(intervals, is_run_start, window, "_run").groupBy(*by, "_run")
    return runs.agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *aggregates
    ).drop("_run")


def merge_day_ranges(
    ranges: DataFrame, by: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each group's overlapping or adjacent inclusive date ranges. Empty ranges are ignored."""
    widest = (
        ranges.filter(col(start_col) <= col(end_col))
        .groupBy(*by, start_col)
        .agg(F.max(end_col).alias(end_col))
    )
    return merge_intervals(widest, by, start_col, end_col, 1)
