"""Distributions and counts over large symbol sets, using exact ranks or sketches where an estimate is enough."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.borrow import availability_dropping
from borrowdesk.functions.numeric import finite
from borrowdesk.operators.numbering import with_cumulative_counts
from borrowdesk.operators.reshape import explode_records
from borrowdesk.session import get_shuffle_partitions

_AXES = DEFAULT_THRESHOLDS.axes

# 2**14 entries make a theta sketch exact up to that many symbols, with a standard error of 0.8% beyond.
_SKETCH_LOG_ENTRIES = 14


def daily_percentile_ranks(metrics: DataFrame) -> DataFrame:
    """Compute each row's percentile rank per axis within its date, including ties. Scans ``metrics`` three times."""
    ranked = with_cumulative_counts(
        metrics, [axis.column for axis in _AXES], by=["date"]
    )
    percentiles = (
        f"100 * {axis.column}_upto / {axis.column}_total AS {axis.name}_percentile"
        for axis in _AXES
    )
    return ranked.selectExpr("date", "symbol", *percentiles)


def approx_axis_quantiles(
    metrics: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per sector and axis, returning observed values within ``rank_error`` of the true rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    axis_aggregates = (
        {
            "axis": axis.name,
            "value_count": count(finite(axis.column)),
            "estimates": percentile_approx(
                finite(axis.column), probabilities, int(1 / rank_error)
            ),
        }
        for axis in _AXES
    )
    percentile_estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return (
        metrics.filter("sector IS NOT NULL")
        .groupBy("sector")
        .agg(explode_records(axis_aggregates))
        .select("*", percentile_estimates.alias("percent_point", "estimate"))
        .select("sector", "axis", "percent_point", "value_count", "estimate")
    )


def approx_distinct_names(
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    window_days: int = 28,
) -> DataFrame:
    """Estimate distinct counts of flagged and of sharply declining symbols over each date's trailing window.

    Each date is sketched once and the sketches are merged per window. A merged theta sketch keeps the smallest
    symbol hashes, so the estimate does not depend on row order or partitioning.
    """
    conditions = {
        "htb_names": col("hard_to_borrow_flag"),
        "declining_names": availability_dropping(thresholds),
    }

    def build_sketch(condition: Column) -> Column:
        # Hash first so that the empty symbol is counted; the sketch skips empty strings.
        return theta_sketch_agg(
            when(condition, xxhash64("symbol")), _SKETCH_LOG_ENTRIES
        )

    daily_sketches = metrics.groupBy(col("date").alias("day")).agg(
        count("*").alias("rows"),
        *(
            build_sketch(condition).alias(name)
            for name, condition in conditions.items()
        ),
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "date", explode(sequence("day", date_add("day", window_days - 1)))
        )
        .groupBy("date")
        .agg(
            F.max("day").alias("last_day"),
            F.sum("rows").alias("span_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_LOG_ENTRIES)).alias(
                    name
                )
                for name in conditions
            ),
        )
    )
    return rolling_counts.filter("date = last_day").drop("last_day")


def heavy_symbols(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the symbols that account for at least ``min_share`` of the raw rows, with their row counts.

    A fixed-size frequent-items sketch yields at most a few hundred candidates and a second scan counts only
    those, so the long tail of symbols is never shuffled.
    """
    symbols = raw.select("symbol").dropna()
    # All partition sketches are merged in a single task, so coalesce the file splits to produce fewer of them.
    coalesced = symbols.coalesce(get_shuffle_partitions(raw.sparkSession))
    candidates = coalesced.freqItems(["symbol"], support=min_share / 2).first()[0]
    candidate_symbol = when(col("symbol").isin(candidates), col("symbol"))
    counts = symbols.groupBy(candidate_symbol.alias("symbol")).agg(
        count("*").alias("estimated_rows")
    )
    counts_with_total = counts.agg(
        expr("inline(collect_list(struct(symbol, estimated_rows)))"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    return counts_with_total.filter(
        isnotnull("symbol") & (expr("estimated_rows / total_rows") >= min_share)
    )
