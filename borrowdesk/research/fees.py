"""Borrow fee analytics: spike decay, lead-lag correlation, utilization curves, baselines and a fee index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    isnotnull,
    lead,
    posexplode,
    unix_date,
    when,
)

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.borrow import (
    fee_spiking,
    history,
    previous_fee,
    utilization_move,
)
from borrowdesk.functions.stats import finite_mean, pearson, fraction_true
from borrowdesk.operators.fixed_effects import fit_date_effects
from borrowdesk.operators.numbering import interpolated_quantile, with_cumulative_counts
from borrowdesk.sources.scratch import checkpoint


def fee_spike_decay(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, horizon: int = 10
) -> DataFrame:
    """Compute the mean fraction of a fee spike that remains, by sector and number of rows since the spike."""
    state = expr("struct(borrow_fee_bps AS fee, hard_to_borrow_flag AS flagged)")
    lead_states = array(
        *(lead("state", offset).over(history()) for offset in range(horizon + 1))
    )
    spikes = (
        metrics.withColumn("state", state)
        .withColumns({"base_fee": previous_fee(), "followers": lead_states})
        .filter(fee_spiking(thresholds) & isnotnull("sector"))
    )
    return (
        spikes.select("*", posexplode("followers").alias("rows_after", "follower"))
        .filter("follower IS NOT NULL")
        .groupBy("sector", "rows_after")
        .agg(
            expr("count(*) AS spike_count"),
            expr(
                "avg(try_divide(follower.fee - base_fee, daily_fee_change_bps)) AS mean_remaining"
            ),
            fraction_true("follower.flagged").alias("htb_share"),
        )
    )


def utilization_fee_lead_lag(
    metrics: DataFrame, max_lag: int = 5, min_pairs: int = 30
) -> DataFrame:
    """Correlate utilization changes with the fee change ``lag_rows`` rows later, per sector."""
    fee_changes = (
        lead("daily_fee_change_bps", lag).over(history())
        for lag in range(-max_lag, max_lag + 1)
    )
    pairs = (
        metrics.select(
            "sector",
            utilization_move().alias("move"),
            array(*fee_changes).alias("changes"),
        )
        .select("sector", "move", posexplode("changes").alias("position", "change"))
        .dropna()
    )
    return (
        pairs.groupBy("sector", (col("position") - max_lag).alias("lag_rows"))
        .agg(
            count("*").alias("pair_count"),
            pearson("move", "change").alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def fee_curve_by_utilization(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, band_width: int = 5
) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile fee per sector and utilization band.

    Rows are pre-aggregated by fee and then ranked across tasks, so no single task holds a whole band.
    """
    band_keys = ["sector", "band_start"]
    band_start = expr(
        f"int(least(int(utilization_pct), 99) DIV {band_width} * {band_width}) AS band_start"
    )
    fee_counts = (
        metrics.filter("sector IS NOT NULL AND utilization_pct BETWEEN 0 AND 100")
        .groupBy("sector", band_start, col("borrow_fee_bps").alias("fee"))
        .agg(count("*").alias("rows"))
    )
    ranked = with_cumulative_counts(
        checkpoint(fee_counts), ["fee"], by=band_keys, weight="rows"
    )
    expensive_count = F.sum(
        when(col("fee") >= thresholds.fee_bps, col("rows")).otherwise(0)
    )
    return ranked.groupBy(*band_keys).agg(
        expr("sum(rows) AS row_count"),
        expr("sum(fee * rows) / sum(rows) AS mean_fee_bps"),
        interpolated_quantile("fee", 0.5).alias("median_fee_bps"),
        interpolated_quantile("fee", 0.9).alias("p90_fee_bps"),
        (expensive_count / F.sum("rows")).alias("expensive_share"),
    )


def rolling_borrow_baselines(metrics: DataFrame, window_days: int = 28) -> DataFrame:
    """Compare each row's fee with the symbol's baseline over the preceding ``window_days`` calendar days."""
    baseline_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    return metrics.select(
        "symbol",
        "date",
        "borrow_fee_bps",
        count("*").over(baseline_window).cast("int").alias("baseline_rows"),
        avg("borrow_fee_bps").over(baseline_window).alias("mean_fee_bps"),
        F.max("borrow_fee_bps").over(baseline_window).alias("max_fee_bps"),
        finite_mean("utilization_pct").over(baseline_window).alias("mean_utilization"),
    ).selectExpr(
        "*",
        "if(mean_fee_bps > 0, borrow_fee_bps / mean_fee_bps, NULL) AS fee_ratio",
        "(borrow_fee_bps > max_fee_bps) IS TRUE AS new_fee_high",
    )


def fee_level_index(cleaned: DataFrame) -> DataFrame:
    """Compute a market-wide fee index with a base of 100 on the first date.

    A simple mean jumps whenever a high-fee symbol lists or misses a day. This index is the date effect in a
    regression of log fees with symbol fixed effects, so only within-symbol changes affect it.
    """
    log_fees = cleaned.filter("borrow_fee_bps > 0").selectExpr(
        "symbol AS name", "date", "ln(borrow_fee_bps) AS value"
    )
    return fit_date_effects(log_fees).selectExpr(
        "date",
        "observations AS name_count",
        "exp(mean_value) AS geometric_mean_bps",
        "100 * exp(effect) AS fee_index",
    )
