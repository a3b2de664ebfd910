"""Entry points that run the research queries against a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import DEFAULT_SETTINGS, Settings
from borrowdesk.desk.sectors import SOURCE_COLUMNS, sector_pressure
from borrowdesk.panel.cleaning import first_rows
from borrowdesk.panel.inputs import Inputs
from borrowdesk.research import (
    comovement,
    distributions,
    episodes,
    exposure,
    fees,
    membership,
    replay,
    sensitivity,
    signals,
)
from borrowdesk.schemas import FEED, PANEL_KEY
from borrowdesk.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def htb_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each symbol's hard-to-borrow episodes, with their length and peak fee."""
    return episodes.htb_episodes(Inputs(spark, data_dir, settings).metrics())


def htb_episode_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the survival curve of hard-to-borrow episodes per sector."""
    return episodes.episode_survival(htb_episodes(spark, data_dir, settings))


def watchlist_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the symbols that joined or left the watchlist on each trading date."""
    required_columns = (
        *PANEL_KEY,
        "sector",
        "hard_to_borrow_flag",
        "hard_to_borrow_reason",
    )
    return episodes.watchlist_changes(
        Inputs(spark, data_dir, settings).saved_metrics(*required_columns)
    )


def sector_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's reported sectors with their validity periods."""
    return membership.sector_membership_history(Inputs(spark, data_dir).cleaned())


def eligibility_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each symbol's continuous short-sale eligibility periods, with hard-to-borrow day counts."""
    inputs = Inputs(spark, data_dir, settings)
    return membership.eligibility_spells(inputs.lists(), inputs.metrics())


def surviving_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each symbol in the universe to its final symbol after all mergers and renames."""
    return membership.surviving_symbols(Inputs(spark, data_dir).table("stock_universe"))


def restated_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the historical hard-to-borrow flags changed by feed corrections."""
    inputs = Inputs(spark, data_dir, settings)
    reported = checkpoint(first_rows(inputs.feed()).selectExpr(*FEED.names))
    return replay.restated_flags(
        reported, inputs.table("feed_updates"), settings.thresholds
    )


def watchlist_as_known(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the misses and false alarms that late-arriving data caused in each end-of-day watchlist."""
    return replay.watchlist_as_known(
        Inputs(spark, data_dir).feed(), settings.thresholds
    )


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how the daily watchlist would change under each alternative rule set."""
    inputs = Inputs(spark, data_dir, settings)
    return sensitivity.threshold_sensitivity(
        inputs.metrics(), inputs.table("rule_sets")
    )


def sector_weight_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest sector ranking under each rule set's weights. Invalid rule sets are logged and skipped."""
    inputs = Inputs(spark, data_dir, settings)
    rule_sets = inputs.table("rule_sets")
    for invalid_row in sensitivity.get_invalid_rule_sets(rule_sets).toLocalIterator():
        log.warning(
            "Rule set %r is refused: %s", invalid_row.rule_set, invalid_row.refusal
        )
    pressure = sector_pressure(inputs.snapshot(*SOURCE_COLUMNS), settings.weights)
    return sensitivity.sector_weight_sensitivity(pressure, rule_sets)


def axis_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count occurrences of each combination of tight supply, high cost and crowding."""
    return signals.axis_overlap(
        Inputs(spark, data_dir, settings).metrics(), settings.thresholds
    )


def escalator_hit_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how well availability drops and fee spikes predict a hard-to-borrow flag."""
    return signals.escalator_hit_rates(
        Inputs(spark, data_dir, settings).metrics(), settings.thresholds
    )


def colour_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the probability of each monitor colour 1, 5 and 20 observations ahead, per sector."""
    return signals.colour_outlook(
        Inputs(spark, data_dir, settings).metrics(), settings.thresholds
    )


def fee_spike_decay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how quickly fee spikes decay in each sector."""
    return fees.fee_spike_decay(
        Inputs(spark, data_dir, settings).metrics(), settings.thresholds
    )


def utilization_fee_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between utilization changes and fee changes, per sector."""
    return fees.utilization_fee_lead_lag(Inputs(spark, data_dir).metrics())


def fee_curve_by_utilization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute borrow fee statistics per sector and utilization band."""
    return fees.fee_curve_by_utilization(
        Inputs(spark, data_dir, settings).metrics(), settings.thresholds
    )


def rolling_borrow_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling fee and utilization baselines over the preceding four weeks."""
    return fees.rolling_borrow_baselines(Inputs(spark, data_dir).metrics())


def fee_level_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a borrow fee index that is robust to listings, delistings and gaps."""
    return fees.fee_level_index(Inputs(spark, data_dir).cleaned())


def monthly_spread_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accrued fees, lender income and intermediary income per sector and month."""
    return exposure.monthly_spread_revenue(Inputs(spark, data_dir).metrics())


def loan_book_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the size, collateral, cost and concentration of each sector's daily loan book."""
    return exposure.loan_book_exposure(Inputs(spark, data_dir, settings).metrics())


def daily_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's percentile rank on each axis among all symbols on the same date."""
    inputs = Inputs(spark, data_dir)
    axis_columns = (axis.column for axis in inputs.thresholds.axes)
    return distributions.daily_percentile_ranks(
        inputs.saved_metrics(*PANEL_KEY, *axis_columns)
    )


def approx_axis_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per sector and axis, for calibrating the thresholds."""
    return distributions.approx_axis_quantiles(Inputs(spark, data_dir).metrics())


def approx_distinct_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct counts of flagged and of sharply declining symbols over a trailing four-week window."""
    return distributions.approx_distinct_names(
        Inputs(spark, data_dir, settings).metrics(), settings.thresholds
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter symbols in the raw feed."""
    return distributions.heavy_symbols(Inputs(spark, data_dir).feed())


def comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-market symbol pairs with correlated utilization changes."""
    inputs = Inputs(spark, data_dir)
    return comovement.comoving_pairs(inputs.metrics(), inputs.table("stock_universe"))


def comovement_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group symbols into the connected components formed by co-moving pairs."""
    inputs = Inputs(spark, data_dir, settings)
    metrics = inputs.saved_metrics(*PANEL_KEY, "utilization_pct", "hard_to_borrow_flag")
    pairs = comovement.comoving_pairs(metrics, inputs.table("stock_universe"))
    return comovement.comovement_groups(pairs, metrics)
