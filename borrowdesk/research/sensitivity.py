"""Sensitivity of the watchlist and sector ranking to thresholds and weights."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, when

from borrowdesk.config import WEIGHT_SUM_TOLERANCE
from borrowdesk.desk.sectors import pressure_score, sector_rank
from borrowdesk.operators.reshape import broadcast_cross_join

_RULE_THRESHOLDS = {
    "utilization_pct": "min_utilization_pct",
    "borrow_fee_bps": "min_fee_bps",
    "days_to_cover_proxy": "min_days_to_cover",
}
_RULE_WEIGHTS = ("weight_utilization", "weight_fee", "weight_htb")


def threshold_sensitivity(metrics: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Count the symbols each rule set would flag, add to the watchlist and drop from it, per date.

    Each task evaluates all rule sets on its partition and shuffles only counts, so one scan covers any number of them.
    """
    # A NaN threshold is never met, because Spark sorts NaN above every other value.
    axes_met_sql = " + ".join(
        f"int(({name} >= {threshold}) IS TRUE)"
        for name, threshold in _RULE_THRESHOLDS.items()
    )
    metrics_with_rules = broadcast_cross_join(
        metrics.select("date", "hard_to_borrow_flag", *_RULE_THRESHOLDS),
        rule_sets.select("rule_set", "axes_required", *_RULE_THRESHOLDS.values()),
    )
    return (
        metrics_with_rules.withColumn(
            "caught", expr(f"{axes_met_sql} >= axes_required")
        )
        .groupBy("rule_set", "date")
        .agg(
            expr("count_if(caught) AS caught_names"),
            expr("count_if(caught AND NOT hard_to_borrow_flag) AS added_names"),
            expr("count_if(hard_to_borrow_flag AND NOT caught) AS dropped_names"),
        )
    )


def sector_weight_sensitivity(pressure: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Rescore one date's ``sector_pressure`` using the weights of each valid rule set."""
    baseline = pressure.withColumn(
        "standard_place", sector_rank("sector_pressure_score", "date")
    )
    return (
        broadcast_cross_join(
            baseline,
            rule_sets.filter(_weight_validation_error().isNull()).select(
                "rule_set", *_RULE_WEIGHTS
            ),
        )
        .withColumn("weighted_score", pressure_score(*map(col, _RULE_WEIGHTS)))
        .withColumn("place", sector_rank("weighted_score", "rule_set"))
        .select("rule_set", "sector", "weighted_score", "place", "standard_place")
    )


def get_invalid_rule_sets(rule_sets: DataFrame) -> DataFrame:
    """Return the rule sets with invalid weights, with the validation error in ``refusal``."""
    return rule_sets.select(
        "rule_set", *_RULE_WEIGHTS, _weight_validation_error().alias("refusal")
    ).dropna(subset="refusal")


def _weight_validation_error() -> Column:
    weight_sum = reduce(operator.add, map(col, _RULE_WEIGHTS))
    return (
        when(
            greatest(*map(F.abs, _RULE_WEIGHTS)) >= float("inf"),
            "a weight is not finite",
        )
        .when(least(*_RULE_WEIGHTS) < 0, "a weight is negative")
        .when(
            F.abs(weight_sum - 1) > WEIGHT_SUM_TOLERANCE, "the weights do not sum to 1"
        )
    )
