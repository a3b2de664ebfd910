"""Predict which unflagged symbols are about to become hard to borrow (HTB).

Fits a logistic regression on each metric's current and historical mean margin to its threshold. A flag requires
two metrics to breach their thresholds, so the second-highest margin is included as a separate feature.
"""

import datetime
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lead,
    lit,
    log,
    sort_array,
    sqrt,
    try_divide,
)

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.borrow import flagged_within, history
from borrowdesk.functions.numeric import clip, logistic_pct, logit_pct
from borrowdesk.models.features import (
    Predictions,
    feature_array,
    linear_score,
    expanding_mean,
    build_training_set,
)
from borrowdesk.operators.numbering import with_cumulative_counts
from borrowdesk.sources.scratch import checkpoint

# Margins are on a log scale. Distances from a threshold beyond this value add no signal.
_MAX_MARGIN = 4.0
_MAX_STEPS = 10_000


def predict_htb_onset(
    metrics: DataFrame,
    cutoff: datetime.date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    horizon: int = 5,
) -> Predictions:
    """Train on rows before ``cutoff`` and score every unflagged row on or after it.

    The output has ``symbol``, ``date``, the ``probability`` of a flag within ``horizon`` rows, and ``becomes_htb``,
    the label where known. Each training example's full horizon precedes the cutoff. Unless the training set contains
    both classes, predictions fall back to the Laplace-smoothed base rate and the method is 'base_rate'.
    """
    examples = checkpoint(_build_examples(metrics, thresholds, horizon))
    train_df = examples.filter(col("decided_on") < cutoff)
    positive_count, negative_count = train_df.selectExpr(
        "count_if(becomes_htb)", "count_if(NOT becomes_htb)"
    ).first()
    method = "base_rate"
    log_odds = lit(math.log((positive_count + 1) / (negative_count + 1)))
    if positive_count and negative_count:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=_MAX_STEPS)
        model = estimator.fit(build_training_set(train_df, col("becomes_htb")))
        if model.summary.totalIterations >= _MAX_STEPS:
            raise ArithmeticError(
                f"the onset model did not settle in {_MAX_STEPS} steps"
            )
        method = "logistic_regression"
        log_odds = linear_score(model)
    probability = (logistic_pct(log_odds) / 100).alias("probability")
    scored_df = examples.filter(col("date") >= cutoff).select(
        "symbol", "date", probability, "becomes_htb"
    )
    return Predictions(scored_df, method, positive_count + negative_count)


def onset_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for labelled predictions: case and onset counts, exact ROC AUC and Brier score.

    ``constant_brier_score`` is the Brier score of the best constant prediction.
    """
    score_stats = (
        predictions.filter("becomes_htb IS NOT NULL")
        .groupBy("probability")
        .agg(
            expr("count_if(becomes_htb) AS onsets"),
            expr("count_if(NOT becomes_htb) AS calm"),
            expr("sum(pow(probability - int(becomes_htb), 2)) AS error"),
        )
    )
    ranked_df = with_cumulative_counts(
        checkpoint(score_stats), ["probability"], by=[], weight="calm"
    )
    cumulative_df = ranked_df.withColumnRenamed("probability_upto", "calm_upto")
    return cumulative_df.agg(
        expr("coalesce(sum(onsets + calm), 0) AS case_count"),
        expr("coalesce(sum(onsets), 0) AS onset_count"),
        expr(
            "try_divide(sum(onsets * (calm_upto - calm / 2)), double(sum(onsets)) * sum(calm)) AS roc_area"
        ),
        expr("sum(error) / sum(onsets + calm) AS brier_score"),
        expr(
            "double(sum(onsets)) * sum(calm) / pow(sum(onsets + calm), 2) AS constant_brier_score"
        ),
    )


def _build_examples(
    metrics: DataFrame, thresholds: Thresholds, horizon: int
) -> DataFrame:
    margins = _threshold_margins(thresholds)
    mean_margins = {
        f"usual_{name}": coalesce(expanding_mean(margin), lit(-_MAX_MARGIN))
        for name, margin in margins.items()
    }
    window_cols = {
        "flagged_share": expanding_mean(col("hard_to_borrow_flag").cast("int")),
        "becomes_htb": flagged_within(horizon),
        "decided_on": lead("date", horizon).over(history()),
    }
    current_margins = {
        name: coalesce(margin, col(f"usual_{name}")) for name, margin in margins.items()
    }
    examples = (
        metrics.withColumns(mean_margins | window_cols)
        .filter("NOT hard_to_borrow_flag")
        .withColumns(current_margins)
    )
    top_margins = (
        sort_array(array(*group))[i]
        for group in (current_margins, mean_margins)
        for i in (1, 2)
    )
    features = feature_array(
        [*current_margins, *mean_margins, *top_margins, sqrt("flagged_share")]
    )
    return examples.select("symbol", "date", "becomes_htb", "decided_on", features)


def _threshold_margins(thresholds: Thresholds) -> dict[str, Column]:
    """Return each metric's margin above its threshold: in log-odds for utilization, as a log ratio otherwise."""

    def log_odds(pct: Column) -> Column:
        return logit_pct(clip(pct, 1.0, 99.0))

    def log_ratio(column: str, threshold: float) -> Column:
        return log(
            clip(
                try_divide(column, lit(threshold)),
                math.exp(-_MAX_MARGIN),
                math.exp(_MAX_MARGIN),
            )
        )

    return {
        "supply_margin": log_odds(col("utilization_pct"))
        - log_odds(lit(thresholds.utilization_pct)),
        "cost_margin": log_ratio("borrow_fee_bps", thresholds.fee_bps),
        "crowding_margin": log_ratio("days_to_cover_proxy", thresholds.days_to_cover),
    }
