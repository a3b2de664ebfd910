"""Forecast each symbol's next borrow fee.

Fees revert to a symbol's mean and rise when supply is unusually tight. A ridge regression pooled across all
symbols estimates both effects, using the next fee change as its target.

A mistyped fee must not distort the fit or that symbol's later forecasts. The mean is therefore computed on a
log scale, and sample weights cap each row's influence at that of a large but legitimate move.
"""

import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    percentile_approx,
    sinh,
    try_divide,
    when,
)

from borrowdesk.functions.borrow import history
from borrowdesk.functions.numeric import finite
from borrowdesk.models.features import (
    Predictions,
    feature_array,
    linear_score,
    expanding_mean,
    build_training_set,
)
from borrowdesk.sources.scratch import checkpoint

# Fraction of the rows with a fee change that keep their full sample weight.
_INLIER_QUANTILE = 0.99


def forecast_next_fee(metrics: DataFrame, cutoff: datetime.date) -> Predictions:
    """Train on rows whose features and target both precede ``cutoff``, and forecast every row on or after it.

    The output has ``symbol``, ``date``, ``borrow_fee_bps``, the actual ``next_fee_bps`` where available, and
    ``forecast_fee_bps``. Fewer observed fee changes mean stronger regularisation towards no change. If the training
    data has no fee changes, the forecast is the current fee and the method is 'no_change'.
    """
    examples = checkpoint(_build_examples(metrics))
    fee = col("borrow_fee_bps")
    train_df = examples.filter(col("decided_on") < cutoff)
    change = finite(col("next_fee_bps") - fee)
    magnitude = greatest(F.abs(change), array_max("features"), -array_min("features"))
    row_count, change_count, cap = train_df.agg(
        count("*"),
        count_if(change != 0),
        percentile_approx(when(change != 0, magnitude), _INLIER_QUANTILE),
    ).first()

    method, forecast = "no_change", fee
    if change_count:
        weight = (cap / greatest(magnitude, lit(cap))) ** 2
        estimator = LinearRegression(
            solver="normal", regParam=1 / change_count, weightCol="weight"
        )
        model = estimator.fit(
            build_training_set(
                train_df.filter(change.isNotNull()), change / cap, weight
            )
        )
        method = "ridge_regression"
        forecast = coalesce(finite(fee + cap * linear_score(model)), fee)
    holdout_df = examples.filter(col("date") >= cutoff)
    forecasts = holdout_df.select(
        "symbol", "date", fee, "next_fee_bps", forecast.alias("forecast_fee_bps")
    )
    return Predictions(forecasts, method, row_count)


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing forecast RMSE with the no-change baseline, over rows with a known next fee."""
    errors = forecasts.filter("next_fee_bps IS NOT NULL").agg(
        expr("count(*) AS forecast_count"),
        expr("sqrt(avg(pow(forecast_fee_bps - next_fee_bps, 2))) AS rmse_bps"),
        expr("sqrt(avg(pow(borrow_fee_bps - next_fee_bps, 2))) AS no_change_rmse_bps"),
    )
    return errors.withColumn(
        "error_ratio", try_divide("rmse_bps", "no_change_rmse_bps")
    )


def _build_examples(metrics: DataFrame) -> DataFrame:
    fee = col("borrow_fee_bps")
    utilization = expr("if(utilization_pct BETWEEN 0 AND 100, utilization_pct, NULL)")
    window_features = {
        # asinh acts like a log transform but is also defined for zero and negative fees.
        "usual_fee": sinh(expanding_mean(asinh(fee))),
        "excess_utilization": utilization - expanding_mean(utilization),
        "utilization_move": utilization - lag(utilization).over(history()),
    }
    targets = {
        "next_fee_bps": lead(fee).over(history()),
        "decided_on": lead("date").over(history()),
    }
    # Cap fee drops at a few times the mean fee, to limit the effect of the reversal after a mistyped fee.
    last_change = expr(
        "greatest(coalesce(daily_fee_change_bps, 0), -4 * abs(usual_fee))"
    )
    features = feature_array([*window_features, fee - col("usual_fee"), last_change])
    return metrics.withColumns(window_features | targets).select(
        "symbol", "date", fee, *targets, features
    )
