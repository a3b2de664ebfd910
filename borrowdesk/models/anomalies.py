"""Detect likely data entry errors in values that pass cleaning.

An entry error causes a one-day spike, whereas a real event such as a stock split causes a permanent level
shift. Each value is therefore compared with a centred five-row rolling median, and the deviation is scaled by
the symbol's typical daily move. Using medians prevents an outlier from masking itself or distorting the scores
of adjacent rows. Fees and loans are not scored directly, because sudden jumps in them are legitimate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    try_element_at,
)

from borrowdesk.functions.borrow import history
from borrowdesk.functions.numeric import clip

# Measures that are positive and stable for a given symbol.
_MEASURES = {
    "close_price": "close_price",
    "total_lendable_qty": "double(total_lendable_qty)",
    "avg_daily_value": "avg_daily_value",
    "collateral_requirement_pct": "collateral_requirement_pct",
    "lender_share": "try_divide(lending_rate_pct * 100, borrow_fee_bps)",
}

_NEIGHBOUR_OFFSETS = {"before_2": -2, "before_1": -1, "after_1": 1, "after_2": 2}
_MAD_SCALE_FACTOR = 1.4826
# Floor on the typical move, as a log ratio, so that a tiny change in a constant series is not flagged.
_MIN_TYPICAL_MOVE = 0.02
# Values outside this range, notably zero and negative ones, are clipped to it before scoring.
_VALUE_RANGE = (1e-9, 1e300)


def anomaly_scores(cleaned_df: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Return each row's most anomalous measure (``suspect``), with its observed value, expected value and score.

    ``anomaly_score`` is the deviation in units of typical moves, and ``is_anomaly`` is true when it is at least
    ``threshold``. A row with no deviation, or too few neighbours to shift the median, scores 0 and has no suspect.
    """
    measure_indices = range(len(_MEASURES))
    observed = array(*map(expr, _MEASURES.values()))
    log_values = array(
        *(log(clip(col("observed")[i], *_VALUE_RANGE)) for i in measure_indices)
    )
    scores = array(
        *(
            expr(f"abs(logs[{i}] - expected[{i}]) / typical[{i}]")
            for i in measure_indices
        )
    )
    scored_df = (
        cleaned_df.select("symbol", "date", observed.alias("observed"))
        .withColumn("logs", log_values)
        .withColumns(
            {
                name: lead("logs", offset).over(history())
                for name, offset in _NEIGHBOUR_OFFSETS.items()
            }
        )
        .withColumn("expected", array(*map(_median_of_five, measure_indices)))
        .withColumn("typical", array(*map(_typical_move, measure_indices)))
        .withColumn("scores", scores)
        .withColumn("anomaly_score", expr("coalesce(array_max(scores), 0)"))
        .withColumn(
            "worst",
            expr(
                "if(anomaly_score > 0, int(array_position(scores, anomaly_score)), NULL)"
            ),
        )
    )
    return scored_df.select(
        "symbol",
        "date",
        try_element_at(lit(list(_MEASURES)), "worst").alias("suspect"),
        try_element_at("observed", "worst").alias("observed"),
        exp(try_element_at("expected", "worst")).alias("expected"),
        "anomaly_score",
        (col("anomaly_score") >= threshold).alias("is_anomaly"),
    )


def _median_of_five(measure: int) -> Column:
    """Return the centred five-row median log value, filling gaps from the opposite neighbour, else the current row."""
    current = col("logs")[measure]
    pairs = [
        (col(f"before_{step}")[measure], col(f"after_{step}")[measure])
        for step in (1, 2)
    ]
    # Find the middle two of the four neighbours, then clamp the current value between them.
    middle_a = greatest(*(coalesce(least(*pair), current) for pair in pairs))
    middle_b = least(*(coalesce(greatest(*pair), current) for pair in pairs))
    return greatest(
        least(middle_a, middle_b), least(greatest(middle_a, middle_b), current)
    )


def _typical_move(measure: int) -> Column:
    full_window = history().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_move = percentile_approx(
        expr(f"abs(logs[{measure}] - before_1[{measure}])"), 0.5
    ).over(full_window)
    return greatest(median_move * _MAD_SCALE_FACTOR, lit(_MIN_TYPICAL_MOVE))
