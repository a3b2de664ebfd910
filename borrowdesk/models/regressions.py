"""Per-group least-squares regressions computed from Spark aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    regr_sxy,
    when,
)

from borrowdesk.functions.borrow import history, previous_fee, utilization_move
from borrowdesk.functions.numeric import logistic_pct, logit_pct
from borrowdesk.functions.stats import has_variation
from borrowdesk.operators.skew import broadcast_or_salted_join
from borrowdesk.sources.scratch import checkpoint, scratch_table

# Relative differences below this are rounding noise.
_NOISE_TOLERANCE = 1e-12


def utilization_mean_reversion(metrics: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Fit an AR(1) model to the log-odds of each symbol's utilization.

    For mean-reverting fits, ``half_life_rows`` is the half-life and ``baseline_pct`` is the long-run utilization.
    """
    log_odds = logit_pct("utilization_pct")
    pairs = metrics.select(
        "symbol",
        log_odds.alias("later"),
        lag(log_odds).over(history()).alias("earlier"),
    ).dropna()
    fits = pairs.groupBy("symbol").agg(
        count("*").cast("int").alias("pair_count"),
        regr_intercept("later", "earlier").alias("intercept"),
        regr_slope("later", "earlier").alias("persistence"),
        has_variation("earlier").alias("determined"),
    )
    persistence = expr("if(persistence > 0 AND persistence < 1, persistence, NULL)")
    return (
        fits.filter(col("determined") & (col("pair_count") >= min_pairs))
        .drop("determined")
        .withColumn("half_life_rows", ln(lit(0.5)) / ln(persistence))
        .withColumn("baseline_pct", logistic_pct(col("intercept") / (1 - persistence)))
    )


def fee_utilization_coupling(
    metrics: DataFrame, min_degrees_of_freedom: int = 30
) -> DataFrame:
    """Regress the fee on the lagged fee and utilization for each sector, with symbol fixed effects.

    Demeaning within each symbol removes its fixed effect and leaves two normal equations per sector. Both
    coefficients are null if that system is singular.
    """
    observations = metrics.select(
        "sector",
        "symbol",
        col("borrow_fee_bps").alias("y"),
        previous_fee().alias("p"),
        col("utilization_pct").alias("u"),
    ).filter("sector IS NOT NULL AND p IS NOT NULL AND u BETWEEN 0 AND 100")

    def sum_centred_products(col_a: str, col_b: str) -> Column:
        return when(
            has_variation(col_a) & has_variation(col_b), regr_sxy(col_a, col_b)
        ).otherwise(0.0)

    column_pairs = ("pp", "uu", "pu", "py", "uy")
    symbol_sums = observations.groupBy("sector", "symbol").agg(
        count("*").alias("rows"),
        *(sum_centred_products(*pair).alias(pair) for pair in column_pairs),
    )
    sector_sums = symbol_sums.groupBy("sector").agg(
        F.sum("rows").alias("observation_count"),
        count("*").alias("symbol_count"),
        *(F.sum(pair).alias(pair) for pair in column_pairs),
    )
    return (
        sector_sums.filter(
            expr("observation_count - symbol_count") >= min_degrees_of_freedom
        )
        .withColumn(
            "determinant",
            expr(
                f"if(pp * uu - pu * pu > {_NOISE_TOLERANCE} * pp * uu, pp * uu - pu * pu, NULL)"
            ),
        )
        .selectExpr(
            "sector",
            "observation_count",
            "symbol_count",
            "(uu * py - pu * uy) / determinant AS fee_persistence",
            "(pp * uy - pu * py) / determinant AS bps_per_utilization_point",
        )
    )


def sector_factor_loadings(metrics: DataFrame, min_observations: int = 30) -> DataFrame:
    """Regress each symbol's daily utilization move on the mean move of its sector peers."""
    moves = checkpoint(
        metrics.select(
            "symbol", "date", "sector", utilization_move().alias("move")
        ).dropna()
    )
    observations = _with_peer_moves(moves)
    # Use a tolerance because differences in summation order add rounding noise to a constant peer move.
    has_peer_variation = F.max("peer_move") - F.min(
        "peer_move"
    ) > _NOISE_TOLERANCE * F.max("peer_scale")
    fits = observations.groupBy("symbol").agg(
        count("*").cast("int").alias("observation_count"),
        regr_slope("move", "peer_move").alias("loading"),
        (regr_slope("move", "peer_move") * regr_slope("peer_move", "move")).alias(
            "r_squared"
        ),
        (has_variation("move") & has_peer_variation).alias("determined"),
    )
    return fits.filter(
        col("determined") & (col("observation_count") >= min_observations)
    ).drop("determined")


def _with_peer_moves(moves: DataFrame) -> DataFrame:
    """Add ``peer_move``, the leave-one-out mean by date and sector, and ``peer_scale``, the peer moves' magnitude.

    Subtracting a huge move from the group total would cause catastrophic cancellation. The maximum and minimum are
    therefore excluded from the total and added back only for the other symbols, so any move subtracted from the
    total is smaller in magnitude than one of its peers.
    """
    keys = ["date", "sector"]
    bounds = moves.groupBy(*keys).agg(
        expr("count(*) - 1 AS peers"), expr("max(move) high"), expr("min(move) low")
    )
    group_stats = (
        broadcast_or_salted_join(
            moves, scratch_table(bounds.filter("peers > 0")), keys, ["symbol"], "inner"
        )
        .groupBy(*bounds.columns)
        .agg(
            expr("count_if(move = high) AS highs"),
            expr("count_if(move = low AND low < high) AS lows"),
            expr("sum(if(move > low AND move < high, move, 0)) AS middle"),
        )
    )
    contributions = broadcast_or_salted_join(
        moves, scratch_table(group_stats), keys, ["symbol"], "inner"
    ).selectExpr(
        "symbol",
        "move",
        "high * (highs - int(move = high)) / peers AS from_high",
        "low * (lows - int(move = low AND low < high)) / peers AS from_low",
        "(middle - if(move > low AND move < high, move, 0)) / peers AS from_middle",
    )
    return contributions.selectExpr(
        "symbol",
        "move",
        "from_high + from_low + from_middle AS peer_move",
        "abs(from_high) + abs(from_low) + abs(from_middle) AS peer_scale",
    )
