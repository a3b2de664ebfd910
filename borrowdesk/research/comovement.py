"""Find symbols with correlated utilization changes, which could be squeezed at the same time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    count,
    count_if,
    explode,
    expr,
    unix_date,
)

from borrowdesk.functions.borrow import utilization_move
from borrowdesk.operators.correlation import find_correlated_pairs
from borrowdesk.operators.graphs import connected_components
from borrowdesk.operators.skew import with_group_aggregates
from borrowdesk.panel.snapshots import latest_snapshot
from borrowdesk.panel.universe import home_markets
from borrowdesk.sources.scratch import checkpoint


def comoving_pairs(
    metrics: DataFrame,
    universe: DataFrame,
    min_correlation: float = 0.5,
    min_common_days: int = 60,
) -> DataFrame:
    """Return same-market symbol pairs whose daily utilization changes meet the correlation threshold."""
    series = (
        metrics.select(
            "symbol", unix_date("date").alias("day"), utilization_move().alias("move")
        )
        .filter("move IS NOT NULL")
        .groupBy("symbol")
        .agg(expr("collect_list(struct(day, move)) AS moves"))
        .filter(array_size("moves") >= min_common_days)
        .join(home_markets(universe), "symbol")
        .selectExpr(
            "market AS cohort",
            "symbol AS name",
            "moves.day AS points",
            "moves.move AS readings",
        )
    )
    pairs = find_correlated_pairs(checkpoint(series), min_correlation, min_common_days)
    return pairs.toDF("market", "symbol_a", "symbol_b", "common_days", "correlation")


def comovement_groups(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each symbol's connected component in ``pairs``, with its size and latest count of flagged symbols."""
    edges = checkpoint(pairs.select("symbol_a", "symbol_b"))
    degrees = (
        edges.select(explode(array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .agg(count("*").alias("link_count"))
    )
    members = (
        connected_components(edges)
        .toDF("symbol", "group_symbol")
        .join(degrees, "symbol")
        .join(
            latest_snapshot(metrics).select("symbol", "hard_to_borrow_flag"),
            "symbol",
            "left",
        )
    )
    aggregates = [
        count("*").alias("group_size"),
        count_if("hard_to_borrow_flag").alias("group_htb_names"),
    ]
    groups = with_group_aggregates(
        checkpoint(members), ["group_symbol"], aggregates, spread_by=["symbol"]
    )
    return groups.select(
        "symbol", "group_symbol", "group_size", "link_count", "group_htb_names"
    )
