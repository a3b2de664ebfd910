"""Symbol histories: sector membership, short-sale eligibility and mergers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lag,
    lead,
)

from borrowdesk.functions.borrow import history
from borrowdesk.operators.graphs import resolve_chains
from borrowdesk.operators.intervals import number_runs
from borrowdesk.operators.skew import salted_join
from borrowdesk.panel.eligibility import eligible_periods, join_periods


def sector_membership_history(panel: DataFrame) -> DataFrame:
    """Build an SCD Type 2 sector history per symbol, without gaps or overlaps. The last period is open-ended."""
    sector_changed = ~col("sector").eqNullSafe(lag("sector").over(history()))
    versions = (
        number_runs(
            panel.filter("sector IS NOT NULL"), sector_changed, history(), "version_no"
        )
        .groupBy("symbol", "version_no", "sector")
        .agg(F.min("date").alias("valid_from"), count("*").alias("row_count"))
    )
    valid_to = date_sub(
        lead("valid_from").over(Window.partitionBy("symbol").orderBy("version_no")), 1
    )
    return versions.select(
        "symbol",
        "version_no",
        "sector",
        "valid_from",
        valid_to.alias("valid_to"),
        "row_count",
    )


def eligibility_spells(short_sale_lists: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each symbol's continuous eligibility periods, with counts of lists, feed days and flagged days."""
    periods = eligible_periods(short_sale_lists)
    period_keys = ["symbol", "eligible_from", "eligible_to"]
    valid_entries = short_sale_lists.filter("valid_from <= valid_to").distinct()
    list_counts = (
        join_periods(valid_entries, periods, "valid_from", "inner")
        .groupBy(*period_keys)
        .agg(count_distinct("list_name").alias("list_count"))
    )
    day_counts = (
        join_periods(metrics, periods, "date", "inner")
        .groupBy(*period_keys)
        .agg(
            count("*").alias("feed_days"),
            count_if("hard_to_borrow_flag").alias("htb_days"),
        )
    )
    return list_counts.join(day_counts, period_keys, "left").fillna(
        0, ["feed_days", "htb_days"]
    )


def surviving_symbols(universe: DataFrame) -> DataFrame:
    """Resolve each symbol's merger chain to its ``final_symbol``.

    ``status`` is 'unchanged', 'merged', 'unknown' (the chain ends outside the universe) or 'loop' (it has a cycle).
    """
    symbols = universe.groupBy("symbol").agg(F.min("merged_into").alias("successor"))
    unchanged = symbols.filter("successor IS NULL").selectExpr(
        "symbol", "symbol AS final_symbol", "0 AS hop_count", "'unchanged' AS status"
    )
    resolved_chains = resolve_chains(symbols.filter("successor IS NOT NULL"))
    known_symbols = symbols.selectExpr("symbol AS final", "true AS known")
    merged = salted_join(
        resolved_chains, known_symbols, ["final"], spread_by=["node"]
    ).selectExpr(
        "node AS symbol",
        "final AS final_symbol",
        "int(hops) AS hop_count",
        "CASE WHEN final IS NULL THEN 'loop' WHEN known THEN 'merged' ELSE 'unknown' END AS status",
    )
    return unchanged.unionByName(merged)
