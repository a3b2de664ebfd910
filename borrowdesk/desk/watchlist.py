"""Watchlists and rankings of symbols that need attention. Rankings sort nulls last and break ties by symbol."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, isnull, struct, when

from borrowdesk.operators.numbering import number_rows
from borrowdesk.operators.ranking import top_per_group
from borrowdesk.operators.reshape import explode_records

WATCHLIST_COLUMNS = (
    "date",
    "symbol",
    "sector",
    "available_borrow_qty",
    "borrow_fee_bps",
    "utilization_pct",
    "days_to_cover_proxy",
    "daily_available_change_pct",
    "daily_fee_change_bps",
    "short_eligible",
    "hard_to_borrow_reason",
)


@dataclass(frozen=True)
class Ranking:
    """A ranking of symbols by one metric. Values are not filtered by sign, so the top fee increase may be negative."""

    name: str
    column: str
    descending: bool = True

    def sort_key(self) -> Column:
        """Return the metric as an ascending sort key, negating it for descending rankings."""
        return -col(self.column) if self.descending else col(self.column)

    def order(self) -> list[Column]:
        """Return ascending sort keys, usable both in a sort and in a ``min`` over a struct."""
        return [isnull(self.column), self.sort_key(), col("symbol")]

    def leader(self, *columns: str, among: Column | None = None) -> Column:
        """Aggregate to a struct with ``symbol`` and ``columns`` from the top-ranked row that satisfies ``among``.

        Results can be re-aggregated: the ``min`` of the per-group structs is the top row across those groups.
        """
        candidate = struct(struct(*self.order()).alias("order"), "symbol", *columns)
        return F.min(candidate if among is None else when(among, candidate))


UTILIZATION = Ranking("utilization", "utilization_pct")
FEE_INCREASE = Ranking("fee_increase", "daily_fee_change_bps")
AVAILABILITY_DECLINE = Ranking(
    "availability_decline", "daily_available_change_pct", descending=False
)
DAYS_TO_COVER = Ranking("days_to_cover", "days_to_cover_proxy")
MONITOR_RANKINGS = (UTILIZATION, FEE_INCREASE, AVAILABILITY_DECLINE, DAYS_TO_COVER)


def htb_watchlist(snapshot_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank hard-to-borrow symbols by descending utilization per ``by`` group; add ``place`` and ``actionability``."""
    htb_df = snapshot_df.filter("hard_to_borrow_flag").selectExpr(
        *by, *WATCHLIST_COLUMNS
    )
    return add_htb_actionability(number_rows(htb_df, UTILIZATION.order(), "place", by))


def add_htb_actionability(htb_df: DataFrame) -> DataFrame:
    """Label short-eligible symbols as actionable and all others as informational."""
    return htb_df.withColumn(
        "actionability", expr("if(short_eligible, 'actionable', 'informational')")
    )


def monitor_rankings(
    snapshot_df: DataFrame, top_n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` symbols per ``by`` group for each of the four monitor rankings, in a single pass."""
    exploded_rankings = explode_records(
        {
            "ranking": ranking.name,
            "ranked_value": col(ranking.column),
            "sort_key": ranking.sort_key(),
        }
        for ranking in MONITOR_RANKINGS
    )
    entries_df = snapshot_df.select(
        *by, "symbol", "sector", "hard_to_borrow_flag", exploded_rankings
    )
    top_df = top_per_group(
        entries_df, [*by, "ranking"], [asc_nulls_last("sort_key"), "symbol"], top_n
    )
    return top_df.select(
        *by,
        "ranking",
        "place",
        "symbol",
        "sector",
        "ranked_value",
        "hard_to_borrow_flag",
    )


def top_htb_names_by_sector(metrics_df: DataFrame) -> DataFrame:
    """Return the most utilized hard-to-borrow symbol and the hard-to-borrow count for each date and sector."""
    detail_columns = ("utilization_pct", "short_eligible", "hard_to_borrow_reason")
    return (
        metrics_df.filter("hard_to_borrow_flag AND sector IS NOT NULL")
        .groupBy("date", "sector")
        .agg(
            UTILIZATION.leader(*detail_columns).alias("top"),
            count("*").alias("htb_names"),
        )
        .select(
            "date",
            "sector",
            "top.symbol",
            *(f"top.{name}" for name in detail_columns),
            "htb_names",
        )
    )
