"""Compute the daily desk memo's figures and render them as Markdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    lit,
    max_by,
    rtrim,
)

from borrowdesk.config import (
    EQUAL_WEIGHTS,
    DEFAULT_THRESHOLDS,
    SectorWeights,
    Thresholds,
)
from borrowdesk.desk.sectors import sector_components, top_sectors
from borrowdesk.desk.watchlist import AVAILABILITY_DECLINE, FEE_INCREASE, UTILIZATION
from borrowdesk.functions.borrow import availability_dropping
from borrowdesk.functions.text import format_signed_integer
from borrowdesk.session import get_shuffle_partitions
from borrowdesk.sources import files
from borrowdesk.sources.scratch import checkpoint

# Metric columns required to build a memo.
SOURCE_COLUMNS = (
    "sector",
    "utilization_pct",
    "borrow_fee_bps",
    "daily_available_change_pct",
    "daily_fee_change_bps",
    "hard_to_borrow_flag",
    "hard_to_borrow_reason",
)
DISCLAIMER = "Disclaimer: indicative figures from the lending feed. Not a quote, a locate or investment advice."

_TEMPLATE = """\
# Borrow desk memo for {date}

*{disclaimer}*

## Market summary

- Hard-to-borrow names: **{htb_names}**. A name counts when it meets {htb_rule}.
- Names losing availability fast (daily change ≤ {drop_limit}%): **{declining_names}**.
- Sector under the most pressure: **{top_sector}**.

## Names to watch

- Tightest flagged name: **{top_name}**.
- Fee mover: **{fee_mover}** ({fee_move}).
- Availability mover: **{availability_mover}** ({availability_move}).

## Execution notes

- Get a firm size and fee from the lending desk before quoting a short in any flagged name.
- A flagged name that is not on a short-sale list cannot be shorted; read its flag as information only.
- Where supply is draining or the fee has jumped, secure the locate before taking the order.
"""


def memo_facts(
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    weights: SectorWeights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Compute the memo figures for every date in ``metrics`` in one pass. Pass a snapshot for a single memo."""
    is_flagged = col("hard_to_borrow_flag")
    sector_stats = checkpoint(
        sector_components(
            metrics,
            count_if(availability_dropping(thresholds)).alias("declining_names"),
            UTILIZATION.leader(
                "sector", "hard_to_borrow_reason", among=is_flagged
            ).alias("tightest"),
            FEE_INCREASE.leader(FEE_INCREASE.column).alias("fee"),
            AVAILABILITY_DECLINE.leader(AVAILABILITY_DECLINE.column).alias(
                "availability"
            ),
        )
    )
    daily_stats = sector_stats.groupBy("date").agg(
        *(F.sum(column).alias(column) for column in ("declining_names", "htb_names")),
        *(
            F.min(column).alias(column)
            for column in ("tightest", "fee", "availability")
        ),
    )
    top_sector = top_sectors(sector_stats, 1, weights).selectExpr(
        "date", "sector AS top_sector"
    )
    top_name = "tightest.symbol || ' (' || coalesce(tightest.sector, '') || ') — ' || tightest.hard_to_borrow_reason"
    return daily_stats.join(top_sector, "date", "left").selectExpr(
        "date",
        "declining_names",
        "htb_names",
        "top_sector",
        f"coalesce({top_name}, 'none flagged today') AS top_name",
        "fee.symbol AS fee_mover",
        "fee.daily_fee_change_bps AS fee_change_bps",
        "availability.symbol AS availability_mover",
        "availability.daily_available_change_pct AS availability_change_pct",
    )


def desk_memo(
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    weights: SectorWeights = EQUAL_WEIGHTS,
    disclaimer: str = DISCLAIMER,
) -> DataFrame:
    """Return ``memo_facts`` with each date's rendered Markdown in a ``memo`` column."""
    return memo_facts(metrics, thresholds, weights).withColumn(
        "memo", _render_memo(thresholds, disclaimer)
    )


def write_memo(memos: DataFrame, path: str) -> None:
    """Write the latest memo to one UTF-8 file. If there is none, truncate the file so no stale memo remains."""
    latest_memo = memos.agg(max_by("memo", "date")).first()[0]
    files.write_text(memos.sparkSession, path, latest_memo or "")


def write_memo_archive(memos: DataFrame, folder: str) -> None:
    """Overwrite the archive with one UTF-8 file per memo, each in a ``date=yyyy-MM-dd`` partition."""
    # Strip the memo's trailing newline because the text writer appends its own.
    texts = memos.select("date", rtrim("memo", lit("\n"))).repartition(
        get_shuffle_partitions(memos.sparkSession), "date"
    )
    files.safe_overwrite_writer(texts, folder).partitionBy("date").text(folder)


def _render_memo(thresholds: Thresholds, disclaimer: str) -> Column:
    def format_change(column: str, unit: str) -> Column:
        return coalesce(
            concat(format_signed_integer(column), lit(unit)), lit("no earlier figure")
        )

    htb_rule = (
        f"≥ {thresholds.axes_required} of utilization ≥ {thresholds.utilization_pct:g}%, "
        f"fee ≥ {thresholds.fee_bps:g} bps and days-to-cover ≥ {float(thresholds.days_to_cover)}"
    )
    fact_columns = (
        "date",
        "htb_names",
        "declining_names",
        "top_name",
        "fee_mover",
        "availability_mover",
    )
    fields = {name: col(name).cast("string") for name in fact_columns} | {
        "disclaimer": lit(disclaimer),
        "htb_rule": lit(htb_rule),
        "drop_limit": lit(f"{thresholds.availability_drop_pct:g}"),
        "top_sector": coalesce("top_sector", lit("none reported")),
        "fee_move": format_change("fee_change_bps", " bps"),
        "availability_move": format_change("availability_change_pct", "%"),
    }
    placeholders = {
        name: f"%{position}$s" for position, name in enumerate(fields, start=1)
    }
    return format_string(
        _TEMPLATE.replace("%", "%%").format(**placeholders), *fields.values()
    )
