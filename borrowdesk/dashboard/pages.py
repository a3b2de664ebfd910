"""Datasets for the overview and stock detail pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from borrowdesk.operators.ranking import first_per_key
from borrowdesk.panel.snapshots import latest_date

_AXIS_COLUMNS = ("utilization_pct", "borrow_fee_bps", "days_to_cover_proxy")
_STATUS_COLUMNS = ("hard_to_borrow_flag", "short_eligible")
OVERVIEW_COLUMNS = ("symbol", "sector", *_AXIS_COLUMNS, *_STATUS_COLUMNS)
CARD_COLUMNS = (
    *_AXIS_COLUMNS,
    "collateral_requirement_pct",
    *_STATUS_COLUMNS,
    "hard_to_borrow_reason",
)
CHART_COLUMNS = (
    "available_borrow_qty",
    "borrow_fee_bps",
    "utilization_pct",
    "days_to_cover_proxy",
)


def market_overview(
    snapshot: DataFrame, sector_scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each snapshot symbol's axes, flag and eligibility, joined to its sector's pressure score."""
    joined = snapshot.join(
        sector_scores.select("sector", "sector_pressure_score"), "sector", "left"
    )
    return joined.select(*by, *OVERVIEW_COLUMNS, "sector_pressure_score")


def stock_cards(
    metrics: DataFrame, by: Sequence[str] = (), as_of_date: Column | None = None
) -> DataFrame:
    """Return one detail card per symbol in each ``by`` group.

    Values are null for symbols with no row on ``as_of_date`` (default: the latest date), to avoid showing stale data.
    """
    latest_rows = first_per_key(metrics, [*by, "symbol"], desc("date"))
    in_snapshot = col("date") == (
        latest_date(metrics) if as_of_date is None else as_of_date
    )
    return latest_rows.withColumn("in_snapshot", in_snapshot).selectExpr(
        *by,
        "symbol",
        "date AS last_date",
        "in_snapshot",
        *(f"if(in_snapshot, {name}, NULL) AS {name}" for name in CARD_COLUMNS),
    )


def build_stock_card(metrics: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's card. The filter is pushed down to the scan; the latest date still uses all symbols."""
    return stock_cards(metrics).filter(col("symbol") == symbol)


def stock_histories(metrics: DataFrame, selected_symbols: DataFrame) -> DataFrame:
    """Return the ``chart_points`` for each ``symbol`` in ``selected_symbols``."""
    return chart_points(
        metrics.join(selected_symbols.select("symbol"), "symbol", "left_semi")
    )


def chart_points(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the four chart series per symbol and ``by`` group, with points numbered in date order."""
    point_no = row_number().over(Window.partitionBy(*by, "symbol").orderBy("date"))
    return metrics.select(
        *by, "symbol", "date", point_no.alias("point_no"), *CHART_COLUMNS
    )
