"""Securities lending formulas shared by the batch, incremental and streaming jobs.

Columns are immutable and nearly every query plan uses these expressions, so they are built once and cached.
"""

import operator
from functools import cache, reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    when,
)

from borrowdesk.config import Axis, Thresholds
from borrowdesk.functions.numeric import finite, holds, safe_divide
from borrowdesk.functions.text import format_fixed_point


@cache
def history() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date.

    Use it only on a panel with one row per symbol and date, so that the number of dates bounds the partition size.
    """
    return Window.partitionBy("symbol").orderBy("date")


@cache
def date_if_reported(column: str) -> Column:
    """Return the date where ``column`` is not null. Fill it alongside the column to track each value's source date."""
    return when(isnotnull(column), col("date"))


@cache
def pool_remainder() -> Column:
    """Return the shares left in the lendable pool, floored at 0, or null if either quantity is null."""
    return expr(
        "if(borrowed_qty > total_lendable_qty, 0, try_subtract(total_lendable_qty, borrowed_qty))"
    )


@cache
def utilization() -> Column:
    """Return the percentage of the lendable pool that is on loan."""
    return safe_divide(100.0 * col("borrowed_qty"), "total_lendable_qty")


@cache
def available_value() -> Column:
    return col("available_borrow_qty") * col("close_price")


@cache
def borrowed_value() -> Column:
    return col("borrowed_qty") * col("close_price")


@cache
def days_to_cover() -> Column:
    """Return the number of average trading days needed to buy back all shares on loan."""
    return safe_divide(borrowed_value(), "avg_daily_value")


@cache
def lending_rate_bps() -> Column:
    return col("lending_rate_pct") * 100.0


@cache
def intermediary_spread() -> Column:
    """Return the borrow fee minus the lending rate, in basis points."""
    return col("borrow_fee_bps") - lending_rate_bps()


@cache
def daily_available_change() -> Column:
    """Return the percentage change in availability since the symbol's previous row, regardless of date gaps."""
    return 100.0 * (
        safe_divide("available_borrow_qty", lag("available_borrow_qty").over(history()))
        - 1.0
    )


@cache
def previous_fee() -> Column:
    return lag("borrow_fee_bps").over(history())


@cache
def daily_fee_change() -> Column:
    return col("borrow_fee_bps") - previous_fee()


@cache
def utilization_move() -> Column:
    """Return the change in utilization since the symbol's previous row, or null unless both values are finite."""
    finite_utilization = finite("utilization_pct")
    return finite_utilization - lag(finite_utilization).over(history())


@cache
def axis_holds(axis: Axis) -> Column:
    return holds(col(axis.column) >= axis.threshold)


@cache
def axes_held(axes: tuple[Axis, ...]) -> Column:
    """Count the axes that meet or exceed their threshold."""
    return reduce(operator.add, (axis_holds(axis).cast("int") for axis in axes))


@cache
def htb_flag(thresholds: Thresholds) -> Column:
    """Flag a row as hard to borrow if enough axes meet their threshold. Never null; ignores short eligibility."""
    return axes_held(thresholds.axes) >= thresholds.axes_required


@cache
def availability_dropping(thresholds: Thresholds) -> Column:
    return holds(col("daily_available_change_pct") <= thresholds.availability_drop_pct)


@cache
def fee_spiking(thresholds: Thresholds) -> Column:
    return holds(col("daily_fee_change_bps") >= thresholds.fee_jump_bps)


@cache
def htb_reason(thresholds: Thresholds) -> Column:
    """Build the reason text from the triggered axes and momentum warnings. Also populated for unflagged rows."""
    tight, expensive, crowded = map(axis_holds, thresholds.axes)
    reasons = concat_ws(
        "; ",
        when(
            tight,
            concat(
                lit("supply tight (util "),
                format_fixed_point("utilization_pct"),
                lit("%)"),
            ),
        ),
        when(
            expensive,
            concat(
                lit("expensive ("), format_fixed_point("borrow_fee_bps"), lit(" bps)")
            ),
        ),
        when(
            crowded,
            concat(
                lit("crowded (DTC "),
                format_fixed_point("days_to_cover_proxy", 1),
                lit(")"),
            ),
        ),
        when(availability_dropping(thresholds), "availability dropping fast"),
        when(fee_spiking(thresholds), "fee spiking"),
    )
    has_reason = (
        tight
        | expensive
        | crowded
        | availability_dropping(thresholds)
        | fee_spiking(thresholds)
    )
    return when(has_reason, reasons).otherwise("normal")


@cache
def flagged_within(rows: int) -> Column:
    """Return whether any of the symbol's next ``rows`` rows is flagged, or null if fewer rows remain."""
    has_full_horizon = lead("date", rows).over(history()).isNotNull()
    future_flags = (
        lead("hard_to_borrow_flag", offset).over(history())
        for offset in range(1, rows + 1)
    )
    return when(has_full_horizon, reduce(operator.or_, future_flags))


def monitor_colour(
    is_flagged: Column, utilization_pct: Column, fee_bps: Column, thresholds: Thresholds
) -> Column:
    """Return Red if flagged, Amber if utilization or fee meets its amber threshold, and Green otherwise."""
    is_amber = (utilization_pct >= thresholds.amber_utilization_pct) | (
        fee_bps >= thresholds.amber_fee_bps
    )
    return when(is_flagged, "Red").when(is_amber, "Amber").otherwise("Green")
