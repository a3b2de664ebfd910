"""Reconciliation checks between two sources of the same data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    desc,
    isnull,
    struct,
    when,
)

from borrowdesk.desk.sectors import sector_rank
from borrowdesk.functions.numeric import holds
from borrowdesk.operators.ranking import first_per_key
from borrowdesk.panel.cleaning import HAS_KEY, null_non_finite
from borrowdesk.schemas import PANEL_KEY

VALUE_TOLERANCE = 1e-6


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
) -> DataFrame:
    """Full outer join two tables that are unique by ``keys`` and compare the columns named in ``tolerances``.

    Returns the keys, each side's values as the structs ``left`` and ``right``, a ``status`` ('agrees',
    'differs', 'left_only' or 'right_only') and, for mismatches, the ``differing_columns``. Two nulls compare equal.
    """

    def is_mismatch(column: str, tolerance: float) -> Column:
        left_value = col(f"left.{column}")
        right_value = col(f"right.{column}")
        unequal = ~left_value.eqNullSafe(right_value)
        return (
            unequal & ~holds(F.abs(left_value - right_value) <= tolerance)
            if tolerance
            else unequal
        )

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(*keys, struct(*tolerances).alias(side))

    joined = pack_values(left, "left").join(
        pack_values(right, "right"), list(keys), "full"
    )
    diff_columns = concat_ws(
        ",", *(when(is_mismatch(name, tol), name) for name, tol in tolerances.items())
    )
    status = (
        when(isnull("right"), "left_only")
        .when(isnull("left"), "right_only")
        .when(diff_columns != "", "differs")
        .otherwise("agrees")
    )
    return joined.withColumns(
        {"status": status, "differing_columns": when(status == "differs", diff_columns)}
    )


def custody_breaks(cleaned: DataFrame, statements: DataFrame) -> DataFrame:
    """Return mismatches between the cleaned feed and the latest custodian entries, on statement dates only."""
    entries = statements.filter(HAS_KEY)
    custody = null_non_finite(first_per_key(entries, PANEL_KEY, desc("entry_id")))
    # The date set is bounded by the calendar. Filtering on it avoids shuffling the panel on a low-cardinality key.
    statement_dates = entries.agg(collect_set("date")).scalar()
    feed = cleaned.filter(array_contains(statement_dates, col("date")))
    tolerances = {
        "total_lendable_qty": 0,
        "borrowed_qty": 0,
        "borrow_fee_bps": VALUE_TOLERANCE,
    }
    breaks = reconcile(feed, custody, PANEL_KEY, tolerances).filter(
        "status != 'agrees'"
    )
    return breaks.replace(
        {"left_only": "feed_only", "right_only": "custody_only"}, subset="status"
    ).selectExpr(
        *PANEL_KEY,
        "status",
        "differing_columns",
        "left.total_lendable_qty AS feed_total",
        "right.total_lendable_qty AS custody_total",
        "left.borrowed_qty AS feed_borrowed",
        "right.borrowed_qty AS custody_borrowed",
        "left.borrow_fee_bps AS feed_fee_bps",
        "right.borrow_fee_bps AS custody_fee_bps",
    )


def score_parity(batch: DataFrame, view: DataFrame) -> DataFrame:
    """Compare each sector's score and rank between the batch and view results for a single date."""

    def with_rank(scores: DataFrame) -> DataFrame:
        return scores.withColumn("place", sector_rank("sector_pressure_score"))

    tolerances = {"sector_pressure_score": VALUE_TOLERANCE, "place": 0}
    return reconcile(
        with_rank(batch), with_rank(view), ["sector"], tolerances
    ).selectExpr(
        "sector",
        "left.sector_pressure_score AS batch_score",
        "right.sector_pressure_score AS view_score",
        "left.place AS batch_place",
        "right.place AS view_place",
        "status = 'agrees' AS agrees",
    )
