"""Short-sale eligibility by symbol and date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from borrowdesk.operators.intervals import merge_day_ranges


def eligible_periods(eligibility_lists: DataFrame) -> DataFrame:
    """Merge all lists into contiguous periods per ``symbol``, from ``valid_from`` to ``valid_to`` inclusive."""
    return merge_day_ranges(eligibility_lists, ["symbol"], "valid_from", "valid_to")


def join_periods(
    df: DataFrame, periods: DataFrame, date_column: str, how: str
) -> DataFrame:
    """Add ``eligible_from`` and ``eligible_to`` from the single eligible period that contains ``date_column``."""
    renamed = periods.selectExpr(
        "symbol AS listed", "valid_from AS eligible_from", "valid_to AS eligible_to"
    )
    join_condition = expr(
        f"symbol = listed AND {date_column} BETWEEN eligible_from AND eligible_to"
    )
    return df.join(renamed, join_condition, how).drop("listed")


def short_eligibility(panel: DataFrame, eligibility_lists: DataFrame) -> DataFrame:
    """Add a non-null ``short_eligible`` flag: whether the exact symbol is on a list valid on the row's date.

    ``eligibility_lists`` requires ``symbol``; without ``valid_from`` and ``valid_to`` it applies to all dates.
    Overlapping lists are merged first to avoid duplicate rows, and the join reuses the panel's partitioning by symbol.
    """
    if "valid_from" not in eligibility_lists.columns:
        eligibility_lists = eligibility_lists.selectExpr(
            "symbol", "DATE '0001-01-01' AS valid_from", "DATE '9999-12-31' AS valid_to"
        )
    joined = join_periods(panel, eligible_periods(eligibility_lists), "date", "left")
    return joined.withColumn("short_eligible", isnotnull("eligible_from")).drop(
        "eligible_from", "eligible_to"
    )
