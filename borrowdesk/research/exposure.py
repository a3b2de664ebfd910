"""Loan book exposure and accrued revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, expr, lead, lit

from borrowdesk.functions.borrow import history
from borrowdesk.functions.dates import year_month

_ACCRUED_RATES = {
    "borrower_fees": "borrow_fee_bps",
    "lender_income": "lending_rate_bps",
    "intermediary_income": "intermediary_spread_bps",
}


def monthly_spread_revenue(metrics: DataFrame) -> DataFrame:
    """Accrue borrower fees, lender income and intermediary income per sector and month on an actual/365 basis.

    Each row accrues until the symbol's next row (one day for the last row), booked to its own sector and month.
    """
    accrual_days = coalesce(datediff(lead("date").over(history()), "date"), lit(1))
    accruals = (
        expr(f"sum(borrowed_value * {bps} / 10000 * days / 365) AS {name}")
        for name, bps in _ACCRUED_RATES.items()
    )
    return (
        metrics.withColumn("days", accrual_days)
        .filter("sector IS NOT NULL AND borrowed_value IS NOT NULL")
        .groupBy("sector", year_month("date").alias("year_month"))
        .agg(F.sum("days").alias("accrual_days"), *accruals)
    )


def loan_book_exposure(metrics: DataFrame) -> DataFrame:
    """Compute loan value, collateral due, value-weighted fee and Herfindahl concentration per date and sector."""
    loans = metrics.withColumnRenamed("borrowed_value", "value")
    return (
        loans.filter("sector IS NOT NULL AND value > 0 AND value < double('inf')")
        .groupBy("date", "sector")
        .agg(
            expr("sum(value) AS loan_value"),
            expr("sum(if(hard_to_borrow_flag, value, 0)) AS htb_value"),
            expr("sum(value * collateral_requirement_pct / 100) AS collateral_due"),
            expr("sum(value * borrow_fee_bps) / sum(value) AS weighted_fee_bps"),
            expr("sum(value * value) / sum(value) / sum(value) AS concentration"),
            expr("min(struct(-value, symbol)).symbol AS largest_symbol"),
        )
    )
