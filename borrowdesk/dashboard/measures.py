"""Dashboard measures, pre-aggregated with grouping columns in place of dashboard filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.borrow import availability_dropping, monitor_colour
from borrowdesk.functions.dates import year_month
from borrowdesk.functions.numeric import finite
from borrowdesk.functions.stats import finite_mean
from borrowdesk.operators.reshape import explode_records
from borrowdesk.panel.snapshots import latest_date


def market_kpis(
    metrics: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the five headline KPIs per ``by`` group across all its dates. Pass a snapshot for current values.

    Pre-aggregating by symbol turns the two distinct counts into plain counts, and needs no shuffle when
    the metrics are already partitioned by symbol.
    """
    fee = finite("borrow_fee_bps")
    utilization = finite("utilization_pct")
    symbol_totals = metrics.groupBy("symbol", *by).agg(
        F.sum(finite("available_borrow_value")).alias("available"),
        F.sum(fee).alias("fee_sum"),
        count(fee).alias("fee_count"),
        F.sum(utilization).alias("utilization_sum"),
        count(utilization).alias("utilization_count"),
        bool_or("hard_to_borrow_flag").alias("flagged"),
        bool_or(availability_dropping(thresholds)).alias("declining"),
    )
    return symbol_totals.groupBy(*by).agg(
        expr("sum(available) AS total_available_borrow_value"),
        expr("try_divide(sum(fee_sum), sum(fee_count)) AS avg_fee_bps"),
        expr(
            "try_divide(sum(utilization_sum), sum(utilization_count)) AS avg_utilization"
        ),
        expr("count_if(flagged) AS htb_names"),
        expr("count_if(declining) AS declining_names"),
    )


def kpis_by_grain(
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``market_kpis`` per ``by`` group in total, by month, by sector and by both.

    Rolled-up dimensions have the value 'ALL'.
    """
    month = col("own_month")
    sector = col("own_sector")
    grains = [
        {"grain": "total", "year_month": "ALL", "sector": "ALL"},
        {"grain": "month", "year_month": month, "sector": "ALL"},
        {"grain": "sector", "year_month": "ALL", "sector": sector},
        {"grain": "month_sector", "year_month": month, "sector": sector},
    ]
    labelled = metrics.withColumn("own_month", year_month("date")).withColumnRenamed(
        "sector", "own_sector"
    )
    exploded = labelled.select("*", explode_records(grains)).filter(
        "sector IS NOT NULL"
    )
    return market_kpis(exploded, [*by, "grain", "year_month", "sector"], thresholds)


def htb_colour(
    metrics: DataFrame, by: Sequence[str], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each group's mean utilization, mean fee and monitor colour. Red requires every row to be flagged."""
    utilization = finite_mean("utilization_pct")
    fee = finite_mean("borrow_fee_bps")
    # Round so that floating-point summation order cannot shift a mean that lies exactly on a threshold.
    colour = monitor_colour(
        bool_and("hard_to_borrow_flag"),
        F.round(utilization, 6),
        F.round(fee, 6),
        thresholds,
    )
    return metrics.groupBy(*by).agg(
        utilization.alias("avg_utilization"),
        fee.alias("avg_fee_bps"),
        colour.alias("colour"),
    )


def colours_by_period(
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
    as_of_date: Column | None = None,
) -> DataFrame:
    """Return each symbol's colour per ``by`` group for 'all' its history, each month and the 'latest' date.

    Pass ``as_of_date`` to set the latest date when ``metrics`` covers only part of the market.
    """
    latest_label = when(
        col("date") == (latest_date(metrics) if as_of_date is None else as_of_date),
        "latest",
    )
    periods = metrics.withColumn(
        "period_name", explode(array(lit("all"), year_month("date"), latest_label))
    )
    return htb_colour(
        periods.filter("period_name IS NOT NULL"),
        [*by, "symbol", "period_name"],
        thresholds,
    )


def htb_trend(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count reported, flagged and actionable (flagged and short-eligible) symbols per ``by`` group and date."""
    return metrics.groupBy(*by, "date").agg(
        expr("count(*) AS name_count"),
        expr("count_if(hard_to_borrow_flag) AS htb_names"),
        expr("count_if(hard_to_borrow_flag AND short_eligible) AS actionable_names"),
    )
