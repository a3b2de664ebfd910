"""Star schema: the sector and calendar dimensions, and daily facts joined to the calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from borrowdesk.functions.borrow import history
from borrowdesk.functions.dates import is_weekday, year_month


def dim_sector(panel: DataFrame) -> DataFrame:
    """Return one row per distinct sector spelling, with its all-time symbol count and first and last dates."""
    sector_symbols = (
        panel.filter("sector IS NOT NULL")
        .groupBy("symbol", "sector")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    return sector_symbols.groupBy("sector").agg(
        count("*").alias("symbol_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def dim_calendar(facts: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last ``date`` in ``facts``, including non-trading days."""
    days = facts.agg(expr("explode(sequence(min(date), max(date))) AS date"))
    return days.select(
        "date",
        is_weekday("date").alias("is_weekday"),
        year_month("date").alias("year_month"),
    )


def daily_activity(metrics: DataFrame) -> DataFrame:
    """Aggregate by trading date: symbol count, available value and symbols flagged for the first time that month."""
    flagged_month = expr("if(hard_to_borrow_flag, trunc(date, 'month'), NULL)")
    last_flagged_month = F.max(flagged_month).over(
        history().rowsBetween(Window.unboundedPreceding, -1)
    )
    first_in_month = col("hard_to_borrow_flag") & ~flagged_month.eqNullSafe(
        last_flagged_month
    )
    return (
        metrics.withColumn("first_in_month", first_in_month)
        .groupBy("date")
        .agg(
            count("*").alias("name_count"),
            F.sum("available_borrow_value").alias("available_borrow_value"),
            count_if("first_in_month").alias("newly_flagged"),
        )
    )


def join_calendar(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the calendar to ``daily_activity``. The month-to-date flagged count carries over non-trading days."""
    month_to_date = F.sum("newly_flagged").over(
        Window.partitionBy("year_month").orderBy("date")
    )
    days = calendar.join(activity, "date", "left").fillna(
        0, ["name_count", "newly_flagged"]
    )
    return days.select(
        "date",
        "is_weekday",
        "name_count",
        "available_borrow_value",
        month_to_date.alias("htb_names_month_to_date"),
    )
