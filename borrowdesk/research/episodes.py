"""Hard-to-borrow episodes, survival analysis and watchlist changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lag, lead, product, struct

from borrowdesk.functions.borrow import history
from borrowdesk.operators.intervals import number_runs
from borrowdesk.operators.reshape import explode_records


def htb_episodes(metrics: DataFrame) -> DataFrame:
    """Group each symbol's consecutive flagged rows into episodes with a peak fee. Date gaps do not end an episode."""
    with_last_flag = metrics.withColumn(
        "is_last", lead("date").over(history()).isNull()
    )
    runs = number_runs(
        with_last_flag, ~col("hard_to_borrow_flag"), history(), "run"
    ).filter("hard_to_borrow_flag")
    episodes = runs.groupBy("symbol", "run").agg(
        expr("min(date) AS start_date"),
        expr("max(date) AS end_date"),
        expr("min_by(sector, date) AS sector"),
        expr("int(count(*)) AS row_count"),
        expr("max(borrow_fee_bps) AS peak_fee_bps"),
        expr("min_by(date, struct(-borrow_fee_bps, date)) AS peak_date"),
        expr("bool_or(is_last) AS unfinished"),
    )
    return episodes.drop("run")


def episode_survival(episodes: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival by sector and episode length. Unfinished episodes are right-censored."""
    length_counts = (
        episodes.filter("sector IS NOT NULL")
        .groupBy("sector", col("row_count").alias("episode_length"))
        .agg(
            expr("count_if(NOT unfinished) AS ended"),
            expr("count_if(unfinished) AS censored"),
        )
    )
    sector_window = Window.partitionBy("sector")
    at_risk = F.sum(expr("ended + censored")).over(
        sector_window.orderBy(desc("episode_length"))
    )
    survival = product(expr("1 - ended / at_risk")).over(
        sector_window.orderBy("episode_length")
    )
    return length_counts.withColumn("at_risk", at_risk).select(
        "sector",
        "episode_length",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )


def watchlist_changes(metrics: DataFrame) -> DataFrame:
    """Return watchlist changes between consecutive trading dates as 'joined', 'cleared' or 'unreported'."""
    state = struct("date", col("hard_to_borrow_flag").alias("flagged"))
    flagged = (
        metrics.withColumns(
            {"before": lag(state).over(history()), "after": lead(state).over(history())}
        )
        .filter("hard_to_borrow_flag")
        .join(broadcast(_trading_calendar(metrics)), "date")
    )
    entry_event = expr(
        "if(before.date = previous_day AND before.flagged, NULL, 'joined')"
    )
    exit_event = expr(
        "if(after.date = next_day, if(after.flagged, NULL, 'cleared'), 'unreported')"
    )
    events = [
        {
            "date": col("date"),
            "previous_date": col("previous_day"),
            "movement": entry_event,
        },
        {"date": col("next_day"), "previous_date": col("date"), "movement": exit_event},
    ]
    return (
        flagged.select(
            "symbol", "sector", "hard_to_borrow_reason", explode_records(events)
        )
        .dropna(subset=["date", "previous_date", "movement"])
        .select(
            "date",
            "symbol",
            "previous_date",
            "movement",
            "sector",
            "hard_to_borrow_reason",
        )
    )


def _trading_calendar(metrics: DataFrame) -> DataFrame:
    """Return each trading date with its previous and next one. One row per date, so it is safe to broadcast."""
    trading_dates = metrics.agg(expr("sort_array(collect_set(date)) AS days"))
    return trading_dates.selectExpr(
        "days", "posexplode(days) AS (position, date)"
    ).selectExpr(
        "date",
        "get(days, position - 1) AS previous_day",
        "get(days, position + 1) AS next_day",
    )
