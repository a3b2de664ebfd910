"""Completeness checks that compare the feed with the symbols and dates expected from the stock universe."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, explode, expr, lag, sequence

from borrowdesk.functions.dates import is_weekday, weekday_from_number, weekday_number
from borrowdesk.panel.universe import home_markets, listed_weekdays
from borrowdesk.session import get_shuffle_partitions


def panel_spine(universe: DataFrame, panel: DataFrame) -> DataFrame:
    """Build a date spine with each ``symbol`` and its ``market`` per listed weekday ``date`` in the panel's range.

    Spark underestimates the spine's size from the unexploded listings, so joins must prevent it from being broadcast.
    """
    listings = listed_weekdays(universe, panel).join(
        home_markets(universe).hint("merge"), "symbol"
    )
    # Each listing explodes into many rows, so the small input must not be coalesced into one partition.
    # The listings are already partitioned by symbol, so Spark would optimize away a repartition on symbol alone.
    repartitioned = listings.repartition(
        get_shuffle_partitions(panel.sparkSession), "symbol", "first_day"
    )
    exploded = repartitioned.withColumn(
        "day", explode(sequence("first_day", "last_day"))
    )
    return exploded.select("symbol", "market", weekday_from_number("day").alias("date"))


def panel_gaps(panel: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each maximal run of expected weekdays on which a symbol has no row.

    Gaps are derived from consecutive reported dates, which avoids building the full date spine.
    """
    listings = listed_weekdays(universe, panel)
    reports = panel.filter(is_weekday("date")).select(
        "symbol", weekday_number("date").alias("day")
    )
    in_range_reports = reports.join(listings, "symbol").filter(
        "day BETWEEN first_day AND last_day"
    )
    # Add a sentinel row just after each listing ends to detect trailing gaps and symbols that never report.
    with_sentinels = in_range_reports.unionByName(
        listings.withColumn("day", col("last_day") + 1)
    )
    expected_day = (
        lag("day").over(Window.partitionBy("symbol", "first_day").orderBy("day")) + 1
    )
    gaps = with_sentinels.withColumn(
        "gap_from", coalesce(expected_day, "first_day")
    ).filter("gap_from < day")
    return gaps.select(
        "symbol",
        weekday_from_number("gap_from").alias("gap_start"),
        weekday_from_number(col("day") - 1).alias("gap_end"),
        expr("day - gap_from AS missing_days"),
    )


def market_coverage(
    panel: DataFrame, universe: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compare reported and expected symbol counts per market and weekday, and classify days by the holiday calendar.

    A day without reports has ``status`` 'closed' if the calendar lists a full-day closure, otherwise 'outage'.
    A day with reports is 'open_on_holiday' if the calendar lists a full-day closure, otherwise 'trading'.
    """
    reports = panel.selectExpr("symbol", "date", "true AS reported")
    spine = panel_spine(universe, panel).hint("merge")
    closures = (
        holidays.filter("closure = 'full_day'")
        .selectExpr("market", "date", "true AS shut")
        .distinct()
    )
    status = "if(reported_names = 0, if(shut, 'closed', 'outage'), if(shut, 'open_on_holiday', 'trading'))"
    return (
        spine.join(reports, ["symbol", "date"], "left")
        .groupBy("market", "date")
        .agg(
            count("*").alias("expected_names"),
            count("reported").alias("reported_names"),
        )
        .join(closures, ["market", "date"], "left")
        .withColumns(
            {
                "coverage": expr("reported_names / expected_names"),
                "status": expr(status),
            }
        )
        .drop("shut")
    )


def universe_mismatches(panel: DataFrame, universe: DataFrame) -> DataFrame:
    """Return mismatches between the panel and the universe, with ``occurrences`` per symbol and ``issue``."""
    reported = panel.groupBy("symbol", "sector").agg(count("*").alias("feed_rows"))
    listings = universe.groupBy("symbol", "sector").agg(
        expr("bool_or(delisted_on IS NULL) AS still_listed")
    )
    symbol_stats = (
        reported.join(listings, ["symbol", "sector"], "full")
        .groupBy("symbol")
        .agg(
            expr("sum(feed_rows) AS feed_rows"),
            expr(
                "sum(feed_rows) FILTER (WHERE sector IS NOT NULL AND still_listed IS NULL) AS stray_rows"
            ),
            expr("count(still_listed) AS listed_sectors"),
            expr("bool_or(still_listed) AS still_listed"),
        )
    )
    issues = symbol_stats.selectExpr(
        "symbol",
        "if(listed_sectors = 0, feed_rows, 0) AS unknown_symbol",
        "if(still_listed AND feed_rows IS NULL, 1L, 0) AS never_reported",
        "if(listed_sectors > 0, stray_rows, 0) AS wrong_sector",
        "if(listed_sectors > 1, listed_sectors, 0) AS several_sectors",
    )
    return issues.unpivot("symbol", None, "issue", "occurrences").filter(
        "occurrences > 0"
    )
