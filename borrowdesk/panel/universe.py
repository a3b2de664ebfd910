"""Symbol reference data from the manually maintained universe, with duplicates and conflicts resolved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, greatest, least, struct

from borrowdesk.functions.dates import weekday_number
from borrowdesk.operators.intervals import merge_day_ranges


def home_markets(universe: DataFrame) -> DataFrame:
    """Return the ``market`` for each ``symbol``, taking the minimum if its rows conflict."""
    return universe.groupBy("symbol").agg(F.min("market").alias("market"))


def listed_weekdays(universe: DataFrame, panel: DataFrame) -> DataFrame:
    """Return disjoint listing periods per ``symbol``, clipped to the panel's date range; none if the panel is empty.

    ``first_day`` and ``last_day`` are inclusive weekday numbers. A null listing or delisting date is unbounded.
    """
    panel_range = panel.agg(
        struct(F.min("date").alias("opens"), date_add(F.max("date"), 1).alias("closes"))
    )
    listings = (
        universe.withColumn("period", panel_range.scalar())
        .filter("period.opens IS NOT NULL")
        .withColumn("first_day", weekday_number(greatest("listed_on", "period.opens")))
        .withColumn(
            "last_day", weekday_number(least("delisted_on", "period.closes")) - 1
        )
    )
    return merge_day_ranges(listings, ["symbol"], "first_day", "last_day")
