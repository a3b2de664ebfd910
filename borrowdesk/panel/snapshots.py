"""Panel snapshots. On a table partitioned by date, a snapshot reads one partition."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit

from borrowdesk.functions.borrow import history
from borrowdesk.operators.ranking import first_per_key


def latest_date(panel: DataFrame) -> Column:
    """Return the panel's latest date as a scalar subquery."""
    return panel.agg(F.max("date")).scalar()


def latest_snapshot(panel: DataFrame) -> DataFrame:
    """Return the rows for the latest date. Symbols without a row on that date are omitted."""
    return panel.filter(col("date") == latest_date(panel))


def snapshot_on(panel: DataFrame, on_date: datetime.date | None) -> DataFrame:
    """Return the rows for ``on_date``, with no fallback to an earlier date. None selects the latest date."""
    return (
        latest_snapshot(panel)
        if on_date is None
        else panel.filter(col("date") == lit(on_date))
    )


def first_observation(panel: DataFrame) -> DataFrame:
    """Return the earliest row for each symbol."""
    return first_per_key(panel, ["symbol"], "date")


def last_observation(panel: DataFrame) -> DataFrame:
    """Return the latest row for each symbol. Using ``lead`` reuses the ascending sort from cleaning."""
    return (
        panel.withColumn("_next", lead("date").over(history()))
        .filter("_next IS NULL")
        .drop("_next")
    )
