"""Date arithmetic that does not depend on the session time zone."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    least,
    lit,
    pmod,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
)

from borrowdesk.functions.numeric import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400
_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday (Monday = 0).


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def year_month(date_col: ColumnOrName) -> Column:
    return date_format(date_col, "yyyy-MM")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def is_in_dates(date_col: ColumnOrName, dates: Iterable[datetime.date]) -> Column:
    """Build a date filter that supports predicate pushdown.

    Dates are passed as SQL literals because Python and Java handle very old dates differently.
    """
    return as_column(date_col).isin([expr(f"DATE '{date}'") for date in sorted(dates)])


def is_weekday(date_col: ColumnOrName) -> Column:
    return weekday(date_col) < 5


def weekday_number(date_col: ColumnOrName) -> Column:
    """Return a consecutive weekday index that skips weekends. Weekend dates get the next Monday's index."""
    days = unix_date(date_col) + _EPOCH_WEEKDAY
    return (floor(days / 7) * 5 + least(pmod(days, 7), lit(5))).cast("int")


def weekday_from_number(index: ColumnOrName) -> Column:
    """Convert a ``weekday_number`` index back to a date."""
    index = as_column(index)
    return date_from_unix_date(
        (floor(index / 5) * 7 + pmod(index, 5) - _EPOCH_WEEKDAY).cast("int")
    )
