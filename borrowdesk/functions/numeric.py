"""Arithmetic with explicit rules for null, NaN, infinity and zero denominators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, signum, try_divide, when

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning signed infinity for nonzero / 0 and null for 0 / 0.

    Shares on loan against an empty lendable pool indicate the tightest supply, so they must still trigger thresholds.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    signed_infinity = when(
        (denominator == 0) & (numerator != 0), signum(numerator) * math.inf
    )
    return coalesce(try_divide(numerator, denominator), signed_infinity)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to the given bounds. Unlike ``F.least`` and ``F.greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def logit_pct(pct: ColumnOrName) -> Column:
    """Convert a percentage to log-odds. Return null unless it is strictly between 0 and 100."""
    pct = as_column(pct)
    return when((pct > 0) & (pct < 100), log(try_divide(pct, 100 - pct)))


def logistic_pct(log_odds: Column) -> Column:
    """Convert log-odds to a percentage."""
    return 100 / (1 + exp(-log_odds))
