"""Aggregate expressions that return null on degenerate input instead of failing or producing numerical noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from borrowdesk.functions.numeric import ColumnOrName, as_column, finite


def finite_mean(value: ColumnOrName) -> Column:
    """Return the mean of the finite values, or null if there are none."""
    return avg(finite(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    return coalesce(F.sum(value), lit(0))


def fraction_true(condition: ColumnOrName) -> Column:
    """Return the fraction of all rows where the condition is true, or null for empty input."""
    return try_divide(count_if(condition), count("*"))


def has_variation(value: ColumnOrName) -> Column:
    """Check whether the values differ. Exact, unlike variance, where merging partial aggregates adds rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant."""
    x, y = as_column(x), as_column(y)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    correlation = try_divide(
        covar_pop(x, y), stddev_pop(paired_x) * stddev_pop(paired_y)
    )
    return when(has_variation(paired_x) & has_variation(paired_y), correlation)
