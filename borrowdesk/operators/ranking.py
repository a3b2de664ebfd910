"""Top-N selection and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from borrowdesk.functions.numeric import ColumnOrName


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the rank limit in every task before the shuffle, so even a heavily skewed group shuffles
    only ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Deterministic, unlike ``dropDuplicates``."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")
