"""Exact row numbers, running totals and ranks for groups too large for one task.

A standard window sorts each group in a single task. These operators split a group into ordered partitions, count
each partition independently, and derive offsets from a small table of partition sizes.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from borrowdesk.functions.numeric import ColumnOrName
from borrowdesk.operators.skew import hash_salt
from borrowdesk.session import get_shuffle_partitions
from borrowdesk.sources.scratch import checkpoint, scratch_table

_MAX_BANDS = 4096
_IS_TIED_BAND_SQL = "_band % 2 = 0"


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each ``by`` group from 1, sorted by ``order_by``, which must have no ties."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    return _number_pieces(
        sorted_df.withColumn("_piece", spark_partition_id()), output_col, by
    )


def number_scanned_rows(
    scan: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by file path and then by position in the file."""
    file_split = struct("_metadata.file_path", "_metadata.file_block_start")
    return _number_pieces(scan.withColumn("_piece", file_split), output_col, by)


def _number_pieces(df: DataFrame, output_col: str, by: Sequence[str]) -> DataFrame:
    """Number rows in ``_piece`` order. The rows of each ``_piece`` must be contiguous and sorted within one task."""
    # Checkpoint the IDs so that a retried task cannot renumber rows that were already counted.
    with_ids = checkpoint(df.withColumn("_id", monotonically_increasing_id()))
    sizes = with_ids.groupBy(*by, "_piece").agg(
        count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    rows_before = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_piece")) - col(
        "_rows"
    )
    offsets = scratch_table(
        sizes.select(
            *by, "_piece", (rows_before + 1 - col("_first_id")).alias("_shift")
        )
    )
    numbered = with_ids.join(offsets, [*by, "_piece"]).withColumn(
        output_col, expr("_id + _shift")
    )
    return numbered.drop("_piece", "_id", "_shift")


def running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str],
    output_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` within each non-null ``by`` group, sorted by ``order_by``."""
    partitioned = (
        df.withColumn(output_col, value)
        .repartitionByRange(*by, *order_by)
        .withColumn("_piece", spark_partition_id())
    )
    staged = scratch_table(partitioned)
    totals = staged.groupBy(*by, "_piece").agg(F.sum(output_col).alias(output_col))
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group continuing from the previous partition has an offset, so there is at most one row per partition.
    offsets = scratch_table(
        totals.select(
            *by, "_piece", F.sum(output_col).over(preceding).alias("_carried")
        ).dropna()
    )
    window = (
        Window.partitionBy(*by, "_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = coalesce("_carried", lit(0)) + F.sum(output_col).over(window)
    return (
        staged.join(offsets, [*by, "_piece"], "left")
        .withColumn(output_col, total)
        .drop("_piece", "_carried")
    )


def with_cumulative_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute exact ranks for each of the double-typed ``columns`` within the non-null ``by`` groups.

    Adds ``<column>_upto``, the number of the group's values less than or equal to the row's, and ``<column>_total``,
    the group's non-null count; both are null for a null value. Each row is counted ``weight`` times.

    Values are bucketed into bands at approximate quantiles, so each band holds about one task's share of the rows.
    A more frequent value becomes a split point with its own band of ties, which needs no sorting and is
    salted across all tasks. ``df`` is read three times, so pass a materialized or checkpointed DataFrame.
    """
    salt = hash_salt(df.columns, get_shuffle_partitions(df.sparkSession))
    banded = _with_bands(df, columns).withColumns(
        {"_weight": col(weight) if weight else lit(1), "_salt": salt}
    )
    offsets = scratch_table(_compute_band_offsets(banded, columns, by))
    partition_keys = [*by, "_band", "_tie_salt"]
    for column in columns:
        cumulative_weight = F.sum("_weight").over(
            Window.partitionBy(*partition_keys).orderBy(column)
        )
        rank_in_band = when(expr(_IS_TIED_BAND_SQL), col("_rows")).otherwise(
            cumulative_weight
        )
        col_offsets = (
            offsets.filter(col("_column") == column)
            .drop("_column")
            .withColumnRenamed("_total", f"{column}_total")
        )
        banded = (
            _with_tie_salt(banded.withColumnRenamed(f"_{column}_band", "_band"))
            .join(col_offsets, partition_keys, "left")
            .withColumn(f"{column}_upto", col("_below") + rank_in_band)
            .drop("_band", "_tie_salt", "_rows", "_below")
        )
    return banded.drop("_weight", "_salt")


def interpolated_quantile(column: str, probability: float) -> Column:
    """Return an aggregate for the exact, interpolated quantile of a group ranked by ``with_cumulative_counts``."""
    position = (col(f"{column}_total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(when(col(f"{column}_upto") > index, col(column)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def _with_bands(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_<column>_band``: even for values tied at a split point, odd for values between two, -2 for null."""
    num_bands = min(max(get_shuffle_partitions(df.sparkSession), 2), _MAX_BANDS)
    quantiles = df.approxQuantile(
        list(columns), [i / num_bands for i in range(1, num_bands)], 0.25 / num_bands
    )
    for column, col_quantiles in zip(columns, quantiles):
        # Adding 0.0 normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
        splits = sorted(
            {-math.inf, math.inf, *(quantile + 0.0 for quantile in col_quantiles)}
        )
        value = col("_value")
        band = (
            when(value.isNull(), -2)
            .when(value == math.inf, 2 * len(splits))
            .otherwise(2 * col("_bucket") + when(value.isin(splits), 0).otherwise(1))
        )
        bucketizer = Bucketizer(
            splits=sorted({*splits, 0.0}), inputCol="_value", outputCol="_bucket"
        )
        bucketed = bucketizer.transform(df.withColumn("_value", col(column) + 0.0))
        df = bucketed.withColumn(f"_{column}_band", band.cast("int")).drop(
            "_value", "_bucket"
        )
    return df


def _with_tie_salt(banded: DataFrame) -> DataFrame:
    return banded.withColumn("_tie_salt", expr(f"if({_IS_TIED_BAND_SQL}, _salt, 0)"))


def _compute_band_offsets(
    banded: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Sum the weight of the whole band, of lower bands and of all bands, per group, column, band and salt in use."""
    bands = [col(f"_{column}_band").alias(column) for column in columns]
    sizes = (
        _with_tie_salt(
            banded.unpivot([*by, "_weight", "_salt"], bands, "_column", "_band")
        )
        .filter("_band >= 0")
        .groupBy(*by, "_column", "_band", "_tie_salt")
        .agg(F.sum("_weight").alias("_rows"))
        .groupBy(*by, "_column", "_band")
        .agg(
            F.sum("_rows").alias("_rows"), collect_list("_tie_salt").alias("_tie_salt")
        )
    )
    window = Window.partitionBy(*by, "_column")
    weight_below = F.sum("_rows").over(window.orderBy("_band")) - col("_rows")
    offsets = sizes.withColumns(
        {"_below": weight_below, "_total": F.sum("_rows").over(window)}
    )
    return offsets.withColumn("_tie_salt", explode("_tie_salt"))
