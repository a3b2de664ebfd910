"""Sector borrow pressure.

The score ranks sectors within a single date. It is not comparable across dates: 100 only means the highest
pressure on that day. For trends, use the unscaled components.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, try_divide, when

from borrowdesk.config import EQUAL_WEIGHTS, SectorWeights
from borrowdesk.functions.stats import finite_mean, fraction_true
from borrowdesk.schemas import SECTOR_PRESSURE

# Metric columns required to compute the components.
SOURCE_COLUMNS = ("sector", "utilization_pct", "borrow_fee_bps", "hard_to_borrow_flag")
SCALED_COMPONENTS = {
    "n_util": "avg_utilization",
    "n_fee": "avg_fee_bps",
    "n_htb": "htb_ratio",
}
COMPONENTS = tuple(SCALED_COMPONENTS.values())

# A smaller range across sectors is floating-point noise, which min-max scaling would amplify to the full 0-1 range.
MIN_RANGE = 1e-12


def sector_components(metrics: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``name_count``, ``htb_names``, the three components and any ``extra_aggs`` by date and sector.

    Rows with a null sector form their own group, so totals over the result are complete.
    """
    return metrics.groupBy("date", "sector").agg(
        expr("count(*) AS name_count"),
        expr("count_if(hard_to_borrow_flag) AS htb_names"),
        finite_mean("utilization_pct").alias("avg_utilization"),
        finite_mean("borrow_fee_bps").alias("avg_fee_bps"),
        fraction_true("hard_to_borrow_flag").alias("htb_ratio"),
        *extra_aggs,
    )


def minmax_normalize(
    df: DataFrame, column_mapping: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Add columns min-max scaled to [0, 1] within each ``by`` group. Groups are expected to be small.

    ``column_mapping`` maps output names to source columns. A null value or a degenerate range gives 0.
    """
    window = Window.partitionBy(*by)

    def scale(source: str) -> Column:
        min_value = F.min(source).over(window)
        span = F.max(source).over(window) - min_value
        return coalesce(
            when(span >= MIN_RANGE, try_divide(col(source) - min_value, span)), lit(0.0)
        )

    return df.withColumns(
        {name: scale(source) for name, source in column_mapping.items()}
    )


def pressure_score(
    utilization_weight: Column | float,
    fee_weight: Column | float,
    htb_weight: Column | float,
) -> Column:
    """Return the weighted sum of the scaled components as a score from 0 to 100."""
    return 100.0 * (
        col("n_util") * utilization_weight
        + col("n_fee") * fee_weight
        + col("n_htb") * htb_weight
    )


def sector_rank(score_column: str, *by: str) -> Column:
    """Rank sectors by descending score, rounded so that floating-point summation order cannot break ties."""
    return row_number().over(
        Window.partitionBy(*by).orderBy(F.round(score_column, 6).desc(), "sector")
    )


def score_sectors(
    components: DataFrame, weights: SectorWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Scale and score each date's non-null sectors in the output of ``sector_components``."""
    scaled = minmax_normalize(
        components.filter("sector IS NOT NULL"), SCALED_COMPONENTS, by=["date"]
    )
    score = pressure_score(weights.utilization, weights.fee, weights.htb)
    return scaled.withColumn("sector_pressure_score", score)


def sector_pressure_inputs(snapshot: DataFrame) -> DataFrame:
    """Return each sector's three unscaled components for a single-date snapshot."""
    return (
        sector_components(snapshot)
        .filter("sector IS NOT NULL")
        .select("sector", *COMPONENTS)
    )


def sector_pressure(
    snapshot: DataFrame, weights: SectorWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Return each sector's components, scaled components and score. Multiple dates are scored independently."""
    return score_sectors(sector_components(snapshot), weights).selectExpr(
        *SECTOR_PRESSURE.names
    )


def top_sectors(
    components: DataFrame, top_n: int = 3, weights: SectorWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Return each date's ``top_n`` sectors by pressure score from the output of ``sector_components``."""
    ranked = score_sectors(components, weights).withColumn(
        "place", sector_rank("sector_pressure_score", "date")
    )
    return ranked.filter(col("place") <= top_n).select(
        "date", "place", "sector", "sector_pressure_score", *COMPONENTS
    )


def sector_component_trend(metrics: DataFrame) -> DataFrame:
    """Return each sector's mean utilization and fee by date."""
    components = sector_components(metrics).filter("sector IS NOT NULL")
    return components.select(
        "date", "sector", "name_count", "avg_utilization", "avg_fee_bps"
    )
