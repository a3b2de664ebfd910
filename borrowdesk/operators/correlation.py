"""Exact similarity join of series by Pearson correlation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr

from borrowdesk.operators.skew import with_group_aggregates
from borrowdesk.session import get_shuffle_partitions

_PAIR_SCHEMA = (
    "cohort string, one string, other string, common_points int, correlation double"
)
_SCREENING_TOLERANCE = 1e-6
_PAIRS_PER_CHECK = 8192
_COMPARISON_DECIMALS = 9


def find_correlated_pairs(
    series: DataFrame,
    min_correlation: float,
    min_common_points: int,
    block_size: int = 2048,
) -> DataFrame:
    """Find all pairs of series within a cohort whose correlation on shared points is at least ``min_correlation``.

    ``series`` has one row per ``name``, with its ``cohort`` and the parallel arrays ``points`` (integers) and
    ``readings``; it is read twice. Returns ``cohort``, ``name_a`` < ``name_b``, ``common_points`` and
    ``correlation``, which is compared after rounding to nine decimals. A pair is excluded if either series is
    constant on the shared points.

    Each cohort is hashed into blocks of about ``block_size`` series. Each block is packed into one matrix, and each
    pair of blocks (a tile) is compared by matrix multiplication. This bounds task memory regardless of cohort size
    and emits rows only for matches. Computation and block replication are quadratic in cohort size.
    """
    tiles = (
        _pack_blocks(series, block_size)
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )
    # Tiles are compute-heavy for their size, so set the partition count to prevent AQE coalescing.
    partitioned = tiles.repartition(
        get_shuffle_partitions(series.sparkSession), "cohort", "low", "high"
    )
    search_tile = _make_tile_search(min_correlation, min_common_points)
    return (
        partitioned.groupBy("cohort", "low", "high")
        .applyInArrow(search_tile, _PAIR_SCHEMA)
        .selectExpr(
            "cohort",
            "least(one, other) AS name_a",
            "greatest(one, other) AS name_b",
            "common_points",
            "correlation",
        )
    )


def _pack_blocks(series: DataFrame, block_size: int) -> DataFrame:
    """Pack each block into one record: a sparse matrix with row labels ``names`` and row sizes ``lengths``."""
    block_count = ceil(count("*") / block_size).cast("int").alias("blocks")
    return (
        with_group_aggregates(series, ["cohort"], [block_count], spread_by=["name"])
        .groupBy("cohort", "blocks", expr("pmod(hash(name), blocks) AS block"))
        .agg(
            expr(
                "collect_list(struct(name, size(points) AS length, points, readings)) AS members"
            )
        )
        .selectExpr(
            "cohort",
            "blocks",
            "block",
            "members.name AS names",
            "members.length AS lengths",
            "flatten(members.points) AS points",
            "flatten(members.readings) AS readings",
        )
    )


def _make_tile_search(min_correlation: float, min_common_points: int):
    """Build the function that searches one tile. It is a closure so that executors need not import this package."""

    def to_dense(tile: pa.Table) -> np.ndarray:
        """Build a matrix with one row per series, in block order, and one column per point; NaN where missing."""
        lengths, points, values = (
            pc.list_flatten(tile[name]).to_numpy()
            for name in ("lengths", "points", "readings")
        )
        distinct_points, col_indices = np.unique(points, return_inverse=True)
        readings = np.full((len(lengths), len(distinct_points)), np.nan)
        readings[np.repeat(np.arange(len(lengths)), lengths), col_indices] = values
        return readings

    def screen_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs, including any whose one-pass sums may suffer from cancellation."""
        mask_x = (~np.isnan(left)).astype(float)
        mask_y = (~np.isnan(right)).astype(float).T
        x = np.nan_to_num(left - np.nanmedian(left, axis=1, keepdims=True))
        y = np.nan_to_num(right - np.nanmedian(right, axis=1, keepdims=True)).T
        counts = mask_x @ mask_y
        sum_x = x @ mask_y
        sum_y = mask_x @ y
        sum_xx = x**2 @ mask_y
        sum_yy = mask_x @ y**2
        centred_xx = sum_xx - sum_x**2 / counts
        centred_yy = sum_yy - sum_y**2 / counts
        estimate = (x @ y - sum_x * sum_y / counts) / np.sqrt(centred_xx * centred_yy)
        is_unstable = (centred_xx < _SCREENING_TOLERANCE * sum_xx) | (
            centred_yy < _SCREENING_TOLERANCE * sum_yy
        )
        return (counts >= min_common_points) & (
            is_unstable | (estimate >= min_correlation - _SCREENING_TOLERANCE)
        )

    def correlate_rows(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared point count and correlation (NaN if either row is constant) of each aligned row pair."""
        shared_mask = ~np.isnan(x) & ~np.isnan(y)
        counts = shared_mask.sum(axis=1)

        def demean(values: np.ndarray) -> np.ndarray:
            # Subtract one of the row's own readings first so that a constant series becomes exactly zero.
            offset = np.take_along_axis(
                values, shared_mask.argmax(axis=1)[:, None], axis=1
            )
            values = np.where(shared_mask, values - offset, 0)
            return np.where(
                shared_mask, values - (values.sum(axis=1) / counts)[:, None], 0
            )

        x, y = demean(x), demean(y)
        return counts, (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        readings = to_dense(tile)
        names = pc.list_flatten(tile["names"])
        # A diagonal tile compares a block with itself. In other tiles the second block may be empty and have no row.
        is_diagonal = tile["low"][0] == tile["high"][0]
        left_size = len(tile["names"][0])
        right_start = 0 if is_diagonal else left_size
        left = readings[:left_size]
        right = readings[right_start:]
        with np.errstate(divide="ignore", invalid="ignore"):
            candidates = screen_candidates(left, right)
            left_idx, right_idx = np.nonzero(
                np.triu(candidates, 1) if is_diagonal else candidates
            )
            counts = np.zeros(len(left_idx), dtype="int32")
            correlation = np.zeros(len(left_idx))
            for start in range(0, len(left_idx), _PAIRS_PER_CHECK):
                batch = slice(start, start + _PAIRS_PER_CHECK)
                counts[batch], correlation[batch] = correlate_rows(
                    left[left_idx[batch]], right[right_idx[batch]]
                )
        pairs = {
            "cohort": pa.repeat(tile["cohort"][0], len(left_idx)),
            "one": names.take(left_idx),
            "other": names.take(right_start + right_idx),
            "common_points": counts,
            "correlation": correlation,
        }
        return pa.table(pairs).filter(
            correlation.round(_COMPARISON_DECIMALS) >= min_correlation
        )

    return search_tile
