"""Linear-time approximate nearest neighbour search for low-dimensional points."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pandas_udf

from borrowdesk.operators.numbering import number_rows
from borrowdesk.operators.ranking import top_per_group
from borrowdesk.session import get_shuffle_partitions

_NUM_CURVES = 3
_GRID_STEPS_PER_UNIT = 2.0**30


def nearest_neighbours(points: DataFrame, k: int, block_size: int = 512) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours, or all other points if there are fewer.

    ``points`` has a unique ``name`` and a finite ``position`` array; it is read three times. Returns
    ``name``, ``place``, ``neighbour`` and the exact Euclidean ``distance``.

    Points are sorted along a Z-order curve, which mostly preserves locality, and searched in equal-sized blocks.
    Shifted copies of the curve recover neighbours separated by a block boundary; see Zhang, Li and
    Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce" (2012). Blocks are assigned by rank, so
    dense regions and duplicate points do not cause skew.
    """
    num_points = points.count()
    num_blocks = math.ceil(num_points / max(block_size, 2 * (k + 1)))
    replicated = points.withColumn("curve", explode(lit(list(range(_NUM_CURVES)))))
    ranked = number_rows(
        replicated.withColumn("cell", _z_order()),
        ["cell", "name"],
        "rank",
        by=["curve"],
    )
    blocked = ranked.selectExpr(
        "curve",
        f"(rank - 1) * {num_blocks} DIV {max(num_points, 1)} AS block",
        "name",
        "position",
    )

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("name")
        names = block["name"].to_numpy()
        positions = np.stack(block["position"].tolist())
        distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in positions.T))
        np.fill_diagonal(distances, np.nan)
        block_k = min(k, len(block) - 1)
        row_idx = np.repeat(np.arange(len(block)), block_k)
        col_idx = np.argpartition(distances, block_k, axis=1)[:, :block_k].ravel()
        return pd.DataFrame(
            {
                "name": names[row_idx],
                "neighbour": names[col_idx],
                "distance": distances[row_idx, col_idx],
            }
        )

    # Blocks are compute-heavy for their size, so set the partition count to prevent AQE coalescing.
    partitioned = blocked.repartition(
        get_shuffle_partitions(points.sparkSession), "curve", "block"
    )
    pairs = partitioned.groupBy("curve", "block").applyInPandas(
        search_block, "name string, neighbour string, distance double"
    )
    candidates = pairs.repartition("name").distinct()
    return top_per_group(candidates, ["name"], ["distance", "neighbour"], k)


def _z_order() -> Column:
    """Return the Z-order key of ``position`` on a 64-bit grid shifted diagonally according to ``curve``."""

    @pandas_udf("binary")
    def interleave_bits(position: pd.Series, curve: pd.Series) -> pd.Series:
        scaled = np.clip(
            np.stack(position.tolist()) * _GRID_STEPS_PER_UNIT, -(2.0**61), 2.0**61
        )
        # One third is 0.0101... in binary, so a single shift moves the cell boundaries at every level.
        shift = curve.to_numpy("uint64")[:, None] * np.uint64(2**62 // _NUM_CURVES)
        grid = ((scaled.astype("int64") + 2**61).astype("uint64") + shift).astype(">u8")
        bits = np.unpackbits(grid.view("uint8").reshape(*grid.shape, 8), axis=2)
        z_values = np.packbits(bits.transpose(0, 2, 1).reshape(len(grid), -1), axis=1)
        return pd.Series([z_value.tobytes() for z_value in z_values])

    return interleave_bits("position", "curve")
