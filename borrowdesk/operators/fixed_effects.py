"""Two-way (name and date) fixed-effects least squares on an unbalanced panel.

Eliminating the name effects leaves one equation per date: ``(counts - overlap) @ effects = residual sums``,
where a name observed on ``n`` dates adds ``1 / n`` to the overlap of each pair of those dates. Spark handles the
work that scales with the number of names, so the system solved on the driver grows only with the number of dates.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from borrowdesk.sources.scratch import checkpoint


def fit_date_effects(observations: DataFrame, dates_per_tile: int = 512) -> DataFrame:
    """Fit ``value = name effect + date effect`` to rows of ``name``, ``date`` and ``value``, unique by name and date.

    Returns ``observations``, ``mean_value`` and ``effect`` for each ``date``. The earliest date's effect is 0;
    dates not connected to it through shared names have a null effect. The overlap matrix is built in one pass for
    any number of dates, and each task holds one square tile of it at a time.
    """
    name_stats = checkpoint(
        observations.groupBy("name").agg(
            expr("collect_list(struct(unix_date(date) AS day, value)) AS seen"),
            expr("avg(value) AS level"),
        )
    )
    date_stats = (
        name_stats.selectExpr("inline(seen)", "level")
        .groupBy("day")
        .agg(
            expr("count(*) AS observations"),
            expr("avg(value) AS mean_value"),
            expr("sum(value - level) AS residual"),
        )
        .toArrow()
        .sort_by("day")
    )
    effects = np.zeros(0)
    if date_stats.num_rows:
        overlap = _build_overlap_matrix(
            name_stats.selectExpr("seen.day AS days"),
            date_stats["day"].to_numpy(),
            dates_per_tile,
        )
        effects = _solve_effects(
            overlap,
            date_stats["observations"].to_numpy(),
            date_stats["residual"].to_numpy(),
        )
    date_effects = date_stats.append_column(
        "effect", pa.array(effects, mask=np.isnan(effects))
    )
    return observations.sparkSession.createDataFrame(date_effects).selectExpr(
        "date_from_unix_date(day) AS date", "observations", "mean_value", "effect"
    )


def _build_overlap_matrix(
    days_by_name: DataFrame, calendar: np.ndarray, tile_size: int
) -> np.ndarray:
    """Build the symmetric overlap matrix, computing and shuffling only its upper-triangular tiles."""
    num_dates = len(calendar)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["days"].value_lengths().to_numpy()
            days = batch["days"].flatten().to_numpy()
            incidence = np.zeros((num_dates, len(batch)), bool)
            incidence[
                calendar.searchsorted(days), np.repeat(np.arange(len(batch)), lengths)
            ] = True
            for top, left in combinations_with_replacement(
                range(0, num_dates, tile_size), 2
            ):
                sums = (incidence[top : top + tile_size] / lengths) @ incidence[
                    left : left + tile_size
                ].T.astype(float)
                rows, columns = np.nonzero(sums)
                yield pa.record_batch(
                    {
                        "row": top + rows,
                        "column": left + columns,
                        "amount": sums[rows, columns],
                    }
                )

    partial_sums = days_by_name.mapInArrow(
        compute_partial_sums, "row long, column long, amount double"
    )
    entries = (
        partial_sums.filter("row <= column")
        .groupBy("row", "column")
        .agg(F.sum("amount"))
        .toArrow()
    )
    rows, columns, amounts = (column.to_numpy() for column in entries.columns)
    overlap = np.zeros((num_dates, num_dates))
    overlap[rows, columns] = overlap[columns, rows] = amounts
    return overlap


def _solve_effects(
    overlap: np.ndarray, counts: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Solve for the effects of dates connected to the first, fixing its effect at 0 so the system is nonsingular."""
    connected = frontier = np.arange(len(counts)) == 0
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    effects[free] = np.linalg.solve(
        np.diag(counts[free]) - overlap[np.ix_(free, free)], residuals[free]
    )
    return effects
