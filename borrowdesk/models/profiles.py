"""Borrow profiles: a symbol's mean on each axis, scaled so that 1 is the hard-to-borrow threshold."""

from collections.abc import Sequence
from operator import itemgetter

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, hypot, lit, struct

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.numeric import finite
from borrowdesk.functions.stats import finite_mean
from borrowdesk.operators.neighbours import nearest_neighbours

LEVELS = ("utilization_level", "fee_level", "cover_level")

type Centres = Sequence[Sequence[float]]

_FEE_SORT_KEY = itemgetter(1, 0, 2)
_MAX_STEPS = 1000
_TOLERANCE = 1e-6


def build_borrow_profiles(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build one profile per ``symbol``, dropping symbols that lack a finite value on any one axis."""
    levels = (
        finite(finite_mean(axis.column) / axis.threshold).alias(level)
        for axis, level in zip(thresholds.axes, LEVELS)
    )
    return metrics.groupBy("symbol").agg(*levels).dropna()


def find_similar_names(profiles: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each symbol's approximate nearest neighbours by profile distance. Nearly all are among its true nearest."""
    points = profiles.select(
        col("symbol").alias("name"), array(*LEVELS).alias("position")
    )
    return nearest_neighbours(points, num_neighbours).selectExpr(
        "name AS symbol", "place", "neighbour", "distance"
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means ``cluster_no``, numbered by ascending fee. Scans ``profiles`` repeatedly."""
    features_df = profiles.withColumn("features", array_to_vector(array(*LEVELS)))
    k = profiles.select(*LEVELS).distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster_no", lit(1))
    initial_centres = (
        KMeans(k=k, seed=seed, maxIter=_MAX_STEPS, tol=_TOLERANCE)
        .fit(features_df)
        .clusterCenters()
    )
    centres = refine_centres(
        profiles, [centre.tolist() for centre in initial_centres], k
    )
    return profiles.withColumn("cluster_no", _nearest_centre(centres)["cluster_no"])


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the symbol count and mean profile of each cluster."""
    means = (avg(level).alias(level) for level in LEVELS)
    return clustered.groupBy("cluster_no").agg(count("*").alias("symbol_count"), *means)


def refine_centres(profiles: DataFrame, centres: Centres, num_clusters: int) -> Centres:
    """Run k-means iterations until ``num_clusters`` centres converge, and return them sorted by fee.

    Extreme outliers can leave the initialization with too few centres. A missing or empty cluster is reseeded with
    the profile farthest from its assigned centre. Requires at least ``num_clusters`` distinct profiles.
    """
    for _ in range(_MAX_STEPS):
        centres = sorted(centres, key=_FEE_SORT_KEY)
        cluster_stats = (
            profiles.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.cluster_no")
            .agg(
                array(*map(avg, LEVELS)).alias("mean"),
                F.max(array("nearest.distance", *LEVELS)).alias("farthest"),
            )
            .collect()
        )
        means = [row.mean for row in sorted(cluster_stats)]
        if len(means) < num_clusters:
            means.append(max(row.farthest for row in cluster_stats)[1:])
        elif np.allclose(means, centres, rtol=_TOLERANCE, atol=_TOLERANCE):
            return centres
        centres = means
    raise ArithmeticError(f"the borrow regimes did not settle in {_MAX_STEPS} steps")


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the profile's ``distance`` from its nearest centre and that centre's ``cluster_no``."""

    def build_candidate(cluster_no: int, centre: Sequence[float]) -> Column:
        utilization, fee, cover = (
            col(level) - value for level, value in zip(LEVELS, centre)
        )
        return struct(
            hypot(hypot(utilization, fee), cover).alias("distance"),
            lit(cluster_no).alias("cluster_no"),
        )

    return array_min(
        array(
            *(build_candidate(i, centre) for i, centre in enumerate(centres, start=1))
        )
    )
