"""Tests comparing distributed operators, run across many partitions, with brute-force results."""

import math
import random
from bisect import bisect_right
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from borrowdesk.operators.correlation import find_correlated_pairs
from borrowdesk.operators.fixed_effects import fit_date_effects
from borrowdesk.operators.graphs import connected_components, resolve_chains
from borrowdesk.operators.neighbours import nearest_neighbours
from borrowdesk.operators.numbering import (
    interpolated_quantile,
    number_rows,
    running_total,
    with_cumulative_counts,
)
from borrowdesk.operators.reshape import broadcast_cross_join
from borrowdesk.operators.skew import with_group_aggregates
from borrowdesk.sources.scratch import checkpoint
from tests.tables import day, values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def frame(spark):
    return lambda rows, schema: checkpoint(spark.createDataFrame(rows, schema))


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "id % 10 > 0 AS large")
    numbered_pdf = number_rows(df, [desc("id")], "place", by=["large"]).toPandas()
    assert (
        numbered_pdf["place"]
        == numbered_pdf.groupby("large")["id"].rank(ascending=False)
    ).all()


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 100, -1) AS key", "id % 7 - 2 AS amount"
    )
    actual = (
        running_total(df, col("amount"), ["id"], "total", by=["key"])
        .toPandas()
        .sort_values("id")
    )
    assert (actual["total"] == actual.groupby("key")["amount"].cumsum()).all() and len(
        actual
    ) == 3000


def test_broadcast_cross_join_raises_over_limit_instead_of_truncating(spark):
    df = spark.range(2)
    choices = spark.range(3).toDF("choice")
    assert len(broadcast_cross_join(df, choices, most_choices=3).collect()) == 6
    with pytest.raises(Py4JJavaError, match="over 2 choices"):
        broadcast_cross_join(df, choices, most_choices=2).collect()


def test_cumulative_counts_with_many_ties(frame):
    rng = random.Random(1)
    tied_values = [15.0] * 6 + [None, math.inf, math.inf, -math.inf, 0.0, -0.0]
    rows = [
        (i, i % 3 > 0, rng.choice(tied_values) if i % 2 else rng.gauss(10, 20))
        for i in range(2000)
    ]
    ranked_rows = with_cumulative_counts(
        frame(rows, "id int, large boolean, x double"), ["x"], ["large"]
    ).collect()
    sorted_values = {
        group: sorted(x for _, large, x in rows if large == group and x is not None)
        for group in (False, True)
    }
    assert len(ranked_rows) == len(rows)
    for row in ranked_rows:
        expected = (
            (None, None)
            if row.x is None
            else (
                bisect_right(sorted_values[row.large], row.x),
                len(sorted_values[row.large]),
            )
        )
        assert (row.x_upto, row.x_total) == expected


def test_weighted_quantiles_are_exact(frame):
    rows = [(0, float(x * x), 1 + x % 4) for x in range(40)]
    ranked_df = with_cumulative_counts(
        frame(rows, "one int, x double, copies long"), ["x"], ["one"], weight="copies"
    )
    probabilities = [0, 0.33, 0.5, 0.9, 1]
    expected = np.quantile(
        [x for _, x, weight in rows for _ in range(weight)], probabilities
    )
    actual = ranked_df.agg(
        *(interpolated_quantile("x", prob) for prob in probabilities)
    ).first()
    assert list(actual) == pytest.approx(expected)


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    aggregated_df = with_group_aggregates(
        df, ["key"], [count("*").alias("size")], spread_by=["id"]
    )
    actual = aggregated_df.withColumn("task", spark_partition_id()).toPandas()
    assert actual["size"].value_counts().to_dict() == {1000: 1000, 1: 1000}
    assert actual.query("key == -1")["task"].nunique() > 1


def test_connected_components_of_chain_star_and_cycle(frame):
    rng = random.Random(2)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 150)]
    chain = nodes[:60]
    star = nodes[60:140]
    cycle = nodes[140:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    rng.shuffle(edges)
    actual = connected_components(frame(edges + edges[:9], "one string, other string"))
    expected = sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )
    assert values(actual, "node", "component") == expected


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(frame):
    edges = [(node, node + 1) for node in range(70)] + [
        (100, 101),
        (101, 102),
        (102, 101),
        (200, 200),
    ]
    actual = values(
        resolve_chains(frame(edges, "node int, successor int")), "node", "final", "hops"
    )
    assert actual == [(node, 70, 70 - node) for node in range(70)] + [
        (n, None, None) for n in (100, 101, 102, 200)
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1024])
def test_correlated_pairs_match_brute_force(frame, block_size):
    rng = np.random.default_rng(3)
    readings = rng.normal(size=(4, 50))[np.arange(45) % 4] + rng.normal(size=(45, 50))
    readings[0] = 0.1
    readings[1] += 1e9
    # One series is constant and another is relatively tiny, but only where they overlap the other series.
    readings = np.hstack([readings, np.full((45, 60), np.nan)])
    readings[2], readings[3, 50:] = [0.3] * 50 + [7.7] * 60, 1e12
    readings[rng.random(readings.shape) < 0.2] = np.nan
    series = {
        f"s{number:02}": pd.Series(row).dropna() for number, row in enumerate(readings)
    }
    cohorts = {name: "large" if name < "s40" else "small" for name in series}

    expected = {}
    for a, b in combinations(series, 2):
        x, y = series[a].align(series[b], join="inner")
        if (
            cohorts[a] == cohorts[b]
            and len(x) >= 30
            and min(x.nunique(), y.nunique()) > 1
            and x.corr(y) >= 0.5
        ):
            expected[a, b, len(x)] = x.corr(y)

    rows = [
        (cohorts[name], name, row.index.tolist(), row.tolist())
        for name, row in series.items()
    ]
    series_df = frame(
        rows, "cohort string, name string, points array<int>, readings array<double>"
    )
    actual = find_correlated_pairs(series_df, 0.5, 30, block_size).collect()
    assert len(actual) == len(expected) > 20
    assert {
        (row.name_a, row.name_b, row.common_points): row.correlation for row in actual
    } == pytest.approx(expected)


def test_nearest_neighbours_has_high_recall_with_duplicates_and_outliers(frame):
    positions = np.random.default_rng(4).lognormal(size=(3000, 3)) - 0.5
    positions[:1000], positions[-3:] = [0.5, 0.5, 0.5], positions[-3:] * 1e15
    points = frame(
        [(str(i), row) for i, row in enumerate(positions.tolist())],
        "name string, position array<double>",
    )
    actual = (
        nearest_neighbours(points, 5, block_size=128)
        .toPandas()
        .sort_values(["name", "place"])
    )
    query_idx = actual["name"].astype(int)
    neighbour_idx = actual["neighbour"].astype(int)
    distances = np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in positions.T))
    assert actual["place"].tolist() == [1, 2, 3, 4, 5] * 3000
    assert (query_idx != neighbour_idx).all() and not actual.duplicated(
        ["name", "neighbour"]
    ).any()
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[query_idx, neighbour_idx]
    )
    assert (distances[query_idx, neighbour_idx] <= np.sort(distances)[query_idx, 5])[
        query_idx >= 1000
    ].mean() >= 0.95


@pytest.mark.parametrize("size", [1, 3])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(frame, size):
    points = frame(
        [(str(i), [float(i), 0.0]) for i in range(size)],
        "name string, position array<double>",
    )
    assert nearest_neighbours(points, 5).count() == size * (size - 1)


@pytest.mark.parametrize("dates_per_tile", [3, 100])
def test_date_effects_match_dense_regression(frame, dates_per_tile):
    rng = random.Random(5)
    # Each name overlaps only its neighbours, and the last two dates share no name with the rest.
    connected_rows = [
        (name, name % 4 + step, rng.gauss(name, 1))
        for name in range(12)
        for step in range(3)
    ]
    rows = [
        (name, day(offset), value)
        for name, offset, value in [*connected_rows, (99, 8, 1.0), (99, 9, 2.0)]
    ]
    design = [
        [name == n for n in range(12)] + [offset == d for d in range(1, 6)]
        for name, offset, _ in connected_rows
    ]
    coefficients = np.linalg.lstsq(
        np.array(design, dtype=float), [value for *_, value in connected_rows]
    )[0]
    actual = fit_date_effects(
        frame(rows, "name int, date date, value double"), dates_per_tile
    )
    assert [effect for _, effect in values(actual, "date", "effect")] == pytest.approx(
        [0, *coefficients[12:], None, None]
    )


def test_date_effects_job_count_is_independent_of_date_count(spark):
    def count_jobs(num_dates: int) -> int:
        df = spark.range(3 * num_dates).selectExpr(
            "id % 3 AS name", "date_from_unix_date(int(id div 3)) AS date"
        )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"effects of {num_dates} dates"
        )
        actual = fit_date_effects(
            df.withColumn("value", expr("name + unix_date(date) / 8"))
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert values(actual, "effect") == pytest.approx(np.arange(num_dates) / 8)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"effects of {num_dates} dates"
            )
        )

    assert count_jobs(30) == count_jobs(1500) == count_jobs(1501)
