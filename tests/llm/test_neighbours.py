import math

import numpy as np
import pyarrow.parquet as pq

from borrowdesk.llm import queries
from borrowdesk.llm.neighbours import nearest_neighbours
from tests.llm.corpus import get_executed_plan, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_stride: int, k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], vectors[ids % query_stride == 0]
    ):
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def test_matches_brute_force_across_blocks_with_varied_norms_duplicates_and_near_ties(
    spark, many_tasks
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(10_000, 6)) * rng.lognormal(0, 1, size=(10_000, 1))
    vectors[::3] = 30 * vectors[0]
    # These vectors differ by far less than one quantisation step.
    vectors[1:900:3] = 40 * vectors[1] + rng.normal(0, 1e-6, size=(300, 6))
    ids = rng.permutation(10_000) - 500
    df = table(spark, VECTORS_SCHEMA, zip(ids, vectors))
    result = nearest_neighbours(df.filter("vec_id % 20 = 0"), df, k=5)
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)
    assert "hashpartitioning(cell" not in get_executed_plan(result)
    assert sorted(result.collect()) == brute_force_neighbours(ids, vectors, 20, 5)


def test_error_bounds_hold_when_squared_values_underflow(spark):
    rng = np.random.default_rng(4)
    # These vectors differ by less than one quantisation step, so only the error bounds prevent pruning the top k.
    tiny_vectors = 1e-170 * (rng.normal(size=8) + rng.normal(0, 0.003, size=(500, 8)))
    query = rng.normal(size=8)
    result = nearest_neighbours(
        table(spark, VECTORS_SCHEMA, [(-1, query)]),
        table(spark, VECTORS_SCHEMA, enumerate(tiny_vectors)),
        k=5,
    )
    assert [row.vec_id for row in sorted(result.collect())] == np.argsort(
        -(tiny_vectors @ query)
    )[:5].tolist()


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [-2, 1]), (3, [3]), (4, [3, 0, 7])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, []), (7, [0, 0]), (8, [9, None])]
    invalid_rows += [(9, [9, math.nan]), (10, [math.inf, 1])]
    df = table(spark, VECTORS_SCHEMA, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS score"
    )
    neighbours = nearest_neighbours(
        df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), df
    ).collect()
    assert sorted(neighbours) == [(1, 1, 3, 3.0), (1, 2, 4, 3.0), (1, 3, 2, -2.0)]


def test_single_row_or_empty_input_returns_no_neighbours(spark):
    single_row_df = table(spark, VECTORS_SCHEMA, [(0, [1.0])])
    assert nearest_neighbours(single_row_df, single_row_df, k=1).collect() == []
    assert (
        nearest_neighbours(single_row_df.limit(0), single_row_df.limit(0)).collect()
        == []
    )


def test_query_has_full_recall_on_sample(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/embeddings.parquet")
    expected = brute_force_neighbours(
        sample["vec_id"].to_numpy(), np.array(sample["embedding"].to_pylist()), 20, 20
    )
    assert sorted(queries.nearest_embeddings(spark, sample_dir).collect()) == expected
