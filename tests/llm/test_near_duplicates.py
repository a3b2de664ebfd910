import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from borrowdesk.llm import definitions, queries
from borrowdesk.llm.near_duplicates import (
    Forest,
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from borrowdesk.llm.near_duplicates.components import link_components
from borrowdesk.llm.near_duplicates.crowds import cross_component_pairs, prefix_entries
from borrowdesk.llm.near_duplicates.forest import region_neighbours
from tests.llm.corpus import documents, replace_words, table, words


def brute_force_links(
    texts: list[list[str]], threshold_pct: int
) -> set[tuple[int, int]]:
    shingle_sets = [
        {tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1))} for text in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    }


def reference_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def hard_corpus() -> list[list[str]]:
    """Build dense clusters, a chain and isolated pairs, with many similarities just above and below the threshold."""
    rng = random.Random(1)
    original = words(150, "original")
    shared_prefix = words(100, "passage")
    chain_words = words(400, "chain")
    texts = [
        replace_words(original, rng.sample(range(150), rng.randint(1, 4)), n)
        for n in range(200)
    ]
    texts += [
        replace_words(text, [rng.randrange(150)], f"again {n}")
        for n, text in enumerate(texts[:40])
    ]
    texts += [
        shared_prefix + words(rng.randint(8, 40), f"tail {n}") for n in range(150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 7)]
    for n in range(40):
        full_text = words(104, f"pair {n}")
        texts += [full_text, full_text[: 83 + n % 2]]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark, many_tasks, hard_corpus):
    groups = sorted(
        near_duplicate_groups(documents(spark, map(" ".join, hard_corpus))).collect()
    )
    expected = reference_component_labels(
        len(hard_corpus), brute_force_links(hard_corpus, 80)
    )
    assert [row.component_id for row in groups] == expected
    assert [row.doc_id for row in groups if row.kept] == sorted(set(expected))


def test_prefix_filter_has_full_recall_and_skips_pairs_in_same_component(
    spark, hard_corpus
):
    nodes_df = documents(spark, map(" ".join, hard_corpus)).toDF("node", "text")
    entries_df = prefix_entries(nodes_df, Similarity(85))
    candidates_df = cross_component_pairs(
        entries_df.selectExpr("*", "node AS component")
    ).distinct()
    assert set(map(tuple, candidates_df.collect())) >= brute_force_links(
        hard_corpus, 85
    )
    assert cross_component_pairs(
        entries_df.selectExpr("*", "0L AS component")
    ).isEmpty()


def test_region_is_split_until_within_leaf_size():
    heads = np.array([0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 3])
    tails = np.array([0, 1, 2, 3, 1, 1, 1, 2, 2, 2, 0], np.int32) << 24
    neighbours = region_neighbours(heads, tails, np.arange(11), leaf_size=3).to_pylist()
    assert {(row["a"], row["b"]) for row in neighbours if row["seen"]} == {
        (1, 2),
        (1, 3),
        (2, 3),
    }
    assert {row["a"] for row in neighbours if row["hidden"]} == {
        0,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
    }
    deeper_pairs = {
        (row["a"], row["b"])
        for row in neighbours
        if not row["seen"] and not row["hidden"]
    }
    assert deeper_pairs == {(4, 5), (4, 6), (5, 6), (6, 7), (7, 8), (7, 9), (8, 9)}


LONG_DOCUMENT_WORDS = words(120_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, ""),
    (5, "Two Words"),
    (6, "two\twords\n"),
    (7, "two words more"),
    (8, "É a"),
    (9, "é a"),
    (10, "two\xa0words"),
    (11, "a b c d e f"),
    (11, "a b c d e f"),
    (None, "A b c d e f"),
    (None, "no id at all"),
    (12, "x " * 50),
    (13, "x x x x x"),
    (15, " ".join(LONG_DOCUMENT_WORDS)),
    (14, " ".join(LONG_DOCUMENT_WORDS[5000:])),
]


def test_groups_edge_case_rows(spark):
    df = table(spark, "doc_id long, text string", EDGE_CASE_ROWS).selectExpr(
        "*", "0 AS node", "0 AS component_id"
    )
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (9, 1, 9, True),
        (10, 1, 10, True),
        (11, 2, 11, True),
        (11, 2, 11, True),
        (None, 2, 11, False),
        (None, 1, None, True),
        (12, 1, 12, True),
        (13, 1, 12, False),
        (15, 119_996, 14, False),
        (14, 114_996, 14, True),
    ]
    assert sorted(map(tuple, near_duplicate_groups(df).collect()), key=str) == sorted(
        expected, key=str
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    df = table(spark, "doc_id long, text string", EDGE_CASE_ROWS).selectExpr(
        "*", "'k' AS key", "'r' AS row"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        11,
        12,
        14,
    ]


def test_prefilter_false_positives_do_not_affect_result(spark, many_tasks, monkeypatch):
    def match_all(df, keys_df, key_col, output_col):
        return df.selectExpr("*", f"true AS {output_col}")

    monkeypatch.setattr(
        "borrowdesk.llm.near_duplicates.groups.probably_among", match_all
    )
    other_rows = [(1, " \v"), (1, " \v"), (2, "other words")]
    duplicates = [(n // 2, "the same words") for n in range(6, 300)]
    df = table(spark, "doc_id long, text string", duplicates + other_rows).selectExpr(
        "*", "map(1, 2) AS tags"
    )
    assert sorted(row[:2] for row in drop_near_duplicates(df).collect()) == [
        *other_rows,
        (3, "the same words"),
    ]


def test_finds_connected_components_spanning_multiple_tasks(spark):
    edges = [(n, n + 1) for n in range(30) if n != 11]
    components_df = link_components(
        table(spark, "a long, b long", edges), links_per_task=16
    )
    assert sorted(components_df.collect()) == list(
        enumerate(reference_component_labels(31, edges))
    )


def test_rejects_forest_with_too_few_trees():
    assert Forest().sure_collisions(Similarity(85)) == 6
    with pytest.raises(ValueError, match="too few"):
        Forest(trees=4).sure_collisions(Similarity())


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(definitions.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(
        queries.near_duplicate_documents(spark, sample_dir).collect()
    ) == sorted(expected)
