import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from borrowdesk.llm import queries
from borrowdesk.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.corpus import documents, replace_words, table, words

ITEM = words(40, "item")
BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_overlaps(text: list[str], item: list[str]) -> bool:
    windows = (
        (text[i : i + 13], item[j : j + 13])
        for i in range(len(text) - 12)
        for j in range(len(item) - 12)
    )
    return any(
        sum(map(str.__eq__, text_window, item_window)) >= 11
        for text_window, item_window in windows
    )


def test_contamination_flags_match_brute_force(spark, many_tasks):
    rng = random.Random(2)
    passages = [
        replace_words(ITEM[9:22], indices, 0)
        for count in (2, 3)
        for indices in combinations(range(13), count)
    ]
    passages += [
        replace_words(ITEM, rng.sample(range(40), 14), 0)[rng.randrange(20) :]
        for _ in range(60)
    ]
    texts = [
        words(n % 3, n) + passage + words(n % 2, -n)
        for n, passage in enumerate(passages)
    ]
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(7, " ".join(ITEM))])
    flags = sorted(
        flag_contamination(
            documents(spark, map(" ".join, texts)), benchmark_df
        ).collect()
    )
    assert [row.contaminated for row in flags] == [
        brute_force_overlaps(text, ITEM) for text in texts
    ]


def test_spans_use_code_point_offsets_and_are_unaffected_by_saturated_filter(spark):
    passage = ", ".join(replace_words(ITEM, [10, 30], 0)).upper()
    text = f"İ🙂 says: {passage}! And again, much later on: {' '.join(ITEM[:13])}"
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(7, " ".join(ITEM))] * 2)
    overlaps = sorted(
        find_overlaps(
            documents(spark, [text]), benchmark_df, OverlapRule(filter_bits=6)
        ).collect()
    )
    assert [
        (row.item_id, text[row.start : row.end], row.words, row.substituted)
        for row in overlaps
    ] == [
        (7, passage, 40, 2),
        (7, " ".join(ITEM[:13]), 13, 0),
    ]


def test_drop_contaminated_handles_edge_cases_in_documents_and_benchmark(spark):
    short, item = words(9, "short"), " ".join(ITEM)
    items = [
        (None, item),
        (1, " ".join(short)),
        (2, "too few words to tell us anything"),
        (3, None),
        (4, "la " * 20),
    ]
    rows = [
        (1, None, "stays"),
        (2, "", "stays"),
        (3, "clean", "stays"),
        (3, "clean", "stays"),
        (None, "clean", "stays"),
        (4, "too few words to tell us anything", "stays"),
        (5, " ".join(replace_words(short, [8], 0)), "stays"),
        (3, item, "goes"),
        (None, item, "goes"),
        (6, " ".join(short), "goes"),
        (7, "la " * 2000, "goes"),
        (8, "filler text " * 100_000 + item, "goes"),
    ]
    clean_df = drop_contaminated(
        table(spark, "doc_id long, text string, key string", rows),
        table(spark, BENCHMARK_SCHEMA, items),
    )
    assert sorted(map(tuple, clean_df.collect()), key=str) == sorted(
        (row for row in rows if row[2] == "stays"), key=str
    )


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contamination(
        documents(spark, [" ".join(ITEM)]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert flags_df.collect() == [(0, False, 0, 0, 0, None)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))


def test_query_flags_all_sample_documents_containing_a_full_item(spark, sample_dir):
    def read_normalised_texts(table_name: str) -> list[tuple[int, str]]:
        rows = pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
        return [
            (row.get("doc_id"), " ".join(re.findall(r"\w+", row["text"].lower())))
            for row in rows
        ]

    items = [text for _, text in read_normalised_texts("benchmark")]
    leaked_ids = {
        doc_id
        for doc_id, text in read_normalised_texts("documents")
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        leaked_ids
        and leaked_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(leaked_ids)
    )


def test_finds_span_of_each_item_when_document_contains_entire_benchmark(spark):
    items = [" ".join(words(15, seed)) for seed in range(300)]
    text = " 🙂 ".join(items)
    overlaps = find_overlaps(
        documents(spark, [text]), table(spark, BENCHMARK_SCHEMA, enumerate(items))
    ).collect()
    assert sorted((row.item_id, text[row.start : row.end]) for row in overlaps) == list(
        enumerate(items)
    )


def test_overlaps_do_not_cross_document_boundaries(spark):
    fragments_df = documents(
        spark, [" ".join(ITEM[:12]), "", " ".join(ITEM[12:24])]
    ).coalesce(1)
    assert (
        find_overlaps(
            fragments_df, table(spark, BENCHMARK_SCHEMA, [(7, " ".join(ITEM))])
        ).collect()
        == []
    )
