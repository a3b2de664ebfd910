import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from borrowdesk.llm import queries
from borrowdesk.llm.sharding import assign_shards, allocate_groups, write_shards
from tests.llm.corpus import table

ROWS = "id long, group string, size long, shard string"


def reference_shard_loads(sizes, initial_loads: list[int]) -> list[int]:
    heap = sorted((load, shard) for shard, load in enumerate(initial_loads))
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


def assert_scheduled(rows, num_shards: int, group_key) -> None:
    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    rows_by_shard = [[] for _ in range(num_shards)]
    for row in rows:
        group_sizes[group_key(row)] += max(row.size or 0, 0)
        shards_by_group[group_key(row)].add(row.shard)
        rows_by_shard[row.shard].append(row)
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_group.values())
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    loads = [
        sum(max(row.size or 0, 0) for row in shard_rows) for shard_rows in rows_by_shard
    ]
    assert loads == reference_shard_loads(group_sizes.values(), [0] * num_shards)


def run_assign_shards(spark, rows, num_shards: int):
    return assign_shards(
        table(spark, ROWS, rows), num_shards, col("group"), col("size"), col("id")
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=6),
    st.integers(0, 9),
    st.integers(0, 80),
)
def test_batch_allocation_matches_sequential_allocation(
    initial_loads, group_size, num_groups
):
    heap = sorted((load, shard) for shard, load in enumerate(initial_loads))
    assert (
        sum(
            num_assigned
            for _, num_assigned in allocate_groups(heap, group_size, num_groups)
        )
        == num_groups
    )
    final_loads = [load for load, _ in sorted(heap, key=lambda entry: entry[1])]
    assert final_loads == reference_shard_loads(
        [group_size] * num_groups, initial_loads
    )


def test_handles_skewed_group_ties_nulls_and_duplicates(spark, many_tasks, tmp_path):
    rng = random.Random(4)
    rows = [
        (n, "hot" if n % 3 == 0 else str(rng.randrange(500)), rng.randint(1, 6), "old")
        for n in range(900)
    ]
    rows += [
        (None, None, 5, None),
        (1, None, None, None),
        (2, "", -4, None),
        rows[1],
        rows[1],
    ]
    result = run_assign_shards(spark, rows, 5)
    assert result.columns == ["id", "group", "size", "shard", "slot"]
    assigned_rows = result.collect()
    assert Counter(row[:3] for row in assigned_rows) == Counter(row[:3] for row in rows)
    assert_scheduled(assigned_rows, 5, lambda row: row.group)

    write_shards(result, str(tmp_path / "shards"))
    for shard in range(5):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row.shard == shard for row in assigned_rows)))


def test_empty_input_returns_no_rows(spark):
    assert run_assign_shards(spark, [], 3).collect() == []


def test_query_assigns_sample_documents_to_balanced_shards(spark, sample_dir):
    input_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in input_rows}
    rows = queries.document_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()
    )
    assert_scheduled(rows, 8, lambda row: texts[row.doc_id])
