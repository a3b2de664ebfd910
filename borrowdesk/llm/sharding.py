"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard. Groups of equal size are interchangeable, so the
min-heap scheduler only needs a histogram of group sizes, and Spark then applies the resulting quotas. Shard loads are
identical to those from scheduling one group at a time. Integer sizes that sum to T have fewer than sqrt(2 T) + 1
distinct values, which bounds the histogram. The scheduler emits a few quotas per size and shard, so use at most a few
hundred shards; each can contain any number of files.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from borrowdesk.llm.columns import pack_columns, unpack_columns
from borrowdesk.operators.numbering import number_rows
from borrowdesk.operators.skew import broadcast_or_salted_join
from borrowdesk.sources.scratch import scratch_table


def assign_shards(
    df: DataFrame, num_shards: int, group: Column, size: Column, order: Column
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's gapless position within its shard. Both are zero-based.

    Rows with the same ``group`` key (including null) share a shard and get consecutive slots, sorted by ``order``.
    Shard sizes differ by at most the size of the largest group. ``size`` is an integer; null or negative values count
    as 0. Ties are broken by hash for equal-sized groups and by shard id for equally loaded shards. All rows are
    preserved, and duplicates get distinct slots. The input is materialised and sorted, so pass only required columns.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    group_hash = xxhash64(group, group.isNull())
    members = scratch_table(
        pack_columns(
            df, group=group_hash, size=greatest(size.cast("long"), lit(0)), rank=order
        )
    )
    groups = number_rows(
        members.groupBy("group").agg(F.sum("size").alias("size")),
        ["group"],
        "nth",
        by=["size"],
    )

    with_quotas = broadcast_or_salted_join(
        groups, _compute_shard_quotas(groups, num_shards), ["size"], ["group"], "inner"
    )
    group_shards = scratch_table(
        with_quotas.filter("nth > after AND nth <= upto").select("group", "shard")
    )
    assigned = broadcast_or_salted_join(
        members, group_shards, ["group"], ["rank"], "inner"
    )
    numbered = number_rows(assigned, ["group", "rank"], "slot", by=["shard"])
    return unpack_columns(numbered.withColumn("slot", col("slot") - 1), "shard", "slot")


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write one ``shard=N`` partition per shard to a new directory. Reading files in name order gives slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def allocate_groups(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Iterator[tuple[int, int]]:
    """Allocate ``num_groups`` equal-sized groups across a min-heap of (load, shard), yielding (shard, group count).

    Shards within one group of the minimum load are filled round-robin until they reach the next shard's load. Full
    rounds are allocated in batches, so the cost does not depend on ``num_groups``.
    """
    while num_groups:
        batch = [heapq.heappop(heap)]
        upper_bound = (batch[0][0] + size, batch[0][1])
        while heap and len(batch) < num_groups and heap[0] < upper_bound:
            batch.append(heapq.heappop(heap))
        num_rounds = num_groups // len(batch)
        if heap and size:
            num_rounds = min(num_rounds, max((heap[0][0] - batch[-1][0]) // size, 1))
        for load, shard in batch:
            heapq.heappush(heap, (load + num_rounds * size, shard))
            yield shard, num_rounds
        num_groups -= num_rounds * len(batch)


def _compute_shard_quotas(groups: DataFrame, num_shards: int) -> DataFrame:
    """Materialise the quota table: for each ``size``, groups numbered in (``after``, ``upto``] go to ``shard``."""
    histogram = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    heap = [(0, shard) for shard in range(num_shards)]

    def generate_quotas() -> Iterator[tuple[int, int, int, int]]:
        for size, count in zip(
            histogram["size"].to_numpy(), histogram["count"].to_numpy()
        ):
            offset = 0
            for shard, quota in allocate_groups(heap, int(size), int(count)):
                yield size, offset, offset + quota, shard
                offset += quota

    plan = np.fromiter(
        generate_quotas(),
        [
            ("size", np.int64),
            ("after", np.int64),
            ("upto", np.int64),
            ("shard", np.int32),
        ],
    )
    return scratch_table(
        groups.sparkSession.createDataFrame(
            pa.table({name: plan[name] for name in plan.dtype.names})
        )
    )
