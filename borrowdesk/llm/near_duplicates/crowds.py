"""Exact similarity join for crowded texts, whose regions overflowed in too many trees to guarantee LSH recall.

These are members of large near-duplicate groups and texts dominated by a widely shared passage. The join uses the
positional prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): with each
set ordered rarest shingle first, two near duplicates share a shingle in both prefixes. Only pairs that would merge two
components are generated, so a group that is already connected yields no pairs.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number, struct

from borrowdesk.llm.batches import map_texts
from borrowdesk.llm.near_duplicates.shingles import Similarity
from borrowdesk.operators.skew import salted_join, with_group_aggregates
from borrowdesk.sources.scratch import scratch_table


def prefix_entries(crowded_texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Index rows of ``node`` and ``text`` by each ``shingle`` that could be the first shared with a near duplicate.

    ``size`` is the size of the node's shingle set. ``reach`` is the size of the largest set it could match, assuming
    none of its rarer shingles is shared.
    """

    def hash_shingles(texts: list[str]) -> list[np.ndarray]:
        return [similarity.shingle_hashes(text).view(np.int64) for text in texts]

    shingle_sets = crowded_texts.select(
        "node", map_texts(hash_shingles, "array<long>", "text").alias("shingles")
    )
    postings = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared = with_group_aggregates(
        postings, ["shingle"], [count("*").alias("texts")], ["node"], having="texts > 1"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("texts"), "shingle")
    percent = similarity.percent
    return (
        shared.withColumn(
            "most_shared", row_number().over(frequency_window).cast("long")
        )
        .filter(f"100 * most_shared >= {percent} * size")
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"({100 + percent} * most_shared) div {percent} - size AS reach",
        )
    )


def hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair each node with its most representative candidate, returning at most one pair ``a``, ``b`` per node.

    Independently edited copies are often similar to their original but not to each other.
    """
    hub_agg = F.max(expr("struct(reach - size AS slack, node, size, reach)")).alias(
        "hub"
    )
    with_hub = with_group_aggregates(entries, ["shingle"], [hub_agg], ["node"])
    candidates = with_hub.filter(
        "node != hub.node AND size <= hub.reach AND hub.size <= reach"
    )
    best_hubs = candidates.groupBy("node").agg(F.max("hub")["node"].alias("hub"))
    return best_hubs.selectExpr("least(node, hub) AS a", "greatest(node, hub) AS b")


def cross_component_pairs(entries: DataFrame) -> DataFrame:
    """Return all candidate pairs ``a``, ``b`` that span two components, given entries with a ``component`` column.

    The result can contain duplicates. In each pair, at least one node is outside the most frequent component for the
    first shared shingle. Only those nodes are joined to the shingle's other nodes, which are salted across all tasks.
    """
    component_stats = entries.groupBy("shingle", "component").agg(
        count("*").alias("nodes"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.max(struct("nodes", "component"))["component"].alias("commonest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
    )
    multi_component = salted_join(
        entries, shingle_stats.filter("components > 1"), ["shingle"], ["node"], "inner"
    )
    eligible_entries = scratch_table(
        multi_component.filter("least_size <= reach AND size <= greatest_reach")
    )
    minority_entries = eligible_entries.filter("component != commonest").select(
        "shingle", struct("node", "component", "size", "reach").alias("other")
    )
    return (
        salted_join(eligible_entries, minority_entries, ["shingle"], ["node"], "inner")
        .filter(
            "component != other.component AND size <= other.reach AND other.size <= reach"
        )
        .selectExpr("least(node, other.node) AS a", "greatest(node, other.node) AS b")
    )
