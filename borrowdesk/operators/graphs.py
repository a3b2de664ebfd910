"""Connected components and successor chain resolution in a logarithmic number of iterations.

Each iteration is written to shared storage to truncate the lineage and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from borrowdesk.operators.skew import salted_join, with_group_aggregates
from borrowdesk.sources.scratch import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Self-loops are ignored.
    """
    oriented = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    parent_edges = scratch_table(oriented.filter("node != parent").distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = scratch_table(
            _small_star(scratch_table(_large_star(parent_edges)))
        )
    roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _with_min_parent(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], [F.min("parent").alias("least_parent")], spread_by=["parent"]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("parent AS node", "node AS parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_parent(_symmetrize_edges(edges)).filter(
        "parent > node"
    )
    return larger_neighbours.selectExpr(
        "parent AS node", "least(node, least_parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked = _with_min_parent(edges).selectExpr(
        "if(parent = least_parent, node, parent) AS node", "least_parent AS parent"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("min(parent) < node AND count(*) > 1 AS unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node, given a two-column table of unique nodes and their successors.

    Returns ``node``, ``final`` and ``hops``; the last two are null if the chain enters a cycle. Pointer jumping
    doubles the distance covered in each iteration. Chain lengths are contiguous, so once an iteration resolves
    no new chain, only cyclic chains remain.
    """
    initial_chains = successors.toDF("node", "final").selectExpr(
        "*", "1L AS hops", "false AS ended"
    )
    chains = scratch_table(initial_chains)
    unresolved_count = chains.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_chains = chains.toDF("final", "next_final", "next_hops", "next_ended")
        extended = salted_join(
            chains.filter("NOT ended"), next_chains, ["final"], spread_by=["node"]
        ).selectExpr(
            "node",
            "coalesce(next_final, final) AS final",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        chains = scratch_table(chains.filter("ended").unionByName(extended))
        unresolved_count, previous_count = (
            chains.filter("NOT ended").count(),
            unresolved_count,
        )
    return chains.selectExpr(
        "node", "if(ended, final, NULL) AS final", "if(ended, hops, NULL) AS hops"
    )
