"""Group and deduplicate near-duplicate documents.

1. Identical texts are deduplicated into one *node* before anything else is shuffled.
2. The forest generates candidate pairs. Each node's closest candidate is verified, which connects most groups.
3. The remaining candidates that would merge two components are verified, along with the pairs from the exact
   similarity join over crowded nodes.

Two near duplicates share a head in at least ``sure_collisions`` trees. Either the pair is seen in one of them, or both
nodes have that many hidden trees and count as crowded. The leaf size limit therefore never causes a missed match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    struct,
)

from borrowdesk.llm.batches import map_texts
from borrowdesk.llm.columns import pack_columns, text_key, unpack_columns
from borrowdesk.llm.near_duplicates import crowds
from borrowdesk.llm.near_duplicates.components import link_components
from borrowdesk.llm.near_duplicates.forest import Forest, neighbour_counts, signature
from borrowdesk.llm.near_duplicates.shingles import Similarity, has_words
from borrowdesk.llm.prefilter import probably_among
from borrowdesk.operators.ranking import first_per_key
from borrowdesk.operators.skew import (
    broadcast_or_salted_join,
    salted_join,
    with_group_aggregates,
)
from borrowdesk.sources.scratch import scratch_table


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: Forest = Forest(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's component, and ``kept`` is true if that is the row's own id. Texts
    that are null or have no words are singletons. Rows are grouped by text, so duplicate rows produce duplicate
    results. Null ids sort last, and other columns are ignored.
    """
    docs = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    doc_keys = scratch_table(docs.select("doc_id", text_key("text").alias("text_key")))
    labelled = broadcast_or_salted_join(
        doc_keys,
        _texts_with_representatives(docs, similarity, forest),
        ["text_key"],
        ["doc_id"],
    )
    groups = labelled.selectExpr(
        "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, leader_id) AS component_id"
    )
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: Forest = Forest(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns.

    Duplicate rows are reduced to one. Rows whose text is null or has no words belong to no group and are all kept.
    Only rows that a Bloom filter flags as possible group members are shuffled, at most one per text from each task.
    """
    doc_texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    texts = _texts_with_representatives(doc_texts, similarity, forest)
    packed = pack_columns(
        docs, doc_id=col(doc_id), text_key=text_key(text), has_words=has_words(text)
    )
    flagged = probably_among(packed, texts.filter("in_group"), "text_key", "suspect")
    # A Bloom filter false positive with words has a single row and is its own representative, so it is kept.
    deduplicated = first_per_key(
        flagged.filter("suspect AND has_words"), ["text_key"], asc_nulls_last("doc_id")
    )
    representatives = deduplicated.join(
        texts.filter("NOT leads").select("text_key"), "text_key", "left_anti"
    )
    return unpack_columns(flagged.filter("NOT (suspect AND has_words)")).unionByName(
        unpack_columns(representatives)
    )


def _texts_with_representatives(
    docs: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    """Materialise each distinct text's shingle count, its group's smallest id, and whether it represents the group."""
    nodes = _build_node_signatures(docs, similarity, forest)
    components = _find_components(docs, nodes, similarity, forest)
    members = broadcast_or_salted_join(
        nodes.select("node", "text_key", "doc_id"), components, ["node"], how="inner"
    )
    min_doc = F.min(expr("struct(doc_id IS NULL AS unnamed, doc_id, text_key)")).alias(
        "leader"
    )
    representatives = with_group_aggregates(
        members, ["component"], [min_doc], ["node"]
    ).select("node", "leader")
    return scratch_table(
        nodes.join(representatives, "node", "left").selectExpr(
            "text_key",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS leader_id",
            "coalesce(leader.text_key, text_key) = text_key AS leads",
            "n_shingles > 0 AND (copies > 1 OR leader IS NOT NULL) AS in_group",
        )
    )


def _build_node_signatures(
    docs: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    hashed = docs.select(
        "doc_id",
        text_key("text").alias("text_key"),
        signature("text", similarity, forest).alias("s"),
    )
    distinct = hashed.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("s").alias("s"),
    )
    # Materialise the table so the generated node ids stay stable even if an executor is lost.
    nodes = distinct.select(
        monotonically_increasing_id().alias("node"),
        "text_key",
        "doc_id",
        "copies",
        "s.*",
    )
    return scratch_table(nodes)


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    candidates, crowded = _forest_candidates(
        nodes, forest.sure_collisions(similarity), forest
    )
    texts = _load_candidate_texts(docs, nodes, candidates, crowded)
    entries = scratch_table(crowds.prefix_entries(texts.filter("crowded"), similarity))

    closest_pairs = candidates.groupBy("b").agg(
        F.max(struct("closeness", "a"))["a"].alias("a")
    )
    initial_pairs = scratch_table(
        closest_pairs.unionByName(crowds.hub_pairs(entries)).distinct()
    )
    initial_components = scratch_table(
        link_components(scratch_table(_verify_pairs(initial_pairs, texts, similarity)))
    )

    def with_component(df: DataFrame, node_col: str, component_col: str) -> DataFrame:
        joined = broadcast_or_salted_join(
            df, initial_components.toDF(node_col, component_col), [node_col]
        )
        return joined.withColumn(component_col, coalesce(component_col, node_col))

    lsh_pairs = with_component(
        with_component(candidates.filter("seen > 0"), "a", "of_a"), "b", "of_b"
    )
    prefix_pairs = crowds.cross_component_pairs(
        with_component(entries, "node", "component")
    )
    cross_component = (
        lsh_pairs.filter("of_a != of_b").select("a", "b").unionByName(prefix_pairs)
    )
    unverified = scratch_table(
        cross_component.distinct().join(initial_pairs, ["a", "b"], "left_anti")
    )
    edges = scratch_table(
        _verify_pairs(unverified, texts, similarity).unionByName(
            initial_components.toDF("b", "a")
        )
    )
    return scratch_table(link_components(edges))


def _forest_candidates(
    nodes: DataFrame, min_collisions: int, forest: Forest
) -> tuple[DataFrame, DataFrame]:
    """Return the neighbour pairs that may collide in at least ``min_collisions`` trees, and the crowded nodes."""
    counts = scratch_table(neighbour_counts(nodes, forest))
    hidden_counts = counts.filter("a = b").select("a", "hidden")
    pairs = counts.filter("a < b").drop("hidden")
    for node_col in ("a", "b"):
        pairs = broadcast_or_salted_join(
            pairs, hidden_counts.toDF(node_col, f"hidden_{node_col}"), [node_col]
        )
    candidates = pairs.fillna(0).filter(
        f"seen + least(hidden_a, hidden_b) >= {min_collisions}"
    )
    crowded = hidden_counts.filter(f"hidden >= {min_collisions}").selectExpr(
        "a AS node"
    )
    return scratch_table(candidates.select("a", "b", "seen", "closeness")), crowded


def _load_candidate_texts(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame, crowded: DataFrame
) -> DataFrame:
    """Materialise ``node``, ``crowded`` and ``text`` for only the nodes that could have a near duplicate."""
    node_flags = candidates.selectExpr(
        "explode(array(a, b)) AS node", "false AS crowded"
    )
    node_flags = node_flags.unionByName(crowded.withColumn("crowded", lit(True)))
    candidate_nodes = nodes.join(
        node_flags.groupBy("node").agg(F.max("crowded").alias("crowded")), "node"
    )
    candidate_keys = scratch_table(
        candidate_nodes.select("node", "crowded", "text_key")
    )
    flagged = probably_among(
        docs.withColumn("text_key", text_key("text")),
        candidate_keys,
        "text_key",
        "suspect",
    )
    matched = first_per_key(flagged.filter("suspect"), ["text_key"], "text_key").join(
        candidate_keys, "text_key"
    )
    return scratch_table(matched.select("node", "crowded", "text"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter materialised, distinct pairs ``a``, ``b`` to those whose texts meet the similarity threshold."""
    endpoints = pairs.selectExpr("a", "b", "explode(array(a, b)) AS node")
    with_text = salted_join(
        endpoints, texts.select("node", "text"), ["node"], ["a", "b"], "inner"
    )
    text_pairs = with_text.groupBy("a", "b").agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    is_match = map_texts(
        lambda left, right: list(map(similarity.links, left, right)),
        "boolean",
        "one",
        "other",
    )
    return (
        text_pairs.select("a", "b", is_match.alias("linked"))
        .filter("linked")
        .drop("linked")
    )
