"""The LSH forest of Bawa, Condie and Ganesan (2005), implemented by sorting labels.

Each tree labels a text with a sequence of MinHash values. Sorting the labels puts the leaves in order, so texts with
the longest common prefix are adjacent and each subtree is a contiguous range of rows, called a region. A text's region
starts at the minimum prefix depth and is split until it holds at most ``leaf_size`` texts. This bounds the number of
candidates per text, regardless of how many similar texts exist.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from borrowdesk.llm.batches import map_texts
from borrowdesk.llm.hashing import word_hashes
from borrowdesk.llm.near_duplicates.shingles import Similarity

# A label has a ``head`` (a hash of the values up to the minimum depth) and a ``tail`` (one byte per deeper level).
_TAIL_LEVELS = 4
_MIN_COLLISION_PROBABILITY = 0.4
_MAX_HEAD_DEPTH = 8
_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters. ``miss_rate`` bounds the false negative rate for a pair exactly at the threshold."""

    trees: int = 48
    leaf_size: int = 8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.trees < 1 or self.leaf_size < 2 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "a forest needs a tree, leaves of at least 2 and a miss_rate between 0 and 1"
            )

    def sure_collisions(self, similarity: Similarity) -> int:
        """Return a lower bound on the number of trees in which two near duplicates share a head.

        The bound fails with probability at most ``miss_rate``.
        """
        prob = (similarity.percent / 100) ** min_prefix_depth(similarity)
        pmf = (
            math.comb(self.trees, n) * prob**n * (1 - prob) ** (self.trees - n)
            for n in range(self.trees)
        )
        min_collisions = sum(cdf <= self.miss_rate for cdf in accumulate(pmf))
        if not min_collisions:
            raise ValueError(
                f"{self.trees} trees are too few for a miss_rate of {self.miss_rate} at this similarity"
            )
        return min_collisions


def min_prefix_depth(similarity: Similarity) -> int:
    """Return the deepest level at which a pair at the threshold still has a collision probability of at least 0.4."""
    depths = range(1, _MAX_HEAD_DEPTH + 1)
    return max(
        (
            d
            for d in depths
            if (similarity.percent / 100) ** d >= _MIN_COLLISION_PROBABILITY
        ),
        default=1,
    )


def signature(text_col: str, similarity: Similarity, forest: Forest) -> Column:
    """Return the MinHash signature as a struct of ``n_shingles`` and the per-tree ``heads`` and ``tails``."""
    depth = min_prefix_depth(similarity)
    num_trees = forest.trees
    multipliers = word_hashes(
        [b"%d" % n for n in range(num_trees * (depth + _TAIL_LEVELS))]
    ) | np.uint64(1)
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    permutations = multipliers.astype(np.uint32)
    head_weights = multipliers.reshape(num_trees, -1)[:, :depth]

    def compute_signature(text: str) -> tuple[int, np.ndarray, np.ndarray]:
        shingles = similarity.shingle_hashes(text).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = np.multiply.outer(
                shingles[start : start + _SHINGLES_PER_STEP], permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        values = min_hashes.reshape(num_trees, -1) >> np.uint32(1)
        heads = (values[:, :depth] * head_weights).sum(axis=1)
        tails = values[:, depth:].astype(np.uint8).view(np.int32)
        return len(shingles), heads.view(np.int64), tails.ravel()

    return_type = "struct<n_shingles: long, heads: array<long>, tails: array<int>>"
    return map_texts(
        lambda texts: [compute_signature(text) for text in texts], return_type, text_col
    )


def neighbour_counts(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Sort each tree's labels and count how often each pair of nodes ``a`` < ``b`` are neighbours.

    ``seen`` is the number of trees in which they share a complete, unsplit region, and ``closeness`` sums their common
    prefix lengths. In a row with ``a`` = ``b``, ``hidden`` counts the trees in which the node may share its head with a
    non-candidate, because its region was split or touched a batch boundary.
    Range partitioning divides large regions evenly across tasks to avoid skew.
    """
    labels = signatures.filter("n_shingles > 0").select(
        "node", inline(arrays_zip("heads", "tails"))
    )
    sort_cols = ("heads", "tails", "node")
    leaves = labels.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    leaf_size = forest.leaf_size

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield region_neighbours(
                *(batch[column].to_numpy() for column in sort_cols), leaf_size
            )

    pairs = leaves.mapInArrow(
        find_neighbours, "a long, b long, seen long, hidden long, closeness long"
    )
    return pairs.groupBy("a", "b").agg(
        *(F.sum(column).alias(column) for column in ("seen", "hidden", "closeness"))
    )


def region_neighbours(
    heads: np.ndarray, tails: np.ndarray, nodes: np.ndarray, leaf_size: int
) -> pa.RecordBatch:
    """Return the rows that ``neighbour_counts`` aggregates for one batch of sorted labels."""

    def common_prefix_lengths(gap: int) -> np.ndarray:
        """Count the tail levels each row shares with the row ``gap`` positions ahead, or -1 if the heads differ."""
        diff_bits = (tails[gap:] ^ tails[:-gap]).view(np.uint32)
        levels = sum(diff_bits < 256**level for level in range(_TAIL_LEVELS))
        return np.where(heads[gap:] == heads[:-gap], levels, -1)

    # A row's region is one level deeper than the longest prefix it shares with ``leaf_size`` other rows.
    overflow_depths = common_prefix_lengths(leaf_size)
    depths = np.zeros(len(nodes), np.int64)
    for offset in range(leaf_size + 1):
        depth_slice = depths[offset : offset + len(overflow_depths)]
        np.maximum(depth_slice, overflow_depths + 1, out=depth_slice)
    is_hidden = (depths > 0) | (heads == heads[0]) | (heads == heads[-1])

    hidden_indices = np.flatnonzero(is_hidden)
    parts = [(hidden_indices, hidden_indices, np.zeros_like(hidden_indices))]
    for gap in range(1, leaf_size):
        prefix_lengths = common_prefix_lengths(gap)
        # The next row is the longest-prefix neighbour, so it is a candidate even if it is outside the region.
        left = np.flatnonzero(prefix_lengths >= (0 if gap == 1 else depths[:-gap]))
        parts.append((left, left + gap, prefix_lengths[left] + 1))
    left, right, closeness = map(np.concatenate, zip(*parts))
    return pa.record_batch(
        {
            "a": np.minimum(nodes[left], nodes[right]),
            "b": np.maximum(nodes[left], nodes[right]),
            "seen": (~is_hidden[left]).astype(np.int64),
            "hidden": (left == right).astype(np.int64),
            "closeness": closeness,
        }
    )
