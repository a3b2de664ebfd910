"""Apply BPE merges to pre-tokenized pieces of text.

The adjacent token pair whose concatenation has the lowest rank is merged (leftmost on a tie) until no ranked pair
remains. A segment tree over the byte positions holds that pair at its root, and each merge updates three leaves: the
two merged tokens and the preceding active token. A piece of n bytes costs O(n log n), even at megabyte sizes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

from borrowdesk.llm.bpe.vocabulary import NO_RANK, Vocabulary

# Below this batch size, NumPy's per-call overhead outweighs the gain from vectorization.
_MIN_VECTORIZED_PIECES = 16


def merge_pieces(
    pieces: Iterable[bytes], vocabulary: Vocabulary
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each piece with its token IDs packed as int32. Pieces already in the vocabulary skip merging."""
    ranks = vocabulary.ranks
    pieces_by_height = defaultdict(list)
    for piece in pieces:
        if piece in ranks:
            yield piece, np.int32(ranks[piece]).tobytes()
        else:
            pieces_by_height[_tree_height(len(piece))].append(piece)
    for batch in pieces_by_height.values():
        if len(batch) >= _MIN_VECTORIZED_PIECES:
            yield from zip(batch, merge_pieces_vectorized(batch, vocabulary))
        else:
            yield from (
                (piece, np.int32(merge_piece(piece, ranks)).tobytes())
                for piece in batch
            )


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token IDs of a non-empty piece."""
    size, get_rank = len(piece), ranks.get
    # Leaf ``size + i`` holds rank * size + i for the pair that starts at byte i, so the root is the leftmost minimum.
    no_pair = NO_RANK * size
    tree = [no_pair] * (2 * size)
    tree[size:-1] = [
        get_rank(piece[pos : pos + 2], NO_RANK) * size + pos for pos in range(size - 1)
    ]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    # Active tokens form a doubly linked list, indexed by starting byte offset.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    while tree[1] < no_pair:
        start = tree[1] % size
        right_start = next_pos[start]
        before = prev_pos[start]
        after = next_pos[right_start]
        next_pos[start], prev_pos[after] = after, start
        _set_leaf(tree, size + right_start, no_pair)
        next_rank = (
            get_rank(piece[start : next_pos[after]], NO_RANK)
            if after < size
            else NO_RANK
        )
        _set_leaf(tree, size + start, next_rank * size + start)
        if before >= 0:
            _set_leaf(
                tree,
                size + before,
                get_rank(piece[before:after], NO_RANK) * size + before,
            )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def merge_pieces_vectorized(
    pieces: Sequence[bytes], vocabulary: Vocabulary
) -> list[bytes]:
    """Vectorized ``merge_piece``: each array row holds one piece's tree, and each step applies one merge per row."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    size = 1 << _tree_height(int(lengths.max()))
    positions = np.arange(size)
    ids = np.full((len(pieces), size), NO_RANK)
    ids[(positions > 0) & (positions <= lengths[:, None])] = vocabulary.byte_ids[
        np.frombuffer(b"".join(pieces), "u1")
    ]
    trees = np.zeros((len(pieces), 2 * size), np.int64)
    trees[:, size:] = (
        vocabulary.pair_ranks(ids, np.roll(ids, -1, axis=1)) * size + positions
    )
    for node in range(size - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
    next_pos = np.tile(positions + 1, (len(pieces), 1))
    prev_pos = next_pos - 2

    while len(rows := np.flatnonzero(trees[:, 1] < NO_RANK * size)):
        merged_ids, start = np.divmod(trees[rows, 1], size)
        right_start = next_pos[rows, start]
        before = prev_pos[rows, start]
        after = next_pos[rows, right_start]
        next_pos[rows, start], prev_pos[rows, after] = after, start
        ids[rows, start], ids[rows, right_start] = merged_ids, NO_RANK
        next_ranks = vocabulary.pair_ranks(merged_ids, ids[rows, after])
        prev_ranks = vocabulary.pair_ranks(ids[rows, before], merged_ids)
        for position, rank in (
            (right_start, NO_RANK),
            (start, next_ranks),
            (before, prev_ranks),
        ):
            _set_leaves(trees, rows, size + position, rank * size + position)

    is_active = ids != NO_RANK
    packed_ids = ids[is_active].astype(np.int32).tobytes()
    return [
        packed_ids[start:stop]
        for start, stop in pairwise([0, *(4 * is_active.sum(axis=1).cumsum()).tolist()])
    ]


def _tree_height(length: int) -> int:
    """Return the height of a tree with one leaf per byte plus a sentinel leaf at each end."""
    return (length + 1).bit_length()


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def _set_leaves(
    trees: np.ndarray, rows: np.ndarray, nodes: np.ndarray, values: np.ndarray
) -> None:
    flat_trees = trees.ravel()
    row_starts = rows * trees.shape[1]
    while nodes[0]:
        flat_trees[row_starts + nodes] = values
        values = np.minimum(values, flat_trees[row_starts + (nodes ^ 1)])
        nodes = nodes >> 1
