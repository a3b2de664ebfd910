"""Byte-level BPE vocabulary in which each token's rank is also its ID."""

import base64
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Exclusive upper bound on ranks, which limits the broadcast vocabulary's size. Also the "no token" sentinel.
NO_RANK = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. The file is only needed on the driver."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def validate_ranks(ranks: Mapping[bytes, int]) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if (
        len(set(ranks.values())) < len(ranks)
        or min(ranks.values()) < 0
        or max(ranks.values()) >= NO_RANK
    ):
        raise ValueError(f"ranks must be distinct and between 0 and {NO_RANK - 1}")


class Vocabulary(NamedTuple):
    """Token ranks, plus lookup arrays for the IDs of single bytes and of mergeable token pairs."""

    ranks: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        validate_ranks(ranks)
        splits = (
            (token[:pos], token[pos:], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
        )
        merges = [
            (_pack_pair(ranks[a], ranks[b]), rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        pairs, merged_ids = np.array(
            [*sorted(merges), (_pack_pair(NO_RANK, NO_RANK), NO_RANK)]
        ).T.copy()
        return cls(
            dict(ranks),
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pairs,
            merged_ids,
        )

    def pair_ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = _pack_pair(left_ids, right_ids)
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged_ids[indices], NO_RANK
        )


def _pack_pair(left, right):
    return left << 32 | right
