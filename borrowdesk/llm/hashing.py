"""64-bit hashes of words and word windows, deterministic across processes."""

from collections.abc import Sequence

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def span_hashes(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each code point span, using prefix sums to avoid looping over the spans."""
    powers = np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers, out=prefix_sums[1:])
    # The multiplier is odd, so it has an inverse modulo 2 ** 64. Use it to normalize every span to position 0.
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(int(_HASH_MULTIPLIER), -len(code_points), 2**64)
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash each full sliding window by combining the word hashes at ``offsets``, which must be ascending."""
    windows = np.zeros(max(len(hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        windows += hashes[offset : offset + len(windows)]
        windows *= _HASH_MULTIPLIER + np.uint64(2 * offset)
        windows ^= windows >> np.uint64(29)
    return windows
