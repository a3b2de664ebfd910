"""Word shingling and the Jaccard similarity threshold that defines near duplicates."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from borrowdesk.llm.hashing import window_hashes, word_hashes


@dataclass(frozen=True)
class Similarity:
    """Two texts are near duplicates when the Jaccard similarity of their shingle sets is at least ``percent`` / 100.

    Texts are split on ASCII whitespace, and only A-Z are lower-cased. A shingle is ``shingle_words`` consecutive
    words. A shorter text forms a single shingle, and a text without words has no shingles and never matches.
    """

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100 and shingle_words at least 1"
            )

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the distinct 64-bit hashes of the text's shingles."""
        hashed_words = word_hashes(_words(text))
        if not len(hashed_words):
            return hashed_words
        hashes = np.sort(
            window_hashes(
                hashed_words, range(min(self.shingle_words, len(hashed_words)))
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def links(self, left: str, right: str) -> bool:
        """Return whether two texts are near duplicates, comparing actual shingles rather than their hashes."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        overlap = len(left_shingles & right_shingles)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left_shingles) + len(right_shingles) - overlap
        )

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = _words(text)
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def has_words(text_col: str) -> Column:
    return coalesce(col(text_col).rlike(r"[^\x20\x09-\x0D]"), lit(False))


def _words(text: str) -> list[bytes]:
    # Encode first: ``lower`` and ``split`` are ASCII-only on bytes but Unicode-aware on strings.
    return text.encode().lower().split()
