"""Detect benchmark passages in training documents, using spaced seeds to tolerate a few word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Document seeds are joined with
benchmark item seeds, and the words around each hit are aligned and compared. A fixed-size Bloom filter drops nearly
all seeds before the join, so only short excerpts of the corpus are shuffled.
"""

from borrowdesk.llm.decontamination.overlaps import (
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from borrowdesk.llm.decontamination.seeds import OverlapRule

__all__ = ["OverlapRule", "drop_contaminated", "find_overlaps", "flag_contamination"]
