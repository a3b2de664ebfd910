"""Near-duplicate document detection using a MinHash LSH forest, with candidates verified on full shingle sets."""

from borrowdesk.llm.near_duplicates.forest import Forest
from borrowdesk.llm.near_duplicates.groups import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from borrowdesk.llm.near_duplicates.shingles import Similarity

__all__ = ["Forest", "Similarity", "drop_near_duplicates", "near_duplicate_groups"]
