"""Verify seed hits by comparing an excerpt with the candidate benchmark item word by word."""

import re

import numpy as np

from borrowdesk.llm.decontamination.seeds import OverlapRule, fold_case
from borrowdesk.llm.hashing import window_hashes

_WORD = re.compile(r"\w+")


def find_verified_spans(
    text: str, item_text: str, rule: OverlapRule
) -> list[tuple[int, int, int, int]]:
    """Compare words at every alignment with a seed hit, and merge the windows that satisfy ``rule`` into spans.

    Each span is (start, end, word count, substitution count), with start and end measured in code points.
    """
    word_matches = list(_WORD.finditer(fold_case(text)))
    item_words = _WORD.findall(fold_case(item_text))
    if len(item_words) < rule.least_item_words:
        return []
    window, max_subs = (
        (rule.window, rule.substitutions)
        if len(item_words) >= rule.window
        else (len(item_words), 0)
    )
    word_to_id = {word: word_id for word_id, word in enumerate(item_words, 1)}
    item = np.array([word_to_id[word] for word in item_words], np.uint64)
    doc = np.array([word_to_id.get(match[0], 0) for match in word_matches], np.uint64)

    covered = np.zeros(len(doc), bool)
    matched = np.zeros(len(doc), bool)
    kernel = np.ones(window, int)
    for shift in _candidate_alignments(doc, item, rule):
        start = max(shift, 0)
        stop = min(shift + len(item), len(doc))
        if stop - start >= window:
            is_equal = doc[start:stop] == item[start - shift : stop - shift]
            in_overlap = (
                np.convolve(
                    np.convolve(is_equal, kernel, "valid") >= window - max_subs, kernel
                )
                > 0
            )
            covered[start:stop] |= in_overlap
            matched[start:stop] |= in_overlap & is_equal

    spans = []
    for start, stop in np.flatnonzero(
        np.diff(covered, prepend=False, append=False)
    ).reshape(-1, 2):
        indices = start + np.flatnonzero(matched[start:stop])
        length = indices[-1] - indices[0] + 1
        spans.append(
            (
                word_matches[indices[0]].start(),
                word_matches[indices[-1]].end(),
                length,
                length - len(indices),
            )
        )
    return spans


def _candidate_alignments(
    doc: np.ndarray, item: np.ndarray, rule: OverlapRule
) -> np.ndarray:
    """Return the document word offsets, possibly negative, at which a seed hit aligns the item's first word."""
    has_hit = np.zeros(len(doc) + len(item), bool)
    for mask in rule.offsets:
        doc_seeds, item_seeds = window_hashes(doc, mask), window_hashes(item, mask)
        order = np.argsort(doc_seeds)
        starts, ends = (
            np.searchsorted(doc_seeds, item_seeds, side, order)
            for side in ("left", "right")
        )
        for pos in np.flatnonzero(starts < ends):
            has_hit[order[starts[pos] : ends[pos]] + len(item) - pos] = True
    return np.flatnonzero(has_hit) - len(item)
