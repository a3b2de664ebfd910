"""Pre-tokenization: split each text into an Arrow list of byte strings that are encoded independently."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The split pattern that the common 50,000-token byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes in SPLIT_PATTERN, without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Arrow treats the four ASCII separators as whitespace, but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


def make_splitter(pattern: str) -> Callable[[list[str]], pa.ListArray]:
    """Return a function that finds the matches of ``pattern`` in each text."""
    return (
        standard_pieces if pattern == SPLIT_PATTERN else partial(_find_matches, pattern)
    )


def standard_pieces(texts: list[str]) -> pa.ListArray:
    """Find the matches of ``SPLIT_PATTERN`` in a batch of texts using vectorized character classification.

    Character classes come from Arrow, which uses the same Unicode version as tiktoken. The ``regex`` package
    recognizes thousands of newer letters and would split texts containing them differently.
    """
    joined = "".join(texts)
    text_starts = np.cumsum([0, *map(len, texts)])
    boundaries = _piece_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), text_starts
    )

    utf8_bytes = joined.encode()
    byte_offsets = np.flatnonzero(
        np.append(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80, True)
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets[boundaries].astype(np.int32)),
        pa.py_buffer(utf8_bytes),
    ]
    pieces = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, text_starts), pieces)


def _piece_boundaries(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the start offset of each piece, followed by the end offset of the last one."""
    classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. A space prefixes the word; any other is its own piece.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_text_start[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in contraction:
            ends = ends[~is_text_start[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_boundary[ends - len(contraction)] = False
        is_boundary[ends] = True
    return np.flatnonzero(is_boundary)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = True
    distinct_code_points = np.flatnonzero(class_lookup)
    alphabet = pa.array(map(chr, distinct_code_points.tolist()), pa.string())
    masks = [
        np.asarray(predicate(alphabet))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    class_lookup[distinct_code_points] = np.select(
        masks, [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    class_lookup[_SEPARATORS] = _OTHER
    return class_lookup.take(code_points)


def _find_matches(pattern: str, texts: list[str]) -> pa.ListArray:
    compiled = regex.compile(pattern)
    # concurrent=False avoids releasing and reacquiring the GIL for every match.
    pieces = [
        [match[0] for match in compiled.finditer(text, concurrent=False) if match[0]]
        for text in texts
    ]
    return pa.array(pieces, pa.list_(pa.binary()))
