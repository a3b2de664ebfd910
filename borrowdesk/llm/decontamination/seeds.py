"""Spaced seeds: the overlap rule, seed hashing, and the Bloom filter that prunes seeds before the join."""

import re
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from borrowdesk.llm.batches import map_texts
from borrowdesk.llm.hashing import span_hashes, window_hashes
from borrowdesk.llm.prefilter import PROBES, probed_bits

_EXCERPTS_SCHEMA = "array<struct<offset: long, excerpt: string, seeds: array<long>, starts: array<long>, ends: array<long>>>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive item words in a document with at most ``substitutions`` changed.

    Case and punctuation are ignored. Items shorter than the window must match in full with no substitutions, and
    items with fewer than ``least_item_words`` words are skipped. The ``masks`` are validated to guarantee a seed hit
    for every overlap. The Bloom filter has 2 ** ``filter_bits`` bits; its size affects performance but not results.
    """

    window: int = 13
    substitutions: int = 2
    least_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    filter_bits: int = 28

    def __post_init__(self) -> None:
        if not 6 <= self.filter_bits <= 30:
            raise ValueError("filter_bits must be from 6 to 30")
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError(
                "a mask consists of ones and zeros, and begins and ends with a one"
            )
        cases = [
            (self.window, changed)
            for changed in combinations(range(self.window), self.substitutions)
        ]
        for length, changed in [(self.least_item_words, ()), *cases]:
            placements = (
                [i + offset for offset in mask]
                for mask in self.offsets
                for i in range(length - mask[-1])
            )
            if not any(map(set(changed).isdisjoint, placements)):
                raise ValueError(
                    f"the masks miss an overlap of {length} words with changes at {changed}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def build_bloom_filter(seeds: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a blocked Bloom filter of 2 ** ``filter_bits`` bits from the ``seed`` column.

    A seed's high bits select a 64-bit block. One row per non-empty block is collected to the driver.
    """
    block_index = expr(f"shiftrightunsigned(seed, {64 - filter_bits}) div 64 AS word")
    used_blocks = (
        seeds.groupBy(block_index)
        .agg(expr(f"bit_or({probed_bits('seed')}) AS ones"))
        .toArrow()
    )
    blocks = np.zeros(1 << (filter_bits - 6), np.int64)
    blocks[used_blocks["word"].to_numpy()] = used_blocks["ones"].to_numpy()
    return blocks.view(np.uint64)


def extract_seed_excerpts(
    df: DataFrame, text: str, rule: OverlapRule, bloom: np.ndarray | None = None
) -> DataFrame:
    """Replace ``text`` with the excerpts around its seeds, keeping only seeds that pass ``bloom`` if it is given.

    Each row has a case-folded ``excerpt``, its ``offset`` in the text, and its ``seeds``. For each seed, ``starts`` and
    ``ends`` give the code point bounds of any overlap containing it.
    """
    bloom_bc = df.sparkSession.sparkContext.broadcast(bloom)
    excerpts = df.withColumn(
        text,
        map_texts(
            lambda texts: _extract_excerpts(texts, rule, bloom_bc.value),
            _EXCERPTS_SCHEMA,
            text,
        ),
    )
    return excerpts.select("*", inline(text)).drop(text)


def fold_case(text: str) -> str:
    """Lowercase the text, preserving code point offsets. Only the dotted capital I would otherwise expand."""
    return text.replace("İ", "I").lower()


def _extract_excerpts(
    texts: list[str], rule: OverlapRule, bloom: np.ndarray | None
) -> list[list[tuple]]:
    """Extract each text's excerpts by hashing the concatenated batch and dropping seeds that cross text boundaries."""
    joined = fold_case("\n".join(texts))
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    word_hashes, word_starts, word_ends = _words(joined)
    text_word_offsets = np.searchsorted(word_starts, text_starts)

    seeds, first_words, last_words = _compute_seeds(word_hashes, rule, bloom)
    text_indices = np.searchsorted(text_word_offsets, first_words, "right") - 1
    in_bounds = last_words < text_word_offsets[text_indices + 1]
    seeds = seeds[in_bounds].view(np.int64)
    first_words = first_words[in_bounds]
    text_indices = text_indices[in_bounds]
    starts = word_starts[
        np.maximum(first_words - rule.window, text_word_offsets[text_indices])
    ]
    ends = word_ends[
        np.minimum(first_words + rule.window, text_word_offsets[text_indices + 1] - 1)
    ]

    excerpts = [[] for _ in texts]
    for first, stop in pairwise(
        [*np.flatnonzero(starts > np.append(-1, ends)[:-1]), len(seeds)]
    ):
        hits = slice(first, stop)
        text_idx = text_indices[first]
        excerpt = joined[starts[first] : ends[stop - 1]]
        base = text_starts[text_idx]
        excerpts[text_idx].append(
            (
                starts[first] - base,
                excerpt,
                seeds[hits],
                starts[hits] - base,
                ends[hits] - base,
            )
        )
    return excerpts


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start and end of every run of letters, digits and underscores."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    in_word = (np.char.isalnum(alphabet.view("U1")) | (alphabet == ord("_"))).take(
        code_points
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        .reshape(-1, 2)
        .T.copy()
    )
    return span_hashes(code_points, starts, ends), starts, ends


def _compute_seeds(
    word_hashes: np.ndarray, rule: OverlapRule, bloom: np.ndarray | None
) -> list[np.ndarray]:
    """Return the seeds for all masks with their first and last word indices, sorted by first word index.

    If ``bloom`` is given, only seeds that pass the filter are returned.
    """
    parts = []
    for mask in rule.offsets:
        seeds = window_hashes(word_hashes, mask)
        first_words = (
            np.arange(len(seeds))
            if bloom is None
            else _probe_bloom_filter(seeds, bloom, rule.filter_bits)
        )
        parts.append((seeds[first_words], first_words, first_words + mask[-1]))
    columns = list(map(np.concatenate, zip(*parts)))
    order = np.argsort(columns[1], kind="stable")
    return [column[order] for column in columns]


def _probe_bloom_filter(
    seeds: np.ndarray, bloom: np.ndarray, filter_bits: int
) -> np.ndarray:
    blocks = bloom.take((seeds >> (64 - filter_bits) >> 6).view(np.int64))
    candidates = np.flatnonzero(blocks)
    for probe in PROBES:
        candidates = candidates[
            blocks[candidates] >> (seeds[candidates] >> probe & 63) & 1 == 1
        ]
    return candidates
