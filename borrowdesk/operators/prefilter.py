"""A Bloom filter stored as a small table, so that a join with a large key set shuffles only candidate rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, lit, xxhash64

from borrowdesk.sources.scratch import scratch_table

_BITS_PER_KEY = 16
_MAX_FILTER_BITS = 2**29
_WORDS_PER_ROW = 32
# Up to this many keys are broadcast directly, which is faster than building a filter.
_MAX_BROADCAST_KEYS = 50_000
# The six hash bits at each of these offsets select one bit in a filter word.
PROBES = (0, 6, 12, 18)


def probed_bits(hash_sql: str) -> str:
    """Return the SQL expression for the bitmask selected by a 64-bit hash."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {probe}) & 63))" for probe in PROBES
    )


def probably_among(
    df: DataFrame,
    keys: DataFrame,
    key_col: str,
    output_col: str,
    max_bits: int = _MAX_FILTER_BITS,
) -> DataFrame:
    """Add the boolean ``output_col``, true if ``key_col`` may be in the materialized table ``keys``.

    The broadcast Bloom filter is capped at about ``max_bits`` bits, 64 MiB by default. There are no false negatives.
    The false positive rate is under 1% at 16 bits per key and rises gradually past the cap. ``df`` is not shuffled.
    """
    return _apply_bloom_filter(
        df, keys, keys.count(), key_col, output_col, max_bits, scratch_table
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` on the ``on`` columns and rows that cannot, without shuffling it.

    Nothing is persisted, so long-running jobs accumulate no scratch data. ``keys`` is counted eagerly and reread later.
    """
    key_hash = xxhash64(*on).alias("_digest")
    hashed_df = df.select("*", key_hash)
    hashed_keys = keys.select(key_hash)
    key_count = keys.count()
    if key_count <= _MAX_BROADCAST_KEYS:
        broadcast_keys = broadcast(
            hashed_keys.distinct().withColumn("_suspect", lit(True))
        )
        flagged = hashed_df.join(broadcast_keys, "_digest", "left")
    else:
        flagged = _apply_bloom_filter(
            hashed_df,
            hashed_keys,
            key_count,
            "_digest",
            "_suspect",
            _MAX_FILTER_BITS,
            lambda bloom: bloom,
        )
    candidates = flagged.filter("_suspect")
    unmatched = flagged.filter("_suspect IS NOT TRUE")
    return candidates.select(*df.columns), unmatched.select(*df.columns)


def prefiltered_semi_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an exact semi join that shuffles only the candidate rows of ``df``, for any number of keys."""
    candidates, _ = split_by_bloom_filter(df, keys, on)
    # Use an inner join because Spark would push a semi join below the filter.
    return candidates.join(keys.select(*on).distinct(), list(on))


def _apply_bloom_filter(
    df: DataFrame,
    keys: DataFrame,
    key_count: int,
    key_col: str,
    output_col: str,
    max_bits: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the Bloom filter, pass it through ``materialize`` and flag possible matches in ``output_col``."""
    row_count = min(key_count * _BITS_PER_KEY, max_bits) // (64 * _WORDS_PER_ROW) + 1
    hash_sql = f"xxhash64({key_col})"
    row_idx = expr(f"coalesce(pmod(shiftright({hash_sql}, 32), {row_count}), 0)")
    word_idx = expr(f"int(pmod(shiftright({hash_sql}, 24), {_WORDS_PER_ROW}))")
    mask = expr(probed_bits(hash_sql))

    words = array(
        *(expr(f"bit_or(if(word = {i}, bits, 0))") for i in range(_WORDS_PER_ROW))
    )
    key_bits = keys.select(
        row_idx.alias("_filter_row"), word_idx.alias("word"), mask.alias("bits")
    )
    bloom = materialize(key_bits.groupBy("_filter_row").agg(words.alias("_words")))
    probed = df.withColumn("_filter_row", row_idx).join(
        broadcast(bloom), "_filter_row", "left"
    )
    might_contain = col("_words")[word_idx].bitwiseAND(mask).eqNullSafe(mask)
    return probed.withColumn(output_col, might_contain).drop("_filter_row", "_words")
