"""Encode text to token IDs and decode them back. The vocabulary is broadcast, and no shuffle is needed."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from borrowdesk.llm.batches import map_texts
from borrowdesk.llm.bpe.merging import merge_pieces
from borrowdesk.llm.bpe.splitting import SPLIT_PATTERN, make_splitter
from borrowdesk.llm.bpe.vocabulary import Vocabulary, validate_ranks
from borrowdesk.llm.columns import pack_columns, unpack_columns

_MAX_CACHE_BYTES = 3_000_000
_DECODE_BATCH_ROWS = 256


def encode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add or replace ``token_ids`` by encoding each match of ``pattern`` in the full text, without special tokens.

    Null or empty text produces an empty array. All rows are preserved, including duplicates.
    """
    return df.withColumn(
        "token_ids",
        map_texts(_make_encoder(df.sparkSession, ranks, pattern), "array<int>", text),
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], token_ids: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from each array of token IDs.

    The column is binary because a token sequence can end partway through a multibyte character. It is null if the
    array is null or contains a null or unknown ID, and empty if the array is empty.
    """
    return df.withColumn(
        "decoded", arrow_udf(_make_decoder(df.sparkSession, ranks), "binary")(token_ids)
    )


def round_trip(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    encode_texts = _make_encoder(df.sparkSession, ranks, pattern)
    decode_ids = _make_decoder(df.sparkSession, ranks)

    def encode_decode(texts: list[str]) -> pa.Array:
        ids = encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, decode_ids(ids)], ["token_ids", "decoded"]
        )

    packed_df = pack_columns(
        df,
        coded=map_texts(
            encode_decode, "struct<token_ids: array<int>, decoded: binary>", text
        ),
    )
    return unpack_columns(packed_df.select("row", "coded.*"), "token_ids", "decoded")


def _make_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str
) -> Callable[[list[str]], pa.Array]:
    broadcast_vocab = spark.sparkContext.broadcast(tuple(Vocabulary.of(ranks)))
    split = make_splitter(pattern)
    # Per-task cache of recently encoded pieces, and the total length of those pieces.
    cache, cache_bytes = {}, 0

    def encode_texts(texts: list[str]) -> pa.Array:
        nonlocal cache, cache_bytes
        if cache_bytes > _MAX_CACHE_BYTES:
            cache, cache_bytes = {}, 0
        pieces = split(texts)
        dict_encoded = pieces.values.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        uncached_pieces = [piece for piece in distinct_pieces if piece not in cache]
        cache.update(merge_pieces(uncached_pieces, Vocabulary(*broadcast_vocab.value)))
        cache_bytes += sum(map(len, uncached_pieces))
        packed_ids = pa.array(
            [cache[piece] for piece in distinct_pieces], pa.binary()
        ).take(dict_encoded.indices)
        ids_per_text = pc.binary_join(
            pa.ListArray.from_arrays(pieces.offsets, packed_ids), b""
        )
        return pa.array(
            [np.frombuffer(ids, np.int32) for ids in ids_per_text.to_pylist()],
            pa.list_(pa.int32()),
        )

    return encode_texts


def _make_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    validate_ranks(ranks)
    by_id = {rank: token for token, rank in ranks.items()}
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())
    )

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(broadcast_vocab.value))
        )
        tokens = broadcast_vocab.value.take(pc.if_else(in_range, ids, None))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                decode_batch(id_lists.slice(start, _DECODE_BATCH_ROWS))
                for start in starts
            ]
        )

    return decode_ids
