import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from borrowdesk.llm import bpe, queries
from borrowdesk.llm.bpe.merging import merge_pieces_vectorized, merge_piece
from borrowdesk.llm.bpe.splitting import standard_pieces
from borrowdesk.llm.bpe.vocabulary import Vocabulary
from borrowdesk.llm.inputs import read_vocabulary
from tests.llm.corpus import documents, get_executed_plan, table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
# Ranks are not ordered by token length, so a merge can create a pair with a lower rank than its own.
TOY_RANKS = BYTE_RANKS | {
    token: 256 + rank
    for rank, token in enumerate([b"aab", b"aa", b"ba", b"ab", b"abab", b"aaaa", b"bb"])
}


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def merge_by_scanning(piece: bytes) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (TOY_RANKS[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in TOY_RANKS
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [TOY_RANKS[part] for part in parts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("abc", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=8
    )
)
def test_merges_leftmost_lowest_rank_pair_first(pieces):
    expected = list(map(merge_by_scanning, pieces))
    assert [merge_piece(piece, TOY_RANKS) for piece in pieces] == expected
    assert [
        np.frombuffer(ids, np.int32).tolist()
        for ids in merge_pieces_vectorized(pieces, Vocabulary.of(TOY_RANKS))
    ] == expected


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.text("'strevmldS7.  \n\x1c\xa0é½🙂", max_size=12), max_size=5))
def test_pretokenization_matches_split_pattern(texts):
    expected = [
        [piece.encode() for piece in regex.findall(bpe.SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert standard_pieces(texts).to_pylist() == expected


def test_contraction_ends_piece_and_does_not_span_texts():
    texts = ["we'llgo", "x 're", "''d", "a'r", "e", "'", "s", "a ", "b"]
    expected = ["we|'ll|go", "x| '|re", "''|d", "a|'|r", "e", "'", "s", "a| ", "b"]
    assert [
        b"|".join(pieces).decode() for pieces in standard_pieces(texts).to_pylist()
    ] == expected


@pytest.mark.parametrize(
    "member, character_class", [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(member, character_class):
    alphabet = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    class_encoder = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    expected = bytes(class_encoder.encode_ordinary("".join(alphabet))).decode()
    piece_counts = (
        standard_pieces([member + character for character in alphabet])
        .value_lengths()
        .to_numpy()
    )
    assert {alphabet[index] for index in np.flatnonzero(piece_counts == 1)} == set(
        expected
    )


def test_custom_pattern_encodes_only_matching_text(spark):
    encoded_df = bpe.encode(
        documents(spark, ["aab-aab", None]), TOY_RANKS, pattern="(a|b){0,2}"
    )
    assert [row.token_ids for row in sorted(encoded_df.collect())] == [
        [257, 98, 257, 98],
        [],
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    texts = [
        None,
        "",
        " ",
        "it's  we'll\n\n x ",
        "same",
        "same",
        "<|endoftext|>",
        "漢字かな 🙂é\x00\x1c\x85\xa0 ٣½",
    ]
    texts += ["".join(f"{chr(code)}'s " for code in range(0x3D000, 0x3D020))]
    texts += ["a" * 100_001, " " * 5000 + "x", "word " * 150_000]
    input_df = documents(spark, texts).selectExpr("*", "1 AS token_ids", "2 AS decoded")
    decoded_df = bpe.decode(bpe.encode(input_df, ranks), ranks)
    assert (
        decoded_df.columns == input_df.columns
        and "Exchange" not in get_executed_plan(decoded_df)
    )
    for row, text in zip(sorted(decoded_df.collect()), texts, strict=True):
        assert row.token_ids == library.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_decodes_unknown_ids_to_null_and_partial_utf8_to_raw_bytes(spark):
    token_id_lists = [[0xC3], [], None, [97, None], [97, 9999], [-1], [256, 98]]
    decoded_df = bpe.decode(
        table(spark, "n int, token_ids array<int>", enumerate(token_id_lists)),
        TOY_RANKS,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
        b"aabb",
    ]


def test_handles_empty_input_and_rejects_invalid_vocabulary(spark):
    empty_df = documents(spark, [])
    assert bpe.decode(bpe.encode(empty_df, TOY_RANKS), TOY_RANKS).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(empty_df, {b"a": 0})


def test_round_trip_query_matches_tiktoken_on_sample_data(spark, sample_dir, library):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
