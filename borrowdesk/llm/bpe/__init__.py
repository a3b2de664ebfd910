"""Byte-level byte-pair encoding (BPE) and decoding using a pretrained rank file."""

from borrowdesk.llm.bpe.coding import decode, encode, round_trip
from borrowdesk.llm.bpe.splitting import SPLIT_PATTERN
from borrowdesk.llm.bpe.vocabulary import read_ranks

__all__ = ["SPLIT_PATTERN", "decode", "encode", "read_ranks", "round_trip"]
