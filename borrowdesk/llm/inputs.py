"""Readers for the tables and vocabulary used by the corpus queries and stages."""

import os

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.llm.bpe import read_ranks

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(rank_file: str | None = None) -> dict[bytes, int]:
    """Read token ranks from ``rank_file``, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    if rank_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a rank file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_RANK_FILE}"
            )
        rank_file = f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANK_FILE}"
    return read_ranks(rank_file)
