"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or directory) in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.schemas import INPUT_TABLES
from borrowdesk.sources.files import is_folder, escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 2**36
) -> DataFrame:
    """Stream the table's existing and new files in micro-batches of about ``bytes_per_batch`` bytes."""
    basename = f"{name}.parquet"
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = (
        basename if is_folder(spark, f"{data_dir}/{basename}") else "{" + basename + "}"
    )
    # The default maxFileAge skips files a week older than the newest one, but late data must never be dropped.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    return reader.schema(INPUT_TABLES[name]).parquet(
        f"{escape_glob(data_dir)}/{pattern}"
    )
