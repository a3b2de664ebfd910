"""Ingest delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.panel.deliveries import (
    accepted_rows,
    validate_lines,
    read_delivered_lines,
    rejected_lines,
)
from borrowdesk.session import run_concurrently
from borrowdesk.sources.outputs import OutputFolder, write_parquet
from borrowdesk.sources.scratch import checkpoint


def ingest_lines(lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Validate ``lines``, overwrite the accepted and quarantine tables, and return the accepted rows."""
    validated = checkpoint(validate_lines(lines))
    accepted, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_parquet(accepted_rows(validated), out.delivered_rows),
        lambda: write_parquet(rejected_lines(validated), out.rejected_lines),
    )
    return accepted


def ingest_folder(spark: SparkSession, csv_folder: str, out: OutputFolder) -> DataFrame:
    """Run ``ingest_lines`` on a folder of CSV files with headers."""
    return ingest_lines(read_delivered_lines(spark, csv_folder), out)
