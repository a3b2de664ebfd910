"""Output directory layout, and helpers for persisting settings, tables and reports."""

import json
import logging
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import DEFAULT_SETTINGS, Settings, from_mapping
from borrowdesk.sources.files import (
    modified_at,
    read_text,
    safe_overwrite_writer,
    write_text,
)
from borrowdesk.sources.scratch import new_folder

log = logging.getLogger(__name__)


class OutputFolder:
    """The layout of an output directory. Jobs overwrite these paths and leave all other entries untouched."""

    def __init__(self, root: str) -> None:
        if not root:
            raise ValueError("the output folder must not be an empty path")
        self.root = root
        self.settings = f"{root}/settings.json"
        self.raw = f"{root}/raw"
        self.cleaned = f"{root}/cleaned"
        self.metrics = f"{root}/metrics"
        self.sector_pressure = f"{root}/sector_pressure"
        self.reports = f"{root}/reports"
        self.memo = f"{root}/desk_memo.md"
        self.memo_archive = f"{root}/memo_archive"
        self.sorted_panel = f"{root}/sorted_panel"
        self.metrics_table = f"{root}/tables/daily_metrics"
        self.desk_selections = f"{root}/tables/desk_selections"
        self.dashboards = f"{root}/dashboards"
        self.sector_dimension = f"{root}/tables/dim_sector"
        self.calendar_dimension = f"{root}/tables/dim_calendar"
        self.delivered_rows = f"{root}/tables/delivered_rows"
        self.rejected_lines = f"{root}/quarantine/lines"
        self.rejected_database_rows = f"{root}/quarantine/database_rows"
        self.database = f"{root}/database"
        self.store = f"{root}/store"
        self.streams = f"{root}/streams"

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Return the layout at ``root``, defaulting to a new path under the cluster's shared directory."""
        if root is None:
            root = new_folder(spark, "output")
            log.info("Writing to %s", root)
        return cls(str(root))


def resolve_settings(
    spark: SparkSession, out: OutputFolder, requested: Settings | None = None
) -> Settings:
    """Return the saved settings, falling back to ``requested``, then the defaults. Raise if ``requested`` conflicts."""
    text = read_text(spark, out.settings)
    if text is None:
        return requested or DEFAULT_SETTINGS
    saved = from_mapping(Settings, json.loads(text))
    if requested not in (None, saved):
        raise ValueError(
            f"{out.root} keeps to {saved}; run apply_new_settings to change that, or use another folder"
        )
    return saved


def resolve_and_save_settings(
    spark: SparkSession, out: OutputFolder, requested: Settings | None = None
) -> Settings:
    """Call ``resolve_settings`` and pin the output directory to the result. Use this before a job writes output."""
    settings = resolve_settings(spark, out, requested)
    if modified_at(spark, out.settings) is None:
        save_settings(spark, out, settings)
    return settings


def save_settings(spark: SparkSession, out: OutputFolder, settings: Settings) -> None:
    write_text(spark, out.settings, json.dumps(asdict(settings), indent=2))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(summary_df: DataFrame, out: OutputFolder, name: str) -> None:
    """Collect and log a small, fixed-size summary, and save it as ``reports/<name>.json``."""
    rows = [
        row.asDict() for row in sorted(summary_df.collect(), key=lambda row: row[0])
    ]
    for row in rows:
        log.info("%s: %s", name, json.dumps(row, default=str))
    write_text(
        summary_df.sparkSession,
        f"{out.reports}/{name}.json",
        json.dumps(rows, indent=2, default=str),
    )


def read_report(
    spark: SparkSession, out: OutputFolder, name: str, schema_ddl: str
) -> DataFrame:
    """Read the columns in ``schema_ddl`` from a summary saved by ``write_report``."""
    return spark.read.schema(schema_ddl).json(
        f"{out.reports}/{name}.json", multiLine=True, mode="FAILFAST"
    )
