"""Batch pipeline stages. Each saves its output so that downstream stages can run independently."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc
from pyspark.sql.types import StructType

from borrowdesk.config import DEFAULT_SETTINGS, Settings
from borrowdesk.desk.memo import desk_memo, write_memo
from borrowdesk.desk.sectors import sector_pressure
from borrowdesk.operators.numbering import number_scanned_rows
from borrowdesk.panel.cleaning import clean
from borrowdesk.panel.metrics import compute_metrics
from borrowdesk.panel.snapshots import latest_snapshot
from borrowdesk.schemas import FEED, METRICS, SECTOR_PRESSURE
from borrowdesk.session import run_concurrently
from borrowdesk.sources import files
from borrowdesk.sources.csv_stage import read_stage, write_csv
from borrowdesk.sources.outputs import OutputFolder
from borrowdesk.sources.scratch import checkpoint

log = logging.getLogger(__name__)

STAGE_NAMES = ("cleaned", "metrics", "reports")


@dataclass(frozen=True)
class Stages:
    """Reads and writes an output folder's stages. Cleaned and metrics stages use ``compression``: 'none' or 'gzip'."""

    spark: SparkSession
    out: OutputFolder
    settings: Settings = DEFAULT_SETTINGS
    compression: str = "none"

    def save_cleaned(self, raw: DataFrame) -> tuple[int, int]:
        """Clean the raw feed, write the cleaned stage and return the input and output row counts."""
        observation = Observation()
        cleaned = clean(raw, sift=True).observe(observation, count("*").alias("rows"))
        write_csv(cleaned, self.out.cleaned, self.compression)
        input_count = raw.count()
        output_count = observation.get["rows"]
        log.info("Cleaning read %d rows and kept %d", input_count, output_count)
        return input_count, output_count

    def save_metrics(self, lists: DataFrame, cleaned: DataFrame | None = None) -> None:
        """Compute and write the metrics stage from ``cleaned``, which defaults to the saved cleaned stage."""
        metrics = compute_metrics(
            self.cleaned() if cleaned is None else cleaned,
            lists,
            self.settings.thresholds,
        )
        write_csv(metrics, self.out.metrics, self.compression)

    def save_sector_pressure(self, snapshot: DataFrame) -> None:
        """Write the snapshot's sector pressure table, sorted by score descending."""
        scores = sector_pressure(snapshot, self.settings.weights)
        write_csv(
            scores.orderBy(desc("sector_pressure_score"), "sector"),
            self.out.sector_pressure,
        )

    def save_memo(self, snapshot: DataFrame) -> DataFrame:
        """Write the snapshot's memo and return its summary fields and text."""
        memo = checkpoint(
            desk_memo(snapshot, self.settings.thresholds, self.settings.weights)
        )
        write_memo(memo, self.out.memo)
        return memo

    def save_reports(self, metrics: DataFrame | None = None) -> None:
        """Write the sector table and memo from ``metrics``, which defaults to the saved metrics stage."""
        snapshot = checkpoint(
            latest_snapshot(self.metrics() if metrics is None else metrics)
        )
        run_concurrently(
            self.spark,
            lambda: self.save_sector_pressure(snapshot),
            lambda: self.save_memo(snapshot),
        )

    def resume(
        self,
        raw: DataFrame | None = None,
        lists: DataFrame | None = None,
        until: str = "reports",
    ) -> list[str]:
        """Run each stage up to and including ``until`` that is missing, incomplete or older than its input.

        The stages are 'cleaned', 'metrics' and 'reports'. ``raw`` is required only if 'cleaned' has to run, and
        ``lists`` only if 'metrics' does. Returns the names of the stages that ran.
        """
        runners = {
            "cleaned": lambda: self.save_cleaned(_require_stage(raw, "the raw feed")),
            "metrics": lambda: self.save_metrics(
                _require_stage(lists, "the eligibility lists")
            ),
            "reports": self.save_reports,
        }
        executed_stages, upstream_finished_at = [], 0
        for stage in STAGE_NAMES[: STAGE_NAMES.index(until) + 1]:
            finished_at = self._finished_at(stage)
            if (
                executed_stages
                or finished_at is None
                or finished_at < upstream_finished_at
            ):
                runners[stage]()
                executed_stages.append(stage)
            else:
                log.info("Reusing the saved stage %r", stage)
                upstream_finished_at = finished_at
        return executed_stages

    def cleaned(self) -> DataFrame:
        return self._read(self.out.cleaned, FEED)

    def metrics(self) -> DataFrame:
        return self._read(self.out.metrics, METRICS)

    def sector_pressure(self) -> DataFrame:
        return self._read(self.out.sector_pressure, SECTOR_PRESSURE)

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        if files.completed_at(self.spark, folder) is None:
            raise FileNotFoundError(f"the stage in {folder} is missing or half written")
        return read_stage(self.spark, folder, schema)

    def _finished_at(self, stage: str) -> int | None:
        if stage != "reports":
            return files.completed_at(
                self.spark, self.out.cleaned if stage == "cleaned" else self.out.metrics
            )
        mtimes = files.completed_at(
            self.spark, self.out.sector_pressure
        ), files.modified_at(self.spark, self.out.memo)
        return None if None in mtimes else min(mtimes)


def export_sorted(cleaned: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with the panel as CSV, globally sorted by symbol and date when read in filename order.

    Returns the rows read back from the export, each with its global ``row_no``.
    """
    write_csv(cleaned.orderBy("symbol", "date"), folder)
    return number_scanned_rows(read_stage(cleaned.sparkSession, folder, FEED), "row_no")


def _require_stage(df: DataFrame | None, description: str) -> DataFrame:
    if df is None:
        raise ValueError(f"a stage has to be run again and needs {description}")
    return df
