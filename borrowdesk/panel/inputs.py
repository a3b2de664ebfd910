"""Input panels for most queries, derived from a folder of input tables or read from a published metrics table."""

import datetime
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from borrowdesk.config import DEFAULT_SETTINGS, SectorWeights, Settings, Thresholds
from borrowdesk.operators.ranking import first_per_key
from borrowdesk.panel import metrics
from borrowdesk.panel.cleaning import clean
from borrowdesk.panel.eligibility import short_eligibility
from borrowdesk.panel.snapshots import last_observation, snapshot_on
from borrowdesk.schemas import FEED, METRICS, PANEL_KEY
from borrowdesk.sources.outputs import OutputFolder, resolve_settings
from borrowdesk.sources.scratch import checkpoint
from borrowdesk.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Inputs backed by a data folder. Every call rereads the files; nothing is cached between calls."""

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULT_SETTINGS

    @property
    def thresholds(self) -> Thresholds:
        return self.settings.thresholds

    @property
    def weights(self) -> SectorWeights:
        return self.settings.weights

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def feed(self) -> DataFrame:
        return self.table("lending_feed")

    def lists(self) -> DataFrame:
        return self.table("eligibility_lists")

    def cleaned(self) -> DataFrame:
        return clean(self.feed())

    def metrics(self) -> DataFrame:
        """Return the metrics without ``short_eligible``, which avoids reading the eligibility lists."""
        return metrics.borrow_metrics(self.cleaned(), self.thresholds)

    def full_metrics(self) -> DataFrame:
        """Return all 23 metrics columns."""
        return metrics.compute_metrics(self.cleaned(), self.lists(), self.thresholds)

    def saved_metrics(self, *columns: str) -> DataFrame:
        """Checkpoint the selected metrics columns for a query that reads them several times."""
        return checkpoint(self.metrics().selectExpr(*columns))

    def last_metrics(self, *columns: str) -> DataFrame:
        """Checkpoint the key and selected columns of each symbol's latest metrics row.

        Only the required feed columns are read. These rows include the whole latest snapshot, so finding and then
        filtering by the latest date takes one scan of the feed instead of two.
        """
        latest = last_observation(metrics.with_daily_changes(self.cleaned()))
        latest = metrics.with_htb_flag(metrics.with_levels(latest), self.thresholds)
        if "short_eligible" in columns:
            latest = short_eligibility(latest, self.lists())
        return checkpoint(_select_with_key(latest, columns))

    def snapshot(
        self, *columns: str, on_date: datetime.date | None = None
    ) -> DataFrame:
        """Return the key and selected metrics columns for ``on_date``, which defaults to the latest date."""
        if on_date is None:
            return snapshot_on(self.last_metrics(*columns), None)
        df = self.full_metrics() if "short_eligible" in columns else self.metrics()
        return snapshot_on(_select_with_key(df, columns), on_date)


@dataclass(frozen=True)
class PublishedInputs(Inputs):
    """Inputs backed by the metrics table in ``folder``. The feed is not read, and a snapshot scans one partition."""

    folder: str = field(kw_only=True)

    def cleaned(self) -> DataFrame:
        return self.full_metrics().selectExpr(*FEED.names)

    def metrics(self) -> DataFrame:
        return self.full_metrics().drop("short_eligible")

    def full_metrics(self) -> DataFrame:
        return (
            self.spark.read.schema(METRICS)
            .parquet(self.folder)
            .selectExpr(*METRICS.names)
        )

    def saved_metrics(self, *columns: str) -> DataFrame:
        return self.full_metrics().selectExpr(*columns)

    def last_metrics(self, *columns: str) -> DataFrame:
        return checkpoint(
            first_per_key(
                _select_with_key(self.full_metrics(), columns), ["symbol"], desc("date")
            )
        )

    def snapshot(
        self, *columns: str, on_date: datetime.date | None = None
    ) -> DataFrame:
        return snapshot_on(_select_with_key(self.full_metrics(), columns), on_date)


def open_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> Inputs:
    """Return the inputs for ``data_dir``, using ``settings`` or the defaults.

    If ``published`` points to the output folder of an earlier run, metrics are read from its published table
    instead. Its saved settings then apply, and conflicting settings are rejected.
    """
    if published is None:
        return Inputs(spark, data_dir, settings or DEFAULT_SETTINGS)
    out = OutputFolder(str(published))
    return PublishedInputs(
        spark,
        data_dir,
        resolve_settings(spark, out, settings),
        folder=out.metrics_table,
    )


def _select_with_key(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.selectExpr(*dict.fromkeys([*PANEL_KEY, *columns]))
