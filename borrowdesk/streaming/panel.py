"""Streaming jobs that maintain the deduplicated panel and its derived metrics.

The stored table serves as the deduplication state. Also keeping every (symbol, date) key in the state store
would double the storage and include the full history in each checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.dates import to_utc_date
from borrowdesk.panel.cleaning import HAS_KEY, first_rows
from borrowdesk.panel.revisions import read_matching_rows
from borrowdesk.panel.stored_metrics import StoredMetrics
from borrowdesk.schemas import PANEL_KEY, RAW_FEED
from borrowdesk.session import run_concurrently
from borrowdesk.sources.keyed_table import KeyedTable
from borrowdesk.sources.scratch import temporary_table
from borrowdesk.streaming.job import StreamJob


def upsert_first_rows(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Upsert rows that have a new (symbol, date) key or a lower ``ingest_seq`` than the stored row."""
    # The first batch may contain the full history, so shuffle only its duplicates.
    deduped_df = first_rows(batch_df.selectExpr(*table.columns), sift=batch_id == 0)
    if batch_id == 0:
        table.overwrite(batch_id, deduped_df)
        return
    with temporary_table(deduped_df) as incoming_df:
        stored_df = read_matching_rows(table, incoming_df, batch_id - 1).selectExpr(
            *PANEL_KEY, "ingest_seq AS stored_seq"
        )
        upserts_df = incoming_df.join(stored_df, PANEL_KEY, "left").filter(
            "stored_seq IS NULL OR ingest_seq < stored_seq"
        )
        table.upsert(batch_id, upserts_df)


class FirstRows(StreamJob):
    """Keep the earliest raw row per symbol and date. Rows missing either key go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.panel = self._table("first_rows", RAW_FEED, PANEL_KEY, day="date")
        self.quarantine = self._table(
            "keyless_rows", RAW_FEED, ["ingest_seq"], day=to_utc_date("received_at")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: upsert_first_rows(self.panel, batch_df, batch_id),
            lambda: self.quarantine.upsert(
                batch_id, batch_df.filter(f"NOT ({HAS_KEY})")
            ),
        )

    def result(self) -> DataFrame:
        return self.panel.read()


class DailyMetrics(FirstRows):
    """Maintain the metrics table so that it matches a full recomputation after each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lists: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder)
        self.metrics = StoredMetrics(self.panel, folder)
        self.lists = lists
        self.thresholds = thresholds

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super().absorb(batch_df, batch_id)
        self.metrics.refresh(self.lists, self.thresholds)

    def result(self) -> DataFrame:
        return self.metrics.table.read()
