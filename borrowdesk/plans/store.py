"""The stored panel and its metrics, updated incrementally between full rebuilds."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from borrowdesk.config import SectorWeights
from borrowdesk.functions.dates import to_utc_date
from borrowdesk.panel.cleaning import HAS_KEY, first_rows
from borrowdesk.panel.deliveries import (
    DELIVERY_ORDER,
    accepted_rows,
    validate_lines,
    rejected_lines,
)
from borrowdesk.panel.revisions import get_latest_updates, read_matching_rows
from borrowdesk.panel.stored_metrics import StoredMetrics
from borrowdesk.plans import publication
from borrowdesk.schemas import (
    BOOLEAN,
    FEED,
    INPUT_TABLES,
    LONG,
    PANEL_KEY,
    STRING,
    schema,
)
from borrowdesk.session import run_concurrently
from borrowdesk.sources import files
from borrowdesk.sources.keyed_table import NO_VERSION, KeyedTable
from borrowdesk.sources.scratch import temporary_table

_PANEL_SCHEMA = schema(FEED, origin=STRING, update_id=LONG, withdrawn=BOOLEAN)
_REJECTED_LINES_SCHEMA = schema(
    file_name=STRING, line_no=LONG, line_text=STRING, reason=STRING
)


class PanelStore:
    """Manages the tables in one folder. All operations are idempotent and safe to retry after an interruption.

    ``panel`` stores each symbol and date as reported, without filling or repair, so imputed values are never
    mistaken for reported ones. Withdrawn rows remain as tombstones so that an older, out-of-order update cannot
    restore them. ``metrics`` is derived from the panel. ``keyless_updates`` and ``rejected_lines`` are
    quarantine tables that accumulate across runs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.panel = KeyedTable(
            spark, f"{folder}/panel", _PANEL_SCHEMA, PANEL_KEY, day="date"
        )
        self.metrics = StoredMetrics(self.panel, folder)
        self.keyless_updates = KeyedTable(
            spark,
            f"{folder}/keyless_updates",
            INPUT_TABLES["feed_updates"],
            ["update_id"],
            day=to_utc_date("received_at"),
        )
        self.rejected_lines = KeyedTable(
            spark, f"{folder}/rejected_lines", _REJECTED_LINES_SCHEMA, DELIVERY_ORDER
        )
        self._publication = f"{folder}/published.json"

    def initialize(self, raw: DataFrame) -> None:
        """Initialize the panel with the feed's first row per key. Does nothing if the panel already exists."""
        if self.panel.version() == NO_VERSION:
            self.panel.overwrite(0, _as_feed_rows(first_rows(raw, sift=True)))

    def reported(self) -> DataFrame:
        """Return non-withdrawn panel rows with their ``origin`` ('feed', 'replaced' or 'added') and ``update_id``."""
        return self.panel.read().filter("NOT withdrawn").drop("withdrawn")

    def merge_updates(self, updates: DataFrame) -> None:
        """Upsert updates that are newer than the stored rows. The result does not depend on how they are batched."""
        missing_key_updates = updates.filter(f"NOT ({HAS_KEY})").dropDuplicates(
            ["update_id"]
        )
        run_concurrently(
            self.spark,
            lambda: self.keyless_updates.upsert(
                self.keyless_updates.version() + 1, missing_key_updates
            ),
            lambda: self._apply(updates),
        )

    def append_lines(self, lines: DataFrame) -> None:
        """Append valid delivered CSV lines and quarantine invalid ones."""
        with temporary_table(validate_lines(lines)) as validated:
            run_concurrently(
                self.spark,
                lambda: self.rejected_lines.upsert(
                    self.rejected_lines.version() + 1, rejected_lines(validated)
                ),
                lambda: self.append_deliveries(accepted_rows(validated)),
            )

    def append_deliveries(self, deliveries: DataFrame) -> None:
        """Insert delivered rows with new (symbol, date) keys. Existing rows are never overwritten."""
        with temporary_table(first_rows(deliveries, DELIVERY_ORDER)) as deduplicated:
            new_rows = deduplicated.join(
                read_matching_rows(self.panel, deduplicated), PANEL_KEY, "left_anti"
            )
            self.panel.upsert(self.panel.version() + 1, _as_feed_rows(new_rows))

    def metrics_added_since(self, version: int) -> DataFrame:
        """Return the stored metrics rows whose (symbol, date) key did not exist in the given table version."""
        changed = self.metrics.table.changed_rows(after=version)
        return changed.join(
            read_matching_rows(self.metrics.table, changed, version),
            PANEL_KEY,
            "left_anti",
        )

    def publish(self, folder: str, weights: SectorWeights) -> None:
        """Publish the stored metrics to ``folder``. Unless they were restated, only changed partitions are written."""
        table = self.metrics.table
        last_publish = self.published_as()

        def get_state() -> dict:
            return {
                "folder": folder,
                "written_at": files.completed_at(self.spark, folder),
                "basis": table.note(),
            }

        if last_publish is not None and last_publish["state"] == get_state():
            days = table.days_of(table.changed_keys(after=last_publish["version"]))
            publication.republish_days(
                table.read(days=days, gathered=True),
                days,
                folder,
                weights,
                gathered=True,
            )
        else:
            publication.publish(
                table.read(gathered=True), folder, weights, gathered=True
            )
        files.write_text(
            self.spark,
            self._publication,
            json.dumps({"version": table.version(), "state": get_state()}),
        )

    def published_as(self) -> dict | None:
        """Return the ``version`` and ``state`` recorded by the last ``publish``, or None if never published."""
        return json.loads(files.read_text(self.spark, self._publication) or "null")

    def _apply(self, updates: DataFrame) -> None:
        with temporary_table(get_latest_updates(updates)) as latest:
            existing = read_matching_rows(self.panel, latest).selectExpr(
                *PANEL_KEY, "origin AS stored_origin", "update_id AS stored_id"
            )
            upserts = latest.join(existing, PANEL_KEY, "left").filter(
                "stored_id IS NULL OR update_id > stored_id"
            )
            origin = expr(
                "if(stored_origin IN ('feed', 'replaced'), 'replaced', 'added')"
            )
            self.panel.upsert(
                self.panel.version() + 1, upserts.withColumn("origin", origin)
            )


def _as_feed_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *FEED.names,
        "'feed' AS origin",
        "bigint(NULL) AS update_id",
        "false AS withdrawn",
    )
