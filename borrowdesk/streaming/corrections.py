"""Join a stream of corrections to the stream of feed rows that they supersede.

Spark's stream-stream outer join requires a watermark and cannot update a match. Here either side may arrive
arbitrarily late, including an earlier original row, so the streams are unioned and joined per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from borrowdesk.functions.numeric import finite
from borrowdesk.operators.skew import salted_join
from borrowdesk.panel.revisions import read_matching_rows
from borrowdesk.schemas import (
    DOUBLE,
    INPUT_TABLES,
    LONG,
    PANEL_KEY,
    RAW_FEED,
    schema,
    subset,
)
from borrowdesk.sources.scratch import temporary_table
from borrowdesk.streaming.job import StreamJob
from borrowdesk.streaming.panel import upsert_first_rows

_ORIGINALS_SCHEMA = subset(
    RAW_FEED, *PANEL_KEY, "ingest_seq", "received_at", "borrow_fee_bps"
)
_UPDATES_SCHEMA = schema(
    subset(
        INPUT_TABLES["feed_updates"],
        "received_at",
        "update_id",
        "symbol",
        "date",
        "withdrawn",
    ),
    new_fee_bps=DOUBLE,
)
_MATCHES_SCHEMA = schema(
    _UPDATES_SCHEMA, ingest_seq=LONG, old_fee_bps=DOUBLE, delay_seconds=DOUBLE
)


def union_feed_and_updates(feed_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union the feed and update streams into the input stream for ``CorrectionMatches``."""
    corrections_df = updates_df.withColumn(
        "new_fee_bps", finite("borrow_fee_bps")
    ).selectExpr(*_UPDATES_SCHEMA.names)
    return feed_df.selectExpr(*_ORIGINALS_SCHEMA.names).unionByName(
        corrections_df, allowMissingColumns=True
    )


class CorrectionMatches(StreamJob):
    """Match each update to the feed row that it supersedes, if any, and compute the delay between them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.originals = self._table(
            "originals", _ORIGINALS_SCHEMA, PANEL_KEY, day="date"
        )
        self.matches = self._table(
            "matches", _MATCHES_SCHEMA, ["update_id"], day="date"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_first_rows(
            self.originals, batch_df.filter("update_id IS NULL"), batch_id
        )
        changed_keys_df = self.originals.changed_keys(after=batch_id - 1)
        stale_df = read_matching_rows(
            self.matches, changed_keys_df, batch_id - 1
        ).selectExpr(*_UPDATES_SCHEMA.names)
        incoming_df = batch_df.filter("update_id IS NOT NULL").selectExpr(
            *_UPDATES_SCHEMA.names
        )
        with temporary_table(
            stale_df.unionByName(incoming_df).distinct()
        ) as pending_df:
            self.matches.upsert(batch_id, self._match(pending_df))

    def result(self) -> DataFrame:
        return self.matches.read().drop("received_at")

    def _match(self, updates_df: DataFrame) -> DataFrame:
        originals_df = read_matching_rows(
            self.originals, updates_df.select(*PANEL_KEY).distinct()
        )
        renamed_df = originals_df.withColumnsRenamed(
            {"received_at": "original_at", "borrow_fee_bps": "old_fee_bps"}
        )
        delay = expr("(unix_micros(received_at) - unix_micros(original_at)) / 1e6")
        return salted_join(
            updates_df, renamed_df, PANEL_KEY, spread_by=["update_id"]
        ).withColumn("delay_seconds", delay)
