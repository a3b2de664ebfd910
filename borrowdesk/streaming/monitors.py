"""Streaming feed monitors: per-quote alerts, hourly data quality metrics, and resend burst detection."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    lit,
    struct,
    unix_micros,
    window,
)

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.borrow import axes_held
from borrowdesk.functions.dates import to_utc_date
from borrowdesk.functions.numeric import finite
from borrowdesk.operators.intervals import merge_intervals
from borrowdesk.panel.cleaning import HAS_KEY, null_non_finite
from borrowdesk.panel.eligibility import short_eligibility
from borrowdesk.panel.metrics import with_levels
from borrowdesk.schemas import (
    INT,
    LONG,
    PANEL_KEY,
    RAW_FEED,
    STRING,
    TIMESTAMP,
    schema,
    subset,
)
from borrowdesk.sources.scratch import temporary_table
from borrowdesk.streaming.job import StreamJob

_ALERTS_SCHEMA = schema(
    subset(RAW_FEED, "symbol", "date", "ingest_seq", "received_at", "borrow_fee_bps"),
    axes_held=INT,
)
_HOURLY_HEALTH_SCHEMA = schema(
    hour_start=TIMESTAMP,
    row_count=LONG,
    no_key_rows=LONG,
    missing_fee_rows=LONG,
    negative_qty_rows=LONG,
    late_rows=LONG,
    max_delay_days=INT,
)
_BURSTS_SCHEMA = schema(
    symbol=STRING,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    row_count=LONG,
    noted_duplicates=LONG,
)


class HtbAlerts(StreamJob):
    """Emit one alert per short-eligible symbol and date on which any single quote meets the hard-to-borrow rule.

    Only quotes that meet the rule reach the state store, which keeps the earliest per symbol and date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lists: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder)
        self.alerts = self._table("alerts", _ALERTS_SCHEMA, PANEL_KEY, day="date")
        self.lists = lists
        self.thresholds = thresholds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        earliest_quote = F.min(
            struct("ingest_seq", "received_at", "borrow_fee_bps", "axes_held")
        )
        return (
            with_levels(null_non_finite(stream_df.filter(HAS_KEY)))
            .withColumn("axes_held", axes_held(self.thresholds.axes))
            .filter(col("axes_held") >= self.thresholds.axes_required)
            .groupBy(*PANEL_KEY)
            .agg(earliest_quote.alias("quote"))
            .select(*PANEL_KEY, "quote.*")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch first to commit its state, even if the lists are empty and Spark skips the join.
        with temporary_table(batch_df) as flagged_df:
            self.alerts.upsert(
                batch_id,
                short_eligibility(flagged_df, self.lists).filter("short_eligible"),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


class FeedHealth(StreamJob):
    """Count total rows, missing keys, missing fees, negative quantities and late rows per UTC arrival hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = self._table(
            "hours", _HOURLY_HEALTH_SCHEMA, ["hour_start"], day=None
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_days = datediff(to_utc_date("received_at"), "date")
        hourly_df = stream_df.groupBy(window("received_at", "1 hour")).agg(
            count("*").alias("row_count"),
            count_if(~expr(HAS_KEY)).alias("no_key_rows"),
            count_if(finite("borrow_fee_bps").isNull()).alias("missing_fee_rows"),
            count_if(col("available_borrow_qty") < 0).alias("negative_qty_rows"),
            count_if(delay_days > 0).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
        return hourly_df.withColumn("hour_start", col("window.start"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


class ResendBursts(StreamJob):
    """Detect sessions of at least ``min_rows`` rows for one symbol with no gap longer than ``max_pause``.

    Spark's session windows would need a watermark or a full rewrite on every batch. Instead, each batch is
    pre-aggregated by symbol and time bucket, then merged into the stored sessions for the same symbol and date.
    Stored sessions are split at midnight, so a batch reads only its own dates. Sessions below ``min_rows`` are
    also stored, since a late row may extend one or bridge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pause: datetime.timedelta = datetime.timedelta(minutes=10),
        min_rows: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.runs = self._table(
            "runs",
            _BURSTS_SCHEMA,
            ["burst_start", "symbol"],
            day=to_utc_date("burst_start"),
        )
        self.max_pause = max_pause
        self.min_rows = min_rows

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("symbol", "received_at", "data_quality_note")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(self._pieces(batch_df)) as buckets_df:
            stored_df = self.runs.read(batch_id - 1, self.runs.days_of(buckets_df))
            affected_df = stored_df.join(
                buckets_df.select("symbol").distinct(), "symbol", "left_semi"
            )
            combined_df = affected_df.unionByName(buckets_df).withColumn(
                "day", to_utc_date("burst_start")
            )
            self.runs.replace(
                batch_id, affected_df, self._merged(combined_df, "symbol", "day")
            )

    def result(self) -> DataFrame:
        sessions_df = self.runs.read()
        max_gap = lit(self.max_pause)
        near_midnight = to_utc_date(col("burst_start") - max_gap) != to_utc_date(
            col("burst_end") + max_gap
        )
        merged_df = sessions_df.filter(~near_midnight).unionByName(
            self._merged(sessions_df.filter(near_midnight), "symbol")
        )
        return merged_df.filter(col("row_count") >= self.min_rows)

    def _merged(self, sessions_df: DataFrame, *group_cols: str) -> DataFrame:
        totals = (
            F.sum(column).alias(column) for column in ("row_count", "noted_duplicates")
        )
        return merge_intervals(
            sessions_df,
            group_cols,
            "burst_start",
            "burst_end",
            lit(self.max_pause),
            *totals
        )

    def _pieces(self, batch_df: DataFrame) -> DataFrame:
        # The bucket width equals the maximum gap, so all rows in a bucket belong to the same session.
        bucket = floor(
            unix_micros("received_at")
            / (self.max_pause // datetime.timedelta(microseconds=1))
        )
        return (
            batch_df.filter("symbol IS NOT NULL")
            .groupBy(
                "symbol", to_utc_date("received_at").alias("day"), bucket.alias("slot")
            )
            .agg(
                expr("min(received_at) AS burst_start"),
                expr("max(received_at) AS burst_end"),
                expr("count(*) AS row_count"),
                expr("count_if(data_quality_note = 'duplicate') AS noted_duplicates"),
            )
            .drop("day", "slot")
        )
