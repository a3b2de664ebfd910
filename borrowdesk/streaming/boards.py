"""Streaming summaries of the deduplicated feed.

A duplicate with a lower ``ingest_seq`` retracts a row that was already counted, which a running aggregate
cannot undo. Each job therefore stores the columns it needs from the first row per key, and recomputes from them.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, datediff, lit, struct

from borrowdesk.functions.borrow import date_if_reported, pool_remainder, utilization
from borrowdesk.functions.dates import is_in_dates, week_start
from borrowdesk.functions.stats import finite_mean
from borrowdesk.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PANEL_KEY,
    RAW_FEED,
    STRING,
    schema,
    subset,
)
from borrowdesk.streaming.job import StreamJob
from borrowdesk.streaming.panel import upsert_first_rows

_POOL_COLUMNS = ("sector", "total_lendable_qty", "borrowed_qty")
_QUOTES_SCHEMA = subset(
    RAW_FEED, "ingest_seq", *PANEL_KEY, *_POOL_COLUMNS, "borrow_fee_bps"
)
_LATEST_QUOTES_SCHEMA = schema(
    subset(RAW_FEED, "symbol", "date", *_POOL_COLUMNS),
    last_fee_bps=DOUBLE,
    fee_date=DATE,
)
_WEEKLY_SECTOR_SCHEMA = schema(
    sector=STRING,
    week_start=DATE,
    row_count=LONG,
    avg_utilization=DOUBLE,
    avg_fee_bps=DOUBLE,
)


class _QuoteSummary(StreamJob):
    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quotes = self._table("quotes", _QUOTES_SCHEMA, PANEL_KEY, day="date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Column pruning must happen here; projections in ``absorb`` are not pushed down to the scan.
        return stream_df.selectExpr(*_QUOTES_SCHEMA.names)


class LatestQuotes(_QuoteSummary):
    """Maintain each symbol's latest lending pool quantities, last reported fee and the age of that fee."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.board = self._table("board", _LATEST_QUOTES_SCHEMA, ["symbol"], day=None)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_first_rows(self.quotes, batch_df, batch_id)
        quotes_df = self.quotes.changed_rows(after=batch_id - 1)
        existing_df = self.board.read(batch_id - 1).join(
            quotes_df, "symbol", "left_semi"
        )
        # Read history only for symbols whose last reported fee was just overwritten by a row with a null fee.
        null_fee_df = quotes_df.filter("borrow_fee_bps IS NULL").selectExpr(
            "symbol", "date AS fee_date"
        )
        stale_symbols_df = existing_df.join(
            null_fee_df, ["symbol", "fee_date"], "left_semi"
        ).select("symbol")
        if not stale_symbols_df.isEmpty():
            existing_df = existing_df.join(stale_symbols_df, "symbol", "left_anti")
            quotes_df = quotes_df.unionByName(
                self.quotes.read().join(stale_symbols_df, "symbol", "left_semi")
            )
        fee_cols = {
            "last_fee_bps": col("borrow_fee_bps"),
            "fee_date": date_if_reported("borrow_fee_bps"),
        }
        incoming_df = quotes_df.withColumns(fee_cols).selectExpr(
            *_LATEST_QUOTES_SCHEMA.names, "true AS fresh"
        )
        # When dates tie, an incoming quote takes precedence over the existing row.
        candidates_df = incoming_df.unionByName(
            existing_df.withColumn("fresh", lit(False))
        )
        latest_df = candidates_df.groupBy("symbol").agg(
            F.max(struct("date", "fresh", *_POOL_COLUMNS)).alias("pool"),
            F.max(struct("fee_date", "fresh", "last_fee_bps")).alias("fee"),
        )
        self.board.upsert(
            batch_id,
            latest_df.select("symbol", "pool.*", "fee.last_fee_bps", "fee.fee_date"),
        )

    def result(self) -> DataFrame:
        return self.board.read().select(
            "symbol",
            "date",
            *_POOL_COLUMNS,
            pool_remainder().alias("available_borrow_qty"),
            "last_fee_bps",
            "fee_date",
            datediff("date", "fee_date").alias("fee_age_days"),
        )


class WeeklySectorComponents(_QuoteSummary):
    """Maintain weekly averages of reported utilization and fee per sector, recomputing only the affected weeks."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.weeks = self._table(
            "weeks", _WEEKLY_SECTOR_SCHEMA, ["week_start", "sector"], day=None
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_first_rows(self.quotes, batch_df, batch_id)
        # Safe to collect: there is at most one value per calendar week.
        changed_weeks = (
            self.quotes.changed_keys(after=batch_id - 1)
            .agg(collect_set(week_start("date")))
            .first()[0]
        )
        if not changed_weeks:
            return
        weekly_df = (
            self.quotes.read(
                days=[
                    monday + datetime.timedelta(offset)
                    for monday in changed_weeks
                    for offset in range(7)
                ]
            )
            .filter("sector IS NOT NULL")
            .groupBy("sector", week_start("date").alias("week_start"))
            .agg(
                count("*").alias("row_count"),
                finite_mean(utilization()).alias("avg_utilization"),
                avg("borrow_fee_bps").alias("avg_fee_bps"),
            )
        )
        self.weeks.replace(
            batch_id,
            self.weeks.read(batch_id - 1).filter(
                is_in_dates("week_start", changed_weeks)
            ),
            weekly_df,
        )

    def result(self) -> DataFrame:
        return self.weeks.read()
