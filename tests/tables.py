"""Helpers for building small input tables. All names and figures are synthetic."""

import datetime
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from borrowdesk.schemas import INPUT_TABLES

MONDAY = datetime.date(2026, 1, 5)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` calendar days after ``MONDAY``."""
    return MONDAY + datetime.timedelta(days=offset)


def utc_timestamp(date: datetime.date, **delta_kwargs) -> datetime.datetime:
    return datetime.datetime.combine(
        date, datetime.time(), datetime.UTC
    ) + datetime.timedelta(**delta_kwargs)


def quote(symbol: str | None, offset: int, **overrides) -> dict:
    """Build a valid feed row with baseline values for ``day(offset)``, applying any column overrides."""
    return {
        "received_at": utc_timestamp(day(offset), hours=18),
        "date": day(offset),
        "symbol": symbol,
        "sector": "Mills",
        "available_borrow_qty": 500,
        "total_lendable_qty": 1000,
        "borrowed_qty": 500,
        "borrow_fee_bps": 50.0,
        "lending_rate_pct": 0.3,
        "collateral_requirement_pct": 105.0,
        "close_price": 10.0,
        "avg_daily_value": 10_000.0,
        "data_quality_note": "clean",
    } | overrides


def with_ingest_seq(rows: list[dict]) -> list[dict]:
    """Set each feed row's ``ingest_seq`` to its 1-based position, unless it already has one."""
    return [
        {"ingest_seq": position} | row for position, row in enumerate(rows, start=1)
    ]


def update(update_id: int, symbol: str | None, offset: int, **overrides) -> dict:
    return quote(symbol, offset, update_id=update_id, withdrawn=False) | overrides


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "lending_feed", with_ingest_seq(list(rows)))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet file to every input table in ``folder``. Unspecified tables get a file with no rows."""
    for table_name in INPUT_TABLES:
        path = folder / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        # Write under a temporary name, then rename, so a running stream never reads a partial file.
        pq.write_table(
            _to_arrow_table(table_name, rows_by_table.get(table_name, [])),
            path / "_incoming",
        )
        (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as tuples, sorted with nulls first. Return scalars if only one column is selected."""
    selected_df = df.select(*columns)
    rows = [tuple(row) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))
