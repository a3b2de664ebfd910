"""Explicit schemas. Schema inference is never used, because tickers such as FALSE or 1E5 must remain strings."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def subset(source: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``source``, in the order given."""
    return StructType([source[name] for name in names])


PANEL_KEY = ["date", "symbol"]

FEED = schema(
    date=DATE,
    symbol=STRING,
    sector=STRING,
    available_borrow_qty=LONG,
    total_lendable_qty=LONG,
    borrowed_qty=LONG,
    borrow_fee_bps=DOUBLE,
    lending_rate_pct=DOUBLE,
    collateral_requirement_pct=DOUBLE,
    close_price=DOUBLE,
    avg_daily_value=DOUBLE,
    data_quality_note=STRING,
)

METRICS = schema(
    FEED,
    short_eligible=BOOLEAN,
    utilization_pct=DOUBLE,
    available_borrow_value=DOUBLE,
    borrowed_value=DOUBLE,
    days_to_cover_proxy=DOUBLE,
    lending_rate_bps=DOUBLE,
    intermediary_spread_bps=DOUBLE,
    daily_available_change_pct=DOUBLE,
    daily_fee_change_bps=DOUBLE,
    hard_to_borrow_flag=BOOLEAN,
    hard_to_borrow_reason=STRING,
)

SECTOR_PRESSURE = schema(
    sector=STRING,
    avg_utilization=DOUBLE,
    avg_fee_bps=DOUBLE,
    htb_ratio=DOUBLE,
    n_util=DOUBLE,
    n_fee=DOUBLE,
    n_htb=DOUBLE,
    sector_pressure_score=DOUBLE,
    date=DATE,
)

# Maximum string lengths, in code points, that the relational metrics table accepts.
MAX_SYMBOL_LENGTH = 16
MAX_SECTOR_LENGTH = 64

RAW_FEED = schema(schema(ingest_seq=LONG, received_at=TIMESTAMP), FEED)

INPUT_TABLES = {
    "lending_feed": RAW_FEED,
    "feed_updates": schema(
        schema(update_id=LONG, received_at=TIMESTAMP, withdrawn=BOOLEAN), FEED
    ),
    "feed_lines": schema(
        line_id=LONG, file_name=STRING, line_no=LONG, line_text=STRING
    ),
    "custody_statements": schema(
        schema(entry_id=LONG),
        subset(
            FEED,
            "date",
            "symbol",
            "total_lendable_qty",
            "borrowed_qty",
            "borrow_fee_bps",
        ),
    ),
    "stock_universe": schema(
        symbol=STRING,
        sector=STRING,
        market=STRING,
        listed_on=DATE,
        delisted_on=DATE,
        merged_into=STRING,
    ),
    "eligibility_lists": schema(
        list_name=STRING, symbol=STRING, valid_from=DATE, valid_to=DATE
    ),
    "market_holidays": schema(
        market=STRING, date=DATE, holiday_name=STRING, closure=STRING
    ),
    "rule_sets": schema(
        rule_set=STRING,
        min_utilization_pct=DOUBLE,
        min_fee_bps=DOUBLE,
        min_days_to_cover=DOUBLE,
        axes_required=INT,
        weight_utilization=DOUBLE,
        weight_fee=DOUBLE,
        weight_htb=DOUBLE,
    ),
    "desk_sectors": schema(desk=STRING, sector=STRING),
    "locate_requests": schema(
        request_id=LONG, symbol=STRING, request_date=DATE, requested_qty=LONG
    ),
}
