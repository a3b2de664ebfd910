"""Dashboard queries over a folder of input tables or the table in a ``published`` folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import Settings
from borrowdesk.dashboard import dimensions, measures, pages
from borrowdesk.desk.sectors import sector_pressure
from borrowdesk.panel.inputs import open_inputs
from borrowdesk.panel.snapshots import latest_snapshot
from borrowdesk.sources.outputs import OutputFolder, write_parquet
from borrowdesk.sources.scratch import checkpoint


def market_overview(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return the overview page: the latest date's symbols with their sector pressure scores."""
    inputs = open_inputs(spark, data_dir, settings, published)
    snapshot = inputs.snapshot(*pages.OVERVIEW_COLUMNS)
    return pages.market_overview(snapshot, sector_pressure(snapshot, inputs.weights))


def stock_cards(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return the detail card for the given symbol, or for all symbols by default."""
    latest_rows = open_inputs(spark, data_dir, settings, published).last_metrics(
        *pages.CARD_COLUMNS
    )
    return (
        pages.stock_cards(latest_rows)
        if symbol is None
        else pages.build_stock_card(latest_rows, symbol)
    )


def stock_histories(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return history chart data for the given symbols, defaulting to the current watchlist."""
    inputs = open_inputs(spark, data_dir, settings, published)
    if symbols is not None:
        selected_symbols = spark.createDataFrame(
            [(symbol,) for symbol in symbols], "symbol string"
        )
        return pages.stock_histories(inputs.metrics(), selected_symbols)
    metrics = inputs.saved_metrics(
        "date", "symbol", "hard_to_borrow_flag", *pages.CHART_COLUMNS
    )
    return pages.stock_histories(
        metrics, latest_snapshot(metrics).filter("hard_to_borrow_flag")
    )


def market_kpis(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return the five headline KPIs in total, by month, by sector and by both."""
    inputs = open_inputs(spark, data_dir, settings, published)
    return measures.kpis_by_grain(inputs.metrics(), inputs.thresholds)


def htb_colours(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return each symbol's monitor colour for the latest date, each month and its full history."""
    inputs = open_inputs(spark, data_dir, settings, published)
    required_columns = (
        "date",
        "symbol",
        "utilization_pct",
        "borrow_fee_bps",
        "hard_to_borrow_flag",
    )
    return measures.colours_by_period(
        inputs.saved_metrics(*required_columns), inputs.thresholds
    )


def htb_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Count the hard-to-borrow symbols on each trading date."""
    return measures.htb_trend(
        open_inputs(spark, data_dir, settings, published).full_metrics()
    )


def sector_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Overwrite the stored sector dimension and return it."""
    dimension = dimensions.dim_sector(
        open_inputs(spark, data_dir, published=published).cleaned()
    )
    return write_parquet(dimension, OutputFolder.at(spark, out_dir).sector_dimension)


def calendar_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Overwrite the stored calendar dimension and return the activity for each calendar day."""
    activity = checkpoint(
        dimensions.daily_activity(
            open_inputs(spark, data_dir, settings, published).metrics()
        )
    )
    calendar = write_parquet(
        dimensions.dim_calendar(activity),
        OutputFolder.at(spark, out_dir).calendar_dimension,
    )
    return dimensions.join_calendar(activity, calendar)
