"""Daily desk report queries over a folder of input tables or the table in a ``published`` folder."""

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import Settings
from borrowdesk.desk import diagnostics, locates, sectors, watchlist
from borrowdesk.panel.inputs import open_inputs


def sector_pressure_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return each sector's mean utilization, mean fee and fraction of flagged symbols on the latest date."""
    inputs = open_inputs(spark, data_dir, settings, published)
    return sectors.sector_pressure_inputs(inputs.snapshot(*sectors.SOURCE_COLUMNS))


def top_sectors_by_date(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return the sectors with the highest borrow pressure on each trading date."""
    inputs = open_inputs(spark, data_dir, settings, published)
    return sectors.top_sectors(
        sectors.sector_components(inputs.metrics()), count, inputs.weights
    )


def sector_component_trend(
    spark: SparkSession, data_dir: str, published: str | None = None
) -> DataFrame:
    """Return each sector's mean utilization and fee over time."""
    return sectors.sector_component_trend(
        open_inputs(spark, data_dir, published=published).metrics()
    )


def htb_watchlist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return the latest date's hard-to-borrow symbols, ranked by supply tightness, with short-sale eligibility."""
    inputs = open_inputs(spark, data_dir, settings, published)
    return watchlist.htb_watchlist(
        inputs.snapshot(*watchlist.WATCHLIST_COLUMNS, "hard_to_borrow_flag")
    )


def monitor_rankings(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return the latest date's top symbols by utilization, fee increase, availability decline and days-to-cover."""
    rank_columns = (ranking.column for ranking in watchlist.MONITOR_RANKINGS)
    snapshot = open_inputs(spark, data_dir, settings, published).snapshot(
        "sector", "hard_to_borrow_flag", *rank_columns
    )
    return watchlist.monitor_rankings(snapshot, count)


def top_htb_names_by_sector(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return the hard-to-borrow symbol with the tightest supply per sector and date."""
    return watchlist.top_htb_names_by_sector(
        open_inputs(spark, data_dir, settings, published).full_metrics()
    )


def htb_diagnostics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Return the correlations between the three axes and how often each meets its threshold."""
    inputs = open_inputs(spark, data_dir, settings, published)
    axis_columns = (axis.column for axis in inputs.thresholds.axes)
    return diagnostics.htb_diagnostics(
        inputs.saved_metrics("date", *axis_columns), inputs.thresholds
    )


def screen_locate_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Validate the ``locate_requests`` and allocate the last known availability to them."""
    inputs = open_inputs(spark, data_dir, settings, published)
    return locates.screen_requests(
        inputs.table("locate_requests"), inputs.metrics(), inputs.lists()
    )
