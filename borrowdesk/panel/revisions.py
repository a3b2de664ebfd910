"""Corrections to the reported panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from borrowdesk.operators.prefilter import prefiltered_semi_join
from borrowdesk.operators.ranking import first_per_key
from borrowdesk.panel.cleaning import HAS_KEY, null_non_finite
from borrowdesk.schemas import FEED, PANEL_KEY
from borrowdesk.sources.keyed_table import KeyedTable


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update by ``update_id`` per symbol and date, regardless of arrival order or duplicates."""
    return null_non_finite(
        first_per_key(updates.filter(HAS_KEY), PANEL_KEY, desc("update_id"))
    )


def apply_updates(reported: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the reported panel, delete withdrawn rows and return the feed columns."""
    unchanged = reported.join(
        updates.select(*PANEL_KEY).distinct(), PANEL_KEY, "left_anti"
    )
    upserts = get_latest_updates(updates).filter("NOT withdrawn")
    return unchanged.selectExpr(*FEED.names).unionByName(
        upserts.selectExpr(*FEED.names)
    )


def read_matching_rows(
    table: KeyedTable, incoming: DataFrame, version: int | None = None
) -> DataFrame:
    """Read the stored panel rows, as of ``version``, that match ``incoming`` on symbol and date.

    Only the dates in ``incoming`` are read, and a prefilter drops most non-matching rows before the shuffle.
    """
    return prefiltered_semi_join(
        table.read(version, table.days_of(incoming)), incoming, PANEL_KEY
    )
