"""Clean the feed to one valid row per symbol and date.

Deduplication runs first, starting map-side before the shuffle. However often a symbol is re-sent, it then
has at most one row per date, which keeps all downstream per-symbol windows safe from skew.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, first, last, xxhash64

from borrowdesk.functions.borrow import history, pool_remainder
from borrowdesk.functions.numeric import finite
from borrowdesk.operators.prefilter import probably_among
from borrowdesk.operators.ranking import first_per_key
from borrowdesk.schemas import DOUBLE, FEED, PANEL_KEY
from borrowdesk.sources.scratch import scratch_table

HAS_KEY = "symbol IS NOT NULL AND date IS NOT NULL"
FILLED_COLUMNS = ("borrow_fee_bps", "lending_rate_pct")


def clean(
    raw: DataFrame, arrival_order: Sequence[str] = ("ingest_seq",), sift: bool = False
) -> DataFrame:
    """Return the twelve feed columns with duplicates removed, fees and rates filled and quantities repaired."""
    return repair_panel(first_rows(raw, arrival_order, sift).selectExpr(*FEED.names))


def first_rows(
    raw: DataFrame, arrival_order: Sequence[str] = ("ingest_seq",), sift: bool = False
) -> DataFrame:
    """Deduplicate by symbol and date, keeping the first row to arrive. Rows with a null key are dropped.

    ``sift`` enables a prefilter that gives the same result and helps when most columns are selected: a key-only
    pass eagerly counts the keys, and only possible duplicates are shuffled. ``raw`` is then scanned three times.
    """
    keyed = raw.filter(HAS_KEY)
    if not sift:
        return null_non_finite(first_per_key(keyed, PANEL_KEY, *arrival_order))
    # Hash collisions only add duplicate candidates, which are then compared on the exact key.
    hashed = keyed.withColumn("_digest", xxhash64(*PANEL_KEY))
    duplicate_hashes = scratch_table(
        hashed.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    flagged = probably_among(hashed, duplicate_hashes, "_digest", "_suspect")
    unique, candidates = (
        flagged.filter(condition).select(*raw.columns)
        for condition in ("NOT _suspect", "_suspect")
    )
    return null_non_finite(
        unique.unionByName(first_per_key(candidates, PANEL_KEY, *arrival_order))
    )


def repair_panel(reported: DataFrame) -> DataFrame:
    """Fill and repair a panel that is already deduplicated by symbol and date."""
    filled = drop_unfillable(fill_gaps(reported, FILLED_COLUMNS))
    return relabel_repaired(recompute_availability(filled))


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null. In Spark, NaN would otherwise exceed every threshold."""
    return df.withColumns(
        {
            field.name: _finite(field.name)
            for field in df.schema
            if field.dataType == DOUBLE
        }
    )


def fill_gaps(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls within each symbol, then backfill any leading nulls."""
    return panel.withColumns(
        {name: coalesce(_forward_fill(name), _first_non_null(name)) for name in columns}
    )


def drop_unfillable(filled: DataFrame) -> DataFrame:
    """Drop symbols that never report a fee or never report a rate."""
    return filled.dropna(subset=FILLED_COLUMNS)


def recompute_availability(panel: DataFrame) -> DataFrame:
    """Recompute every row's availability from its lendable and borrowed quantities, also fixing negative values."""
    return panel.withColumn("available_borrow_qty", pool_remainder())


def relabel_repaired(panel: DataFrame) -> DataFrame:
    """Set the sender's data quality note to 'repaired' for issues that cleaning fixes."""
    note = expr(
        "if(data_quality_note IN ('missing_fee', 'negative_qty'), 'repaired', data_quality_note)"
    )
    return panel.withColumn("data_quality_note", note)


_finite = cache(finite)


@cache
def _forward_fill(column: str) -> Column:
    running_window = history().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(column, ignorenulls=True).over(running_window)


@cache
def _first_non_null(column: str) -> Column:
    # Spark evaluates a whole-partition frame once, but a frame from the current row onward once per row.
    full_window = history().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return first(column, ignorenulls=True).over(full_window)
