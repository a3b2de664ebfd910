"""Compare point-in-time flags with their final values after late-arriving rows and corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions.borrow import htb_flag
from borrowdesk.functions.dates import to_utc_date
from borrowdesk.operators.ranking import first_per_key
from borrowdesk.panel.cleaning import (
    FILLED_COLUMNS,
    HAS_KEY,
    drop_unfillable,
    null_non_finite,
    repair_panel,
)
from borrowdesk.panel.metrics import borrow_metrics, with_levels
from borrowdesk.panel.revisions import apply_updates
from borrowdesk.panel.snapshots import latest_date
from borrowdesk.schemas import PANEL_KEY


def restated_flags(
    reported: DataFrame, updates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the historical flags that applying ``updates`` 'raised', 'cleared', 'added' or 'removed'.

    Only symbols with an update are recomputed. ``reported`` is scanned three times.
    """
    updated_keys = updates.select(*PANEL_KEY).distinct()
    affected_rows = reported.join(
        updates.select("symbol").distinct(), "symbol", "left_semi"
    )

    def compute_flags(panel: DataFrame, side: str) -> DataFrame:
        return borrow_metrics(repair_panel(panel), thresholds).selectExpr(
            *PANEL_KEY,
            f"hard_to_borrow_flag AS {side}",
            f"hard_to_borrow_reason AS reason_{side}",
        )

    fillable_symbols = (
        reported.groupBy("symbol")
        .agg(
            F.max("date").alias("date"),
            *(F.max(name).alias(name) for name in FILLED_COLUMNS),
        )
        .transform(drop_unfillable)
    )
    restatement = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("after"), "raised")
        .otherwise("cleared")
    )
    return (
        compute_flags(affected_rows, "before")
        .join(
            compute_flags(apply_updates(affected_rows, updates), "after"),
            PANEL_KEY,
            "full",
        )
        .filter(
            expr("(before IS TRUE) != (after IS TRUE)")
            & (col("date") <= latest_date(fillable_symbols))
        )
        .join(updated_keys.withColumn("directly_updated", lit(True)), PANEL_KEY, "left")
        .fillna(False, ["directly_updated"])
        .withColumn("restatement", restatement)
        .select(
            "symbol",
            "date",
            "restatement",
            "reason_before",
            "reason_after",
            "directly_updated",
        )
    )


def watchlist_as_known(
    raw: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each date's watchlist as known at end of day (UTC) with its final watchlist.

    To avoid replaying the feed once per date, each row gets the range of as-of dates on which it was the first
    known row for its symbol and date. A single pass per symbol then reconstructs every end-of-day state.
    """
    versions = _build_version_history(raw)
    flag = htb_flag(thresholds)
    known = with_levels(_get_rows_as_of_day_end(versions)).select(
        *PANEL_KEY, flag.alias("known")
    )
    final = with_levels(repair_panel(versions.filter("superseded_on IS NULL"))).select(
        *PANEL_KEY, flag.alias("final")
    )
    daily_counts = (
        known.unionByName(final, allowMissingColumns=True)
        .groupBy(*PANEL_KEY)
        .agg(F.max("known").alias("known"), F.max("final").alias("final"))
        .groupBy("date")
        .agg(
            expr("count(known) AS known_names"),
            expr("count_if(known) AS known_htb"),
            expr("count(final) AS final_names"),
            expr("count_if(final) AS final_htb"),
            expr("count_if(final AND known IS NOT TRUE) AS missed"),
            expr("count_if(known AND final IS NOT TRUE) AS false_alarms"),
        )
    )
    return daily_counts.filter("final_names > 0")


def _build_version_history(raw: DataFrame) -> DataFrame:
    """Return the row versions per symbol and date, valid from ``known_on`` to ``superseded_on`` (exclusive)."""
    arrivals = raw.filter(HAS_KEY).withColumn(
        "known_on", greatest("date", to_utc_date("received_at"))
    )
    deduplicated = first_per_key(
        arrivals, [*PANEL_KEY, "known_on"], "ingest_seq"
    ).repartition("symbol")
    arrival_window = Window.partitionBy("symbol", "date").orderBy("known_on")
    return (
        null_non_finite(deduplicated)
        .withColumn("least_known", F.min("ingest_seq").over(arrival_window))
        .filter("ingest_seq = least_known")
        .withColumn("superseded_on", lead("known_on").over(arrival_window))
    )


def _get_rows_as_of_day_end(versions: DataFrame) -> DataFrame:
    """Return the rows known by the end of their own date, forward-filled using only data known at that time."""
    symbol_window = Window.partitionBy("symbol")
    # A version that is never superseded is emitted once and carried forward by the cumulative window. A superseded
    # version must expire, so it is emitted for each as-of date on which it is valid and applies to that date only.
    last_as_of_date = expr(
        "if(superseded_on IS NULL, known_on, least(superseded_on - 1, last_date))"
    )
    exploded_versions = (
        versions.withColumn("last_date", F.max("date").over(symbol_window))
        .filter("known_on <= last_date")
        .withColumn("evening", explode(sequence("known_on", last_as_of_date)))
    )
    cumulative_window = symbol_window.orderBy("evening").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_day_window = symbol_window.orderBy("evening").rangeBetween(
        Window.currentRow, Window.currentRow
    )

    def get_latest_value(column: str) -> Column:
        dated_value = when(isnotnull(column), struct("date", column))
        latest_final_value = F.max(when(isnull("superseded_on"), dated_value)).over(
            cumulative_window
        )
        return greatest(latest_final_value, F.max(dated_value).over(same_day_window))[
            column
        ]

    filled = exploded_versions.withColumns(
        {column: get_latest_value(column) for column in FILLED_COLUMNS}
    )
    return drop_unfillable(filled.filter("evening = date"))
