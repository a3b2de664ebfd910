"""Incrementally maintain a metrics table from a stored panel. Cost scales with the changes, not the history.

A row's metrics depend on the symbol's previous row and its nearest reported fee and rate. A state table (``ends``)
holds the latest of each per symbol, so a new date needs no other history. A late or corrected row affects only the
date range (*span*) between the reported values before and after it, and only the weeks covering those spans are read.
"""

from contextlib import ExitStack
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_xor,
    collect_set,
    date_from_unix_date,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from borrowdesk.config import Thresholds
from borrowdesk.functions.borrow import date_if_reported
from borrowdesk.operators.intervals import merge_intervals
from borrowdesk.operators.prefilter import prefiltered_semi_join, split_by_bloom_filter
from borrowdesk.panel.cleaning import FILLED_COLUMNS, repair_panel
from borrowdesk.panel.eligibility import eligible_periods
from borrowdesk.panel.metrics import (
    borrow_metrics,
    compute_metrics,
    with_eligibility,
    with_htb_flag,
)
from borrowdesk.schemas import DATE, FEED, METRICS, PANEL_KEY, schema, subset
from borrowdesk.sources.keyed_table import NO_VERSION, Days, KeyedTable
from borrowdesk.sources.scratch import temporary_table

_POOL_COLUMNS = ("total_lendable_qty", "borrowed_qty")
_SYMBOL_STATE_SCHEMA = schema(
    subset(FEED, "symbol", "date", *_POOL_COLUMNS, *FILLED_COLUMNS), first_date=DATE
)
_CHANGE_COLUMNS = ("symbol", "changed_from", "changed_to", "first_date", "last_date")
_SPAN_COLUMNS = ("symbol", "read_from", "due_from", "due_to")

# Initial number of days to search around a change for the nearest reported values, and its growth per iteration.
_INITIAL_MARGIN_DAYS = 7
_MARGIN_GROWTH_FACTOR = 8


class StoredMetrics:
    """The metrics table (``table``) and per-symbol state table (``ends``), stored in one folder.

    Both use the panel's version numbers, so the next run detects an interrupted refresh as still pending.
    """

    def __init__(self, panel: KeyedTable, folder: str) -> None:
        self.panel = panel
        self.table = KeyedTable(
            panel.spark, f"{folder}/metrics", METRICS, PANEL_KEY, day="date"
        )
        self.ends = KeyedTable(
            panel.spark, f"{folder}/ends", _SYMBOL_STATE_SCHEMA, ["symbol"]
        )

    def refresh(
        self,
        eligibility_lists: DataFrame,
        thresholds: Thresholds,
        restate: bool = False,
    ) -> None:
        """Update the metrics to the panel's current version, with the same result as a full rebuild.

        Changed eligibility lists or thresholds raise ``ValueError`` unless ``restate`` allows recomputing all history.
        """
        current_version = self.table.version()
        target_version = self.panel.version()
        fingerprint = _config_fingerprint(eligibility_lists, thresholds)
        config_unchanged = self.table.note() == fingerprint
        if not (config_unchanged or restate or current_version == NO_VERSION):
            raise ValueError(
                f"{self.table.path} rests on other thresholds or lists; run apply_new_settings first"
            )
        if config_unchanged and current_version < target_version:
            with ExitStack() as stack:
                self._revise(
                    current_version,
                    target_version,
                    eligibility_lists,
                    thresholds,
                    stack,
                )
        elif not config_unchanged and target_version != NO_VERSION:
            if (
                current_version == target_version
                and self.table.note()["lists"] == fingerprint["lists"]
            ):
                # Thresholds affect only the flag and its reason, and both can be recomputed from the stored row.
                metrics = with_htb_flag(self.table.read(gathered=True), thresholds)
            else:
                reported = _get_active_feed_rows(self.panel.read())
                self.ends.overwrite(target_version, _compute_symbol_state(reported))
                metrics = compute_metrics(
                    repair_panel(reported), eligibility_lists, thresholds
                )
            self.table.overwrite(target_version, metrics, fingerprint)

    def _revise(
        self,
        current_version: int,
        target_version: int,
        eligibility_lists: DataFrame,
        thresholds: Thresholds,
        stack: ExitStack,
    ) -> None:
        changes = self.panel.changed_rows(after=current_version)
        symbols = stack.enter_context(
            temporary_table(
                _get_changed_symbols(changes, self.ends.read(current_version))
            )
        )
        spans = self._disturbed_spans(
            _merge_change_ranges(changes, symbols.filter("revised")), stack
        )
        days = _collect_span_days(spans, "read_from", "due_to")

        old_state = symbols.filter("date IS NOT NULL").selectExpr(
            *_SYMBOL_STATE_SCHEMA.names
        )
        appended = _get_active_feed_rows(changes).join(
            symbols.filter("NOT revised"), "symbol", "left_semi"
        )
        span_rows = _filter_to_spans(
            _get_active_feed_rows(self.panel.read(target_version, days)),
            spans,
            "read_from",
        )
        retained_state = old_state.join(
            _explode_span_keys(spans, "read_from", "due_to"), PANEL_KEY, "left_anti"
        )
        feed_rows = appended.withColumn("appended", lit(True)).unionByName(
            span_rows, allowMissingColumns=True
        )
        input_df = stack.enter_context(
            temporary_table(
                feed_rows.unionByName(retained_state, allowMissingColumns=True)
            )
        )

        # A symbol whose rows are all withdrawn gets null state. Write the state first so it never lags the metrics.
        new_state = symbols.select("symbol", "first_date").join(
            _compute_symbol_state(input_df).drop("first_date"), "symbol", "left"
        )
        self.ends.upsert(target_version, new_state)

        spans_by_symbol = spans.groupBy("symbol").agg(
            expr("collect_list(struct(due_from, due_to)) AS spans")
        )
        needs_update = "appended OR exists(spans, span -> date BETWEEN span.due_from AND span.due_to)"
        recomputed = (
            borrow_metrics(repair_panel(input_df), thresholds)
            .join(spans_by_symbol, "symbol", "left")
            .filter(needs_update)
        )
        self.table.replace(
            target_version,
            _filter_to_spans(self.table.read(current_version, days), spans, "due_from"),
            with_eligibility(recomputed, eligibility_lists),
        )

    def _disturbed_spans(self, changes: DataFrame, stack: ExitStack) -> DataFrame:
        """Return each change range's span to recompute (``due_from`` to ``due_to``) and its ``read_from`` date.

        The search widens only for symbols that lack a reported fee or rate nearby.
        """
        unresolved = stack.enter_context(temporary_table(changes))
        spans = unresolved.limit(0).selectExpr(
            "symbol", *(f"first_date AS {name}" for name in _SPAN_COLUMNS[1:])
        )
        margin_days = _INITIAL_MARGIN_DAYS
        while days := _collect_span_days(
            search_ranges := _with_margin(unresolved, margin_days),
            "search_from",
            "search_to",
        ):
            candidate_spans = stack.enter_context(
                temporary_table(
                    _find_recompute_spans(
                        search_ranges, _get_active_feed_rows(self.panel.read(days=days))
                    )
                )
            )
            spans = spans.unionByName(candidate_spans.select(*_SPAN_COLUMNS).dropna())
            unresolved = candidate_spans.filter(
                "read_from IS NULL OR due_to IS NULL"
            ).select(*_CHANGE_COLUMNS)
            margin_days *= _MARGIN_GROWTH_FACTOR
        return spans


def _config_fingerprint(eligibility_lists: DataFrame, thresholds: Thresholds) -> dict:
    """Return the thresholds and a hash of the eligibility lists, the only metrics inputs besides the panel."""
    digest = (
        eligible_periods(eligibility_lists)
        .agg(bit_xor(xxhash64("symbol", "valid_from", "valid_to")))
        .first()[0]
    )
    return {"thresholds": asdict(thresholds), "lists": digest}


def _get_active_feed_rows(stored: DataFrame) -> DataFrame:
    active = stored.filter("NOT withdrawn") if "withdrawn" in stored.columns else stored
    return active.selectExpr(*FEED.names)


def _compute_symbol_state(reported: DataFrame) -> DataFrame:
    """Return each symbol's latest date and pool quantities, last reported fee and rate, and first date."""
    return reported.groupBy("symbol").agg(
        F.max("date").alias("date"),
        *(max_by(column, "date").alias(column) for column in _POOL_COLUMNS),
        *(
            max_by(column, date_if_reported(column)).alias(column)
            for column in FILLED_COLUMNS
        ),
        F.min("date").alias("first_date"),
    )


def _get_changed_symbols(changes: DataFrame, state: DataFrame) -> DataFrame:
    """Return each changed symbol with its previous state, date bounds and a ``revised`` flag.

    An existing symbol is revised if it has both a fee and a rate, and either has a change on or before its last
    stored date or was previously missing the fee or rate.
    """
    change_summary = changes.groupBy("symbol").agg(
        F.min("date").alias("changed_from"),
        F.max("date").alias("changed_to"),
        *(F.max(column).alias(f"new_{column}") for column in FILLED_COLUMNS),
    )
    was_unpriced = " OR ".join(f"{column} IS NULL" for column in FILLED_COLUMNS)
    is_priced = " AND ".join(
        f"coalesce({column}, new_{column}) IS NOT NULL" for column in FILLED_COLUMNS
    )
    return change_summary.join(state, "symbol", "left").withColumns(
        {
            "revised": expr(
                f"date IS NOT NULL AND {is_priced} AND (changed_from <= date OR {was_unpriced})"
            ),
            "first_date": least("first_date", "changed_from"),
            "last_date": greatest("date", "changed_to"),
        }
    )


def _merge_change_ranges(changes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Merge each symbol's changed dates into ranges wherever their search margins would overlap."""
    change_ranges = changes.selectExpr(
        "symbol", "date AS changed_from", "date AS changed_to"
    )
    group_keys = ["symbol", "first_date", "last_date"]
    symbol_ranges = change_ranges.join(symbols.select(*group_keys), "symbol")
    return merge_intervals(
        symbol_ranges,
        group_keys,
        "changed_from",
        "changed_to",
        2 * _INITIAL_MARGIN_DAYS,
    )


def _with_margin(changes: DataFrame, margin_days: int) -> DataFrame:
    return changes.selectExpr(
        "*",
        f"greatest(first_date, changed_from - {margin_days}) AS search_from",
        f"least(last_date, changed_to + {margin_days}) AS search_to",
    )


def _find_recompute_spans(search_ranges: DataFrame, reported: DataFrame) -> DataFrame:
    """Bound each change range by the nearest fee and rate on either side; null if the search range is too narrow.

    Unless both were reported before the change, backfilling extends its effect to the symbol's first date.
    """

    def nearest_report_date(agg_func, column: str, condition: str) -> Column:
        return agg_func(when(expr(condition), date_if_reported(column)))

    previous_dates = array(
        *(
            nearest_report_date(F.max, column, "date < changed_from")
            for column in FILLED_COLUMNS
        )
    )
    next_dates = array(
        *(
            nearest_report_date(F.min, column, "date > changed_to")
            for column in FILLED_COLUMNS
        )
    )
    join_condition = expr(
        "symbol = reporter AND date BETWEEN search_from AND search_to"
    )
    # To shrink the shuffle, prefilter to the searched symbols and reduce the fee and rate to presence flags.
    reports = split_by_bloom_filter(reported, search_ranges, ["symbol"])[0].selectExpr(
        "symbol AS reporter",
        "date",
        *(f"if({column} IS NULL, NULL, true) AS {column}" for column in FILLED_COLUMNS),
    )
    bounded = (
        search_ranges.join(reports, join_condition, "left")
        .groupBy(*search_ranges.columns)
        .agg(
            when(forall(previous_dates, isnotnull), array_min(previous_dates)).alias(
                "priced_from"
            ),
            when(forall(next_dates, isnotnull), array_max(next_dates)).alias(
                "priced_again"
            ),
        )
    )
    return bounded.selectExpr(
        *_CHANGE_COLUMNS,
        "coalesce(priced_from, if(search_from = first_date, first_date, NULL)) AS read_from",
        "if(priced_from IS NULL, first_date, changed_from) AS due_from",
        "coalesce(priced_again, if(search_to = last_date, last_date, NULL)) AS due_to",
    )


def _filter_to_spans(df: DataFrame, spans: DataFrame, start_column: str) -> DataFrame:
    return prefiltered_semi_join(
        df, _explode_span_keys(spans, start_column, "due_to"), PANEL_KEY
    )


def _explode_span_keys(
    spans: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Explode each span into one (``symbol``, ``date``) row per day."""
    days = spans.select(
        "symbol",
        explode(sequence(unix_date(start_column), unix_date(end_column))).alias("day"),
    )
    return days.select("symbol", date_from_unix_date("day").alias("date"))


def _collect_span_days(spans: DataFrame, start_column: str, end_column: str) -> Days:
    """Collect the spans' distinct dates to the driver. The result is bounded by the number of calendar days."""
    return (
        _explode_span_keys(spans, start_column, end_column)
        .agg(collect_set("date"))
        .first()[0]
    )
