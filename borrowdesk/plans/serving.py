"""Serve outputs from a folder's stored metrics and apply settings changes consistently across them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from borrowdesk.config import Settings
from borrowdesk.desk.diagnostics import htb_diagnostics
from borrowdesk.desk.views import METRICS_TABLE
from borrowdesk.plans.stages import Stages
from borrowdesk.plans.store import PanelStore
from borrowdesk.schemas import FEED
from borrowdesk.session import run_concurrently
from borrowdesk.sources import files
from borrowdesk.sources.csv_stage import stage_compression
from borrowdesk.sources.outputs import (
    OutputFolder,
    read_report,
    save_settings,
    resolve_settings,
    write_report,
)
from borrowdesk.sources.scratch import checkpoint
from borrowdesk.streaming.panel import DailyMetrics

_MEMO_SCHEMA = (
    "declining_names long, htb_names long, top_sector string, top_name string"
)


def serve_store(out: OutputFolder, store: PanelStore) -> None:
    """Refresh the published table, its views, the memo and the diagnostics from the stored metrics."""
    spark = store.spark
    settings = resolve_settings(spark, out)
    store.publish(out.metrics_table, settings.weights)
    stages = Stages(spark, out, settings)
    table = spark.table(METRICS_TABLE)
    run_concurrently(
        spark,
        lambda: write_report(
            stages.save_memo(spark.table("v_latest_snapshot")).drop("memo"),
            out,
            "memo_facts",
        ),
        lambda: write_report(
            htb_diagnostics(table, settings.thresholds), out, "diagnostics"
        ),
    )


def change_settings(out: OutputFolder, lists: DataFrame, settings: Settings) -> None:
    """Backfill the folder's store, stream and CSV stages in full with the given settings and eligibility lists.

    The settings are saved first, so if the change is interrupted, tables not yet backfilled reject refreshes until
    it is rerun. Streaming alerts already emitted are not retracted, and databases are updated on their next load.
    """
    spark = lists.sparkSession
    save_settings(spark, out, settings)
    store = PanelStore(spark, out.store)
    for stored_metrics in (
        store.metrics,
        DailyMetrics(spark, f"{out.streams}/daily_metrics", lists).metrics,
    ):
        stored_metrics.refresh(lists, settings.thresholds, restate=True)
    if files.completed_at(spark, out.metrics) is not None:
        stages = Stages(spark, out, settings, stage_compression(spark, out.metrics))
        stages.save_metrics(lists, checkpoint(stages.metrics().selectExpr(*FEED.names)))
        stages.save_reports()
    if store.published_as() is not None:
        serve_store(out, store)


def control_totals(spark: SparkSession, out: OutputFolder) -> DataFrame:
    """Return one row of control totals read back from the published table, views, memo and diagnostics."""
    memo = read_report(spark, out, "memo_facts", _MEMO_SCHEMA)
    diagnostics = read_report(spark, out, "diagnostics", "firing_panel double")
    totals = spark.table(METRICS_TABLE).agg(
        expr("count_if(hard_to_borrow_flag) AS htb_rows"),
        expr("count_if(hard_to_borrow_reason = 'normal') AS normal_rows"),
    )
    subqueries = {
        "watchlist_rows": spark.table("v_hard_to_borrow").agg(count("*")),
        "score_sum": spark.table("v_sector_pressure").agg(
            F.sum("sector_pressure_score")
        ),
        "memo": memo.select(struct("*")),
        "firing_sum": diagnostics.agg(F.sum("firing_panel")),
    }
    summary = totals.withColumns(
        {name: subquery.scalar() for name, subquery in subqueries.items()}
    )
    return checkpoint(
        summary.select(
            *totals.columns, "watchlist_rows", "score_sum", "memo.*", "firing_sum"
        )
    )
