"""The end-to-end daily batch, from the raw feed to reports and dashboard tables."""

from pyspark.sql import DataFrame

from borrowdesk.config import Settings
from borrowdesk.desk.diagnostics import htb_diagnostics
from borrowdesk.desk.views import METRICS_TABLE
from borrowdesk.panel.cleaning import clean
from borrowdesk.panel.metrics import repartition_by_date
from borrowdesk.plans.publication import publish
from borrowdesk.plans.stages import Stages
from borrowdesk.quality.audit import stage_row_counts
from borrowdesk.schemas import FEED
from borrowdesk.session import run_concurrently
from borrowdesk.sources.csv_stage import read_stage, write_csv
from borrowdesk.sources.files import mark_completed
from borrowdesk.sources.outputs import (
    OutputFolder,
    resolve_and_save_settings,
    write_report,
)
from borrowdesk.sources.scratch import checkpoint


def run_daily_batch(
    raw: DataFrame,
    eligibility_lists: DataFrame,
    out_dir: str,
    settings: Settings | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Overwrite the CSV stages, memo, diagnostics, published table and views, and return their row counts.

    Metrics are computed once and staged, and downstream outputs are derived from that stage. The raw, cleaned and
    metrics stages are written with ``compression``: 'gzip' or 'none'. Row counts are taken from the saved outputs.
    Weights are not checked here because ``SectorWeights`` already validates that they sum to 1.
    """
    spark = raw.sparkSession
    out = OutputFolder(out_dir)
    stages = Stages(
        spark, out, resolve_and_save_settings(spark, out, settings), compression
    )
    thresholds = stages.settings.thresholds
    weights = stages.settings.weights

    def write_derived_outputs() -> None:
        stages.save_metrics(eligibility_lists, clean(raw, sift=True))
        metrics = stages.metrics()
        run_concurrently(
            spark,
            lambda: write_csv(
                metrics.selectExpr(*FEED.names), out.cleaned, compression
            ),
            lambda: publish(
                repartition_by_date(metrics, thresholds),
                out.metrics_table,
                weights,
                gathered=True,
            ),
        )
        # Resuming a run requires each stage to be newer than its upstream stage.
        mark_completed(spark, out.metrics)
        table = spark.table(METRICS_TABLE)
        run_concurrently(
            spark,
            lambda: stages.save_reports(table),
            lambda: write_report(
                htb_diagnostics(table, thresholds), out, "diagnostics"
            ),
        )

    run_concurrently(
        spark, lambda: write_csv(raw, out.raw, compression), write_derived_outputs
    )
    outputs = {
        "raw": read_stage(spark, out.raw, FEED),
        "cleaned": stages.cleaned(),
        "metrics": stages.metrics(),
        "sector_pressure": stages.sector_pressure(),
        "table": spark.table(METRICS_TABLE),
        "watchlist": spark.table("v_hard_to_borrow"),
    }
    return checkpoint(stage_row_counts(outputs))
