"""Jobs that read a folder of input tables. If ``out_dir`` is omitted, each writes to a new shared folder.

The first job that writes metrics to an output folder pins its ``settings`` until ``apply_new_settings`` changes
them. ``published`` is the output folder of an earlier publication; when it is set, the job reads that published
table instead of the feed.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from borrowdesk.config import SectorWeights, Settings, Thresholds
from borrowdesk.dashboard import desks
from borrowdesk.desk import memo, sectors
from borrowdesk.operators.reshape import union_labelled
from borrowdesk.panel.cleaning import clean
from borrowdesk.panel.deliveries import read_delivered_lines
from borrowdesk.panel.inputs import Inputs, open_inputs
from borrowdesk.panel.metrics import compute_metrics, repartition_by_date
from borrowdesk.panel.snapshots import latest_snapshot
from borrowdesk.plans import ingest, publication
from borrowdesk.plans.daily_batch import run_daily_batch
from borrowdesk.plans.serving import change_settings, control_totals, serve_store
from borrowdesk.plans.stages import Stages, export_sorted
from borrowdesk.plans.store import PanelStore
from borrowdesk.quality.reconciliation import score_parity
from borrowdesk.session import run_concurrently
from borrowdesk.sources.csv_stage import read_raw_feed
from borrowdesk.sources.outputs import OutputFolder, resolve_and_save_settings
from borrowdesk.sources.scratch import checkpoint, scratch_table

# Weights supply more heavily than cost and crowding, with thresholds that trigger earlier.
SUPPLY_LED_SETTINGS = Settings(
    Thresholds(
        utilization_pct=80.0,
        fee_bps=400.0,
        days_to_cover=3.0,
        availability_drop_pct=-10.0,
        fee_jump_bps=50.0,
    ),
    SectorWeights(utilization=0.6, fee=0.2, htb=0.2),
)


def daily_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
    feed_csv: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Run the full daily batch on ``lending_feed`` or a raw CSV feed and return each stage's row count."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.feed() if feed_csv is None else read_raw_feed(spark, feed_csv)
    return run_daily_batch(
        raw, inputs.lists(), OutputFolder.at(spark, out_dir).root, settings, compression
    )


def ingest_feed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Parse deliveries from ``feed_lines`` or a folder of CSV files into typed rows, quarantining invalid lines."""
    out = OutputFolder.at(spark, out_dir)
    if csv_folder is not None:
        return ingest.ingest_folder(spark, csv_folder, out)
    return ingest.ingest_lines(Inputs(spark, data_dir).table("feed_lines"), out)


def clean_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw feed, save the result as CSV and return it."""
    stages = Stages(spark, OutputFolder.at(spark, out_dir))
    stages.save_cleaned(Inputs(spark, data_dir).feed())
    return stages.cleaned()


def daily_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Compute metrics for every cleaned row, save them as CSV and return them."""
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings)
    stages = Stages(spark, out, inputs.settings)
    stages.save_metrics(inputs.lists(), inputs.cleaned())
    return stages.metrics()


def sector_pressure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_date: datetime.date | None = None,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Compute sector pressure scores for one date (default: the latest), save them as CSV and return them."""
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings, published)
    stages = Stages(spark, out, inputs.settings)
    stages.save_sector_pressure(
        inputs.snapshot(*sectors.SOURCE_COLUMNS, on_date=on_date)
    )
    return stages.sector_pressure()


def desk_memo(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Write the latest date's memo as Markdown and return its summary fields and text."""
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings, published)
    return Stages(spark, out, inputs.settings).save_memo(
        inputs.snapshot(*memo.SOURCE_COLUMNS)
    )


def memo_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Write a memo for every trading date and return their summary fields."""
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings, published)
    memos = checkpoint(
        memo.desk_memo(inputs.metrics(), inputs.thresholds, inputs.weights)
    )
    memo.write_memo_archive(memos, out.memo_archive)
    return memos.drop("memo")


def resume_from_saved_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Complete the batch in three separate runs, each with only its required inputs, and return the saved metrics.

    Stages already completed in ``out_dir`` are reused regardless of their compression. The cleaned and metrics
    stages are written with ``compression``: 'gzip' or 'none'.
    """
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings)
    Stages(spark, out, compression=compression).resume(
        raw=inputs.feed(), until="cleaned"
    )
    Stages(spark, out, inputs.settings, compression).resume(
        lists=inputs.lists(), until="metrics"
    )
    Stages(spark, out, inputs.settings).resume()
    return Stages(spark, out).metrics()


def export_sorted_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned panel in global sort order and return each row's position in the export."""
    exported = export_sorted(
        Inputs(spark, data_dir).cleaned(), OutputFolder.at(spark, out_dir).sorted_panel
    )
    return exported.select(
        "row_no", "symbol", "date", "available_borrow_qty", "borrow_fee_bps"
    )


def publish_table_and_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Replace the catalog's metrics table and views, and return control totals read back from them."""
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings)
    _publish_feed(inputs, out)
    return checkpoint(publication.publication_summary(spark))


def desk_sector_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    desk: str | None = None,
    settings: Settings | None = None,
    published: str | None = None,
) -> DataFrame:
    """Publish the table and its four views filtered to each desk's sectors, and summarize them for one or all desks.

    Each per-desk view uses the original name with a ``_by_desk`` suffix and has a ``desk`` column to filter on.
    """
    _serve_from_catalog(
        *_open_inputs_and_output(spark, data_dir, out_dir, settings, published),
        published
    )
    return checkpoint(desks.summarize_slices(publication.read_for_desks(spark, desk)))


def sector_pressure_parity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Save the sector table, publish the views, and compare the two sets of scores."""
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings)
    metrics = checkpoint(inputs.full_metrics())
    stages = Stages(spark, out, inputs.settings)
    run_concurrently(
        spark,
        lambda: stages.save_sector_pressure(latest_snapshot(metrics)),
        lambda: publication.publish(metrics, out.metrics_table, inputs.weights),
    )
    return checkpoint(
        score_parity(
            stages.sector_pressure(), spark.sql("SELECT * FROM v_sector_pressure")
        )
    )


def merge_feed_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections, late-arriving rows and withdrawals into the stored panel and return it."""
    inputs = Inputs(spark, data_dir)
    store = PanelStore(spark, OutputFolder.at(spark, out_dir).store)
    store.initialize(inputs.feed())
    store.merge_updates(inputs.table("feed_updates"))
    return store.reported()


def refresh_metrics_after_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Merge the updates, recompute the affected metrics and return the stored metrics."""
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings)
    store = _open_refreshed_store(inputs, out)
    store.merge_updates(inputs.table("feed_updates"))
    _refresh_outputs(store, inputs, out)
    return store.metrics.table.read()


def append_delivered_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_folder: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Append new deliveries to the stored panel and metrics, and return the metrics rows inserted by this run."""
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, settings)
    store = _open_refreshed_store(inputs, out)
    previous_version = store.metrics.table.version()
    store.append_lines(
        inputs.table("feed_lines")
        if csv_folder is None
        else read_delivered_lines(spark, csv_folder)
    )
    _refresh_outputs(store, inputs, out)
    return store.metrics_added_since(previous_version)


def apply_new_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = SUPPLY_LED_SETTINGS,
) -> DataFrame:
    """Apply new settings and the current eligibility lists to the stored metrics and all downstream outputs.

    Returns control totals for the table, views, memo and diagnostics per ``phase``: 'standard' (before the change),
    'changed' (after it) and 'refreshed' (after a regular run that applies ``feed_updates`` without explicit settings).
    """
    inputs, out = _open_inputs_and_output(spark, data_dir, out_dir, None)
    store = PanelStore(spark, out.store)
    # Don't refresh an existing store first: the refresh could reject the lists or settings being applied.
    if store.metrics.table.note() is None:
        store = _open_refreshed_store(inputs, out)
    serve_store(out, store)
    totals_by_phase = {"standard": control_totals(spark, out)}
    change_settings(out, inputs.lists(), settings)
    totals_by_phase["changed"] = control_totals(spark, out)
    refresh_metrics_after_updates(spark, data_dir, out.root)
    totals_by_phase["refreshed"] = control_totals(spark, out)
    return union_labelled(totals_by_phase, "phase")


def _open_inputs_and_output(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings | None,
    published: str | None = None,
) -> tuple[Inputs, OutputFolder]:
    """Return a job's inputs and output folder, ensuring that their settings match."""
    out = OutputFolder.at(spark, out_dir)
    if published is None:
        return (
            Inputs(spark, data_dir, resolve_and_save_settings(spark, out, settings)),
            out,
        )
    inputs = open_inputs(spark, data_dir, settings, published)
    resolve_and_save_settings(spark, out, inputs.settings)
    return inputs, out


def _publish_feed(inputs: Inputs, out: OutputFolder) -> None:
    metrics = compute_metrics(
        clean(inputs.feed(), sift=True), inputs.lists(), inputs.thresholds
    )
    publication.publish(
        repartition_by_date(metrics, inputs.thresholds),
        out.metrics_table,
        inputs.weights,
        gathered=True,
    )


def _serve_from_catalog(
    inputs: Inputs, out: OutputFolder, published: str | None
) -> None:
    if published is None:
        _publish_feed(inputs, out)
    else:
        publication.attach(
            inputs.spark, OutputFolder(published).metrics_table, inputs.weights
        )
    publication.serve_desks(inputs.table("desk_sectors"), out.desk_selections)


def _open_refreshed_store(inputs: Inputs, out: OutputFolder) -> PanelStore:
    """Open the output folder's store, initialize it from the feed if it is new, and refresh its metrics."""
    store = PanelStore(inputs.spark, out.store)
    store.initialize(inputs.feed())
    store.metrics.refresh(inputs.lists(), inputs.thresholds)
    return store


def _refresh_outputs(store: PanelStore, inputs: Inputs, out: OutputFolder) -> None:
    """Refresh the stored metrics and, if they have been published before, their downstream outputs."""
    store.metrics.refresh(inputs.lists(), inputs.thresholds)
    if store.published_as() is not None:
        serve_store(out, store)
