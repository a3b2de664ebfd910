"""Publish the metrics table and its views to the Spark catalog so SQL clients can query them by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from borrowdesk.config import EQUAL_WEIGHTS, SectorWeights
from borrowdesk.desk.views import (
    DESK_VIEWS,
    METRICS_TABLE,
    SELECTIONS_TABLE,
    VIEW_NAMES,
    desk_view_definitions,
    view_definitions,
)
from borrowdesk.operators.reshape import union_labelled
from borrowdesk.schemas import METRICS
from borrowdesk.sources.files import (
    TABLE_CODEC,
    success_marker_writer,
    qualify_path,
    safe_overwrite_writer,
)
from borrowdesk.sources.keyed_table import Days


def publish(
    metrics: DataFrame,
    folder: str,
    weights: SectorWeights = EQUAL_WEIGHTS,
    gathered: bool = False,
) -> None:
    """Overwrite the metrics table in ``folder`` and replace its four views in the session's current database.

    Set ``gathered`` to skip a shuffle when each date's rows are already colocated in a few partitions.
    """
    publish_table(metrics, folder, gathered)
    register_views(metrics.sparkSession, weights)


def publish_table(metrics: DataFrame, folder: str, gathered: bool = False) -> None:
    """Overwrite the metrics table, partitioned by date and sorted by sector to match dashboard filters."""
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    path = qualify_path(metrics.sparkSession, folder)
    writer = safe_overwrite_writer(
        _partition_and_sort(metrics, gathered), path
    ).partitionBy("date")
    writer.saveAsTable(
        METRICS_TABLE, format="parquet", path=path, compression=TABLE_CODEC
    )


def republish_days(
    metrics: DataFrame,
    days: Days,
    folder: str,
    weights: SectorWeights = EQUAL_WEIGHTS,
    gathered: bool = False,
) -> None:
    """Overwrite the partitions for ``days`` with ``metrics``, leaving all other partitions untouched."""
    writer = success_marker_writer(_partition_and_sort(metrics, gathered)).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        folder, mode="overwrite", partitionBy="date", compression=TABLE_CODEC
    )
    for empty_date in set(days).difference(metrics.agg(collect_set("date")).first()[0]):
        partition_path = f"{folder}/date={empty_date}"
        safe_overwrite_writer(metrics.drop("date").limit(0), partition_path).parquet(
            partition_path
        )
    attach(metrics.sparkSession, folder, weights)


def attach(
    spark: SparkSession, folder: str, weights: SectorWeights = EQUAL_WEIGHTS
) -> None:
    """Register the table and views for data already published to ``folder``, possibly by another session."""
    schema_ddl = spark.read.schema(METRICS).parquet(folder).schema.toDDL()
    location = qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {METRICS_TABLE}")
    spark.sql(
        f"CREATE TABLE {METRICS_TABLE} ({schema_ddl}) USING parquet PARTITIONED BY (date) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(METRICS_TABLE)
    register_views(spark, weights)


def register_views(spark: SparkSession, weights: SectorWeights = EQUAL_WEIGHTS) -> None:
    """Create or replace the views. They are not materialized, so they always reflect the current table."""
    _create_views(spark, view_definitions(weights))


def serve_desks(desk_sectors: DataFrame, folder: str) -> None:
    """Overwrite the desks' sector selections in ``folder`` and replace the ``_by_desk`` views."""
    path = qualify_path(desk_sectors.sparkSession, folder)
    selections = desk_sectors.select("desk", "sector").distinct()
    safe_overwrite_writer(selections, path).saveAsTable(
        SELECTIONS_TABLE, format="parquet", path=path
    )
    _create_views(desk_sectors.sparkSession, desk_view_definitions())


def read_published(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the metrics table and its views, keyed by name."""
    table = spark.table(METRICS_TABLE).selectExpr(*METRICS.names)
    return {METRICS_TABLE: table} | {view: spark.table(view) for view in VIEW_NAMES}


def read_for_desks(
    spark: SparkSession, desk: str | None = None
) -> dict[str, DataFrame]:
    """Return the per-desk views, keyed by base table or view name and optionally filtered to one ``desk``."""
    desk_filter = lit(True) if desk is None else col("desk") == desk
    return {
        name: spark.table(view).filter(desk_filter) for name, view in DESK_VIEWS.items()
    }


def publication_summary(spark: SparkSession) -> DataFrame:
    """Return control totals for the published table and each view, read back through the catalog."""

    def summarize(df: DataFrame) -> DataFrame:
        fee_column = (
            "borrow_fee_bps" if "borrow_fee_bps" in df.columns else "avg_fee_bps"
        )
        return df.selectExpr(
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
            "count(DISTINCT sector) AS sector_count",
            f"sum({fee_column}) AS fee_sum",
        )

    return union_labelled(
        {name: summarize(df) for name, df in read_published(spark).items()},
        "object_name",
    )


def _partition_and_sort(metrics: DataFrame, gathered: bool) -> DataFrame:
    # Rebalance to limit the number of files per date while still splitting skewed dates across tasks.
    return (
        metrics if gathered else metrics.hint("rebalance", "date")
    ).sortWithinPartitions("date", "sector", "symbol")


def _create_views(spark: SparkSession, definitions: dict[str, str]) -> None:
    for view, query in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
