"""Per-desk dashboards built from the published metrics. Each dataset is computed for all desks in one job."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    left,
    lit,
    lower,
    regexp_replace,
    when,
)

from borrowdesk.config import DEFAULT_SETTINGS, Settings
from borrowdesk.dashboard import measures, pages
from borrowdesk.desk import watchlist
from borrowdesk.desk.sectors import sector_pressure
from borrowdesk.desk.views import METRICS_TABLE
from borrowdesk.operators.ranking import first_per_key
from borrowdesk.operators.reshape import union_labelled
from borrowdesk.operators.skew import broadcast_or_salted_join
from borrowdesk.session import run_concurrently
from borrowdesk.sources.files import TABLE_CODEC, safe_overwrite_writer
from borrowdesk.sources.scratch import scratch_table

# The column summed as each dataset's control total, to verify that the write is complete.
CONTROL_COLUMNS = {
    "market_kpis": "htb_names",
    "market_overview": "sector_pressure_score",
    "sector_pressure": "sector_pressure_score",
    "htb_trend": "actionable_names",
    "stock_cards": "utilization_pct",
    "stock_histories": "borrow_fee_bps",
    "htb_watchlist": "borrow_fee_bps",
    "htb_colours": "avg_fee_bps",
    "monitor_rankings": "ranked_value",
}

_BY_DESK = ["desk"]

# Target rows per task, counted across all desks. Small enough to sort or aggregate in memory.
_ROWS_PER_TASK = 1_000_000


def build_desk_datasets(
    metrics: DataFrame, desk_sectors: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Build the dashboard datasets, keyed by name, each with a ``desk`` column.

    Each desk sees only the rows in its sectors. The latest date and sector scores are market-wide; everything else,
    including rankings, is computed from the desk's rows. Pass materialized ``metrics``, as they are read repeatedly.
    """
    desk_sector_pairs = scratch_table(desk_sectors.select("desk", "sector").distinct())
    as_of_date = lit(metrics.agg(F.max("date")).first()[0]).cast("date")
    scores = scratch_table(
        sector_pressure(metrics.filter(col("date") == as_of_date), settings.weights)
    )

    def join_desks(df: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(
            df, desk_sector_pairs, ["sector"], ["symbol"], "inner"
        )

    desk_metrics = join_desks(metrics)
    snapshot = desk_metrics.filter(col("date") == as_of_date)
    # Repartition by symbol before the fan-out by desk, grain and period to avoid shuffling the replicated rows.
    num_partitions = max(
        desk_metrics.count() // _ROWS_PER_TASK + 1,
        metrics.sparkSession.sparkContext.defaultParallelism,
    )
    histories = join_desks(metrics.repartition(num_partitions, "symbol"))
    return {
        "market_kpis": measures.kpis_by_grain(histories, settings.thresholds, _BY_DESK),
        "market_overview": pages.market_overview(snapshot, scores, _BY_DESK),
        "sector_pressure": desk_sector_pairs.join(scores, "sector").select(
            "desk", *scores.columns
        ),
        "htb_trend": measures.htb_trend(desk_metrics, _BY_DESK),
        "stock_cards": pages.stock_cards(
            join_desks(_latest_rows_per_sector(metrics, as_of_date)),
            _BY_DESK,
            as_of_date,
        ),
        "stock_histories": pages.chart_points(histories, _BY_DESK),
        "htb_watchlist": watchlist.htb_watchlist(snapshot, _BY_DESK),
        "htb_colours": measures.colours_by_period(
            histories, settings.thresholds, _BY_DESK, as_of_date
        ),
        "monitor_rankings": watchlist.monitor_rankings(snapshot, by=_BY_DESK),
    }


def save_dashboards(
    datasets: Mapping[str, DataFrame], desk_sectors: DataFrame, folder: str
) -> DataFrame:
    """Overwrite each dataset in ``folder`` and return its written ``row_count`` and ``control_total`` per desk."""
    spark = desk_sectors.sparkSession

    def write_and_read_back(name: str) -> DataFrame:
        keyed = datasets[name].withColumn("desk_key", _desk_partition_key(col("desk")))
        path = f"{folder}/{name}"
        safe_overwrite_writer(keyed, path).partitionBy("desk_key").parquet(
            path, compression=TABLE_CODEC
        )
        control_value = col(CONTROL_COLUMNS[name]).cast("double")
        return (
            spark.read.schema(keyed.schema)
            .parquet(path)
            .select("desk", control_value.alias("value"))
        )

    saved = run_concurrently(
        spark, *(partial(write_and_read_back, name) for name in datasets)
    )
    totals = (
        union_labelled(dict(zip(datasets, saved)), "dataset")
        .groupBy("desk", "dataset")
        .agg(
            expr("count(*) AS row_count"),
            expr(
                "sum(value) FILTER (WHERE abs(value) < double('inf')) AS control_total"
            ),
        )
    )
    expected = (
        desk_sectors.select("desk")
        .distinct()
        .withColumn("dataset", explode(lit(list(datasets))))
    )
    return expected.join(totals, ["desk", "dataset"], "left").fillna(0, "row_count")


def read_dashboard(
    spark: SparkSession, folder: str, desk: str, dataset: str
) -> DataFrame:
    """Read one desk's saved dataset. Partition pruning skips the other desks' files."""
    desk_filter = (col("desk_key") == _desk_partition_key(lit(desk))) & (
        col("desk") == desk
    )
    return (
        spark.read.parquet(f"{folder}/{dataset}")
        .filter(desk_filter)
        .drop("desk_key", "desk")
    )


def summarize_slices(desk_views: Mapping[str, DataFrame]) -> DataFrame:
    """Return table, snapshot and watchlist row counts, mean utilization and score per desk and selected sector.

    ``desk_views`` holds the metrics table and its four views by name, filtered to each desk's sectors.
    """
    keys = ["desk", "sector"]
    sources = {
        "table_rows": METRICS_TABLE,
        "snapshot_rows": "v_latest_snapshot",
        "watchlist_rows": "v_hard_to_borrow",
    }
    combined = union_labelled(
        {label: desk_views[name].select(*keys) for label, name in sources.items()},
        "source",
    )
    return (
        combined.groupBy(*keys)
        .agg(*(count_if(col("source") == label).alias(label) for label in sources))
        .join(
            desk_views["v_sector_pressure_inputs"].select(*keys, "avg_utilization"),
            keys,
            "left",
        )
        .join(
            desk_views["v_sector_pressure"].select(*keys, "sector_pressure_score"),
            keys,
            "left",
        )
    )


def _latest_rows_per_sector(metrics: DataFrame, as_of_date: Column) -> DataFrame:
    """Return the latest row per symbol and sector, with card values set to null unless dated ``as_of_date``.

    Only these rows can be a symbol's latest for any desk, and cards never show older values.
    """
    masked = metrics.withColumns(
        {
            name: when(col("date") == as_of_date, col(name))
            for name in pages.CARD_COLUMNS
        }
    )
    return first_per_key(masked, ["symbol", "sector"], desc("date"))


def _desk_partition_key(desk: Column) -> Column:
    """Return a filesystem-safe partition value for a desk. The prefix prevents it being parsed as a number or null."""
    return concat(
        lit("for_"), lower(regexp_replace(left(desk, lit(64)), "[^A-Za-z0-9]+", "_"))
    )
