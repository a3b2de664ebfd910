"""Hard-to-borrow signal analysis: axis overlap, early-warning hit rates and monitor colour transitions."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    posexplode,
    transform,
    try_divide,
    zip_with,
)

from borrowdesk.config import DEFAULT_THRESHOLDS, Thresholds
from borrowdesk.functions import borrow
from borrowdesk.functions.numeric import finite
from borrowdesk.operators.reshape import explode_records

_AXIS_LABELS = ("supply_tight", "expensive", "crowded")
_COLOURS = ("Green", "Amber", "Red")
_ESCALATORS = {
    "drop": "dropping AND NOT spiking",
    "spike": "spiking AND NOT dropping",
    "both": "dropping AND spiking",
    "none": "NOT dropping AND NOT spiking",
}


def axis_overlap(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return row count, symbol count, latest-date row count and row share for all eight axis combinations."""
    flags = (
        borrow.axis_holds(axis).alias(label)
        for axis, label in zip(thresholds.axes, _AXIS_LABELS)
    )
    counts = metrics.groupBy("symbol", *flags).agg(
        count("*").alias("rows"), F.max("date").alias("last_date")
    )
    # Symbols have one row per date, so a combination's latest-date row count equals its symbols last seen that day.
    cohorts = counts.groupBy("last_date", *_AXIS_LABELS).agg(
        F.sum("rows").alias("rows"), count("*").alias("names")
    )

    def build_aggregates(values: tuple[bool, ...]) -> dict:
        labels = dict(zip(_AXIS_LABELS, values))
        where = "FILTER (WHERE {})".format(
            " AND ".join(f"{label} = {value}" for label, value in labels.items())
        )
        return labels | {
            "row_count": expr(f"coalesce(sum(rows) {where}, 0)"),
            "symbol_count": expr(f"coalesce(sum(names) {where}, 0)"),
            "latest_count": expr(
                f"if(max(last_date) {where} = max(last_date), max_by(names, last_date) {where}, 0)"
            ),
            "row_share": expr(f"coalesce(sum(rows) {where}, 0) / sum(rows)"),
        }

    return cohorts.agg(
        explode_records(
            map(build_aggregates, product((False, True), repeat=len(_AXIS_LABELS)))
        )
    )


def escalator_hit_rates(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, horizon: int = 5
) -> DataFrame:
    """Compute the rate at which unflagged symbols become flagged within ``horizon`` rows, per momentum signal."""
    cases = metrics.select(
        "hard_to_borrow_flag",
        borrow.flagged_within(horizon).alias("hit"),
        borrow.availability_dropping(thresholds).alias("dropping"),
        borrow.fee_spiking(thresholds).alias("spiking"),
    ).filter("NOT hard_to_borrow_flag AND hit IS NOT NULL")
    counts = (
        {
            "escalator": name,
            "case_count": expr(f"count_if({condition})"),
            "hit_count": expr(f"count_if({condition} AND hit)"),
        }
        for name, condition in _ESCALATORS.items()
    )
    return (
        cases.agg(explode_records(counts), expr("avg(int(hit)) AS overall_rate"))
        .withColumn("hit_rate", try_divide("hit_count", "case_count"))
        .withColumn("lift", try_divide("hit_rate", "overall_rate"))
        .drop("overall_rate")
    )


def colour_outlook(
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    horizons: tuple[int, ...] = (1, 5, 20),
) -> DataFrame:
    """Fit a Markov chain of monitor colours per sector, returning transition counts and ``chance_<n>`` per horizon."""
    colour = borrow.monitor_colour(
        col("hard_to_borrow_flag"),
        finite("utilization_pct"),
        finite("borrow_fee_bps"),
        thresholds,
    )
    transitions = metrics.select(
        "sector",
        colour.alias("origin"),
        lead(colour).over(borrow.history()).alias("target"),
    )
    transition_counts = array(
        *(
            array(
                *(
                    expr(f"count_if(origin = '{origin}' AND target = '{target}')")
                    for target in _COLOURS
                )
            )
            for origin in _COLOURS
        )
    )
    chains = (
        transitions.dropna().groupBy("sector").agg(transition_counts.alias("counts"))
    )
    chains = chains.withColumn("step", _transition_matrix(col("counts")))
    chains = chains.withColumns(
        {f"chance_{n}": _matrix_power(col("step"), n) for n in horizons}
    )
    colours = posexplode(lit(list(_COLOURS)))
    cells = chains.select("*", colours.alias("i", "from_colour")).select(
        "*", colours.alias("j", "to_colour")
    )
    probabilities = (f"chance_{n}[i][j] AS chance_{n}" for n in horizons)
    return cells.selectExpr(
        "sector",
        "from_colour",
        "to_colour",
        "counts[i][j] AS move_count",
        *probabilities,
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _transition_matrix(counts: Column) -> Column:
    """Normalize each row of counts to probabilities. A state with no outgoing transitions is absorbing."""

    def normalize_row(row: Column, i: Column) -> Column:
        return transform(
            row,
            lambda n, j: coalesce(try_divide(n, _total(row)), (i == j).cast("double")),
        )

    return transform(counts, normalize_row)


def _matrix_power(matrix: Column, exponent: int) -> Column:
    def multiply_by_matrix(row: Column) -> Column:
        return transform(
            row,
            lambda _, j: _total(
                zip_with(row, matrix, lambda x, matrix_row: x * matrix_row[j])
            ),
        )

    iterations = array_repeat(lit(0), exponent - 1)
    return aggregate(
        iterations, matrix, lambda acc, _: transform(acc, multiply_by_matrix)
    )
