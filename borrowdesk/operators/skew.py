"""Salted joins and group aggregates that spread skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode, pmod, xxhash64

from borrowdesk.session import get_shuffle_partitions

# Every task sends its set of salts for a hot key to a single reducer, so the set must stay small.
_MAX_REPORTED_SALTS = 512

# Tens of megabytes, assuming rows of a few numbers or short keys.
_MAX_BROADCAST_ROWS = 500_000


def hash_salt(spread_by: Sequence[str], num_buckets: int) -> Column:
    """Return a salt that spreads rows evenly over ``num_buckets``. Unlike ``rand``, a hash is stable across retries."""
    return pmod(xxhash64(*spread_by), num_buckets).cast("int")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, as a skew-safe alternative to a window over ``keys``.

    Partial aggregation runs before the shuffle. Each group's result is then replicated once per salt that its
    rows use, so a hot key joins across many tasks and a small group adds no overhead. Rows with a null key
    and groups that fail the ``having`` condition are dropped. ``df`` is scanned twice.
    """
    salted = df.withColumn(
        "_salt",
        hash_salt(
            spread_by, min(get_shuffle_partitions(df.sparkSession), _MAX_REPORTED_SALTS)
        ),
    )
    groups = (
        salted.groupBy(*keys)
        .agg(*aggregates, collect_set("_salt").alias("_salt"))
        .filter(having)
    )
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup`` to ``df``, salting the join keys to handle skew from hot or null keys.

    As in ``with_group_aggregates``, a lookup row is replicated only for the salts in use. ``df`` is scanned twice.
    """
    salted = df.withColumn(
        "_salt", hash_salt(spread_by, get_shuffle_partitions(df.sparkSession))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Broadcast ``lookup`` if its row count allows, to avoid shuffling ``df``; otherwise use ``salted_join``.

    ``lookup`` must be a materialized table with narrow rows. It is never broadcast if the session disables
    broadcasts. Omit ``spread_by`` to fall back to a plain join when the keys are not skewed.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and lookup.count() <= _MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(keys), how)
    return (
        salted_join(df, lookup, keys, spread_by, how)
        if spread_by
        else df.join(lookup, list(keys), how)
    )
