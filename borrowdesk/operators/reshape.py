"""Helpers that reshape expressions and separate DataFrames into labelled rows."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    inline,
    lit,
    raise_error,
    struct,
    when,
)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that yields one row per record. Record values are columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def union_labelled(dfs_by_label: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames by column name, adding each one's label as the leading column ``label_col``."""
    labelled = (
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def broadcast_cross_join(
    df: DataFrame, choices: DataFrame, most_choices: int = 100_000
) -> DataFrame:
    """Cross join ``df`` with a small ``choices`` table, such as a parameter grid, without shuffling ``df``.

    ``choices`` is sent to every task as a single scalar value, so exceeding ``most_choices`` rows raises an error.
    """
    collected = collect_list(struct(*choices.columns))
    validated = when(
        count("*") > most_choices, raise_error(f"over {most_choices} choices")
    ).otherwise(collected)
    return df.select(
        "*", inline(choices.limit(most_choices + 1).agg(validated).scalar())
    )
