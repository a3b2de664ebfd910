"""Join keys for texts and documents, and helpers that isolate input columns from an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)


def text_key(text: str) -> Column:
    """Return a 16-byte hash of the text column for use as a join key. Null is treated as an empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def document_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a non-null composite key from the ID and text hash, so neither has to be unique on its own."""
    return concat(text_hash, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def pack_columns(df: DataFrame, **internal_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``internal_cols``, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in internal_cols.items())
    )


def unpack_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Reverse ``pack_columns``. The ``added_cols`` come last and replace input columns with the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *added_cols
    )
