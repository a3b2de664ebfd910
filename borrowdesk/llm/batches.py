"""Apply Python functions to text columns in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 2048


def iter_slices(*columns: pa.Array) -> Iterator[slice]:
    """Split string columns into row slices of about 512 KiB. Individual values are never split, regardless of size."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // _SLICE_BYTES, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(row_sizes)])
    )


def whole_text(text: Column | str) -> Column:
    """Sanitize text for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    func: Callable[..., Sequence | pa.Array],
    return_type: str,
    *text_columns: Column | str
) -> Column:
    """Apply a function that takes a list of strings per text column and returns one value per row."""
    _set_default_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(*columns):
                values = func(*(column[row_slice].to_pylist() for column in columns))
                yield (
                    values
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return apply.asNondeterministic()(struct(*map(whole_text, text_columns)))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of dicts, buffering only one output batch at a time."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        buffer, buffer_bytes = [], 0
        for row in func(rows):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) for value in row.values() if type(value) is bytes
            )
            if buffer_bytes >= _SLICE_BYTES or len(buffer) >= _SLICE_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, apply, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a default batch size suited to large rows."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured. Every task holds several off-heap copies of each batch."""
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, "4m")
