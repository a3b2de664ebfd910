"""Lossless staging of data between pipeline stages, as directories of CSV files with headers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from borrowdesk.operators.numbering import number_scanned_rows
from borrowdesk.schemas import FEED, STRING, schema
from borrowdesk.sources.files import list_names, safe_overwrite_writer

_FORMAT = {
    "header": True,
    "escape": '"',
    # With the default value, the reader drops NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark already parses Java's NaN and infinity literals; these options add Python's.
_RAW_FEED_FORMAT = {
    "header": True,
    "escape": '"',
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# Strings may contain line breaks, so the files are not splittable. This caps each at about 200 MB.
_ROWS_PER_FILE = 1_000_000

# Spark reads a quoted empty string as null unless nullValue is set, so use a sentinel that appears in no file.
_NULL_SENTINEL = uuid.uuid4().hex


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite the stage at ``path``. Nulls are written as empty fields, and empty strings as two quotes."""
    writer = safe_overwrite_writer(df, path).options(
        **_FORMAT, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, compression=compression)


def stage_compression(spark: SparkSession, path: str) -> str:
    """Return the compression codec of the stage at ``path``: 'gzip' or 'none'."""
    return (
        "gzip"
        if any(name.endswith(".gz") for name in list_names(spark, path))
        else "none"
    )


def read_stage(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a stage written by ``write_csv``."""
    return _read_by_name(
        spark,
        path,
        expected_schema,
        **_FORMAT,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
    )


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted raw feed from CSV files with identical headers, assigning ``ingest_seq`` in file order.

    Multiline records are unsupported so that large files stay splittable. Empty fields are read as null. For files
    that may contain malformed lines or mismatched headers, use ``borrowdesk.plans.ingest`` instead.
    """
    return number_scanned_rows(
        _read_by_name(spark, path, FEED, **_RAW_FEED_FORMAT), "ingest_seq"
    )


def _read_by_name(
    spark: SparkSession, path: str, expected_schema: StructType, **options
) -> DataFrame:
    """Read CSV files, resolving columns by header name instead of Spark's default of by position.

    A missing column, mismatched header or malformed value raises an error instead of producing nulls.
    """
    header = spark.read.options(**options).csv(path).columns
    missing = [name for name in expected_schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    types = {field.name: field.dataType for field in expected_schema}
    file_schema = schema(**{name: types.get(name, STRING) for name in header})
    df = (
        spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
        .schema(file_schema)
        .csv(path)
    )
    return df.selectExpr(*expected_schema.names)
