"""Parse and validate delivered CSV files line by line.

Senders reorder, add and drop columns between files, while Spark's CSV reader maps columns by position for
all files in a scan and does not report why it rejected a line. Lines are therefore read as text and parsed
against the header of their own file.
"""

import logging
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructField

from borrowdesk.functions.numeric import finite
from borrowdesk.operators.numbering import number_scanned_rows
from borrowdesk.operators.skew import with_group_aggregates
from borrowdesk.schemas import DOUBLE, FEED, LONG
from borrowdesk.sources import files

log = logging.getLogger(__name__)

DELIVERY_ORDER = ("file_name", "line_no")
REJECT_REASONS = ("header", "shape", "date", "number")

_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"

# Possessive quantifiers keep matching linear and avoid a stack overflow on very long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Casts alone are too lenient: they also accept whitespace, hexadecimal, a type suffix or a bare year.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NON_NUMERIC_CHAR_PATTERN = "[^0-9eE.+-]"


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files recursively as ``file_name``, ``line_no`` and ``line_text``. Large files are split.

    ``file_name`` is the path relative to ``folder``. Spark cannot read a file or subfolder whose name starts with a
    dot or an underscore. Each non-empty hidden file is logged and gets a placeholder row: line 0 with null text.
    """
    scan = spark.read.option("recursiveFileLookup", True).text(
        files.escape_glob(folder)
    )
    root = files.plain_path(spark, folder)
    prefix_len = (
        len(root.rstrip("/")) + 1
        if files.is_folder(spark, folder)
        else root.rindex("/") + 1
    )
    encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    relative_path = substr(
        url_decode(replace(encoded_path, lit("+"), lit("%2B"))), lit(prefix_len + 1)
    )
    lines = scan.select(
        relative_path.alias("file_name"), col("value").alias("line_text")
    )

    readable_paths = {unquote(urlsplit(uri).path) for uri in scan.inputFiles()}
    hidden = [
        path[prefix_len:]
        for path in files.iter_non_empty_files(spark, folder)
        if path not in readable_paths
    ]
    for file_name in hidden:
        log.warning("The delivery %r has a hidden name and is not read", file_name)
    hidden_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(hidden, pa.string())})
    )
    return number_scanned_rows(lines, "line_no", by=["file_name"]).unionByName(
        hidden_df.selectExpr("file_name", "0L AS line_no", "string(NULL) AS line_text")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its validation status in ``verdict`` and, if accepted, its twelve typed values.

    Headers and empty lines are 'skipped'. Other lines get the first status that applies: 'header' (the header
    does not contain each feed column exactly once), 'shape' (malformed quoting or the wrong number of fields),
    'date', 'number' or 'accepted'. The placeholder row for an unread file gets 'hidden_file'.
    """
    first_line = F.min(struct("line_no", "line_text"))
    header = _split_fields(first_line["line_text"])
    header_aggs = [
        first_line["line_no"].alias("header_no"),
        array_size(header).alias("field_count"),
        _column_positions(header).alias("positions"),
    ]
    with_header = with_group_aggregates(
        lines, ["file_name"], header_aggs, spread_by=["line_no"]
    )
    text_exprs = ", ".join(
        f"get(fields, positions[{i}]) AS {name}_text"
        for i, name in enumerate(FEED.names)
    )
    # The inline generator makes Spark split each line only once, regardless of predicate pushdown.
    parsed = with_header.withColumn(
        "fields", _split_fields(col("line_text"))
    ).selectExpr(
        "*",
        f"inline(array(struct({text_exprs}, array_size(fields) <=> field_count AS well_shaped)))",
    )
    validated = parsed.withColumns(
        {field.name: _typed_value(field) for field in FEED}
    ).withColumn("verdict", _classify_line())
    return validated.selectExpr(*DELIVERY_ORDER, "line_text", "verdict", *FEED.names)


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows, without deduplicating or cleaning them."""
    return validated.filter("verdict = 'accepted'").selectExpr(
        *DELIVERY_ORDER, *FEED.names
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, line number, text and rejection reason."""
    rejected = validated.filter(col("verdict").isin(*REJECT_REASONS, "hidden_file"))
    return rejected.selectExpr(*DELIVERY_ORDER, "line_text", "verdict AS reason")


def file_report(validated: DataFrame) -> DataFrame:
    """Summarize each file's accepted line count, rejection counts by reason and date range."""
    return validated.groupBy("file_name").agg(
        expr("count_if(verdict != 'skipped') AS data_lines"),
        expr("count_if(verdict = 'accepted') AS accepted_lines"),
        *(
            expr(f"count_if(verdict = '{reason}') AS bad_{reason}")
            for reason in REJECT_REASONS
        ),
        expr("min(date) FILTER (WHERE verdict = 'accepted') AS first_date"),
        expr("max(date) FILTER (WHERE verdict = 'accepted') AS last_date"),
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(
        line.rlike(_WELL_QUOTED_LINE), transform(raw_fields, unquote)
    )


def _column_positions(header: Column) -> Column:
    """Return each feed column's zero-based header index, or null if any is missing or duplicated."""
    expected = lit(FEED.names)
    present = F.filter(header, lambda name: array_contains(expected, name))
    positions = transform(
        expected, lambda name: (array_position(header, name) - 1).cast("int")
    )
    return when(sort_array(present) == sort_array(expected), positions)


def _typed_value(field: StructField) -> Column:
    """Cast the field's text to its declared type, or return null if it is empty or cannot be cast."""
    value = expr(
        f"try_cast(nullif({field.name}_text, '') AS {field.dataType.simpleString()})"
    )
    return finite(value) if field.dataType == DOUBLE else value


def _classify_line() -> Column:
    numeric_columns = [field.name for field in FEED if field.dataType in (LONG, DOUBLE)]
    has_non_numeric_chars = concat(*(f"{name}_text" for name in numeric_columns)).rlike(
        _NON_NUMERIC_CHAR_PATTERN
    )
    has_failed_cast = expr(
        " OR ".join(
            f"({name}_text != '' AND {name} IS NULL)" for name in numeric_columns
        )
    )
    is_valid_date = col("date_text").rlike(_DATE_PATTERN) & isnotnull("date")
    return (
        when(isnull("line_text"), "hidden_file")
        .when(expr("line_no = header_no OR line_text = ''"), "skipped")
        .when(isnull("positions"), "header")
        .when(~col("well_shaped"), "shape")
        .when((col("date_text") != "") & ~is_valid_date, "date")
        .when(has_non_numeric_chars | has_failed_cast, "number")
        .otherwise("accepted")
    )
