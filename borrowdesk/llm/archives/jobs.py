"""Spark jobs that process DataFrames of archive file paths.

Each file is a unit of work and is streamed one record at a time. Deduplication across files takes two passes: the first
collects record metadata so that Spark can select one original per payload, and the second writes each file with its
duplicates replaced by revisit records. Payloads are never shuffled.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    regexp_replace,
    struct,
    try_to_timestamp,
)

from borrowdesk.llm.archives import warc
from borrowdesk.llm.archives.arc import ArcRecord, arc_records
from borrowdesk.llm.archives.streams import open_archive, write_archive
from borrowdesk.llm.batches import map_rows
from borrowdesk.operators.skew import salted_join, with_group_aggregates
from borrowdesk.session import get_shuffle_partitions
from borrowdesk.sources.files import qualify_path
from borrowdesk.sources.outputs import OutputFolder
from borrowdesk.sources.scratch import scratch_table

_RESPONSE_SCHEMA = """path string, offset long, record_id string, url string, date string,
    http_headers map<string, string>, payload_bytes long, payload_digest string"""
_RECORD_SCHEMA = """path string, record_type string, record_id string, url string, date string, ip string,
    content_type string, refers_to string, http_headers map<string, string>, payload_digest string, payload binary"""
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_MEDIA_TYPE = re.compile(r"[\w.+-]+/[ -~]+", re.ASCII)


def archive_files(
    spark: SparkSession, data_dir: str, pattern: str = "*arc{,.gz}"
) -> DataFrame:
    """Recursively list the ``path`` of each matching file, excluding files that Spark treats as hidden."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(data_dir).select("path")


def convert_arc(
    files: DataFrame,
    out_dir: str,
    least_revisit_bytes: int = 1000,
    preference: Column | None = None,
) -> DataFrame:
    """Write a ``.warc.gz`` file for each ARC file in the ``path`` column; return ``source``, ``path`` and ``records``.

    File headers become ``warcinfo`` records, HTTP captures become ``response`` records, and all others become
    ``resource`` records. Responses with identical payloads of at least ``least_revisit_bytes`` are deduplicated: one
    is kept as the original and the rest become ``revisit`` records that refer to it. The original is the response with
    the highest ``preference``, an expression over ``url``, ``date`` and ``http_headers``. On a tie, or if no preference
    is given, it is selected by earliest date, then last path in sort order, then lowest offset.

    Record IDs and file names are derived from the source path and offset, so reruns and task retries are idempotent.
    Null and duplicate paths are dropped, and a corrupt file fails the job.
    """
    out_dir = qualify_path(files.sparkSession, out_dir)
    sources_df = scratch_table(_distinct_paths(files))
    responses_df = map_rows(
        _repartition_paths(sources_df), _list_responses, _RESPONSE_SCHEMA
    )
    scored_df = responses_df.withColumn(
        "preference", lit(0) if preference is None else preference
    ).drop("http_headers")
    revisits_df = _find_revisits(
        scratch_table(scored_df.filter(col("payload_bytes") >= least_revisit_bytes))
    )

    # Each source file's row has a null offset, so it sorts before that file's revisit rows.
    work_df = sources_df.unionByName(revisits_df, allowMissingColumns=True)
    work_df = work_df.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    ).sortWithinPartitions("path", "offset")

    def convert_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for source, file_rows in groupby(rows, itemgetter("path")):
            next(file_rows)
            stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(source))
            path = f"{out_dir}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
            yield {
                "source": source,
                "path": path,
                "records": write_archive(path, _convert_records(source, file_rows)),
            }

    return scratch_table(
        map_rows(work_df, convert_partition, "source string, path string, records long")
    )


def convert_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recursively convert the ARC files in a directory to WARC and list the output files."""
    return convert_arc(
        archive_files(spark, data_dir, "*.arc{,.gz}"),
        OutputFolder.at(spark, out_dir).root,
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Read the WARC files in the ``path`` column into one row per record, verifying block digests.

    ``payload`` is the block without its HTTP headers, so it is empty for a revisit; ``refers_to`` holds the
    ``record_id`` of the revisit's original. ``payload_digest`` is the declared digest in hexadecimal, without the
    algorithm prefix. Null and duplicate paths are dropped, and a corrupt file fails the job.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path in map(itemgetter("path"), rows):
            for fields, block in _read(path, warc.warc_records):
                is_http = fields.get("content-type", "").startswith("application/http")
                header, payload = warc.split_http(block) if is_http else (b"", block)
                declared_digest = fields.get("warc-payload-digest")
                yield {
                    "path": path,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                    "date": fields.get("warc-date"),
                    "ip": fields.get("warc-ip-address"),
                    "content_type": fields.get("content-type"),
                    "refers_to": fields.get("warc-refers-to"),
                    "http_headers": list(warc.parse_header_fields(header).items()),
                    "payload_digest": declared_digest
                    and warc.digest_as_hex(declared_digest),
                    "payload": payload,
                }

    records_df = map_rows(
        _repartition_paths(_distinct_paths(files)), read_partition, _RECORD_SCHEMA
    )
    return records_df.withColumn("date", try_to_timestamp("date"))


def resolve_revisits(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add or replace ``original``, a struct of ``columns`` from the record that stores each record's payload.

    Non-revisit records resolve to themselves. A revisit resolves to null if its original is not in the input. The
    records are materialized and shuffled, so drop the payload column first unless it is needed.
    """
    staged_df = scratch_table(records_df.withColumn("original", struct(*columns)))
    is_revisit = col("record_type").eqNullSafe("revisit")
    lookup_df = (
        staged_df.filter(~is_revisit)
        .selectExpr("record_id AS refers_to", "original")
        .dropDuplicates(["refers_to"])
    )
    revisits_df = salted_join(
        staged_df.filter(is_revisit).drop("original"),
        lookup_df,
        ["refers_to"],
        ["record_id"],
    )
    return staged_df.filter(~is_revisit).unionByName(revisits_df)


def _distinct_paths(files: DataFrame) -> DataFrame:
    return (
        files.select(regexp_replace("path", "^/", "file:/").alias("path"))
        .dropna()
        .distinct()
    )


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition the paths evenly. The input is so small that Spark would otherwise process it in a single task."""
    return paths_df.repartition(get_shuffle_partitions(paths_df.sparkSession))


def _read(path: str, parse: Callable[[BinaryIO], Iterator]) -> Iterator:
    try:
        with open_archive(path) as stream:
            yield from parse(stream)
    except (ValueError, OSError) as exc:
        exc.add_note(f"while reading {path}")
        raise


def _list_responses(files: Iterator[dict]) -> Iterator[dict]:
    for path in map(itemgetter("path"), files):
        for record in _read(path, arc_records):
            fields, header = _warc_fields(path, record)
            if fields["WARC-Type"] == "response":
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": fields["WARC-Record-ID"],
                    "url": fields["WARC-Target-URI"],
                    "date": fields["WARC-Date"],
                    "http_headers": list(warc.parse_header_fields(header).items()),
                    "payload_bytes": len(record.content) - len(header),
                    "payload_digest": fields["WARC-Payload-Digest"],
                }


def _find_revisits(responses_df: DataFrame) -> DataFrame:
    """Return ``path``, ``offset`` and ``original`` for each response that duplicates an original's payload."""
    # Negate the date and offset so that a single max() breaks ties on the earliest date and lowest offset.
    sort_key = "preference, -unix_seconds(timestamp(date)) AS earliness, path, -offset AS place, record_id, url, date"
    aggs = [expr(f"max(struct({sort_key})) AS original"), count("*").alias("copies")]
    dupes_df = with_group_aggregates(
        responses_df,
        ["payload_digest", "payload_bytes"],
        aggs,
        ["record_id"],
        "copies > 1",
    )
    original = struct("original.record_id", "original.url", "original.date").alias(
        "original"
    )
    return dupes_df.filter("record_id != original.record_id").select(
        "path", "offset", original
    )


def _convert_records(source: str, revisits: Iterator[dict]) -> Iterator[bytes]:
    """Yield the source file's records as WARC, writing duplicates as revisits. ``revisits`` must be in offset order."""
    next_revisit = next(revisits, None)
    for record in _read(source, arc_records):
        fields, header = _warc_fields(source, record)
        if next_revisit is None or next_revisit["offset"] != record.offset:
            yield warc.build_warc_record(fields, record.content)
            continue
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": next_revisit["original"]["record_id"],
            "WARC-Refers-To-Target-URI": next_revisit["original"]["url"],
            "WARC-Refers-To-Date": next_revisit["original"]["date"],
        }
        yield warc.build_warc_record(fields | revisit_fields, header)
        next_revisit = next(revisits, None)


def _warc_fields(source: str, record: ArcRecord) -> tuple[dict[str, str | None], bytes]:
    """Return the WARC fields equivalent to the ARC header line, and the record's raw HTTP headers (empty if none)."""
    is_http = record.url.lower().startswith(
        ("http:", "https:")
    ) and record.content.startswith(b"HTTP/")
    fields = {
        "WARC-Type": (
            "warcinfo"
            if record.describes_file
            else "response" if is_http else "resource"
        ),
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{record.offset}').urn}>",
        "WARC-Date": record.date.isoformat().replace("+00:00", "Z"),
    }
    if record.describes_file:
        return fields | {"Content-Type": "text/plain"}, b""
    header, payload = (
        warc.split_http(record.content) if is_http else (b"", record.content)
    )
    media_type = (
        record.content_type
        if _MEDIA_TYPE.fullmatch(record.content_type)
        else "application/octet-stream"
    )
    capture_fields = {
        "WARC-Target-URI": quote(
            record.url, safe=_URL_PUNCTUATION, errors="surrogateescape"
        ),
        "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": warc.HTTP_RESPONSE if is_http else media_type,
    }
    return fields | capture_fields, header
