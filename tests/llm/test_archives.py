"""Tests for ARC and WARC handling. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from borrowdesk.llm.archives import (
    archive_files,
    convert_arc,
    convert_archives,
    read_warc,
    resolve_revisits,
)
from borrowdesk.llm.archives.arc import arc_records
from borrowdesk.llm.archives.warc import build_warc_record, warc_records
from tests.llm.corpus import table

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: Old\r\n\r\n"
# Mimics the record boundaries of both ARC and WARC.
ADVERSARIAL_PAYLOAD = (
    b"\x00\xff\r\n\r\nWARC/1.1\r\n\nhttp://no.example/ 0 19990101000000 text/html 3\n"
    * 30
)


def arc(version: int, *captures: tuple[str, str, bytes]) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    records = [
        (
            "filedesc://old.arc",
            "19960101000000",
            f"{version} 0 Tests\nURL and so on\n".encode(),
        ),
        *captures,
    ]
    return b"".join(
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
        for url, date, content in records
    )


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl")
    (crawl_dir / "later on").mkdir()
    arc_v1 = arc(
        1,
        ("http://a.example/a b", "199701020304", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        ("http://a.example/small", "19970102030406", HTTP_HEADER + b"small"),
        ("http://a.example/empty", "19970102030407", HTTP_HEADER),
        ("ftp://a.example/file", "19970102030408", ADVERSARIAL_PAYLOAD),
    )
    arc_v2 = arc(
        2,
        ("http://b.example/copy", "19980102030405", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        ("http://b.example/small", "19980102030406", HTTP_HEADER + b"small"),
        ("http://b.example/long", "19980102030407", HTTP_HEADER + b"x" * 3_000_000),
        (
            "http://b.example/zuletzt-é",
            "19980102030408",
            b"HTTP/1.0 200 OK\n\n" + ADVERSARIAL_PAYLOAD,
        ),
    )
    (crawl_dir / "old.arc").write_bytes(arc_v1)
    (crawl_dir / "later on/old.arc.gz").write_bytes(
        gzip.compress(arc_v2[:99]) + gzip.compress(arc_v2[99:])
    )
    return archive_files(spark, str(crawl_dir))


def test_arc_v1_and_v2_round_trip_with_duplicates_as_revisits(
    spark, many_tasks, crawl, tmp_path
):
    warc_files_df = convert_arc(crawl, str(tmp_path))
    records_df = read_warc(warc_files_df).withColumn("date", unix_seconds("date"))
    rows = resolve_revisits(records_df, ["url", "payload"]).collect()
    assert [row.records for row in warc_files_df.collect()] == [5, 5] and len(
        {row.record_id for row in rows}
    ) == 10
    captures = sorted(
        (row for row in rows if row.record_type != "warcinfo"), key=lambda row: row.date
    )
    assert [(row.url, row.record_type, row.payload) for row in captures] == [
        ("http://a.example/a%20b", "response", ADVERSARIAL_PAYLOAD),
        ("http://a.example/small", "response", b"small"),
        ("http://a.example/empty", "response", b""),
        ("ftp://a.example/file", "resource", ADVERSARIAL_PAYLOAD),
        ("http://b.example/copy", "revisit", b""),
        ("http://b.example/small", "response", b"small"),
        ("http://b.example/long", "response", b"x" * 3_000_000),
        ("http://b.example/zuletzt-%C3%A9", "revisit", b""),
    ]
    assert {row.original.url for row in captures if row.refers_to} == {
        "http://a.example/a%20b"
    }
    assert all(
        row.payload_digest == hashlib.sha1(row.original.payload).hexdigest()
        for row in captures
    )
    assert (captures[0].date, captures[0].ip, captures[4].http_headers) == (
        852174240,
        "192.0.2.1",
        {"server": "Old"},
    )


def test_preference_selects_original_and_conversion_is_idempotent(
    spark, crawl, tmp_path
):
    def convert(files_df) -> dict[str, bytes]:
        convert_arc(
            files_df, str(tmp_path), least_revisit_bytes=5, preference=col("url")
        )
        return {file.name: file.read_bytes() for file in tmp_path.iterdir()}

    output_files = convert(crawl)
    dirty_df = (
        crawl.union(crawl)
        .union(table(spark, "path string", [(None,)]))
        .withColumn("offset", lit(1))
    )
    assert convert(dirty_df) == output_files
    revisits = (
        read_warc(archive_files(spark, str(tmp_path)))
        .filter("record_type = 'revisit'")
        .collect()
    )
    expected_urls = {
        "http://a.example/a%20b",
        "http://a.example/small",
        "http://b.example/copy",
    }
    assert {row.url for row in revisits} == expected_urls
    for content in output_files.values():
        first_member = zlib.decompressobj(31).decompress(content)
        assert (
            first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
            and first_member.count(b"WARC/1.1") == 1
        )


def test_empty_directory_yields_no_records(spark, tmp_path):
    assert (
        read_warc(
            convert_arc(archive_files(spark, str(tmp_path)), str(tmp_path / "out"))
        ).collect()
        == []
    )


def test_conversion_into_input_directory_can_be_rerun(spark, tmp_path):
    (tmp_path / "old.arc").write_bytes(
        arc(1, ("http://a.example/", "19970102030405", HTTP_HEADER + b"page"))
    )
    for _ in range(2):
        assert [
            row.records
            for row in convert_archives(spark, str(tmp_path), str(tmp_path)).collect()
        ] == [2]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            arc(1, ("http://a.example/", "19970102030405", HTTP_HEADER))[:-9],
            "file ends",
        ),
        (arc(3), "no file header"),
        (arc(1) + b"stray words\n", "no length"),
        (arc(2) + b"http://a.example/ 0 19970102030405 text/html 0\n", "does not fit"),
    ],
)
def test_rejects_malformed_arc_file(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(arc_records(io.BytesIO(content)))


def test_rejects_warc_block_with_digest_mismatch():
    with pytest.raises(ValueError, match="digest"):
        list(
            warc_records(
                io.BytesIO(
                    build_warc_record({"WARC-Type": "resource"}, b"right").replace(
                        b"right", b"wrong"
                    )
                )
            )
        )
