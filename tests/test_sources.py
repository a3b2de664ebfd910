"""Tests for CSV staging, keyed tables, directory ingestion and the shared scratch directory."""

import math
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from borrowdesk.panel.cleaning import first_rows
from borrowdesk.panel.inputs import Inputs
from borrowdesk.plans.ingest import ingest_folder
from borrowdesk.schemas import DATE, DOUBLE, LONG, RAW_FEED, STRING, schema
from borrowdesk.sources import scratch
from borrowdesk.sources.csv_stage import read_raw_feed, read_stage, write_csv
from borrowdesk.sources.keyed_table import NO_VERSION, KeyedTable
from borrowdesk.sources.outputs import OutputFolder
from tests.awkward_market import HEADER
from tests.comparison import assert_same_rows
from tests.sessions import settings
from tests.tables import day, values

KEY_TEXT_SCHEMA = schema(key=LONG, text=STRING)


def pairs(spark, **key_by_text: int) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"key": list(key_by_text.values()), "text": list(key_by_text)}),
        KEY_TEXT_SCHEMA,
    )


def test_csv_round_trip_preserves_strings_and_doubles_exactly(spark, tmp_path):
    rng = random.Random(1)
    # Generate synthetic strings from characters that CSV readers and writers treat specially.
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "é",
        "😀",
        "﻿",
        "a",
    ]
    texts = [None, "", "NULL", "null", "\\N", "0000417", '""', *alphabet]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    edge_cases = [None, math.inf, -math.inf, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    numbers = edge_cases + [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-30, 30)
        for _ in texts[len(edge_cases) :]
    ]
    df = spark.createDataFrame(
        pa.table({"first": texts, "number": numbers, "last": texts[::-1]})
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_stage(spark, str(tmp_path), df.schema), df, tolerance=0)


def test_csv_round_trip_preserves_dates_and_timestamps(spark, awkward_dir, tmp_path):
    raw = Inputs(spark, awkward_dir).feed()
    columns = ("ingest_seq", "received_at", "date")
    write_csv(raw, str(tmp_path))
    assert_same_rows(
        read_stage(spark, str(tmp_path), RAW_FEED).select(*columns),
        raw.select(*columns),
    )


def test_read_stage_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("text,unknown,key\n1E5,?,7\n")
    assert [
        tuple(row)
        for row in read_stage(spark, str(tmp_path), KEY_TEXT_SCHEMA).collect()
    ] == [(7, "1E5")]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_stage(spark, str(tmp_path), schema(KEY_TEXT_SCHEMA, fee=DOUBLE))


def test_read_raw_feed_preserves_row_order_and_raises_on_invalid_date(spark, tmp_path):
    # Three synthetic rows with the same symbol and date, differing only in fee.
    rows = [
        f"2026-01-05,FALSE,Mills,1,2,1,{fee},0.3,105,10,100,clean"
        for fee in ("30", "", "10")
    ]
    (tmp_path / "a.csv").write_text("\r\n".join([HEADER, *rows[:2]]))
    (tmp_path / "b.csv").write_text("\n".join([HEADER, rows[2]]))
    actual = values(
        read_raw_feed(spark, str(tmp_path)), "ingest_seq", "symbol", "borrow_fee_bps"
    )
    assert actual == [(1, "FALSE", 30), (2, "FALSE", None), (3, "FALSE", 10)]
    (tmp_path / "c.csv").write_text(
        "\n".join([HEADER, rows[0].replace("01-05", "02-30")])
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_raw_feed(spark, str(tmp_path))


def test_read_raw_feed_accepts_nan_and_infinity_variants(spark, tmp_path):
    fees = ("nan", "NaN", "inf", "-inf", "Infinity")
    # Synthetic rows with non-finite fees.
    rows = [f"2026-01-05,S{fee},Mills,1,2,1,{fee},0.3,105,10,100,clean" for fee in fees]
    (tmp_path / "feed.csv").write_text("\n".join([HEADER, *rows]))
    assert values(
        first_rows(read_raw_feed(spark, str(tmp_path))), "borrow_fee_bps"
    ) == [None] * len(fees)


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(pairs(spark, a=1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_keyed_table_compaction_preserves_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_TEXT_SCHEMA, ["key"], most_layers=2)
    assert table.version() == NO_VERSION and table.read().isEmpty()
    table.upsert(0, pairs(spark, a=1, b=2, c=3))
    table.replace(1, table.read().filter("key > 1"), pairs(spark, b=2, d=4))
    table.upsert(2, pairs(spark, e=1))
    table.upsert(3, pairs(spark, f=3))
    assert ["".join(values(table.read(version), "text")) for version in range(4)] == [
        "abc",
        "abd",
        "bde",
        "bdef",
    ]
    assert values(table.changed_keys(after=0), "key") == [1, 3, 3, 4]
    assert values(table.changed_rows(after=1), "text") == ["e", "f"]
    assert (
        len(table.superseded_folders(oldest_needed=1)),
        len(table.superseded_folders(oldest_needed=3)),
    ) == (0, 3)


def test_keyed_table_ignores_uncommitted_version_and_allows_replay(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), KEY_TEXT_SCHEMA, ["key"])

    open_table().upsert(0, pairs(spark, a=1))
    open_table().upsert(1, pairs(spark, b=2))
    max(tmp_path.glob("commits/*.json")).unlink()
    assert values(open_table().read(), "text") == ["a"]
    for _ in range(2):
        open_table().upsert(1, pairs(spark, b=2))
    assert values(open_table().read(), "text") == ["a", "b"]
    with pytest.raises(ValueError, match="already past"):
        open_table().upsert(0, pairs(spark, c=3))


def test_small_upserts_are_compacted_without_rewriting_other_weeks(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), schema(date=DATE, key=LONG), ["date", "key"], day="date"
    )
    table.upsert(
        0, spark.range(7).selectExpr(f"DATE '{day(0)}' + int(id) AS date", "id AS key")
    )
    first_week_files = table.read().inputFiles()
    for version in range(1, 41):
        table.upsert(
            version, spark.sql(f"SELECT DATE '{day(8)}' AS date, {version}L AS key")
        )
    assert values(table.read(days=[day(8)]), "key") == list(range(1, 41))
    assert len(table.read(days=[day(8)]).inputFiles()) <= 8
    assert table.read(days=[day(3)]).inputFiles() == first_week_files and values(
        table.read(days=[day(3)]), "key"
    ) == [3]


def test_ingest_folder_uses_per_file_headers_and_quarantines_hidden_files(
    spark, tmp_path
):
    # Synthetic single-row files with the columns in standard or reversed order.
    lines = [HEADER, "2026-01-05,A,Mills,1,2,1,50,0.3,105,10,100,clean"]
    csv_text = "\n".join(lines)
    reversed_csv = "\n".join(",".join(line.split(",")[::-1]) for line in lines)
    readable = {
        "day.csv": csv_text,
        "late/deep/day.csv": csv_text,
        "market=X/day.csv": csv_text,
        "market=Y/day.csv": reversed_csv,
    }
    hidden = {".day.csv": csv_text, "_day.csv": csv_text, "_resent/day.csv": csv_text}
    input_dir = tmp_path / "in box [é+1]"
    output = OutputFolder(str(tmp_path / "out"))
    for name, text in (readable | hidden | {"_SUCCESS": ""}).items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(text)
    accepted = values(
        ingest_folder(spark, str(input_dir), output),
        "file_name",
        "line_no",
        "borrow_fee_bps",
        "close_price",
    )
    assert accepted == [(name, 2, 50, 10) for name in readable]
    quarantined = values(
        spark.read.parquet(output.rejected_lines), "file_name", "reason"
    )
    assert quarantined == [(name, "hidden_file") for name in hidden]


def test_ingest_folder_preserves_line_numbers_across_file_splits(spark, tmp_path):
    # Synthetic input: a long file with CRLF line endings and one malformed line, and a file with reversed columns.
    lines = [HEADER] + [
        f"2026-01-05,S{line_no},Mills,1,2,1,50,0.3,105,10,100,clean"
        for line_no in range(2, 400)
    ]
    lines[199], lines[299] = "", "cut,short"
    input_dir = tmp_path / "deliveries"
    output = OutputFolder(str(tmp_path / "out"))
    input_dir.mkdir()
    (input_dir / "long é+1%.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (input_dir / "reversed.csv").write_text(
        "\n".join(",".join(line.split(",")[::-1]) for line in lines[:3])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        accepted = values(
            ingest_folder(spark, str(input_dir), output), "line_no", "symbol"
        )
    assert len(accepted) == 396 + 2
    assert all(symbol == f"S{line_no}" for line_no, symbol in accepted)
    quarantined = spark.read.parquet(output.rejected_lines).collect()
    assert [tuple(row) for row in quarantined] == [
        ("long é+1%.csv", 300, "cut,short", "shape")
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.scratch_table(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_temporary_table_is_removed_on_failure(spark):
    with pytest.raises(InterruptedError), scratch.temporary_table(spark.range(0)) as df:
        table_dir = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert table_dir.exists()
        raise InterruptedError
    assert not table_dir.exists() and table_dir.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(fake_spark)
