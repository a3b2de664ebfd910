import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from borrowdesk.panel.cleaning import clean
from borrowdesk.panel.inputs import Inputs
from borrowdesk.panel.metrics import compute_metrics
from borrowdesk.session import build_session
from borrowdesk.sources.scratch import scratch_table
from tests.awkward_market import make_edge_case_tables
from tests.sessions import settings
from tests.tables import feed, quote, write_tables
from tests.worked_market import nine_weeks, one_week


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            # Test data is too small to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic query plans for large data."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which covers about 200 symbols over six months."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def one_week_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("one_week"), **one_week())


@pytest.fixture(scope="session")
def nine_weeks_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("nine_weeks"), **nine_weeks())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_metrics(spark, sample_dir) -> DataFrame:
    return scratch_table(Inputs(spark, sample_dir).full_metrics())


@pytest.fixture(scope="session")
def awkward_metrics(spark, awkward_dir) -> DataFrame:
    return scratch_table(Inputs(spark, awkward_dir).full_metrics())


@pytest.fixture(params=["sample_metrics", "awkward_metrics"])
def any_metrics(request) -> DataFrame:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def worked_metrics(spark) -> DataFrame:
    """Compute metrics for 11 synthetic rows covering a duplicate, gaps, threshold boundaries and zero denominators."""
    columns = (
        "sector",
        "total_lendable_qty",
        "borrowed_qty",
        "borrow_fee_bps",
        "avg_daily_value",
    )
    rows = [
        ("AAA", -3, "Alpha", 1000, 500, None, 10_000),
        ("AAA", 0, "Alpha", 1000, 600, 200, 10_000),
        ("AAA", 1, "Alpha", 1000, 850, 300, 4250),
        ("BBB", 1, "Alpha", 1000, 100, None, 10_000),
        ("CCC", -3, "Beta", 1000, 1000, 300.5, 100_000),
        ("CCC", 0, "Beta", 1000, 865, None, 100_000),
        ("CCC", 1, "Beta", 1000, 1100, 50, 0),
        ("DDD", -3, "Beta", 0, 0, 20, 10_000),
        ("FALSE", -3, "Gamma", 1000, 100, 40, 10_000),
        ("FALSE", 1, "Gamma", 1000, 750, 40, 10_000),
        ("AAA", 1, "Alpha", 1000, 850, 999, 4250),
    ]
    raw_df = feed(
        spark,
        *(
            quote(symbol, offset, **dict(zip(columns, values)))
            for symbol, offset, *values in rows
        ),
    )
    eligibility_df = spark.createDataFrame([("AAA",), ("FALSE",)], "symbol string")
    return scratch_table(compute_metrics(clean(raw_df), eligibility_df))
