"""Helpers for comparing Spark results with DuckDB and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from borrowdesk import sql
from borrowdesk.schemas import INPUT_TABLES


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(sql.definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared within ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    # Sort by double columns last so that floating-point error does not change the row order.
    sort_keys = [
        (name, "ascending")
        for name, dtype in sorted(
            _column_types(actual), key=lambda column: column[1] == "double"
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(
                    actual_value, expected_value, tolerance
                ), f"{name} in {actual.slice(index, 1).to_pylist()}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
