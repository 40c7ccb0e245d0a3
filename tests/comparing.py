"""Assertion helpers that compare job output with DuckDB or Python reference results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame

# Each generated example triggers Spark jobs, so use a few large examples.
property_test_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match exactly, including duplicates and ignoring order."""
    actual_counts = _count_rows(collect_rows(result))
    expected_counts = _count_rows(expected)
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert not (missing or unexpected), (
        f"{len(missing)} rows missing, such as {missing[:3]}; "
        f"{len(unexpected)} too many, such as {unexpected[:3]}"
    )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows(actual, collect_rows(expected))


def _count_rows(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )
