"""Shared test helpers."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blocktime.operators.frames import create_local_dataframe
from blocktime.schemas import TABLE_SCHEMAS, to_ddl


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named table's schema, filling missing columns with nulls."""
    columns = TABLE_SCHEMAS[name]
    values = ([record.get(column) for column in columns] for record in records)
    return create_local_dataframe(spark, values, to_ddl(columns))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with UTC timestamps regardless of the system time zone."""
    return df.toArrow().to_pylist()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for doubles."""
    actual, expected = rows(result), sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _is_close(*pair)][:3] == []


def assert_near_rank(sorted_values: list[float], value: float, percentile: int) -> None:
    """Assert that the value is present and its rank is within 2% of the given percentile."""
    first = bisect_left(sorted_values, value) + 1
    last = bisect_right(sorted_values, value)
    tolerance = 0.02 * len(sorted_values) + 1
    target_rank = len(sorted_values) * percentile / 100
    assert first <= last and first - tolerance <= target_rank <= last + tolerance


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 4})
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert_rows(actual, rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def recent_plans(spark: SparkSession, count: int = 10) -> list[str]:
    """Return the physical plans of the most recent SQL executions, including writes."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(count)
    )
    return [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
