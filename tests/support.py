"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from quarterlens.sources.schemas import INPUT_TABLES
from quarterlens.sources.storage import Location
from quarterlens.sources.versioned import VersionedTable

INF = math.inf


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow input table from tuples or dicts, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(path: Path | str) -> list[dict]:
    """Read a Parquet file or directory into a list of dicts."""
    return pq.read_table(path).to_pylist()


def read_versioned(location: Location) -> DataFrame:
    """Read the current snapshot of an existing versioned table."""
    return VersionedTable(location, StructType(), partition="0").read()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(conn.sql(query))


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in collect_records(df, *order_by)]


def same(left, right) -> bool:
    """Compare nested values for equality, using a 1e-9 tolerance for floats. NaN never compares equal."""
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(same, left, right))
    return left == right


def assert_same(actual, expected) -> None:
    assert same(actual, expected), f"{actual} != {expected}"


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = _sort_rows(_to_tuples(actual.toArrow()))
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        differences = [
            (name, a, b)
            for name, a, b in zip(actual.columns, left, right, strict=True)
            if not same(a, b)
        ]
        assert not differences, f"{left[:4]} differs in {differences}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, _to_tuples(expected))


def assert_quantiles(profile: Mapping, values: np.ndarray) -> None:
    """Assert that the count ``n`` is exact and each ``pNN`` is an input value within 0.1% rank error (plus one row)."""
    assert profile["n"] == len(values)
    for name in filter(re.compile(r"p\d\d").fullmatch, profile):
        rank = int(name[1:]) / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert profile[name] in values
        assert (
            (values < profile[name]).sum() - tolerance
            <= rank
            <= (values <= profile[name]).sum() + tolerance
        )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial plan that AQE replaced."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_config = {key: spark.conf.get(key) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by exact-valued columns first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple[str, str]:
        exact_values = [
            str(value)
            for value in row
            if not isinstance(value, float | list) and value is not None
        ]
        return "|".join(exact_values), repr(tuple(row))

    return sorted(rows, key=sort_key)
