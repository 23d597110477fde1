"""Helpers for comparing Spark results with expected rows, or with DuckDB results computed from the same files."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in their original order, with timezone-aware timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match exactly, including duplicate counts but ignoring order."""
    assert Counter(to_tuples(actual)) == Counter(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for ours, theirs in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert ours == theirs or all(
            map(_values_equal, ours, theirs)
        ), f"{ours} != {theirs}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return to_tuples(
        table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
