"""Compare Spark results with DuckDB over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from effortmap.sources.schemas import TABLE_SCHEMAS
from effortmap.sql import standalone_sql


def run_sql(
    data_dir: str, sql: str, *statements: str, **results: DataFrame
) -> pa.Table:
    """Run DuckDB SQL over source tables, named library ``statements`` and Spark ``results``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        for name in statements:
            connection.execute(f"CREATE TABLE {name} AS {standalone_sql(name)}")
        for name, result in results.items():
            connection.register(name, result.toArrow())
        return pa.table(connection.sql(sql))


def run_sql_as_tuples(
    data_dir: str, sql: str, *statements: str, **results: DataFrame
) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    return list(_rows(run_sql(data_dir, sql, *statements, **results)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting ``columns`` first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(_rows(table), key=_sort_key)


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a local directory."""
    root = Path(str(directory).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


def group_by_label(member_labels: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label. Members must be unique."""
    pairs = list(member_labels)
    assert len(dict(pairs)) == len(pairs)
    return {
        frozenset(member for member, member_label in pairs if member_label == label)
        for _, label in pairs
    }


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a small graph."""
    components: dict[object, frozenset] = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a 1e-9 tolerance for doubles."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(expected)
    column_order = sorted(
        table.column_names, key=lambda name: _get_column_types(table)[name] == "double"
    )
    assert_same_rows(
        _rows(table.select(column_order)), _rows(expected.select(column_order))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a 1e-9 tolerance for doubles."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> list[tuple]:
    return [(0, 0) if v is None else (2, 0) if v != v else (1, v) for v in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
