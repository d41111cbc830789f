"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ordermill.catalog import jobs
from ordermill.reference_sql import sql_files

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if name in sql_files()}


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that normalized schemas and rows match, counting duplicates and ignoring row order."""
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run(name)`` for each selected test in the module and yield the futures by ``name`` parameter.

    On small data, single-threaded query planning dominates, so running jobs concurrently saves most of the time.
    """
    cases = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run, name) for name in names}
        pool.shutdown(cancel_futures=True)


def _normalize_type(dtype: pa.DataType) -> object:
    """Strip nullability and integer width from a type, since these differ between Spark and DuckDB."""
    if pa.types.is_struct(dtype):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    return (
        "whole number"
        if pa.types.is_integer(dtype) or dtype == pa.decimal128(38, 0)
        else str(dtype)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
