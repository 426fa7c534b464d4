"""Compare Spark results with expected rows and with each plan's reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from groveworks.plans.catalog import PLANS
from groveworks.sources.schemas import TABLES

TOLERANCE = 1e-9


def _load_plan_sql() -> dict[str, str]:
    sql_by_plan = {}
    for name, plan in PLANS.items():
        if find_spec(sql_module := f"{plan.__module__}_sql"):
            sql_by_plan[name] = getattr(import_module(sql_module), name.upper(), None)
    return {name: sql for name, sql in sql_by_plan.items() if sql}


PLAN_SQL = _load_plan_sql()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples with timezone-aware timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match within float tolerance, ignoring order but counting duplicates."""
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(tuple, expected)
    )
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual, collect_rows(expected))


def _sort_key(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (0,) if value is None else (1, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(
            found, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return found == wanted
