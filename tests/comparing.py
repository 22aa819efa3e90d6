"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cardgauge.sources.schemas import FEED_SCHEMAS

TABLES = [name for name in FEED_SCHEMAS if name != "profile_files"]


def run_sql(statement: str, data_dir: str | Path) -> list[dict]:
    """Run ``statement`` in DuckDB against the feeds in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each tuple of ``columns`` in ``df``, using all columns by default."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def assert_row_contains(row: dict, **expected: object) -> None:
    """Assert that ``row`` has the ``expected`` values, ignoring other columns."""
    assert_same_rows([{name: row[name] for name in expected}], [expected])


def collect_by_key(df: DataFrame, key: str) -> dict[object, dict]:
    """Collect the rows of ``df`` into a dict indexed by ``key``, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order. Floats use a 1e-9 tolerance; other values and their types must be equal."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_equal(actual_row[name], value)
        }
        assert not mismatches, f"(got, expected) {mismatches} in {expected_row}"


def _row_sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_reprs = [
        repr(value)
        for value in values
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_float_reprs,
        [value is None for value in values],
        [round(value, 6) for value in values if isinstance(value, float)],
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
