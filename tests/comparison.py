"""Helpers for comparing Spark results against equivalent DuckDB SQL queries."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pyarrow.Table:
    """Run SQL in DuckDB with each Parquet export in ``data_dir`` registered under its table name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pyarrow.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _mask_floats(row: tuple) -> tuple:
    return tuple("float" if isinstance(value, float) else value for value in row)


def _group_floats_by_row(rows: list[tuple]) -> dict[tuple, list[list[float]]]:
    grouped: dict[tuple, list[list[float]]] = {}
    for row in rows:
        floats = [value for value in row if isinstance(value, float)]
        grouped.setdefault(_mask_floats(row), []).append(floats)
    for group in grouped.values():
        group.sort(
            key=lambda floats: [(1, 0.0) if math.isnan(x) else (0, x) for x in floats]
        )
    return grouped


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare rows as multisets. Only floats get a tolerance, since their sums are order-dependent."""
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}, lacking: {missing[:3]}"
    expected_groups = _group_floats_by_row(expected)
    for key, group in _group_floats_by_row(actual).items():
        for actual_floats, expected_floats in zip(group, expected_groups[key]):
            for a, b in zip(actual_floats, expected_floats):
                both_nan = math.isnan(a) and math.isnan(b)
                assert both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (
                    key,
                    a,
                    b,
                )


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))
