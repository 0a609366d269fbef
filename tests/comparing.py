"""Comparing results as bags of rows, whichever engine made them."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, Row

from taxonloom.schemas import LANDED_TABLES


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run DuckDB SQL over views of the landed tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in LANDED_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def collect_dicts(frame: DataFrame) -> list[dict]:
    """The rows of a DataFrame as plain dicts."""
    return [row.asDict(recursive=True) for row in frame.collect()]


def collect_by_key(frame: DataFrame, key: str) -> dict[Any, Row]:
    """The rows of a DataFrame under a key that must be unique."""
    rows = frame.collect()
    keyed = {row[key]: row for row in rows}
    assert len(keyed) == len(rows), f"{key} repeats"
    return keyed


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Both lists hold the same rows, with the same column order, in any row order."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return [[name, _normalize_value(field)] for name, field in value.items()]
    if isinstance(value, list | tuple):
        return [_normalize_value(entry) for entry in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return float(value) if isinstance(value, Decimal) else value


def _sort_key(row: list) -> tuple:
    exact = [repr(value) for _, value in row if not isinstance(value, float)]
    return exact, [value for _, value in row if isinstance(value, float)]


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b
