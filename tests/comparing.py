"""Helpers for comparing Spark results with DuckDB and plain Python."""

import ipaddress
import math
import re
from datetime import UTC, datetime

import duckdb

from gatehouse.sources.tables import TABLES


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def rows_of(result) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    rows = result.toArrow().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_column(result, name: str | None = None) -> list:
    return [row[name or result.columns[0]] for row in rows_of(result)]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(sql)
        return [
            dict(zip(relation.columns, map(_normalize_value, row)))
            for row in relation.fetchall()
        ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring row order but not column order."""

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9) or repr(left) == repr(right)
        return left == right and type(left) is type(right)

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, row.values(), expected_row.values())
        ), f"{row} instead of {expected_row}"


def parse_time(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,3}", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=UTC)
    except ValueError:
        return None


def parse_address(text: str | None):
    try:
        return ipaddress.ip_address(text or "")
    except ValueError:
        return None
