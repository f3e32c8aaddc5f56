"""Test helpers for reading tables and comparing results."""

from __future__ import annotations

import io
import math
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

TABLES = (
    "pm_files",
    "pm_group_lines",
    "pm_counter_lines",
    "pm_schemas",
    "hspa_master",
    "umtscell_master",
    "cell_sites",
    "alert_lines",
)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def read_table_rows(data_dir, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    ]


def collect_rows(df):
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def query_duckdb(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [
            SimpleNamespace(**dict(zip(column_names, row))) for row in result.fetchall()
        ]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def total(values):
    """Return the sum of the non-null values, or None if there are none."""
    values = drop_nulls(values)
    return sum(values) if values else None


def _sort_key(row):
    non_float_keys = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not isinstance(v, float)
    ]
    return non_float_keys, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that ``actual`` (a DataFrame or list) matches ``expected``, counting duplicates and ignoring row order."""
    actual, expected = (
        sorted(
            (
                (
                    tuple(vars(row).values())
                    if isinstance(row, SimpleNamespace)
                    else tuple(row)
                )
                for row in rows
            ),
            key=_sort_key,
        )
        for rows in (
            collect_rows(actual) if hasattr(actual, "toArrow") else actual,
            expected,
        )
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    expected = query_duckdb(data_dir, sql)
    assert not expected or list(vars(expected[0])) == df.columns
    assert_rows(df, expected)


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
