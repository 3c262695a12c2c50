"""Helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wavetally.definitions import SqlDefinitions


class ExpectedResults:
    """Cached DuckDB results of the SQL definitions for one data directory."""

    def __init__(self, data_dir: str):
        self._definitions = SqlDefinitions()
        self._database = duckdb.connect()
        for file in Path(data_dir).glob("*.parquet"):
            self._database.execute(
                f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
            )

    def rows(self, name: str, select: str = "*", rest: str = "") -> list[dict]:
        """Return a definition's rows, with an optional projection and trailing SQL clauses."""
        for step, sql in self._definitions.steps(name).items():
            self._database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
        return self.query(f"SELECT {select} FROM {name} {rest}")

    def query(self, sql: str) -> list[dict]:
        """Run a SQL query against the input tables and return its rows."""
        return self._database.sql(sql).to_arrow_table().to_pylist()


@cache
def expected_for(data_dir: str) -> ExpectedResults:
    """Return the ``ExpectedResults`` for a data directory, cached across tests."""
    return ExpectedResults(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def _sort_key(row: dict) -> tuple:
    non_float_keys = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row.values() if isinstance(value, float)]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that columns and rows match, including duplicates and ignoring row order."""
    actual_rows = sorted(collect_dicts(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        rows_match = list(got) == list(want) and all(
            _is_close(got[column], want[column]) for column in want
        )
        assert rows_match, f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under a directory, to detect later rewrites."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }
