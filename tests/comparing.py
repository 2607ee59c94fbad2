"""Compare Spark results with expected rows, ignoring row order and allowing a float tolerance."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farefence.sources.filesystem import FileSystem
from farefence.sources.workspace import get_application_folder


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in table.to_pylist()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, before any task runs."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the application's current scratch tables in the shared directory."""
    app_dir = get_application_folder(spark)
    return set(FileSystem(spark, app_dir).names_in(app_dir))


def index_by_key(df: DataFrame, key: str = "listing_id") -> dict[object, dict]:
    """Collect rows into a dictionary indexed by the ``key`` column, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [round(value, 4) for value in values if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that two row collections match in any order, reporting the first difference."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        diffs = {
            name: (v, expected_row[name])
            for name, v in row.items()
            if not _values_match(v, expected_row[name])
        }
        assert not diffs, f"(actual, expected) {diffs} in {row}"
