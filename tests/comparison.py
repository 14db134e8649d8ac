"""Helpers for comparing a job's output with its reference SQL query in DuckDB."""

import importlib
import importlib.util
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from prizeledger.catalog import Job
from prizeledger.schemas import TABLE_SCHEMAS

_SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string"}


def get_job_sql(job: Job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query; only doubles get a tolerance."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        expected_types = [str(dtype).lower() for dtype in expected.types]
        expected_types = [
            _SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in expected_types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        actual_columns = [column.to_pylist() for column in result_df.toArrow().columns]
        assert_same_rows(zip(*actual_columns), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets: order is ignored, duplicates are not."""
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def run_checks_concurrently(
    request, fixture_name: str, run_check: Callable[[SparkSession, str], None]
) -> dict:
    """Run the checks of all selected tests that use the fixture, each in its own Spark session.

    On small tables, query planning dominates the runtime, so several jobs can share the cores.
    """
    spark = request.getfixturevalue("spark")
    tests = [
        test for test in request.session.items if fixture_name in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_check, spark.newSession(), name) for name in names
        }


def _plain(row) -> tuple:
    """Strip the time zone (always UTC) from timestamps and convert whole decimals to ints."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=None)
        return (
            int(value) if isinstance(value, Decimal) and value == int(value) else value
        )

    return tuple(map(normalize_value, row))


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
