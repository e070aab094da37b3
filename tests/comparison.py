"""Helpers for comparing Spark results with DuckDB results, or with each other, as multisets of rows."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from carbontally.plans.definitions import SqlDefinitions
from carbontally.sources.warehouse import STAR_SCHEMAS, Warehouse

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for table in Path(tables_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def query_expected_rows(tables_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. ``$name`` placeholders expand to the library's SQL definitions."""
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(SqlDefinitions().expand(statement)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 5) for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Floats use a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_star(actual: Warehouse, expected: Warehouse) -> None:
    for name in STAR_SCHEMAS:
        assert_same_rows(actual.view(name), expected.view(name))


def assert_matches_sql(result: DataFrame, statement: str, tables_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as a DuckDB query over the tables in ``tables_dir``."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{result.dtypes} != {expected.columns}, {expected_types}"
        assert_same_rows(result, expected.fetchall())


@contextmanager
def work_done(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Collect metrics for the jobs run in the block. On exit, sets ``rows_read`` (from files) and ``rows_shuffled``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics["rows_read"] = sum(stage.inputRecords() for stage in stages)
    metrics["rows_shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Submit ``check`` to a thread pool for every selected test that uses the requesting fixture.

    Small Spark jobs mostly wait, so this is several times faster than running them sequentially. Yields
    a function that takes a test's parameters, waits for its check and re-raises any exception.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
