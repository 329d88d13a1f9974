"""Test helpers for building DataFrames, comparing results and tampering with stored files."""

from __future__ import annotations

import hmac
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.runtime import create_literal_df
from orderloom.sources.files import Location
from orderloom.sources.tables import Table


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema from dicts or tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return create_literal_df(spark, table.ddl, records)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], **column_types: str
) -> DataFrame:
    """Create a DataFrame with the given column types."""
    return make_table_df(spark, Table("rows", column_types), rows)


def collect_sorted(rows: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    return sort_rows(map(tuple, rows.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, rounding sort keys to ignore floating-point noise."""

    def sort_key(value: Any) -> tuple:
        if value is None:
            return (0,)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance of 1e-9 for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b) for a, b in pairs
        ), f"{actual_row} is not {expected_row}"


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB statement against the Parquet files in a directory."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: Path) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def measure_jobs_and_input_rows(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[int, int]:
    """Run an action and return its Spark job count and the number of rows read from files."""
    job_count, stages = _capture_jobs_and_stages(spark, action)
    return job_count, sum(stage.inputRecords() for stage in stages)


def measure_shuffle_and_output_rows(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[int, int]:
    """Run an action and return the counts of rows shuffled and rows written to files."""
    _, stages = _capture_jobs_and_stages(spark, action)
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.outputRecords() for s in stages
    )


def _capture_jobs_and_stages(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[int, list[Any]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long sessions, Spark evicts skipped stages from the status store first, regardless of age.
    # They ran no tasks, so they are safe to ignore.
    retained_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    return len(job_ids), [
        status_store.lastStageAttempt(stage_id) for stage_id in retained_stage_ids
    ]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def list_files(folder: Location, pattern: str = "*") -> list[Path]:
    """Recursively list matching files, excluding Hadoop's hidden files."""
    paths = Path(folder.path).rglob(pattern)
    return sorted(path for path in paths if path.is_file() and path.name[0] not in "._")


def tamper(path: Path, transform: Callable[[bytes], bytes]) -> None:
    """Simulate tampering by rewriting a file and deleting its Hadoop checksum sidecar."""
    tampered_bytes = transform(path.read_bytes())
    assert tampered_bytes != path.read_bytes()
    path.write_bytes(tampered_bytes)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def compact(document: Any) -> str:
    """Serialize to canonical JSON using the standard library."""
    return json.dumps(
        document, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )


def hmac_sha256(key: bytes, text: str) -> str:
    """Compute an HMAC-SHA256 hex digest using the standard library."""
    return hmac.digest(key, text.encode(), "sha256").hex()


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
