"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.plans.sql import load_statement, prepend_shared_ctes
from windrow.sources.catalog import SCHEMAS, table_path
from windrow.sources.filesystem import Folder

START = datetime(2024, 1, 1)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def write_table(folder: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write an input table as Parquet, filling missing columns with null."""
    folder.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_path(str(folder), table_name)
    )
    return str(folder)


def make_observation(
    obs_id: int, at: float, latitude=40.0, longitude=0.0, **values
) -> dict:
    """Build an observation valid ``at`` hours after ``START``, loaded a day later by default."""
    key = {"valid_time": hour(at), "latitude": latitude, "longitude": longitude}
    return {"obs_id": obs_id, "loaded_at": hour(at + 24)} | key | values


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crashing_at(target: str, after: int = 0):
    """Inject a crash just before a commit to a path that contains ``target``."""
    original_rename = Folder.rename
    commit_counter = count()

    def failing_rename(folder: Folder, name: str, new_name: str) -> None:
        if target in folder.path(new_name) and next(commit_counter) >= after:
            raise SimulatedCrash(target)
        original_rename(folder, name, new_name)

    expect_crash = pytest.raises(
        (SimulatedCrash, StreamingQueryException), match=target
    )
    with pytest.MonkeyPatch.context() as patch, expect_crash:
        patch.setattr(Folder, "rename", failing_rename)
        yield


def measure_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> dict[str, int]:
    """Run ``action`` and return its input (``read``) and shuffle write (``shuffled``) row counts."""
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
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return {
        "read": sum(stage.inputRecords() for stage in stages),
        "shuffled": sum(stage.shuffleWriteRecords() for stage in stages),
    }


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows as tuples."""
    return as_tuples(run_sql(data_dir, prepend_shared_ctes(query)))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if Path(table_path(data_dir, table_name)).is_file():
                connection.read_parquet(table_path(data_dir, table_name)).create_view(
                    table_name
                )
        return connection.sql(query).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        elements_close = (_close(*pair, tolerance) for pair in zip(left, right))
        return left == right or (len(left) == len(right) and all(elements_close))
    return left == right


def _sort_key(row: Sequence) -> list:
    scalars = [value for value in row if not isinstance(value, list)]
    rounded = [
        f"{round(v, 5) + 0.0}" if isinstance(v, float) else str(v) for v in scalars
    ]
    return [*rounded, str(scalars)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists of rows match within ``tolerance``, ignoring row order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's result matches the output of its reference SQL statement."""
    expected = run_sql(data_dir, load_statement(job_name))
    assert result_df.columns == expected.column_names
    # A double may round to either adjacent float32 value, so float columns need a looser tolerance.
    has_floats = any(data_type == "float" for _, data_type in result_df.dtypes)
    tolerance = 2e-7 if has_floats else 1e-7 if job_name.startswith("fit_") else 1e-9
    assert_same_rows(result_df, as_tuples(expected), tolerance)
