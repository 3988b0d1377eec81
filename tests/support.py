"""Test helpers for building small fleet datasets and comparing results."""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetwarden.sources.fleet import DEFAULT_AS_OF, SCHEMAS
from fleetwarden.sources.folders import Folder

NOW = DEFAULT_AS_OF
ROOT = "/var/www/vhosts"
LINUX_SERVER = ("web", "linux", ROOT, "/dumps")
WINDOWS_SERVER = ("win", "windows", "C:/vhosts", "C:/dumps")

# Disable automatic broadcast joins and partition coalescing, and use a non-UTC time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named fleet table's schema."""
    column_types = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from rows using the named fleet table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_fleet(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all fleet tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        deliver(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def deliver(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table as a new Parquet file."""
    table = data_dir / f"{table_name}.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table / f"{len(list(table.iterdir())):03d}.parquet",
    )


def file_row(
    path, content=None, *, size=None, age=timedelta(days=30), server="web"
) -> tuple:
    """Build an inventory row for a file."""
    size = len((content or "").encode()) if size is None else size
    return (server, path, "file", size, None if age is None else NOW - age, content)


def directory_row(path, *, server="web") -> tuple:
    """Build an inventory row for a directory."""
    return (server, path, "dir", 4096, NOW - timedelta(days=900), None)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sorted_rows(df.toArrow(), columns or df.columns)


def _sorted_rows(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    rows = zip(*[table[column].to_pylist() for column in columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the fleet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignore_columns: Sequence[str] = ()
) -> int:
    """Assert that `df` without `ignore_columns` matches the SQL result; return the row count."""
    expected = run_sql(sql, data_dir)
    columns = [column for column in df.columns if column not in ignore_columns]
    assert columns == expected.column_names
    actual_rows = collect_sorted_rows(df, *columns)
    expected_rows = _sorted_rows(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-7, abs_tol=1e-4)
    return ours == theirs


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@dataclass
class TaskMetrics:
    """Task metrics aggregated across Spark jobs."""

    rows_read: int = 0
    bytes_shuffled: int = 0
    rows_shuffled: int = 0
    tasks: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Aggregate Spark listener metrics for the stages that run inside the `with` block."""
    context = spark.sparkContext._jsc.sc()
    metrics = TaskMetrics()
    first_job_id = context.dagScheduler().numTotalJobs()
    tracker = spark.sparkContext.statusTracker()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    for stage_id in filter(
        tracker.getStageInfo, {n for job in jobs if job for n in job.stageIds}
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.tasks += stage.numCompleteTasks()


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def _stop_after_commits(table: str, commits: bool) -> Iterator[None]:
    original_touch = Folder.touch

    def failing_touch(self: Folder, name: str) -> None:
        is_target_table = self.path.endswith("/" + table)
        if commits or not is_target_table:
            original_touch(self, name)
        if is_target_table:
            raise Stopped(table)

    with patch.object(Folder, "touch", failing_touch):
        yield


def stopping_before_commit_of(table: str) -> AbstractContextManager[None]:
    """Simulate a job crash after the table's files are written but before they are committed."""
    return _stop_after_commits(table, commits=False)


def stop_after_table_commit(table: str) -> AbstractContextManager[None]:
    """Simulate a job crash immediately after a write to the table is committed."""
    return _stop_after_commits(table, commits=True)
