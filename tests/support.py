"""Test helpers for writing small Parquet tables and comparing Spark results with DuckDB."""

import inspect
import os
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardsift.operators.joins import BROADCAST_THRESHOLD_KEY
from wardsift.runtime import scratch
from wardsift.sources import table as table_module

parse_timestamp = datetime.fromisoformat

# Force large-table code paths on small inputs: no broadcast joins and multiple tasks per shuffle.
LARGE_TABLE_SETTINGS = {
    BROADCAST_THRESHOLD_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs. They are unset on exit; previous values are not restored."""
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def append_table_file(
    folder: Path, table_name: str, schema: StructType, rows: Iterable[Mapping]
) -> None:
    """Append one file to a table. Omitted columns are null. Streams read files in append order."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    existing_mtimes = [part_file.stat().st_mtime for part_file in table_dir.iterdir()]
    temp_path = table_dir / "_writing"
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), temp_path)
    if existing_mtimes:
        os.utime(temp_path, (max(existing_mtimes) + 1, max(existing_mtimes) + 1))
    temp_path.rename(table_dir / f"part-{len(existing_mtimes):05d}.parquet")


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows(df.select(*columns or "*").collect())


def plan_of(df: DataFrame) -> str:
    """Return the formatted physical plan as untruncated text."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written to scratch space or to a table inside the context."""
    captured_dfs = []
    original_write = scratch.write_observed

    def spy_write(df, *args, **aggregates):
        captured_dfs.append(df)
        return original_write(df, *args, **aggregates)

    with pytest.MonkeyPatch.context() as patch:
        for module in (scratch, table_module):
            patch.setattr(module, "write_observed", spy_write)
        yield captured_dfs


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_counts(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping one map output from each shuffle inside the context.

    Spark must rerun that map task and combine its new output with the other tasks' existing output.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    stop_event = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_output(status) -> bool:
        map_statuses = status.mapStatuses()
        map_index = next(
            (i for i, map_status in enumerate(map_statuses) if map_status), None
        )
        if map_index is None:
            return False
        status.removeMapOutput(map_index, block_manager_id)
        tracker.incrementEpoch()
        return map_statuses[map_index] is None

    def drop_one_output_per_shuffle(existing_ids: set[int]) -> set[int]:
        affected_ids = set()
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isDefined() and drop_map_output(status.get()):
                    affected_ids.add(shuffle_id)
        return affected_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_one_output_per_shuffle, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "the block had no shuffle output to lose"


def run_sql(folder: Path, statement: str) -> list[tuple]:
    """Run a statement in DuckDB, with a view for each table in the folder, and return its rows."""
    with _connect_with_views(folder) as conn:
        return conn.execute(statement).fetchall()


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def assert_matches_sql(result_df: DataFrame, query: Callable, folder: Path) -> None:
    """Assert that the result has the same columns and rows as the query's reference SQL."""
    with _connect_with_views(folder) as conn:
        cursor = conn.execute(get_sql_path(query).read_text("utf-8"))
        assert result_df.columns == [column[0] for column in cursor.description]
        expected = _sort_rows(cursor.fetchall())
        actual = rows_of(result_df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert row == tuple(
                map(_nearly, expected_row)
            ), f"{row} should be {expected_row}"


def _connect_with_views(folder: Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table_path in folder.glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return conn


def _nearly(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
