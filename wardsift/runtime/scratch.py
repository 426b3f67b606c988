"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of a long plan, and has a measured size
on which a broadcast can be based. This module works only inside randomly named folders that it
creates itself, and those are the only folders that the library ever removes.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardsift.runtime import folders
from wardsift.runtime.session import is_local, setting

# Minimum size per row regardless of compression, so that a size limit also bounds the row count.
_MIN_ROW_BYTES = 8

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame backed by files of a known total size."""

    rows: DataFrame
    size_bytes: int

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> SizedFrame:
        """Filter, project or aggregate the rows; the size remains an upper bound."""
        return SizedFrame(transform(self.rows), self.size_bytes)


@dataclass(frozen=True)
class MaterializedFrame(SizedFrame):
    """A scratch table, with the row count and metrics observed during the write."""

    count: int
    observed: Mapping[str, Any]


def materialize(
    rows: DataFrame, label: str, *partition_by: str, **aggregates: Column
) -> MaterializedFrame:
    """Evaluate `rows` once into a scratch table and return a frame that reads it."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    row_count, metrics = write_observed(rows, path, *partition_by, **aggregates)
    scratch_df = spark.read.schema(rows.schema).parquet(path)
    return MaterializedFrame(
        scratch_df, estimate_broadcast_size(spark, path, row_count), row_count, metrics
    )


def estimate_broadcast_size(spark: SparkSession, path: str, row_count: int) -> int:
    """Estimate the broadcast size in bytes from the size on disk, with a minimum size per row."""
    return max(folders.size_bytes(spark, path), row_count * _MIN_ROW_BYTES)


def materialize_step(
    spark: SparkSession, label: str, build: Callable[[], DataFrame], *partition_by: str
) -> DataFrame:
    """Materialize the result of `build`, then delete the scratch tables and shuffle files it used.

    A long job made of such steps only needs enough disk space for its largest step.
    """
    path = scratch_path(spark, label)
    with scratch_scope(spark), setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df = build()
        df.write.parquet(path, partitionBy=partition_by or None)
    return spark.read.schema(df.schema).parquet(path)


def write_observed(
    rows: DataFrame, path: str, *partition_by: str, **aggregates: Column
) -> tuple[int, dict[str, Any]]:
    """Write a new Parquet directory; return its row count and `aggregates` from the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_rows"), *metric_exprs)
    observed_df.write.parquet(path, partitionBy=partition_by or None)
    metrics = dict(observation.get)
    return metrics.pop("_rows"), metrics


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted on scope exit, or on application exit if unscoped."""
    parent_dir = _current_scope.get() or _application_folder(
        spark, _checkpoint_folder(spark)
    )
    return f"{parent_dir}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, to bound a long-running service's disk usage.

    DataFrames that read those tables must not be used after the block.
    """
    path = scratch_path(spark, "scope")
    fs, scope_dir = folders.resolve_hadoop_path(spark, path)
    fs.mkdirs(scope_dir)
    token = _current_scope.set(path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs.delete(scope_dir, True)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardsift-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, checkpoint_dir: str) -> str:
    path = f"{checkpoint_dir.rstrip('/')}/wardsift-{uuid4().hex}"
    fs, app_dir = folders.resolve_hadoop_path(spark, path)
    fs.mkdirs(app_dir)
    fs.deleteOnExit(app_dir)
    return path
