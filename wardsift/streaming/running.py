"""Shared helpers for configuring and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardsift.runtime.scratch import materialize, scratch_scope
from wardsift.runtime.session import is_local, setting
from wardsift.sources.mart import Mart

# Use RocksDB because one state row per patient or stay would not fit in the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The state partition count is fixed on first start, when the cluster may still be scaling up.
_MIN_CLUSTER_PARTITIONS = 200


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame], object],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, then drops its scratch tables.

    In update mode, an aggregation emits only the groups that changed, each with its full result.
    """
    spark = stream_df.sparkSession

    def process_in_scratch_scope(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df)

    trigger = (
        {"processingTime": to_interval_string(every)}
        if every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    with _apply_state_defaults(spark):
        return writer.trigger(**trigger).foreachBatch(process_in_scratch_scope).start()


@contextmanager
def read_once(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch as a scratch table to avoid rescanning its files on every action.

    Within the context, read parallelism roughly matches write parallelism. Spark would otherwise
    pack the small files of a filtered batch into fewer partitions, each with more rows to sort.
    """
    spark = batch_df.sparkSession
    materialized_df = materialize(batch_df, "batch").rows
    min_partitions = max(
        len(materialized_df.inputFiles()), spark.sparkContext.defaultParallelism
    )
    with setting(spark, "spark.sql.files.minPartitionNum", str(min_partitions)):
        yield materialized_df


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def get_checkpoint_path(mart: Mart, job_name: str) -> str:
    """Return a job's checkpoint path, located under the mart root so it moves with the tables."""
    if mart.root is None:
        raise PermissionError("this mart was opened for reading only")
    return f"{mart.root}/_streams/{job_name}"


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store and shuffle configs, which a query pins on start."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    defaults = {
        **_ROCKSDB_STATE_STORE_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
