"""Spark session creation and configuration helpers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# One sync generates more classes than the default codegen cache holds, and later syncs reuse them.
_CODEGEN_CACHE_SIZE = 2000


def get_or_create_session(app_name: str = "wardsift") -> SparkSession:
    """Return the active session, or create one with the cluster's config (master, memory, etc.)."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        "spark.sql.codegen.cache.maxEntries", _CODEGEN_CACHE_SIZE
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
