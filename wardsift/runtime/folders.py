"""File system helpers for operations that Spark's readers and writers do not provide."""

import os
from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for any location that Spark can access."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path, so that it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a directory's entry names in descending order, fetching them lazily from the JVM."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/*")
    statuses = fs.globStatus(pattern)
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small marker file, raising FileExistsError if it already exists."""
    fs, marker_path = resolve_hadoop_path(spark, path)
    temp_path = marker_path.suffix(f".{uuid4().hex}")
    stream = fs.create(temp_path, False)
    stream.write(text.encode())
    stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename overwrites an existing file, whereas creating a hard link fails.
            os.link(
                *(
                    fs.makeQualified(p).toUri().getPath()
                    for p in (temp_path, marker_path)
                )
            )
        elif fs.exists(marker_path) or not fs.rename(temp_path, marker_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file as text."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def count_parquet_rows(spark: SparkSession, path: str) -> int:
    """Count the rows in a Parquet file or directory using only footer metadata."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    statuses = fs.listFiles(hadoop_path, True)
    row_count = 0
    while statuses.hasNext():
        file_path = statuses.next().getPath()
        if file_path.getName().endswith(".parquet"):
            with closing(reader_class.open(fs.getConf(), file_path)) as reader:
                row_count += reader.getRecordCount()
    return row_count
