"""Shared Spark session and test data fixtures."""

import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.hospital import HospitalFixture

_VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST, which must never affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Hadoop spawns a process per local file, so use vfork and skip checksums to cut overhead.
        "spark.driver.extraJavaOptions": (
            _VFORK_JVM_OPTION if sys.platform == "linux" else ""
        ),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.session.timeZone": "Europe/Zurich",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write small tables with many ties, nulls and boundary values, and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return data_dir


@pytest.fixture
def hospital(spark: SparkSession, tmp_path: Path) -> HospitalFixture:
    """Create a source with six patients (three in the cohort) and a mart with only lookup tables."""
    return HospitalFixture.example(spark, tmp_path)
