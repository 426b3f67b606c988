"""Score and stay queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardsift.model.source import DIM_PATIENT, FACT_SIGNAL
from wardsift.plans.course import scores, stays
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse


def gcs_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise GCS scores per patient and day."""
    return scores.summarise_daily_scores(_read_source_scores(spark, data_dir))


def gcs_deteriorations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drops of two or more points between consecutive scores within 24 hours."""
    return scores.deteriorations(_read_source_scores(spark, data_dir))


def gcs_severe_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive severe scores, with its end time."""
    return scores.severe_episodes(_read_source_scores(spark, data_dir))


def gcs_per_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score summary and severity of each stored admission."""
    return stays.graded_admissions(Mart.of_export(spark, data_dir))


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stay after a patient's first admission."""
    stay_versions = ParquetWarehouse(spark, data_dir).read(DIM_PATIENT)
    return stays.find_readmissions(stay_versions, Mart.of_export(spark, data_dir))


def wall_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time, UTC offset and day of each location's start."""
    return stays.location_times(ParquetWarehouse(spark, data_dir).read(DIM_PATIENT))


def _read_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.extract_source_scores(
        ParquetWarehouse(spark, data_dir).read(FACT_SIGNAL)
    )
