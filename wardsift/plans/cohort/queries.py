"""Cohort report queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardsift.plans.cohort import explanation, feasibility, selection
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse


def cohort_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients who meet the date, unit and diagnosis criteria."""
    return selection.cohort_members(ParquetWarehouse(spark, data_dir))


def cohort_criteria_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the criteria that each known patient meets."""
    return explanation.flag_all_patients(ParquetWarehouse(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients who meet each criterion, individually and cumulatively."""
    return explanation.compute_attrition(ParquetWarehouse(spark, data_dir))


def cohort_with_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort members who ever gave general or unit consent."""
    return explanation.select_consenting_members(ParquetWarehouse(spark, data_dir))


def cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort members missing from the mart and stored patients no longer in the cohort."""
    return explanation.drift(
        ParquetWarehouse(spark, data_dir), Mart.of_export(spark, data_dir)
    )


def approx_cohort_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cohort size for each diagnosis code and unit pair."""
    return feasibility.estimate_cohort_sizes(ParquetWarehouse(spark, data_dir))
