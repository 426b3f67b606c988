"""Entry points that run data quality checks and profiling on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardsift.model.source import FACT_SIGNAL
from wardsift.plans.quality import feed, integrity, reconciliation
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse

ROWS_PER_PATIENT_SQL = """
    SELECT patient_id,
           count_if(kind = 'admission') AS admissions,
           count_if(kind = 'score') AS scores,
           count_if(kind = 'general') AS general_consents,
           count_if(kind = 'unit') AS unit_consents
    FROM (
        SELECT patient_id, 'patient' AS kind FROM patients
        UNION ALL SELECT patient_id, 'admission' FROM admissions
        UNION ALL SELECT patient_id, 'score' FROM gcs_score
        UNION ALL SELECT patient_id, 'general' FROM general_consent
        UNION ALL SELECT patient_id, 'unit' FROM unit_consent
    )
    GROUP BY patient_id
    HAVING bool_or(kind = 'patient')
"""


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each mart table."""
    return Mart.of_export(spark, folder).row_counts()


def mart_sql_query(
    spark: SparkSession, folder: str, statement: str = ROWS_PER_PATIENT_SQL
) -> DataFrame:
    """Run a SQL statement against the mart. The default returns row counts per patient."""
    return Mart.of_export(spark, folder).sql(statement)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows that reference a missing patient or code."""
    return integrity.find_foreign_key_violations(Mart.of_export(spark, folder))


def signal_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return validation failures for the source's scores and consents."""
    return integrity.signal_problems(ParquetWarehouse(spark, folder))


def same_second_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings with conflicting values in the same second."""
    return integrity.conflicting_readings(_read_signals(spark, folder))


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find scores that differ between the source and the mart."""
    source = ParquetWarehouse(spark, folder)
    return reconciliation.score_differences(source, Mart.of_export(spark, folder))


def patient_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find name and birth date corrections that were not propagated to the mart."""
    source = ParquetWarehouse(spark, folder)
    return reconciliation.outdated_attributes(source, Mart.of_export(spark, folder))


def revised_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored patients whose qualifying diagnosis has since been revised."""
    source = ParquetWarehouse(spark, folder)
    return reconciliation.revised_diagnoses(source, Mart.of_export(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise daily arrival lag for each series."""
    return feed.summarise_daily_lateness(_read_signals(spark, folder))


def overlap_window_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows the sync would miss with overlap windows from zero to one day."""
    return feed.count_losses_by_overlap(_read_signals(spark, folder))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival lag quantiles for each parameter."""
    return feed.estimate_lag_quantiles(_read_signals(spark, folder))


def approx_parameter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct patients for each parameter."""
    return feed.parameter_coverage(_read_signals(spark, folder))


def _read_signals(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetWarehouse(spark, folder).read(FACT_SIGNAL)
