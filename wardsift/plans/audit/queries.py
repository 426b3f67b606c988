"""Audit and report queries over a directory of Parquet tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardsift.model import codes
from wardsift.model.source import EDIT_EVENTS
from wardsift.plans.audit import consent, decisions, reports
from wardsift.plans.review.queries import AGE_REFERENCE_DATE
from wardsift.runtime.scratch import scratch_path
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's decision history, with reversals flagged."""
    return decisions.decision_trail(_edits(spark, data_dir))


def stale_edit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edits made from a stale worklist that overwrote another session's decision."""
    return decisions.stale_edits(_edits(spark, data_dir))


def worklist_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worklist snapshots at the start of each month from July to October 2026."""
    snapshot_times = [datetime(2026, month, 1) for month in range(7, 11)]
    return decisions.build_worklist_snapshots(
        Mart.of_export(spark, data_dir), _edits(spark, data_dir), snapshot_times
    )


def worklist_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily worklist sizes from the start of screening to the end of 2026."""
    period = codes.FIRST_SCREENING_DAY, date(2026, 12, 31)
    return decisions.compute_daily_backlog(
        Mart.of_export(spark, data_dir), _edits(spark, data_dir), *period
    )


def time_to_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients' time to first decision, by unit."""
    return decisions.decision_waits(
        Mart.of_export(spark, data_dir), _edits(spark, data_dir)
    )


def consent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each consent code."""
    return consent.build_consent_periods(Mart.of_export(spark, data_dir))


def scores_under_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored score with the consents active as of its timestamp."""
    return consent.scores_with_consent(Mart.of_export(spark, data_dir))


def included_without_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return included patients who have no active consent."""
    return consent.unconsented_inclusions(Mart.of_export(spark, data_dir))


def register_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the register to scratch space and read it back."""
    mart = Mart.of_export(spark, data_dir)
    return spark.read.parquet(
        reports.export_register(mart, scratch_path(spark, "export"))
    )


def screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise screening outcomes by unit and admission month."""
    return reports.summarise_screening_outcomes(Mart.of_export(spark, data_dir))


def worklist_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise age and severity for pending, included and excluded patients."""
    return reports.build_baseline_table(
        Mart.of_export(spark, data_dir), AGE_REFERENCE_DATE
    )


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetWarehouse(spark, data_dir).read(EDIT_EVENTS)
