"""Overview, worklist and register queries over a directory of Parquet tables."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.functions.display import display_day, iso_day
from wardsift.functions.predicates import is_after_day, number_filter, text_filter
from wardsift.functions.times import age_years
from wardsift.model.entities import PATIENTS, REGISTER
from wardsift.model.source import EDIT_EVENTS, FACT_SIGNAL
from wardsift.operators.matches import explode_by_conditions
from wardsift.plans.review import (
    latest_values,
    overview,
    register,
    screening,
    worklists,
)
from wardsift.plans.sync.queries import RUN_AT
from wardsift.plans.sync.run import Sync
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse

# Ages are calculated as of a fixed date so that query results are reproducible.
AGE_REFERENCE_DATE = date(2027, 2, 28)


def patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored patient with their latest admission, GCS score and consents."""
    return overview.build_patient_overview(
        Mart.of_export(spark, data_dir), AGE_REFERENCE_DATE
    )


def latest_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored patient's latest admission, with unit and status labels."""
    mart = Mart.of_export(spark, data_dir)
    patients = overview.with_latest_admission(mart.read(PATIENTS), mart)
    return overview.with_code_labels(patients, mart, "icu", "status").select(
        "patient_id",
        "admission_id",
        "admission_date",
        "social_security",
        "bed_id",
        "icu",
        "status",
    )


def latest_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest known value for every numeric parameter in the source."""
    return latest_values.latest_measurements(
        ParquetWarehouse(spark, data_dir).read(FACT_SIGNAL)
    )


def latest_coded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest entry for every coded parameter in the source."""
    return latest_values.latest_codes(ParquetWarehouse(spark, data_dir))


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pick list of stored patients, ranked by name."""
    return overview.build_patient_roster(Mart.of_export(spark, data_dir))


def gcs_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored GCS scores, ranked by timestamp."""
    return overview.score_series(Mart.of_export(spark, data_dir))


def worklist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three worklists as displayed to study staff."""
    return worklists.refresh_worklists(
        Mart.of_export(spark, data_dir), AGE_REFERENCE_DATE
    ).stacked()


def worklist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients on each worklist."""
    return worklists.count_worklists(Mart.of_export(spark, data_dir))


def register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored decision for each patient in the register."""
    return register.decisions(Mart.of_export(spark, data_dir).read(REGISTER))


def sync_then_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next sync and return the worklists, flagging newly added patients."""
    mart = Mart.trial(spark, data_dir)
    existing_patients = mart.read(PATIENTS).select(
        "patient_id", F.lit(False).alias("is_new")
    )
    sync = Sync(ParquetWarehouse(spark, data_dir), mart, on_orphan="quarantine")
    _, refreshed_worklists = screening.sync_and_refresh(
        sync, RUN_AT, AGE_REFERENCE_DATE
    )
    return (
        refreshed_worklists.rows.join(existing_patients, "patient_id", "left")
        .fillna({"is_new": True})
        .select(
            "patient_id",
            "worklist",
            "list_rank",
            "is_new",
            "gcs_latest",
            "gcs_latest_date",
        )
    )


def screening_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pending worklist directly from the source and edit log, without a mart."""
    source = ParquetWarehouse(spark, data_dir)
    return screening.screen_without_mart(source, source.read(EDIT_EVENTS))


def pending_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending patients matching prefix searches on name, ID or unit."""

    def starts_with(column: str, prefix: str) -> Column:
        return text_filter(column, "starts_with", prefix)

    searches = {
        "last_name": starts_with("last_name", "BR"),
        "first_name": starts_with("first_name", "d"),
        "patient_id": starts_with("patient_id", "1"),
        "icu": starts_with("icu", "INTENSIV SÜ"),
        "combined": starts_with("last_name", "b") & starts_with("icu", "intensiv"),
    }
    mart = Mart.of_export(spark, data_dir)
    pending_df = overview.with_code_labels(_pending_with_admission(mart), mart, "icu")
    matches = explode_by_conditions(pending_df, searches, "search_name")
    return matches.select("search_name", "patient_id", "last_name", "first_name", "icu")


def decided_text_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the included and excluded patients matching each text filter on last name."""
    name_filter = partial(text_filter, "last_name")
    filters = {
        "contains": name_filter("contains", "LV"),
        "not_contains": name_filter("not_contains", "LV"),
        "equals": name_filter("equals", "unbekannt"),
        "not_equal": name_filter("not_equal", "unbekannt"),
        "starts_with": name_filter("starts_with", "d"),
        "ends_with": name_filter("ends_with", "BACH"),
        "blank": name_filter("blank"),
        "not_blank": name_filter("not_blank"),
    }
    filters["either"] = filters["starts_with"] | filters["ends_with"]
    filters["both"] = filters["starts_with"] & filters["not_contains"]
    decided_df = register.get_worklist_patients(
        Mart.of_export(spark, data_dir), "included", "excluded"
    )
    matches = explode_by_conditions(decided_df, filters, "filter_name")
    return matches.select("filter_name", "patient_id", "registered", "last_name")


def pending_age_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending patients matching each numeric filter on age."""
    bounds = {
        "equals": [70],
        "not_equal": [70],
        "less": [18],
        "at_most": [30],
        "greater": [80],
        "at_least": [65],
        "in_range": [18, 65],
    }
    filters = {op: number_filter("age", op, *values) for op, values in bounds.items()}
    pending_df = register.get_worklist_patients(
        Mart.of_export(spark, data_dir), "pending"
    )
    with_age_df = pending_df.withColumn(
        "age", age_years(F.col("birth_date"), AGE_REFERENCE_DATE)
    )
    matches = explode_by_conditions(with_age_df, filters, "filter_name")
    return matches.select("filter_name", "patient_id", "age")


def pending_admitted_after(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 7, 15)
) -> DataFrame:
    """Return the pending patients whose latest admission is after `cutoff_date`."""
    pending_df = _pending_with_admission(Mart.of_export(spark, data_dir))
    return pending_df.filter(is_after_day("admission_date", cutoff_date)).select(
        "patient_id",
        iso_day(F.col("admission_date")).alias("admission_day"),
        display_day(F.col("admission_date")).alias("admission_display"),
    )


def worklist_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pending worklist by unit, then by admission day descending."""
    mart = Mart.of_export(spark, data_dir)
    with_score_df = overview.with_latest_score(_pending_with_admission(mart), mart)
    pending_df = overview.with_code_labels(with_score_df, mart, "icu").select(
        "patient_id",
        "icu",
        iso_day(F.col("admission_date")).alias("admission_day"),
        "gcs_latest",
    )
    ranked_df = worklists.sort_worklist(
        pending_df, [("icu", "asc"), ("admission_day", "desc")]
    )
    return ranked_df.select(
        "patient_id", "list_rank", "icu", "admission_day", "gcs_latest"
    )


def _pending_with_admission(mart: Mart) -> DataFrame:
    return overview.with_latest_admission(
        register.get_worklist_patients(mart, "pending"), mart
    )
