"""Patient overview: one row per patient with their latest admission, GCS score and consents.

Each series is aggregated to one row per patient before it is joined, so every large join is
one-to-one and reuses the partitioning from the aggregation.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.display import (
    display_day,
    iso_day,
    format_measurement,
    patient_label,
)
from wardsift.functions.latest import newest_known, newest_where
from wardsift.functions.times import age_years
from wardsift.model.declarations import Lookup
from wardsift.model.entities import (
    ADMISSIONS,
    GCS_SCORE,
    GENERAL_CONSENT,
    GENERAL_CONSENT_CODES,
    PATIENTS,
    STATUSES,
    UNIT_CONSENT,
    UNIT_CONSENT_CODES,
    UNITS,
)
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import with_code_text
from wardsift.operators.ranking import rank_rows
from wardsift.sources.mart import Mart

# Maps each label column in the overview to its code column and lookup table.
_LABEL_LOOKUPS: dict[str, tuple[str, Lookup]] = {
    "icu": ("logical_unit_id", UNITS),
    "status": ("or_status", STATUSES),
    "consent_general": ("general_code", GENERAL_CONSENT_CODES),
    "consent_unit": ("unit_code", UNIT_CONSENT_CODES),
}


def build_patient_overview(mart: Mart, reference_date: date) -> DataFrame:
    """Build the overview of all stored patients, with ages as of `reference_date`."""
    patients = with_latest_admission(mart.read(PATIENTS), mart)
    patients = with_latest_consents(with_latest_score(patients, mart), mart)
    admission_date = F.col("admission_date")
    return with_code_labels(patients, mart, *_LABEL_LOOKUPS).select(
        "patient_id",
        "birth_date",
        "last_name",
        "first_name",
        "social_security",
        iso_day(admission_date).alias("admission_day"),
        "bed_id",
        "icu",
        "status",
        "gcs_latest",
        "gcs_latest_date",
        "consent_general",
        "consent_unit",
        age_years(F.col("birth_date"), reference_date).alias("age"),
        format_measurement(F.col("gcs_latest"), F.col("gcs_latest_date")).alias(
            "gcs_display"
        ),
        "admission_date",
        display_day(admission_date).alias("admission_display"),
    )


def with_latest_admission(patients: DataFrame, mart: Mart) -> DataFrame:
    """Join each patient's latest admission by date, then `admission_id`. Null dates rank lowest."""
    order_by = F.struct("admission_date", "admission_id")
    latest_admissions = last_per_key(mart.read(ADMISSIONS), ["patient_id"], order_by)
    return patients.join(latest_admissions, "patient_id", "left")


def with_latest_score(patients: DataFrame, mart: Mart) -> DataFrame:
    """Add `gcs_latest` (latest known score) and `gcs_latest_date` (time of the latest reading)."""
    scores_by_patient = mart.read(GCS_SCORE).groupBy("patient_id")
    latest_scores = scores_by_patient.agg(
        newest_known("gcs_value", "time_stamp").alias("gcs_latest"),
        F.max("time_stamp").alias("gcs_latest_date"),
    )
    return patients.join(latest_scores, "patient_id", "left")


def with_latest_consents(patients: DataFrame, mart: Mart) -> DataFrame:
    """Add `general_code` and `unit_code`. A newer blank entry overrides an older code."""
    latest_consents = (
        mart.consents().groupBy("patient_id").agg(*latest_consent_aggregates())
    )
    return patients.join(latest_consents, "patient_id", "left")


def with_row_counts(patients: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a per-patient row count for each table, named by its keyword, in a single aggregation."""
    tagged_dfs = [
        df.select("patient_id", F.lit(name).alias("of")) for name, df in tables.items()
    ]
    count_exprs = (F.count_if(F.col("of") == name).alias(name) for name in tables)
    counts = reduce(DataFrame.union, tagged_dfs).groupBy("patient_id").agg(*count_exprs)
    return patients.join(counts, "patient_id", "left").fillna(0, list(tables))


def latest_consent_aggregates() -> list[Column]:
    """Return the aggregates that `with_latest_consents` applies to the unioned consent rows."""
    return [
        newest_where(
            "text_id", "time_stamp", F.col("series_name") == series.name
        ).alias(name)
        for name, series in {
            "general_code": GENERAL_CONSENT,
            "unit_code": UNIT_CONSENT,
        }.items()
    ]


def with_code_labels(patients: DataFrame, mart: Mart, *label_columns: str) -> DataFrame:
    """Add the requested label columns: `icu`, `status`, `consent_general` or `consent_unit`."""
    for label_col in label_columns:
        code_col, lookup = _LABEL_LOOKUPS[label_col]
        patients = with_code_text(
            patients, code_col, mart.table(lookup).read_sized(), label_col
        )
    return patients


def build_patient_roster(mart: Mart) -> DataFrame:
    """Build a pick-list label for each patient, ranked by name, with the total patient count."""
    label = patient_label(
        F.col("last_name"), F.col("first_name"), F.col("social_security")
    )
    labelled_df = with_latest_admission(mart.read(PATIENTS), mart).select(
        "patient_id", "last_name", "first_name", label.alias("patient_label")
    )
    name_order = [
        F.asc_nulls_last("last_name"),
        F.asc_nulls_last("first_name"),
        "patient_id",
    ]
    roster = rank_rows(labelled_df, name_order)
    patient_count = F.lit(roster.total).cast("long").alias("n_patients")
    return roster.rows.select("patient_id", "patient_label", "list_rank", patient_count)


def score_series(mart: Mart) -> DataFrame:
    """Return all stored GCS scores ranked by timestamp, nulls first."""
    ranked = rank_rows(mart.read(GCS_SCORE), ["time_stamp", "patient_id", "score_id"])
    return ranked.rows.select(
        "score_id", "list_rank", "patient_id", "time_stamp", "gcs_value"
    )
