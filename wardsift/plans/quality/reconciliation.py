"""Reconcile the mart with the source. The sync is insert-only, so the two drift apart."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.times import time_literal
from wardsift.model import codes
from wardsift.model.entities import GCS_SCORE, PATIENTS
from wardsift.model.source import FACT_SIGNAL
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import join_many_to_one
from wardsift.plans.review.register import with_decision
from wardsift.plans.sync.extract import conform_to_entity, extract, incremental_filter
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import Warehouse


def score_differences(source: Warehouse, mart: Mart) -> DataFrame:
    """Find missing, extra or changed scores for stored patients, up to the sync cursor."""
    time_filter = F.col("time_stamp").isNotNull()
    if cursor := mart.cursors([GCS_SCORE]).get(GCS_SCORE.name):
        next_second = cursor.replace(microsecond=0) + timedelta(seconds=1)
        time_filter = F.col("time_stamp") < time_literal(next_second)

    source_scores = conform_to_entity(
        GCS_SCORE,
        source.read(FACT_SIGNAL).filter(incremental_filter(GCS_SCORE) & time_filter),
    )
    all_scores = source_scores.unionByName(
        mart.read(GCS_SCORE).filter(time_filter), allowMissingColumns=True
    )
    patients = (
        mart.table(PATIENTS).read_sized().reduced(lambda df: df.select("patient_id"))
    )

    # Only source rows have `src_seq` and only mart rows have `score_id`, so each min_by reads one side.
    source_value = F.min_by("gcs_value", "src_seq")
    stored_value = F.min_by("gcs_value", "score_id")
    diff_type = (
        F.when(F.count("score_id") == 0, "missing")
        .when(F.count("src_seq") == 0, "extra")
        .when(~source_value.eqNullSafe(stored_value), "changed")
    )
    return (
        join_many_to_one(all_scores, patients, ["patient_id"], "left_semi")
        .groupBy(*GCS_SCORE.key)
        .agg(
            diff_type.alias("finding"),
            source_value.alias("source_value"),
            stored_value.alias("stored_value"),
        )
        .dropna(subset="finding")
    )


def revised_diagnoses(source: Warehouse, mart: Mart) -> DataFrame:
    """Find stored patients whose screened diagnosis has been superseded by a different one.

    Patients stay in the cohort permanently once they qualify, so no other check detects them.
    """
    diagnoses = source.read(FACT_SIGNAL).filter(
        F.col("parameter_id") == codes.DIAGNOSIS_PARAMETER
    )
    qualified_at = F.when(
        F.col("text_id") == codes.SCREENED_DIAGNOSIS, F.col("time_stamp")
    )
    revised = (
        diagnoses.dropna(subset=["time_stamp", "text_id"])
        .groupBy("patient_id")
        .agg(
            F.max(qualified_at).alias("last_qualified_at"),
            F.max_by("text_id", F.struct("time_stamp", "src_seq")).alias(
                "current_code"
            ),
            F.max("time_stamp").alias("current_at"),
        )
        .dropna(subset="last_qualified_at")
        .filter(F.col("current_code") != codes.SCREENED_DIAGNOSIS)
    )
    revised_in_mart = revised.join(mart.read(PATIENTS), "patient_id", "left_semi")
    return with_decision(revised_in_mart, mart).drop("worklist")


def outdated_attributes(source: Warehouse, mart: Mart) -> DataFrame:
    """Return one row per stored name or birth date that differs from the latest source record."""
    latest_records = last_per_key(extract(source, PATIENTS), PATIENTS.key, "src_seq")
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"stored.{name}").cast("string").alias("stored_text"),
            F.col(f"newest.{name}").cast("string").alias("source_text"),
        )
        for name in PATIENTS.schema.names
        if name not in PATIENTS.key
    ]
    return (
        mart.read(PATIENTS)
        .alias("stored")
        .join(latest_records.alias("newest"), "patient_id")
        .select("patient_id", F.inline(F.array(*comparisons)))
        .filter(~F.col("stored_text").eqNullSafe(F.col("source_text")))
    )
