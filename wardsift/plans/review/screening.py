"""End-to-end screening pipelines from source to worklists, with or without a mart."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import decision_to_worklist
from wardsift.functions.latest import newest_known
from wardsift.functions.times import whole_second
from wardsift.model import codes
from wardsift.model.entities import REGISTER, UNITS
from wardsift.model.source import DIM_PATIENT, FACT_SIGNAL
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import with_code_text
from wardsift.plans.cohort.selection import Cohort, cohort_members
from wardsift.plans.review.worklists import Worklists, refresh_worklists, sort_worklist
from wardsift.plans.sync.extract import incremental_filter
from wardsift.plans.sync.run import Sync, SyncReport
from wardsift.plans.sync.series import (
    select_timestamped_signals,
    select_latest_candidates,
)
from wardsift.plans.sync.setup import read_current_codes
from wardsift.runtime.scratch import materialize
from wardsift.sources.warehouse import Warehouse


def sync_and_refresh(
    sync: Sync, run_at: datetime, reference_date: date
) -> tuple[SyncReport, Worklists]:
    """Sync the mart, then rebuild the worklists from it."""
    return sync.run(run_at), refresh_worklists(sync.mart, reference_date)


def screen_without_mart(source: Warehouse, edits: DataFrame) -> DataFrame:
    """Build the cohort's pending worklist directly from the source, most severe patients first.

    Pending patients are selected up front, so only their stays and scores are shuffled.
    """
    latest_decisions = last_per_key(
        edits.filter(incremental_filter(REGISTER)), ["patient_id"], "seq"
    )
    members = cohort_members(source).join(latest_decisions, "patient_id", "left")
    pending_ids = members.filter(
        decision_to_worklist(F.col("registered")) == "pending"
    ).select("patient_id")
    pending_cohort = Cohort.of(pending_ids)

    version_order = F.struct("admission_date", "src_seq")
    stays = (
        pending_cohort.restrict(source.read(DIM_PATIENT))
        .withColumn("admission_date", whole_second(F.col("addmission_date")))
        .groupBy("patient_id")
        .agg(
            F.min_by("last_name", "src_seq").alias("last_name"),
            F.min_by("first_name", "src_seq").alias("first_name"),
            F.max("admission_date").alias("admission_date"),
            F.max_by("social_security", version_order).alias("social_security"),
            F.max_by("logical_unit_id", version_order).alias("logical_unit_id"),
        )
    )
    signals = select_timestamped_signals(
        source.read(FACT_SIGNAL), [codes.GCS_PARAMETER]
    ).drop("text_id")
    scores_by_patient = select_latest_candidates(
        pending_cohort.restrict(signals)
    ).groupBy("patient_id")
    latest_scores = scores_by_patient.agg(
        newest_known("value", "second").alias("gcs_latest")
    )

    unit_names = materialize(read_current_codes(source, UNITS), "codes")
    patients = stays.join(latest_scores, "patient_id", "left")
    ranked_df = sort_worklist(
        with_code_text(patients, "logical_unit_id", unit_names, "icu"), []
    )
    return ranked_df.select(
        "patient_id",
        "list_rank",
        "last_name",
        "first_name",
        "admission_date",
        "social_security",
        "icu",
        "gcs_latest",
    )
