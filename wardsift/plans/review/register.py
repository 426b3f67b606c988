"""The study register: one decision per patient, updated from edits submitted by study staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import decision_text, decision_to_worklist
from wardsift.model.entities import PATIENTS, REGISTER, RETIRED_IDS
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import join_many_to_one
from wardsift.plans.sync.extract import incremental_filter, stage
from wardsift.plans.sync.quarantine import quarantine_entity
from wardsift.plans.sync.store import EntityReport, store_batch
from wardsift.runtime.scratch import SizedFrame, materialize
from wardsift.sources.mart import Mart


def apply_edits(mart: Mart, edits: DataFrame) -> EntityReport:
    """Upsert each patient's latest decision from `edits` into the register.

    Only patients whose decision changes are written, so one user's edit does not revert another's.
    Edits to other columns are ignored. Decisions with a null or unknown patient ID are quarantined.
    When a patient is edited again, their quarantined edits are processed with the new ones and,
    once accepted, removed from quarantine so that a later release cannot overwrite a newer
    decision. Edits already covered by a patient merge are skipped, so the full log is always safe
    to replay.
    """
    edits = edits.filter(incremental_filter(REGISTER))
    quarantine = mart.table(quarantine_entity(REGISTER))
    quarantined = None
    if quarantine.exists():
        incoming = materialize(edits, "edits")
        quarantined = materialize(
            quarantine.read(among=distinct_patient_ids(incoming)).drop("reasons"),
            "held",
        )
        edits = incoming.rows.unionByName(
            quarantined.rows.join(incoming.rows, "seq", "left_anti")
        )

    edits = filter_unmerged_edits(mart, mart.under_survivors(edits))
    report = store_batch(mart, *stage(edits, [REGISTER]), REGISTER.foreign_keys)
    accepted_df = report.checked.accepted.staged.rows
    if (
        quarantined
        and quarantined.count
        and not quarantined.rows.join(accepted_df, "seq", "left_semi").isEmpty()
    ):
        version = quarantine.version()
        quarantine.replace(
            quarantine.read().join(accepted_df, "seq", "left_anti"), version
        )
    return report


def filter_unmerged_edits(mart: Mart, edits: DataFrame) -> DataFrame:
    """Drop edits already covered by a patient merge. `edits` must use surviving patient IDs."""
    retired_ids = mart.table(RETIRED_IDS)
    if not retired_ids.version():
        return edits
    survivor_id = F.col("survivor_id").alias("patient_id")
    last_edit = F.col("last_edit")
    merges = retired_ids.read_sized().reduced(
        lambda df: df.groupBy(survivor_id).agg(F.max(last_edit).alias("last_edit"))
    )
    joined_df = join_many_to_one(edits, merges, ["patient_id"], "left")
    return joined_df.filter(last_edit.isNull() | (F.col("seq") > last_edit)).select(
        edits.columns
    )


def distinct_patient_ids(frame: SizedFrame) -> SizedFrame:
    """Return the distinct `patient_id` values in `frame`."""
    return frame.reduced(lambda df: df.select("patient_id").distinct())


def decisions(register: DataFrame) -> DataFrame:
    """Return each patient's latest decision as `registered`, treating null as pending."""
    latest_df = last_per_key(register, ["patient_id"], "register_id")
    registered = decision_text(F.col("register_confirmed")).alias("registered")
    return latest_df.select("patient_id", registered)


def with_decision(
    patients: DataFrame, mart: Mart, patient_ids: SizedFrame | None = None
) -> DataFrame:
    """Add `registered` (empty if undecided) and `worklist` (null for an unknown decision).

    If given, `patient_ids` limits the register read and must include every ID in `patients`.
    """
    joined_df = patients.join(
        decisions(mart.table(REGISTER).read(among=patient_ids)), "patient_id", "left"
    )
    registered = F.col("registered")
    return joined_df.withColumns(
        {
            "registered": decision_text(registered),
            "worklist": decision_to_worklist(registered),
        }
    )


def get_worklist_patients(mart: Mart, *worklists: str) -> DataFrame:
    """Return the patients on the given worklists, with their decisions."""
    return with_decision(mart.read(PATIENTS), mart).filter(
        F.col("worklist").isin(*worklists)
    )
