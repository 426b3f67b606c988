"""Purge patients no longer needed for screening. The sync itself never deletes them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.model import codes
from wardsift.model.declarations import Entity
from wardsift.model.entities import (
    MART_TABLES,
    PATIENT_FOREIGN_KEY,
    OTHER_CONSENTS,
    PATIENTS,
    REGISTER,
)
from wardsift.operators.joins import (
    join_many_to_one,
    find_unmatched_keys,
    with_exists_flag,
)
from wardsift.plans.cohort.selection import Cohort
from wardsift.runtime.concurrency import parallel_map
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart


def purge_former_members(
    mart: Mart,
    cohort: Cohort,
    entities: Sequence[Entity] = (*MART_TABLES, OTHER_CONSENTS),
) -> None:
    """Retain only rows for cohort members and included patients. No-op if the cohort is empty.

    Child tables are purged before the patients table to preserve referential integrity, and an
    interrupted purge can be completed by rerunning it. Deleted rows remain in
    `Mart.superseded_paths` until those paths are cleaned up.
    """
    if not cohort.size:
        return
    is_included = F.col("register_confirmed") == codes.DECISIONS["included"]
    included_ids = mart.read(REGISTER).filter(is_included).select("patient_id")
    needed_ids = materialize(
        mart.under_survivors(cohort.members.rows).union(included_ids), "needed"
    ).rows

    child_entities = [
        entity for entity in entities if PATIENT_FOREIGN_KEY in entity.foreign_keys
    ]
    parallel_map(mart.spark, partial(_purge_entity, mart, needed_ids), child_entities)
    _purge_entity(mart, needed_ids, PATIENTS)


def purge_counts(
    before_df: DataFrame, after_df: DataFrame, cohort: Cohort
) -> DataFrame:
    """Count a table's purged rows and patients, remaining rows and retained non-member rows."""
    combined_df = before_df.select(
        "patient_id", F.lit(1).alias("earlier"), F.lit(0).alias("left")
    ).union(after_df.select("patient_id", F.lit(0), F.lit(1)))
    counts_by_patient = combined_df.groupBy("patient_id").agg(
        F.sum("earlier").alias("earlier"), F.sum("left").alias("left")
    )
    removed_count = F.col("earlier") - F.col("left")
    return with_exists_flag(counts_by_patient, cohort.members, "is_member").agg(
        F.zeroifnull(F.sum(removed_count)).alias("removed_rows"),
        F.count_if(removed_count > 0).alias("removed_patients"),
        F.zeroifnull(F.sum("left")).alias("stored"),
        F.zeroifnull(F.sum(F.when(~F.col("is_member"), F.col("left")))).alias(
            "retained_rows"
        ),
    )


def _purge_entity(mart: Mart, needed: DataFrame, entity: Entity) -> None:
    table = mart.table(entity)
    version, stored_df = table.version(), table.read()
    purge_ids = find_unmatched_keys(stored_df, needed, "patient_id")
    if purge_ids.count:
        table.replace(
            join_many_to_one(stored_df, purge_ids, ["patient_id"], "left_anti"), version
        )
