"""Merge a fetched batch into its entity's table in one commit. The merge is idempotent."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.model.declarations import Entity, ForeignKey
from wardsift.model.entities import PATIENT_FOREIGN_KEY
from wardsift.operators.dedupe import first_per_key, last_per_key
from wardsift.operators.joins import fits_broadcast
from wardsift.operators.merge import (
    compute_updates,
    deduplicate_batch,
    with_surrogate_ids,
)
from wardsift.plans.sync.extract import Batch, conform_to_entity
from wardsift.plans.sync.quarantine import (
    ValidatedBatch,
    validate_foreign_keys,
    raise_on_orphans,
    set_aside,
)
from wardsift.runtime.concurrency import run_concurrently
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart
from wardsift.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """Counts of keys inserted and updated by a merge; `version` is the pre-merge table version."""

    table: Table
    version: int
    inserted: int = 0
    updated: int = 0

    @property
    def before(self) -> DataFrame:
        """The pre-merge snapshot. The table's full file listing is deferred until access."""
        return self.table.read_version(self.version)


@dataclass(frozen=True)
class EntityReport:
    """Sync result for one entity; `cursor` is the committed cursor, if any."""

    checked: ValidatedBatch
    quarantined: int
    merge: MergeResult
    cursor: datetime | None = None

    @property
    def entity(self) -> Entity:
        """The entity that was synced."""
        return self.checked.batch.entity

    @property
    def fetched(self) -> int:
        """The number of source rows fetched, including duplicates."""
        return self.checked.batch.count

    @property
    def counts(self) -> tuple[int, int, int, int]:
        """Counts of rows fetched, rows quarantined, keys inserted and keys updated."""
        return self.fetched, self.quarantined, self.merge.inserted, self.merge.updated


def store_batch(
    mart: Mart,
    batch: Batch,
    foreign_keys: Sequence[ForeignKey] = (),
    *,
    strict: bool = False
) -> EntityReport:
    """Commit the rows of a batch that pass foreign key validation.

    Orphan rows are quarantined, or fail the whole batch if `strict` is set. Rows whose patient id
    was merged into another patient are remapped to the surviving id.
    """
    batch = replace(batch, staged=batch.staged.reduced(mart.under_survivors))
    validated = validate_foreign_keys(mart, batch, foreign_keys)
    if not (foreign_keys and batch.count):
        orphan_count = 0
        merge_result = merge_batch(mart, batch)
    elif strict:
        raise_on_orphans(validated)
        orphan_count = 0
        merge_result = merge_batch(mart, batch)
    else:
        jobs = partial(set_aside, mart, validated), partial(
            merge_batch, mart, validated.accepted
        )
        orphan_count, merge_result = run_concurrently(mart.spark, *jobs)
    mart.compact_crowded(batch.entity)
    report = EntityReport(validated, orphan_count, merge_result)
    log.info(
        "%s: %d fetched, %d quarantined, %d inserted, %d updated",
        batch.entity.name,
        *report.counts
    )
    return report


def merge_batch(mart: Mart, batch: Batch) -> MergeResult:
    """Merge a batch using its entity's conflict mode, writing only new or changed rows."""
    entity = batch.entity
    table = mart.table(batch.entity)
    version = table.version()
    if not batch.count:
        return MergeResult(table, version)

    batch_df = conform_to_entity(entity, batch.staged.rows)
    existing_df = _read_merge_candidates(table, batch)
    if entity.on_conflict == "ignore":
        if entity.key:
            earliest_df = deduplicate_batch(
                batch_df, existing_df, entity.key, entity.arrival, first_per_key
            )
            batch_df = earliest_df.filter("NOT is_stored")
        return MergeResult(
            table, version, table.append(_prepare_inserts(batch_df, table), version)
        )

    latest_df = deduplicate_batch(
        batch_df, existing_df, entity.key, entity.arrival, last_per_key
    )
    deduplicated = materialize(latest_df, "winners", updated=F.count_if("is_stored"))
    updated_count = deduplicated.observed["updated"]
    inserts_df = _prepare_inserts(deduplicated.rows.filter("NOT is_stored"), table)
    value_columns = [
        name for name in entity.fetched_schema.names if name not in entity.key
    ]
    if updated_count and value_columns:
        updates_df = compute_updates(
            existing_df, deduplicated, entity.key, value_columns
        )
        table.upsert(inserts_df.unionByName(updates_df), version)
    else:
        table.append(inserts_df, version)
    return MergeResult(
        table, version, deduplicated.count - updated_count, updated_count
    )


def _prepare_inserts(df: DataFrame, table: Table) -> DataFrame:
    entity = table.entity
    if entity.id_column:
        df = with_surrogate_ids(
            df, entity.id_column, table.greatest_id(), entity.arrival
        )
    return df.select(entity.schema.names)


def _read_merge_candidates(table: Table, batch: Batch) -> DataFrame:
    """Read existing rows that may match the batch's keys, pruned by day or patient if possible."""
    entity = batch.entity
    if entity.day_column:
        return table.read(days=batch.days)
    if PATIENT_FOREIGN_KEY in entity.foreign_keys and "patient_id" in entity.key:
        patient_ids = batch.staged.reduced(
            lambda df: conform_to_entity(entity, df).select("patient_id")
        )
        if fits_broadcast(patient_ids):
            return table.read(among=patient_ids.reduced(DataFrame.distinct))
    return table.read()
