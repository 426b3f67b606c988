"""Mart repair jobs for unknown codes, quarantined rows and duplicate admissions."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.model.declarations import Entity
from wardsift.model.entities import ADMISSIONS, SYNCED_ENTITIES
from wardsift.model.source import EDIT_EVENTS
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import with_exists_flag
from wardsift.plans.cohort.selection import Cohort
from wardsift.plans.sync.extract import Batch, fetch_batches, stage
from wardsift.plans.sync.quarantine import (
    validate_foreign_keys,
    get_lookup_foreign_keys,
    quarantine_entity,
    set_aside,
)
from wardsift.plans.sync.setup import read_current_codes
from wardsift.plans.sync.store import EntityReport, MergeResult, merge_batch
from wardsift.runtime.concurrency import parallel_map
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import Warehouse


def quarantine_rows_with_unknown_codes(
    source: Warehouse,
    mart: Mart,
    cohort: Cohort,
    entities: Sequence[Entity] = SYNCED_ENTITIES,
) -> None:
    """Scan the cohort's full source history and quarantine rows with an unknown code."""

    def quarantine_invalid_rows(batch: Batch) -> None:
        set_aside(
            mart,
            validate_foreign_keys(mart, batch, get_lookup_foreign_keys(batch.entity)),
        )

    entities_with_lookups = [
        entity for entity in entities if get_lookup_foreign_keys(entity)
    ]
    parallel_map(
        mart.spark,
        quarantine_invalid_rows,
        fetch_batches(source, entities_with_lookups, cohort, {}),
    )


def report_unknown_codes(
    source: Warehouse, mart: Mart, entities: Sequence[Entity] = SYNCED_ENTITIES
) -> DataFrame:
    """Return one row per quarantined source row and lookup table that was missing its code.

    `reload_helps` is true if the code exists in the lookup's source, so rerunning setup adds it.
    """
    lookups = list(
        dict.fromkeys(
            fk.parent for entity in entities for fk in get_lookup_foreign_keys(entity)
        )
    )
    reason_dfs = [
        mart.read(quarantine_entity(entity)).select(
            entity.arrival, "patient_id", F.inline("reasons")
        )
        for entity in entities
        if get_lookup_foreign_keys(entity)
    ]
    lookup_name_exprs = (
        F.when(F.col("parent") == lookup.name, lookup.list_name) for lookup in lookups
    )
    missing_codes_df = reduce(DataFrame.unionByName, reason_dfs).withColumns(
        {
            "lookup_name": F.coalesce(*lookup_name_exprs),
            "missing_code": F.col("value").try_cast("long"),
        }
    )
    source_code_dfs = [
        read_current_codes(source, lookup).select(
            F.lit(lookup.list_name).alias("lookup_name"),
            F.col("lookup_code").alias("missing_code"),
        )
        for lookup in lookups
        if lookup.source
    ]
    source_codes = materialize(reduce(DataFrame.union, source_code_dfs), "codes")
    return with_exists_flag(
        missing_codes_df.dropna(subset="lookup_name"), source_codes, "reload_helps"
    ).select("lookup_name", "src_seq", "patient_id", "missing_code", "reload_helps")


def release_quarantined(
    mart: Mart, entities: Sequence[Entity] = SYNCED_ENTITIES
) -> list[EntityReport]:
    """Release quarantined rows whose foreign keys now resolve; the rest stay in quarantine.

    Series rows and edit events are merged first, because no sync fetches them again. Rows of other
    entities do not need merging, as the next sync re-reads them.
    Series that update on conflict are skipped: a stale row could overwrite a newer one.
    """
    releasable_entities = [
        entity
        for entity in entities
        if entity.foreign_keys
        and not (entity.cursor_column and entity.on_conflict == "update")
    ]
    return parallel_map(
        mart.spark, partial(_release_entity_rows, mart), releasable_entities
    )


def _release_entity_rows(mart: Mart, entity: Entity) -> EntityReport:
    quarantine_table = mart.table(quarantine_entity(entity))
    version = quarantine_table.version()
    (batch,) = stage(
        mart.under_survivors(quarantine_table.read().drop("reasons")), [entity]
    )
    validated = validate_foreign_keys(mart, batch, entity.foreign_keys)
    if entity.cursor_column or entity.selection.table == EDIT_EVENTS:
        merge_result = merge_batch(mart, validated.accepted)
    else:
        merge_result = MergeResult(table := mart.table(entity), table.version())
    remaining_count = (
        quarantine_table.replace(validated.rejected, version) if batch.count else 0
    )
    return EntityReport(validated, remaining_count, merge_result)


def deduplicate_table(mart: Mart, entity: Entity = ADMISSIONS) -> DataFrame:
    """Keep the row with the highest id per key and return those rows with `copies_removed`.

    A database whose unique index treats nulls as distinct inserts a duplicate of each undated
    admission on every sync. A mart migrated from such a database needs this repair once.
    """
    table = mart.table(entity)
    version = table.version()
    duplicate_count = (F.count("*") - 1).alias("copies_removed")
    latest_df = last_per_key(
        table.read(), entity.key, entity.id_column, duplicate_count
    )
    deduplicated = materialize(
        latest_df.select(*entity.schema.names, "copies_removed"), "survivors"
    )
    table.replace(deduplicated.rows, version)
    return deduplicated.rows
