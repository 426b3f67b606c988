"""Full and cursor-based incremental extraction of source rows for declared entities."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.times import time_literal
from wardsift.model import codes
from wardsift.model.declarations import Entity, SourceTable
from wardsift.operators.conform import conform_to_schema
from wardsift.plans.cohort.selection import Cohort
from wardsift.runtime.concurrency import parallel_map
from wardsift.runtime.scratch import SizedFrame, materialize
from wardsift.sources.database import DatabaseWarehouse
from wardsift.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """One entity's extracted source rows, staged in scratch space, with batch statistics.

    The counts, merge and cursor all use this snapshot. If each re-read a live source, the cursor
    could advance past rows that were never stored. `days` holds the distinct dates in the cursor
    column, including None if any row has a null timestamp.
    """

    entity: Entity
    staged: SizedFrame
    count: int
    days: Collection[date | None]
    newest: datetime | None


def compute_cutoff(cursor: datetime | None) -> datetime | None:
    """Return the cursor minus the overlap window for late-arriving rows, truncated to seconds."""
    return cursor and (cursor - codes.SYNC_OVERLAP).replace(microsecond=0)


def incremental_filter(entity: Entity, cursor: datetime | None = None) -> Column:
    """Build the filter for source rows to fetch. Uses only literals to allow predicate pushdown."""
    return F.expr(_incremental_predicate(entity, cursor))


def conform_to_entity(
    entity: Entity, df: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Rename and conform source columns, keeping the arrival sequence and `extra_columns`."""
    arrival_col = entity.arrival
    passthrough = (
        extra_columns
        if arrival_col in entity.schema.names
        else (arrival_col, *extra_columns)
    )
    renamed_df = df.withColumns(
        {new: F.col(old) for old, new in entity.renames.items()}
    )
    conformed_df = conform_to_schema(renamed_df, entity.fetched_schema, passthrough)
    return (
        conformed_df.fillna(dict(entity.defaults)) if entity.defaults else conformed_df
    )


def extract(
    source: Warehouse, entity: Entity, cohort: Cohort | None = None
) -> DataFrame:
    """Build a lazy full extract of an entity, conformed to its schema but not deduplicated."""
    return conform_to_entity(
        entity, read_incremental_rows(source, [entity], cohort, {})
    )


def filter_incremental_rows(
    df: DataFrame, entities: Sequence[Entity], cursors: Mapping[str, datetime]
) -> DataFrame:
    """Filter a source table to the rows matching any entity's incremental predicate."""
    return df.filter(_combined_incremental_predicate(entities, cursors))


def read_incremental_rows(
    source: Warehouse,
    entities: Sequence[Entity],
    cohort: Cohort | None,
    cursors: Mapping[str, datetime],
) -> DataFrame:
    """Read the incremental source rows, restricted to `cohort` if given.

    For database sources, the incremental predicate and cohort criteria are pushed down so that
    only matching rows leave the database.
    """
    table = entities[0].selection.table
    if isinstance(source, DatabaseWarehouse):
        df = source.read(
            table,
            _combined_incremental_predicate(entities, cursors),
            cohort.criteria if cohort else (),
        )
    else:
        df = filter_incremental_rows(source.read(table), entities, cursors)
    return cohort.restrict(df) if cohort else df


def fetch_batches(
    source: Warehouse,
    entities: Sequence[Entity],
    cohort: Cohort,
    cursors: Mapping[str, datetime],
) -> list[Batch]:
    """Fetch one batch per entity, with a single scan and cohort join per source table."""

    def fetch_table(table: SourceTable) -> list[Batch]:
        table_entities = [
            entity for entity in entities if entity.selection.table == table
        ]
        return stage(
            read_incremental_rows(source, table_entities, cohort, cursors),
            table_entities,
            cursors,
        )

    tables = list(dict.fromkeys(entity.selection.table for entity in entities))
    batches = [
        batch
        for result in parallel_map(source.spark, fetch_table, tables)
        for batch in result
    ]
    return sorted(batches, key=lambda batch: entities.index(batch.entity))


def stage(
    df: DataFrame,
    entities: Sequence[Entity],
    cursors: Mapping[str, datetime] | None = None,
) -> list[Batch]:
    """Stage a source table's rows once, collecting per-entity statistics in the same pass.

    If the entities select different rows, the output is partitioned so each reads only its own.
    """
    flags = {entity: f"for_{entity.name}" for entity in entities}
    filters = {
        flag: incremental_filter(entity, (cursors or {}).get(entity.name))
        for entity, flag in flags.items()
    }
    metrics = {flag: _extent(entity, F.col(flag)) for entity, flag in flags.items()}
    partition_by = filters if len({entity.selection for entity in entities}) > 1 else ()
    staged = materialize(df.withColumns(filters), "fetched", *partition_by, **metrics)

    def build_batch(entity: Entity) -> Batch:
        entity_rows = staged.reduced(
            lambda staged_df: staged_df.filter(F.col(flags[entity])).drop(*filters)
        )
        count, timestamp_count, days, max_timestamp = staged.observed[flags[entity]]
        return Batch(
            entity,
            entity_rows,
            count,
            [*days, None] if timestamp_count < count else days,
            max_timestamp,
        )

    return [build_batch(entity) for entity in entities]


def _incremental_predicate(entity: Entity, cursor: datetime | None) -> str:
    if cursor is None:
        return entity.selection.where
    cursor_col = entity.source_name(entity.cursor_column)
    return f"({entity.selection.where}) AND {cursor_col} > TIMESTAMP_NTZ '{compute_cutoff(cursor)}'"


def _combined_incremental_predicate(
    entities: Sequence[Entity], cursors: Mapping[str, datetime]
) -> str:
    return " OR ".join(
        f"({_incremental_predicate(entity, cursors.get(entity.name))})"
        for entity in entities
    )


def _extent(entity: Entity, in_batch: Column) -> Column:
    timestamp = F.when(in_batch, _source_cursor_column(entity))
    return F.struct(
        F.count_if(in_batch),
        F.count(timestamp),
        F.collect_set(timestamp.cast("date")),
        F.max(timestamp),
    )


def _source_cursor_column(entity: Entity) -> Column:
    if entity.cursor_column is None:
        return time_literal(None)
    return F.col(entity.source_name(entity.cursor_column))
