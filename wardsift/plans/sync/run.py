"""Sync the cohort's rows from the source into the mart, entity by entity.

An entity's rows are committed before its cursor. If a run fails between the two commits, the next
run fetches the same rows again and they are deduplicated by key.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame

from wardsift.model.declarations import (
    BIGINT,
    TEXT,
    TIMESTAMP_NTZ,
    Criterion,
    Entity,
    ForeignKey,
    columns,
)
from wardsift.model.entities import PATIENTS, RETIRED_IDS, SYNCED_ENTITIES
from wardsift.model.source import SCREENING_CRITERIA
from wardsift.plans.cohort.selection import Cohort, select_cohorts_as_of, select_cohort
from wardsift.plans.sync.extract import Batch, fetch_batches
from wardsift.plans.sync.quarantine import get_lookup_foreign_keys
from wardsift.plans.sync.store import EntityReport, store_batch
from wardsift.runtime.concurrency import parallel_map
from wardsift.runtime.local import create_local_dataframe
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import Warehouse, WarehouseAsOf

log = logging.getLogger(__name__)

ORPHAN_POLICIES = ("fail", "quarantine", "allow")

COUNTS_SCHEMA = columns(
    entity=TEXT,
    fetched=BIGINT,
    quarantined=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
    last_synced_at=TIMESTAMP_NTZ,
)


@dataclass(frozen=True)
class SyncReport:
    """A run's cohort and one report per committed entity (none if the cohort was empty)."""

    run_at: datetime
    cohort: Cohort
    entities: Sequence[EntityReport]

    def counts(self) -> DataFrame:
        """Return one row per entity with its row counts and committed cursor."""
        rows = [
            (report.entity.name, *report.counts, report.cursor)
            for report in self.entities
        ]
        return create_local_dataframe(
            self.cohort.members.rows.sparkSession, rows, COUNTS_SCHEMA
        )


@dataclass(frozen=True)
class Sync:
    """A stateless sync job. Each run reads all the state it needs from the mart.

    Attributes:
        entities: Entities to sync, parents first. Any declared entity can be added.
        on_orphan: How to handle a row whose parent is missing. "fail" aborts the run at that entity
            and keeps earlier commits, "quarantine" quarantines the row, and "allow" skips
            validation. Only foreign keys to lookup tables or to `entities` are validated.
        backfill: Whether to load the full history of new members, which the cursors would skip.
        reread: Whether to ignore the cursors and fetch everything, recovering late-arriving rows.
        skip_failed_criteria: Whether to skip a criterion whose source fails.
    """

    source: Warehouse
    mart: Mart
    entities: Sequence[Entity] = SYNCED_ENTITIES
    criteria: Sequence[Criterion] = SCREENING_CRITERIA
    on_orphan: str = "fail"
    backfill: bool = False
    reread: bool = False
    skip_failed_criteria: bool = False

    def __post_init__(self) -> None:
        if self.on_orphan not in ORPHAN_POLICIES:
            raise ValueError(
                f"on_orphan must be one of {ORPHAN_POLICIES}, not {self.on_orphan!r}"
            )

    def run(self, run_at: datetime) -> SyncReport:
        """Run one sync. `run_at` becomes the cursor of any series with no fetched rows."""
        cohort = select_cohort(
            self.source, self.criteria, skip_failed=self.skip_failed_criteria
        )
        log.info("the cohort has %d patients", cohort.size)
        return SyncReport(
            run_at, cohort, self.load(cohort, run_at) if cohort.size else []
        )

    def catch_up(self, run_times: Iterable[datetime]) -> list[SyncReport]:
        """Replay missed runs in chronological order, reading the source as of each run time."""
        run_times, reports = sorted(run_times), []
        for run_at, cohort in zip(
            run_times, select_cohorts_as_of(self.source, run_times, self.criteria)
        ):
            as_of_sync = replace(self, source=WarehouseAsOf(self.source, run_at))
            entity_reports = as_of_sync.load(cohort, run_at) if cohort.size else []
            reports.append(SyncReport(run_at, cohort, entity_reports))
        return reports

    def load(self, cohort: Cohort, run_at: datetime) -> list[EntityReport]:
        """Fetch and store the given cohort's rows. An empty cohort leaves the cursors unchanged."""
        cursors = {} if self.reread else self.mart.cursors(self.entities)
        batches = fetch_batches(self.source, self.entities, cohort, cursors)
        if self.backfill and cursors:
            self.backfill_new_members(cohort)

        reports: list[EntityReport] = []
        needs_validation = cache(partial(self._may_break, cohort))
        for group in self._waves(batches):
            foreign_keys = [
                fk
                for batch in group
                for fk in batch.entity.foreign_keys
                if needs_validation(fk)
            ]
            group_reports = parallel_map(
                self.mart.spark, partial(self.store, parent_keys=foreign_keys), group
            )
            reports += (
                self._advance_cursors(group_reports, run_at)
                if cohort.size
                else group_reports
            )
        return reports

    def backfill_new_members(self, cohort: Cohort) -> list[EntityReport]:
        """Backfill all series for members not yet in the mart, leaving the cursors unchanged.

        This must run before their patient rows are stored. Otherwise, a restarted run could no
        longer identify them as new.
        """
        new_members_df = cohort.members.rows
        for patient_entity in (PATIENTS, RETIRED_IDS):
            new_members_df = new_members_df.join(
                self.mart.read(patient_entity), "patient_id", "left_anti"
            )
        backfill_cohort = Cohort.of(new_members_df, cohort.criteria)
        series = [entity for entity in self.entities if entity.cursor_column]
        return parallel_map(
            self.mart.spark,
            self.store,
            fetch_batches(self.source, series, backfill_cohort, {}),
        )

    def store(
        self, batch: Batch, parent_keys: Sequence[ForeignKey] = ()
    ) -> EntityReport:
        """Validate a batch against the lookup tables and `parent_keys`, then commit its rows."""
        entity_parent_keys = [
            fk for fk in batch.entity.foreign_keys if fk in parent_keys
        ]
        foreign_keys = (
            []
            if self.on_orphan == "allow"
            else get_lookup_foreign_keys(batch.entity) + entity_parent_keys
        )
        return store_batch(
            self.mart, batch, foreign_keys, strict=self.on_orphan == "fail"
        )

    def _waves(self, batches: Sequence[Batch]) -> list[list[Batch]]:
        """Group consecutive batches that can be stored concurrently."""
        if self.on_orphan == "fail":
            return [[batch] for batch in batches]
        groups: list[list[Batch]] = [[]]
        for batch in batches:
            parents = {fk.parent for fk in batch.entity.foreign_keys}
            if any(earlier_batch.entity in parents for earlier_batch in groups[-1]):
                groups.append([])
            groups[-1].append(batch)
        return groups

    def _may_break(self, cohort: Cohort, foreign_key: ForeignKey) -> bool:
        """Return whether a foreign key to an entity stored in this run needs row-level validation.

        Only cohort members' rows are fetched, so a `patient_id` foreign key cannot be violated if
        the parent table contains every member.
        """
        if self.on_orphan == "allow" or foreign_key.parent not in self.entities:
            return False
        if foreign_key.column != "patient_id":
            return True
        parent_ids_df = (
            self.mart.read(foreign_key.parent)
            .select(*foreign_key.parent.key)
            .toDF("patient_id")
        )
        return not cohort.members.rows.join(
            parent_ids_df, "patient_id", "left_anti"
        ).isEmpty()

    def _advance_cursors(
        self, reports: Sequence[EntityReport], run_at: datetime
    ) -> list[EntityReport]:
        cursors = {
            report.entity.name: report.checked.batch.newest or run_at
            for report in reports
            if report.entity.cursor_column
        }
        self.mart.move_cursors(cursors)
        return [
            replace(report, cursor=cursors.get(report.entity.name))
            for report in reports
        ]
