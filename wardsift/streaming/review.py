"""Streaming jobs that update the register and worklists from study staff edits.

Both jobs publish once before their stream starts, so their tables are complete before any file
arrives. After that, each micro-batch is compared only with the stored rows for its patients.
"""

import threading
from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardsift.functions.clinical import decision_to_worklist
from wardsift.model import codes
from wardsift.model.declarations import BIGINT, DOUBLE, TEXT, Entity, columns
from wardsift.model.entities import PATIENTS, REGISTER
from wardsift.operators.dedupe import last_per_key
from wardsift.plans.audit.decisions import select_decision_edits
from wardsift.plans.review.register import (
    apply_edits,
    distinct_patient_ids,
    filter_unmerged_edits,
    with_decision,
)
from wardsift.plans.review.worklists import (
    PUBLISHED_SIZES,
    count_worklists,
    publish_sizes,
    rank_worklists,
)
from wardsift.plans.sync.extract import incremental_filter
from wardsift.plans.sync.quarantine import quarantine_entity
from wardsift.plans.sync.repair import release_quarantined
from wardsift.runtime.concurrency import run_concurrently
from wardsift.runtime.scratch import SizedFrame, materialize, scratch_scope
from wardsift.sources.mart import Mart
from wardsift.streaming.latest import LatestReadings
from wardsift.streaming.running import get_checkpoint_path, read_once, start_stream

REGISTER_COUNTS = Entity("register_counts", PUBLISHED_SIZES.schema)
LIVE_WORKLISTS = Entity(
    "live_worklists",
    columns(patient_id=BIGINT, worklist=TEXT, list_rank=BIGINT, gcs_latest=DOUBLE),
)
LIVE_WORKLIST_SIZES = Entity("live_worklist_sizes", PUBLISHED_SIZES.schema)
_LIVE_DECISIONS = Entity(
    "live_decisions",
    columns(patient_id=BIGINT, seq=BIGINT, decision=TEXT),
    key=("patient_id",),
)


def register_counts(mart: Mart, among: SizedFrame | None = None) -> DataFrame:
    """Count patients per worklist, including unlisted, optionally limited to the IDs in `among`."""
    count_columns = [*codes.DECISIONS, "unlisted"]
    return count_worklists(mart, among).unpivot(
        [], count_columns, "worklist", "patients"
    )


class RegisterWriter:
    """Single writer for a mart's register and `REGISTER_COUNTS` tables."""

    def __init__(self, mart: Mart) -> None:
        self._mart = mart
        self._writing = threading.RLock()
        self._counts: Counter[str] = Counter()
        self._counted_versions: tuple[int, int] | None = None

    def follow(
        self, edits: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies edits, which may arrive out of order.

        The state store holds each patient's latest edit by `seq`, so a late or duplicate edit
        cannot overwrite a newer decision.
        """
        checkpoint_path = get_checkpoint_path(self._mart, REGISTER.name)
        self.catch_up()
        latest_edits = last_per_key(
            edits.filter(incremental_filter(REGISTER)), ["patient_id"], "seq"
        )
        return start_stream(latest_edits, checkpoint_path, self._apply, every)

    def catch_up(self) -> None:
        """Release quarantined edits and recount if another job changed the patients or register."""
        mart = self._mart
        with self._writing, scratch_scope(mart.spark):
            versions = _get_table_versions(mart)
            if versions == self._counted_versions:
                return
            if mart.table(quarantine_entity(REGISTER)).exists():
                release_quarantined(mart, [REGISTER])
            self._publish(self._count(), patients_version=versions[0])

    def _apply(self, latest_edits: DataFrame) -> None:
        with self._writing:
            self.catch_up()
            batch_edits = materialize(latest_edits, "edits")
            edited_ids = distinct_patient_ids(
                batch_edits.reduced(self._mart.under_survivors)
            )
            counts = self._counts.copy()
            counts.subtract(self._count(edited_ids))
            apply_edits(self._mart, batch_edits.rows)
            counts.update(self._count(edited_ids))
            self._publish(counts, patients_version=self._counted_versions[0])

    def _count(self, among: SizedFrame | None = None) -> Counter[str]:
        return Counter(dict(register_counts(self._mart, among).collect()))

    def _publish(self, counts: Counter[str], patients_version: int) -> None:
        if counts != self._counts or self._counted_versions is None:
            publish_sizes(self._mart, REGISTER_COUNTS, counts)
        self._counts = counts
        self._counted_versions = patients_version, self._mart.table(REGISTER).version()


def start_register_stream(
    edits: DataFrame, mart: Mart, every: timedelta | None = None
) -> StreamingQuery:
    """Apply edits to the register and publish `REGISTER_COUNTS`.

    An edit for an unknown patient is applied in the first micro-batch after that patient is synced.
    """
    return RegisterWriter(mart).follow(edits, every)


def start_worklists_stream(
    signals: DataFrame, edits: DataFrame, mart: Mart, every: timedelta | None = None
) -> StreamingQuery:
    """Publish `LIVE_WORKLISTS` and their sizes as scores and edits arrive, ahead of any sync.

    Scores and decisions are upserted per patient. A change to one patient's worklist or score can
    shift every rank, so the worklists are fully overwritten and patients move between them atomically.
    """
    checkpoint_path = get_checkpoint_path(mart, LIVE_WORKLISTS.name)
    scores = LatestReadings(mart, "live_scores", [codes.GCS_PARAMETER])
    published_versions = _get_table_versions(mart)
    with scratch_scope(mart.spark):
        _publish_if_changed(mart, scores, among=None)

    def upsert_and_publish(raw_batch_df: DataFrame) -> None:
        nonlocal published_versions
        with read_once(mart.under_survivors(raw_batch_df)) as batch_df:
            scored_ids, edited_ids = run_concurrently(
                mart.spark,
                lambda: scores.absorb(batch_df),
                lambda: _upsert_decisions(mart, batch_df),
            )
        affected_ids = materialize(scored_ids.union(edited_ids).distinct(), "touched")
        versions = _get_table_versions(mart)
        _publish_if_changed(
            mart, scores, affected_ids if versions == published_versions else None
        )
        published_versions = versions

    combined_df = scores.relevant(signals).unionByName(
        select_decision_edits(edits), allowMissingColumns=True
    )
    return start_stream(combined_df, checkpoint_path, upsert_and_publish, every)


def _get_table_versions(mart: Mart) -> tuple[int, int]:
    return mart.table(PATIENTS).version(), mart.table(REGISTER).version()


def _upsert_decisions(mart: Mart, batch_df: DataFrame) -> DataFrame:
    """Upsert decisions newer than the stored ones and return every `patient_id` edited in the batch."""
    table = mart.table(_LIVE_DECISIONS)
    # Unlike `dropna`, this predicate is pushed down to Parquet, so the scan skips the signal rows.
    edits = batch_df.filter(F.col("seq").isNotNull()).select(
        _LIVE_DECISIONS.schema.names
    )
    latest_edits = materialize(last_per_key(edits, ["patient_id"], "seq"), "edits")
    edited_ids = latest_edits.reduced(lambda df: df.select("patient_id"))
    applied_seqs = table.read(among=edited_ids).select(
        "patient_id", F.col("seq").alias("applied_seq")
    )
    is_newer = F.col("applied_seq").isNull() | (F.col("seq") > F.col("applied_seq"))
    table.upsert(
        latest_edits.rows.join(applied_seqs, "patient_id", "left").filter(is_newer)
    )
    mart.compact_crowded(_LIVE_DECISIONS)
    return edited_ids.rows


def _publish_if_changed(
    mart: Mart, scores: LatestReadings, among: SizedFrame | None
) -> None:
    """Publish the worklists unless they are up to date for the patients in `among` (all if None)."""
    published_table = mart.table(LIVE_WORKLISTS)
    if published_table.exists():
        current_df = _get_worklist_patients(mart, scores, among)
        combined_df = current_df.union(
            published_table.read(among=among).select(current_df.columns)
        )
        if (
            combined_df.groupBy(current_df.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return
    worklists = rank_worklists(_get_worklist_patients(mart, scores, None))
    # Write the worklists last: if the job stops between writes, the retry sees a diff and redoes both.
    publish_sizes(mart, LIVE_WORKLIST_SIZES, worklists.sizes)
    mart.publish(LIVE_WORKLISTS, worklists.rows)


def _get_worklist_patients(
    mart: Mart, scores: LatestReadings, among: SizedFrame | None
) -> DataFrame:
    worklist = decision_to_worklist(F.coalesce("decision", "registered")).alias(
        "worklist"
    )
    live_decisions = filter_unmerged_edits(
        mart, mart.table(_LIVE_DECISIONS).read(among=among)
    )
    return (
        with_decision(mart.table(PATIENTS).read(among=among), mart, among)
        .join(live_decisions, "patient_id", "left")
        .join(scores.per_patient(among), "patient_id", "left")
        .select("patient_id", worklist, "gcs_latest")
        .dropna(subset="worklist")
    )
