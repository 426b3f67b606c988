"""Tests for incremental sync across runs: cursors, conflicts, failures and restarts."""

from dataclasses import replace

import pytest

from tests.hospital import NOW, consent, diagnosis, score, stay
from tests.support import parse_timestamp, rows_of
from wardsift.errors import SOURCE_EXCEPTIONS, EntityDefinitionError
from wardsift.model.declarations import (
    BIGINT,
    TEXT,
    Criterion,
    Entity,
    Selection,
    columns,
)
from wardsift.model.entities import (
    ADMISSIONS,
    GCS_SCORE,
    GENERAL_CONSENT,
    GENERAL_CONSENT_CODES,
    PATIENTS,
    SERIES_ENTITIES,
    SYNC_STATE,
    SYNCED_ENTITIES,
    UNITS,
)
from wardsift.model.source import (
    DIAGNOSED,
    DIM_LOGICAL_UNIT,
    DIM_PARAMETERS_TEXT,
    DIM_PATIENT,
    FACT_SIGNAL,
)
from wardsift.plans.sync.quarantine import OrphanRowsError, quarantine_entity
from wardsift.plans.sync.repair import release_quarantined, deduplicate_table
from wardsift.plans.sync.setup import load_lookup
from wardsift.sources.mart import Mart


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_args):
    raise SimulatedCrash


def get_patient_scores(hospital, patient_id):
    scores_df = hospital.mart.read(GCS_SCORE).filter(f"patient_id = {patient_id}")
    return rows_of(scores_df, "time_stamp", "gcs_value")


def test_sync_is_idempotent(hospital):
    first_run = hospital.sync()
    assert rows_of(first_run.counts()) == [
        ("admissions", 4, 0, 4, 0, None),
        ("gcs_score", 5, 0, 4, 0, parse_timestamp("2026-06-03 11:00:00.7")),
        ("general_consent", 4, 0, 4, 0, parse_timestamp("2026-06-03 09:30")),
        ("patients", 4, 0, 3, 0, None),
        ("unit_consent", 1, 0, 1, 0, parse_timestamp("2026-05-10 11:00")),
    ]
    cursors = hospital.mart.cursors(SERIES_ENTITIES)

    second_run = hospital.sync()
    assert [report.merge.inserted for report in second_run.entities] == [0] * 5
    assert [hospital.mart.table(entity).version() for entity in SYNCED_ENTITIES] == [
        1
    ] * 5
    assert hospital.mart.cursors(SERIES_ENTITIES) == cursors


def test_late_rows_are_fetched_only_within_overlap_window_or_on_reread(hospital):
    hospital.sync(GCS_SCORE)
    initial_rows = rows_of(hospital.mart.read(GCS_SCORE))
    event_times = [
        "2026-06-03 12:00:00",
        "2026-06-03 10:50:00",
        "2026-06-03 10:50:01",
        None,
    ]
    hospital.add(FACT_SIGNAL, *(score(1, time, 5) for time in event_times))

    (report,) = hospital.sync(GCS_SCORE).entities
    assert (report.fetched, report.cursor) == (4, parse_timestamp("2026-06-03 12:00"))
    sorted_rows = rows_of(hospital.mart.read(GCS_SCORE))
    assert sorted_rows[:4] == initial_rows
    assert [row[2] for row in sorted_rows[4:]] == [
        parse_timestamp(event_times[0]),
        parse_timestamp(event_times[2]),
    ]

    (reread_report,) = hospital.sync(GCS_SCORE, reread=True).entities
    assert (reread_report.merge.inserted, reread_report.cursor) == (2, report.cursor)


def test_admissions_are_upserted_but_patient_names_are_preserved(hospital):
    hospital.add(DIM_PATIENT, stay(1, None, bed_id=1))
    hospital.sync(PATIENTS, ADMISSIONS)
    ids = rows_of(hospital.mart.read(ADMISSIONS), "admission_id", "admission_date")

    hospital.add(
        DIM_PATIENT,
        stay(1, "2026-06-03 09:00:00.9", bed_id=20),
        stay(1, "2026-06-03 09:00:00.1", bed_id=None, last_name="Corrected"),
        stay(1, None, bed_id=2),
    )
    hospital.sync(PATIENTS, ADMISSIONS)
    admissions_df = hospital.mart.read(ADMISSIONS)
    assert rows_of(admissions_df, "admission_id", "admission_date") == ids
    beds = rows_of(admissions_df.filter("patient_id = 1"), "admission_date", "bed_id")
    assert beds == [
        (None, 2),
        (parse_timestamp("2026-05-02 08:00"), 10),
        (parse_timestamp("2026-06-03 09:00"), None),
    ]
    assert ("Abt",) in rows_of(hospital.mart.read(PATIENTS), "last_name")


@pytest.mark.parametrize(
    "backfill, history",
    [(False, []), (True, [(parse_timestamp("2026-05-05 11:00"), 12)])],
)
def test_new_member_history_is_loaded_only_with_backfill(hospital, backfill, history):
    hospital.sync(PATIENTS, GCS_SCORE)
    cursors = hospital.mart.cursors(SERIES_ENTITIES)
    hospital.add(FACT_SIGNAL, diagnosis(6))
    hospital.sync(PATIENTS, GCS_SCORE, backfill=backfill)
    assert (
        get_patient_scores(hospital, 6),
        hospital.mart.cursors(SERIES_ENTITIES),
    ) == (history, cursors)


def test_orphan_error_keeps_earlier_entities_and_skips_later_ones(hospital):
    hospital.add(FACT_SIGNAL, consent(1, "2026-06-04 10:00", 9))
    with pytest.raises(
        OrphanRowsError, match="text_id is missing from general_consent_master"
    ):
        hospital.sync()
    written_entities = [
        entity
        for entity in (*SYNCED_ENTITIES, SYNC_STATE)
        if hospital.mart.table(entity).exists()
    ]
    assert written_entities == [PATIENTS, ADMISSIONS]


def test_member_rows_without_patient_record_are_quarantined(hospital):
    hospital.add(FACT_SIGNAL, diagnosis(8), score(8, "2026-06-04 10:00", 5))
    _, scores_report = hospital.sync(
        PATIENTS, GCS_SCORE, criteria=[DIAGNOSED], on_orphan="quarantine"
    ).entities
    assert (scores_report.quarantined, get_patient_scores(hospital, 8)) == (1, [])


def test_crash_before_cursor_update_causes_no_data_loss_or_duplicates(
    hospital, monkeypatch
):
    hospital.add(FACT_SIGNAL, consent(1, "2026-06-04 10:00:00.5", 9))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Mart, "move_cursors", stop)
        hospital.sync(GENERAL_CONSENT, on_orphan="quarantine")
    stored_rows = rows_of(hospital.mart.read(GENERAL_CONSENT))
    assert (len(stored_rows), hospital.mart.cursors(SERIES_ENTITIES)) == (4, {})

    hospital.sync(GENERAL_CONSENT, on_orphan="quarantine")
    assert rows_of(hospital.mart.read(GENERAL_CONSENT)) == stored_rows
    assert hospital.mart.cursors(SERIES_ENTITIES) == {
        "general_consent": parse_timestamp("2026-06-04 10:00:00.5")
    }
    (quarantined_row,) = hospital.mart.read(
        quarantine_entity(GENERAL_CONSENT)
    ).collect()
    assert quarantined_row.time_stamp == parse_timestamp("2026-06-04 10:00:00.5")
    assert quarantined_row.reasons == [("text_id", "general_consent_master", "9")]


def test_quarantined_rows_are_released_after_lookup_code_is_loaded(hospital):
    hospital.add(
        FACT_SIGNAL,
        consent(3, "2026-05-11 10:00", 3),
        consent(3, "2026-05-12 10:00", 9),
    )
    hospital.sync(PATIENTS, GENERAL_CONSENT, on_orphan="quarantine")
    hospital.add(
        DIM_PARAMETERS_TEXT, dict(parameter_id=10480, text_id=3, code_text="not asked")
    )
    load_lookup(hospital.source, hospital.mart, GENERAL_CONSENT_CODES)

    for expected_inserted in (1, 0):
        (report,) = release_quarantined(hospital.mart, [GENERAL_CONSENT])
        assert (report.merge.inserted, report.quarantined) == (expected_inserted, 1)
    assert rows_of(
        hospital.mart.read(GENERAL_CONSENT).filter("patient_id = 3"), "text_id"
    ) == [(3,)]
    assert rows_of(
        hospital.mart.read(quarantine_entity(GENERAL_CONSENT)), "text_id"
    ) == [(9,)]


def test_quarantined_admission_is_inserted_by_next_sync_after_unit_is_loaded(hospital):
    hospital.add(
        DIM_PATIENT, stay(1, "2026-07-01 10:00", unit=69), stay(1, None, unit=99)
    )
    hospital.sync(PATIENTS, ADMISSIONS, on_orphan="quarantine")
    hospital.add(DIM_LOGICAL_UNIT, dict(logical_unit_id=69, logical_unit_name="Unit C"))
    load_lookup(hospital.source, hospital.mart, UNITS)

    release_quarantined(hospital.mart, [ADMISSIONS])
    (report,) = hospital.sync(ADMISSIONS, on_orphan="quarantine").entities
    assert report.merge.inserted == 1
    assert rows_of(
        hospital.mart.read(quarantine_entity(ADMISSIONS)), "logical_unit_id"
    ) == [(99,)]


def test_cursor_advances_to_run_time_on_empty_fetch_but_not_on_failure(hospital):
    hospital.sync(GCS_SCORE)
    cursors = hospital.mart.cursors(SERIES_ENTITIES)
    failing_source = Selection(FACT_SIGNAL, "assert_true(src_seq < 0) IS NULL")
    with pytest.raises(SOURCE_EXCEPTIONS):
        hospital.sync(replace(GCS_SCORE, source=failing_source))
    assert hospital.mart.cursors(SERIES_ENTITIES) == cursors

    hospital.sync(replace(GCS_SCORE, source=Selection(FACT_SIGNAL, "src_seq < 0")))
    assert hospital.mart.cursors(SERIES_ENTITIES) == {"gcs_score": NOW}


def test_sync_with_empty_cohort_is_noop(hospital, tmp_path):
    report = hospital.sync(
        criteria=[Criterion("nobody", DIM_PATIENT, "patient_id < 0")]
    )
    assert (report.entities, report.counts().collect()) == ([], [])
    assert not (tmp_path / "mart").exists()


def test_syncs_new_entity_from_definition_alone(hospital):
    beds_entity = Entity(
        "last_beds",
        columns(patient_id=BIGINT, bed=BIGINT, note=TEXT),
        key=("patient_id",),
        source=Selection(DIM_PATIENT, "bed_id IS NOT NULL"),
        renames={"bed_id": "bed"},
        on_conflict="update",
    )
    hospital.sync(beds_entity)
    hospital.add(DIM_PATIENT, stay(2, None, bed_id=30))
    hospital.sync(beds_entity)
    assert rows_of(hospital.mart.read(beds_entity)) == [(1, 11, None), (2, 30, None)]


def test_keyless_entity_accumulates_duplicates_until_deduplicated(hospital):
    keyless_entity = replace(ADMISSIONS, key=(), on_conflict="ignore")
    hospital.sync(keyless_entity)
    hospital.sync(keyless_entity)
    ids = rows_of(hospital.mart.read(ADMISSIONS), "admission_id")
    assert len(set(ids)) == 8

    for expected_removed in (1, 0):
        deduplicated_df = deduplicate_table(hospital.mart)
        assert rows_of(deduplicated_df, "copies_removed") == [(expected_removed,)] * 4
    assert rows_of(hospital.mart.read(ADMISSIONS), "admission_id") == ids[4:]


@pytest.mark.parametrize(
    "change, complaint",
    [
        (dict(on_conflict="merge"), "unknown conflict mode"),
        (dict(on_conflict="update", key=()), "needs a unique key"),
        (dict(key=("patient",)), "undeclared columns"),
        (dict(cursor_column="gcs_value"), "must be a time column"),
    ],
)
def test_rejects_invalid_entity_definitions(change, complaint):
    with pytest.raises(EntityDefinitionError, match=complaint):
        replace(GCS_SCORE, **change)


def test_sync_rejects_entity_without_source(hospital):
    with pytest.raises(EntityDefinitionError, match="no source"):
        hospital.sync(SYNC_STATE)
