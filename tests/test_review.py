"""End-to-end tests from source tables to study staff views, on data small enough to check by hand."""

import pytest

from tests.hospital import TODAY, HospitalFixture, edit, score
from tests.support import parse_timestamp, rows_of
from wardsift.model.entities import GCS_SCORE, PATIENTS, REGISTER
from wardsift.model.source import EDIT_EVENTS, FACT_SIGNAL
from wardsift.plans.audit.reports import export_register
from wardsift.plans.review.latest_values import latest_measurements
from wardsift.plans.review.overview import build_patient_overview, build_patient_roster
from wardsift.plans.review.register import apply_edits
from wardsift.plans.review.screening import screen_without_mart
from wardsift.plans.review.worklists import (
    count_worklists,
    refresh_worklists,
    sort_worklist,
)
from wardsift.plans.sync.quarantine import quarantine_entity
from wardsift.plans.sync.repair import release_quarantined
from wardsift.sources import handover
from wardsift.sources.mart import Mart


def apply_edit_log(hospital):
    return apply_edits(hospital.mart, hospital.source.read(EDIT_EVENTS))


@pytest.fixture(scope="module")
def reviewed(spark, tmp_path_factory):
    hospital = HospitalFixture.example(spark, tmp_path_factory.mktemp("reviewed"))
    hospital.sync(on_orphan="quarantine")
    apply_edit_log(hospital)
    return hospital


def test_build_patient_overview(reviewed):
    overview_df = build_patient_overview(reviewed.mart, TODAY)
    assert rows_of(
        overview_df, "patient_id", "admission_display", "icu", "status", "age"
    ) == [
        (1, "03.06.2026", "Unit B", "Anaesthesie", 47),
        (2, "01.05.2026", "Unit A", "Geplante Aufnahme", 26),
        (3, "10.05.2026", "Unit B", None, None),
    ]
    # Patient 2's null score falls back to the previous value, but a null consent overrides it.
    assert rows_of(
        overview_df, "patient_id", "gcs_display", "consent_general", "consent_unit"
    ) == [
        (1, "9 (03.06.2026 11:00)", "given", None),
        (2, "7 (01.05.2026 02:00)", None, None),
        (3, "", None, "by proxy"),
    ]


def test_roster_sorts_null_names_last(reviewed):
    assert rows_of(
        build_patient_roster(reviewed.mart), "list_rank", "patient_label"
    ) == [
        (1, "Abt, Ada (Fallnr. C12)"),
        (2, "Zorn, ? (Fallnr. ?)"),
        (3, "?, Cy (Fallnr. C31)"),
    ]


def test_worklists_have_expected_columns_order_and_size(reviewed):
    worklists = refresh_worklists(reviewed.mart, TODAY)
    assert worklists.sizes == {"pending": 2, "included": 1, "excluded": 0}
    assert [row.patient_id for row in worklists.named("pending").collect()] == [2, 3]
    assert "gcs_display" in worklists.named("pending").columns
    assert worklists.named("included").collect() == [(1, 1, "Ja", "C12", "Abt", "Ada")]
    assert worklists.named("excluded").columns == worklists.named("included").columns


def test_screening_without_mart_matches_pending_worklist(reviewed):
    actual_df = screen_without_mart(reviewed.source, reviewed.source.read(EDIT_EVENTS))
    expected_df = refresh_worklists(reviewed.mart, TODAY).rows.filter(
        "worklist = 'pending'"
    )
    assert rows_of(actual_df) == rows_of(expected_df, *actual_df.columns)


def test_custom_sort_treats_null_as_smallest_and_breaks_ties_by_severity(reviewed):
    overview_df = build_patient_overview(reviewed.mart, TODAY)

    def get_sorted_ids(*sort_keys):
        ranked = rows_of(
            sort_worklist(overview_df, sort_keys), "list_rank", "patient_id"
        )
        return [patient_id for _, patient_id in ranked]

    assert get_sorted_ids(("age", "asc")) == [3, 2, 1]
    assert get_sorted_ids(("icu", "desc")) == [1, 3, 2]
    with pytest.raises(ValueError, match="direction"):
        get_sorted_ids(("age", "up"))


def test_edits_update_only_affected_patients(hospital):
    hospital.sync(PATIENTS)
    apply_edit_log(hospital)
    register = hospital.mart.table(REGISTER)
    original_ids = rows_of(register.read(), "patient_id", "register_id")

    hospital.add(
        EDIT_EVENTS, edit(1, ""), edit(3, "maybe"), edit(None, "Ja"), edit(4, "Ja")
    )
    assert apply_edit_log(hospital).counts == (7, 2, 1, 2)
    assert rows_of(register.read(), "patient_id", "register_id")[:2] == original_ids
    assert rows_of(count_worklists(hospital.mart)) == [(3, 2, 0, 0, 1)]
    written_df = hospital.mart.spark.read.parquet(register.live_folders()[-1])
    assert rows_of(written_df, "patient_id") == [(1,), (3,)]

    version = register.version()
    apply_edit_log(hospital)
    assert register.version() == version
    assert rows_of(hospital.mart.read(quarantine_entity(REGISTER)), "patient_id") == [
        (None,),
        (4,),
    ]


def test_export_overwrites_previous_export_and_preserves_other_files(
    spark, hospital, tmp_path, monkeypatch
):
    monkeypatch.setattr(handover, "ROWS_PER_PART", 1)
    export_dir = tmp_path / "export"
    hospital.sync(PATIENTS, GCS_SCORE)
    hospital.add(EDIT_EVENTS, edit(2, "Ja"), edit(3, "Ja"))
    apply_edit_log(hospital)
    path = export_register(hospital.mart, str(export_dir))
    assert rows_of(spark.read.parquet(path), "patient_id", "scores") == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]

    (export_dir / "notes.txt").write_text("kept")
    hospital.add(EDIT_EVENTS, edit(1, "Nein"), edit(3, ""))
    apply_edit_log(hospital)
    assert export_register(hospital.mart, str(export_dir)) == path
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    all_files_df = reader.parquet(str(export_dir))
    assert rows_of(all_files_df, "patient_id") == rows_of(
        spark.read.parquet(path), "patient_id"
    )
    assert rows_of(all_files_df, "patient_id") == [(2,)]

    export_register(Mart.trial(spark), str(export_dir))
    assert spark.read.parquet(path).collect() == []
    assert (export_dir / "notes.txt").read_text() == "kept"


def test_edits_released_from_quarantine_apply_without_overwriting_newer_decisions(
    hospital,
):
    def read_decisions():
        return dict(
            rows_of(hospital.mart.read(REGISTER), "patient_id", "register_confirmed")
        )

    apply_edit_log(hospital)
    hospital.sync(PATIENTS)
    hospital.add(EDIT_EVENTS, edit(2, "Nein", seq=900))
    apply_edits(hospital.mart, hospital.source.read(EDIT_EVENTS).filter("seq = 900"))
    assert read_decisions() == {2: "Nein"}
    release_quarantined(hospital.mart, [REGISTER])
    assert read_decisions() == {1: "Ja", 2: "Nein"}
    assert hospital.mart.read(quarantine_entity(REGISTER)).isEmpty()


def test_null_arriving_first_masks_later_values_in_same_second(hospital):
    for second in ("2026-07-01 00:00:01", "2026-07-01 00:00:02"):
        hospital.add(FACT_SIGNAL, score(1, second, None), score(1, f"{second}.5", 15))
    hospital.add(
        FACT_SIGNAL, score(2, "2026-07-01 00:00", 4), score(2, "2026-07-01 00:00", None)
    )
    latest_df = latest_measurements(hospital.source.read(FACT_SIGNAL)).filter(
        "patient_id < 3"
    )
    assert rows_of(latest_df, "latest_value", "latest_time") == [
        (4, parse_timestamp("2026-07-01 00:00")),
        (9.5, parse_timestamp("2026-07-01 00:00:02")),
    ]
