"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.hospital import NOW, consent, diagnosis, edit, score
from tests.support import (
    LARGE_TABLE_SETTINGS,
    append_table_file,
    assert_matches_sql,
    parse_timestamp,
    rows_of,
    run_sql,
    settings,
)
from wardsift.errors import MissingColumnsError
from wardsift.model.entities import GCS_SCORE, PATIENTS, REGISTER, UNITS
from wardsift.model.source import EDIT_EVENTS, FACT_SIGNAL
from wardsift.plans.cohort.selection import select_cohort
from wardsift.plans.review.register import apply_edits
from wardsift.plans.review.worklists import (
    PUBLISHED_LISTS,
    PUBLISHED_SIZES,
    refresh_worklists,
)
from wardsift.plans.sync.run import Sync
from wardsift.plans.sync.setup import set_up_mart
from wardsift.runtime import folders
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse
from wardsift.streaming import ingest, latest, queries, review, tracking
from wardsift.streaming.service import SYNC_RUNS, ScreeningService


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


@pytest.fixture
def run_with_a_crash(spark, awkward_tables, tmp_path, monkeypatch):
    """Run a query with one file per micro-batch, crash it in the second batch, and restart it.

    The crash occurs just after a table commit but before Spark commits the batch to its
    checkpoint, so the restart replays a partially written batch.
    """
    stream = ParquetWarehouse.stream
    create_marker = folders.create_marker

    def crash_after_commit(*args):
        create_marker(*args)
        if list(tmp_path.glob("_streams/*/commits/0")):
            raise RuntimeError("killed for the test")

    def run(query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(folders, "create_marker", crash_after_commit)
            query(spark, str(awkward_tables))
        return query(spark, str(awkward_tables))

    monkeypatch.setattr(
        ParquetWarehouse, "stream", lambda source, table: stream(source, table, 1)
    )
    monkeypatch.setattr(
        Mart, "trial", lambda _, export=None: Mart(spark, str(tmp_path), export)
    )
    return run


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_signal_ingest,
        queries.stream_admissions_upsert,
        queries.stream_cohort_entries,
        queries.stream_sync_monitor,
        queries.stream_latest_values,
        queries.stream_worklists,
        queries.stream_register_counts,
    ],
)
def test_result_is_unaffected_by_batching_and_crash_recovery(
    run_with_a_crash, awkward_tables, query
):
    assert_matches_sql(run_with_a_crash(query), query, awkward_tables)


def test_watermark_drops_only_late_rows(spark, run_with_a_crash, awkward_tables):
    members = rows_of(
        select_cohort(ParquetWarehouse(spark, str(awkward_tables))).members.rows
    )
    statement = f"""
        SELECT patient_id, date_trunc('second', time_stamp) AS taken, signal_value::DOUBLE,
               max(taken) OVER (ORDER BY src_seq) >= taken + INTERVAL 10 MINUTE
        FROM fact_signal WHERE parameter_id = 13736 AND time_stamp IS NOT NULL
            AND patient_id IN {[patient_id for (patient_id,) in members]}
    """
    source_rows = run_sql(awkward_tables, statement)
    stored_rows = rows_of(run_with_a_crash(queries.stream_ingest_late_limit))
    keys = {row[:2] for row in stored_rows}
    assert len(keys) == len(stored_rows) and set(stored_rows) <= {
        row[:3] for row in source_rows
    }
    assert keys >= {
        (patient_id, event_time)
        for patient_id, event_time, _, is_late in source_rows
        if not is_late
    }


@pytest.mark.parametrize(
    "sizes", [{}, LARGE_TABLE_SETTINGS], ids=["small cohort", "large cohort"]
)
def test_only_cohort_rows_advance_watermark(spark, hospital, sizes):
    def run_ingest():
        signals = hospital.source.stream(FACT_SIGNAL)
        cohort = select_cohort(hospital.source)
        with settings(spark, sizes):
            ingest.ingest_signals_with_watermark(
                signals, hospital.mart, lambda: cohort
            ).awaitTermination()

    hospital.add(
        FACT_SIGNAL, score(4, "2026-12-01 00:00", 3), score(3, "1900-01-01 00:00", 4)
    )
    run_ingest()
    hospital.add(
        FACT_SIGNAL, score(3, "2026-06-03 10:50:01", 5), score(3, "2026-06-03 10:50", 6)
    )
    run_ingest()
    stored_df = hospital.mart.read(GCS_SCORE).filter("patient_id > 2")
    assert rows_of(stored_df, "gcs_value") == [(4,), (5,)]


def test_ingest_picks_up_new_cohort_members(hospital):
    def run_ingest():
        signals = hospital.source.stream(FACT_SIGNAL)
        query = ingest.ingest_signals(
            signals, hospital.mart, lambda: select_cohort(hospital.source)
        )
        query.awaitTermination()

    run_ingest()
    hospital.add(FACT_SIGNAL, diagnosis(6), score(6, "2026-01-01 00:00", 4))
    run_ingest()
    assert rows_of(
        hospital.mart.read(GCS_SCORE).filter("patient_id = 6"), "gcs_value"
    ) == [(4,)]


def test_running_watermarked_ingest_picks_up_new_cohort_members(hospital):
    def read_scores():
        return rows_of(
            hospital.mart.read(GCS_SCORE).filter("patient_id = 6"), "gcs_value"
        )

    load_cohort = partial(tracking.current_cohort, hospital.source, hospital.mart)
    signals = hospital.source.stream(FACT_SIGNAL)
    interval = timedelta(milliseconds=100)
    query = ingest.ingest_signals_with_watermark(
        signals, hospital.mart, load_cohort, every=interval
    )
    try:
        query.processAllAvailable()
        hospital.add(FACT_SIGNAL, diagnosis(6), score(6, "2026-07-01 00:00", 4))
        wait_until(lambda: read_scores() == [(4,)])
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.mark.parametrize("lacking", ["registered", "col_id", "patient_id"])
def test_missing_edit_column_fails_stream_and_leaves_register_unchanged(
    hospital, lacking
):
    hospital.sync(PATIENTS)
    review.start_register_stream(
        hospital.source.stream(EDIT_EVENTS), hospital.mart
    ).awaitTermination()
    version = hospital.mart.table(REGISTER).version()

    partial_schema = StructType(
        [field for field in EDIT_EVENTS.schema if field.name != lacking]
    )
    append_table_file(
        hospital.folder, EDIT_EVENTS.name, partial_schema, [edit(1, "Nein", seq=900)]
    )
    with pytest.raises(StreamingQueryException, match=f"lacks the column {lacking}"):
        review.start_register_stream(
            hospital.source.stream(EDIT_EVENTS), hospital.mart
        ).awaitTermination()
    assert hospital.mart.table(REGISTER).version() == version


@pytest.mark.parametrize("lacking", ["signal_value", "time_stamp"])
def test_missing_signal_column_fails_at_startup_or_in_micro_batch(
    spark, hospital, tmp_path, lacking
):
    partial_schema = StructType(
        [field for field in FACT_SIGNAL.schema if field.name != lacking]
    )
    for folder in (tmp_path, hospital.folder):
        append_table_file(
            folder, FACT_SIGNAL.name, partial_schema, [score(1, "2026-07-01 00:00", 4)]
        )
    with pytest.raises(MissingColumnsError, match=lacking):
        ParquetWarehouse(spark, str(tmp_path)).stream(FACT_SIGNAL)
    query = latest.track_latest_values(
        hospital.source.stream(FACT_SIGNAL), hospital.mart
    )
    with pytest.raises(StreamingQueryException, match=f"lacks the column {lacking}"):
        query.awaitTermination()


def test_counts_and_worklists_are_initialised_before_first_file(
    spark, hospital, tmp_path
):
    hospital.sync(PATIENTS)
    (tmp_path / "edit_events.parquet").mkdir()
    signals, edits = map(
        ParquetWarehouse(spark, str(tmp_path)).stream, (FACT_SIGNAL, EDIT_EVENTS)
    )
    review.start_register_stream(edits, hospital.mart).awaitTermination()
    review.start_worklists_stream(signals, edits, hospital.mart).awaitTermination()
    counts = dict(rows_of(hospital.mart.read(review.REGISTER_COUNTS)))
    assert counts == {"pending": 3, "included": 0, "excluded": 0, "unlisted": 0}
    assert rows_of(hospital.mart.read(review.LIVE_WORKLISTS), "patient_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_unchanged_worklists_are_not_republished(hospital):
    def run_and_get_version():
        signals, edits = map(hospital.source.stream, (FACT_SIGNAL, EDIT_EVENTS))
        review.start_worklists_stream(signals, edits, hospital.mart).awaitTermination()
        return hospital.mart.table(review.LIVE_WORKLISTS).version()

    hospital.sync(PATIENTS)
    version = run_and_get_version()
    hospital.add(
        FACT_SIGNAL, score(1, "2026-07-01 00:00", 9.5), score(6, "2026-07-01 00:00", 3)
    )
    hospital.add(EDIT_EVENTS, edit(1, "Ja"))
    assert run_and_get_version() == version


def test_decision_for_late_arriving_patient_is_applied_after_sync(hospital):
    def read_decision():
        return rows_of(
            hospital.mart.read(REGISTER).filter("patient_id = 6"), "register_confirmed"
        )

    hospital.add(EDIT_EVENTS, edit(6, "Nein"))
    hospital.add(EDIT_EVENTS, edit(6, "Ja"))
    sync = Sync(hospital.source, hospital.mart, [PATIENTS])
    edits = hospital.source.stream(EDIT_EVENTS, files_per_batch=1)
    with ScreeningService(sync, edits, sync_every=timedelta(seconds=2)) as service:
        service.settle()
        assert read_decision() == []
        hospital.add(FACT_SIGNAL, diagnosis(6))
        wait_until(lambda: read_decision() == [("Ja",)])
    assert dict(rows_of(hospital.mart.read(review.REGISTER_COUNTS)))["included"] == 2


def test_deduplication_keeps_first_signal_per_second_across_batches_even_if_null(
    hospital,
):
    hospital.add(FACT_SIGNAL, score(2, "2026-05-01 03:00", None))
    hospital.add(
        FACT_SIGNAL,
        score(2, "2026-05-01 02:00:00.5", 15),
        score(2, "2026-05-01 01:00:00.5", 14),
        consent(2, "2026-05-01 03:00:00.5", 2),
    )
    signals = hospital.source.stream(FACT_SIGNAL, files_per_batch=1)
    latest.track_latest_values(signals, hospital.mart).awaitTermination()
    latest_df = (
        latest.LatestReadings(hospital.mart).per_patient().filter("patient_id = 2")
    )
    assert rows_of(latest_df) == [
        (2, 7, parse_timestamp("2026-05-01 03:00"), None, None)
    ]


def test_decision_updates_worklist_and_stale_edit_is_ignored(hospital):
    hospital.sync(PATIENTS)
    hospital.add(EDIT_EVENTS, edit(2, "Nein", seq=900))
    hospital.add(EDIT_EVENTS, edit(2, "Ja", seq=800))
    signals, edits = (
        hospital.source.stream(table, 1) for table in (FACT_SIGNAL, EDIT_EVENTS)
    )
    review.start_worklists_stream(signals, edits, hospital.mart).awaitTermination()
    assert rows_of(hospital.mart.read(review.LIVE_WORKLISTS)) == [
        (1, "included", 1, 9.5),
        (2, "excluded", 1, 7),
        (3, "pending", 1, None),
    ]
    assert (
        rows_of(hospital.mart.read(review.LIVE_WORKLIST_SIZES), "patients")
        == [(1,)] * 3
    )


@pytest.mark.parametrize(
    "sizes", [{}, LARGE_TABLE_SETTINGS], ids=["small batches", "large batches"]
)
def test_worklists_handle_score_only_edit_only_and_irrelevant_batches(
    spark, hospital, sizes
):
    def ingest_and_read_worklists(table, *rows):
        hospital.add(table, *rows)
        signals, edits = map(hospital.source.stream, (FACT_SIGNAL, EDIT_EVENTS))
        with settings(spark, sizes):
            review.start_worklists_stream(
                signals, edits, hospital.mart
            ).awaitTermination()
        return rows_of(hospital.mart.read(review.LIVE_WORKLISTS))

    hospital.sync(PATIENTS)
    expected_initial = [
        (1, "included", 1, 9.5),
        (2, "pending", 1, 7),
        (3, "pending", 2, None),
    ]
    assert ingest_and_read_worklists(EDIT_EVENTS) == expected_initial
    assert (
        ingest_and_read_worklists(FACT_SIGNAL, score(3, None, 3), diagnosis(3))
        == expected_initial
    )

    scores = [score(3, "2026-07-01 00:00", 4)] * 2 + [
        score(None, "2026-07-01 00:00", 5)
    ]
    scores += [score(2, "2026-05-01 02:00:00.5", 3), score(1, "1500-01-01 00:00", 3)]
    expected_after_scores = [
        (1, "included", 1, 9.5),
        (2, "pending", 2, 7),
        (3, "pending", 1, 4),
    ]
    assert ingest_and_read_worklists(FACT_SIGNAL, *scores) == expected_after_scores

    edits = [edit(1, None, seq=900)] * 2 + [
        edit(None, "Ja"),
        edit(2, "Ja", seq=None),
        edit(3, "?"),
    ]
    assert ingest_and_read_worklists(EDIT_EVENTS, *edits) == [
        (1, "pending", 2, 9.5),
        (2, "pending", 1, 7),
    ]


def test_service_output_matches_batch_jobs(spark, awkward_tables):
    folder = str(awkward_tables)
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark, folder)
    set_up_mart(source, mart)
    Sync(source, mart, on_orphan="quarantine").run(NOW)
    apply_edits(mart, source.read(EDIT_EVENTS))
    expected_df = refresh_worklists(mart, NOW.date()).stacked()
    assert rows_of(queries.screening_service_run(spark, folder)) == rows_of(expected_df)


def test_service_picks_up_new_rows_and_resumes_after_restart(hospital):
    def create_service(**intervals):
        sync = Sync(hospital.source, hospital.mart, [PATIENTS, GCS_SCORE])
        edits = hospital.source.stream(EDIT_EVENTS)
        return ScreeningService(sync, edits, clock=lambda: NOW, **intervals)

    def read_worklists():
        return dict(
            rows_of(hospital.mart.read(PUBLISHED_LISTS), "patient_id", "worklist")
        )

    with create_service(
        sync_every=timedelta(seconds=2), refresh_every=timedelta(seconds=1)
    ):
        hospital.add(FACT_SIGNAL, diagnosis(6))
        hospital.add(EDIT_EVENTS, edit(3, "Nein"))
        expected = {1: "included", 2: "pending", 3: "excluded", 6: "pending"}
        wait_until(lambda: read_worklists() == expected)

    versions = [hospital.mart.table(entity).version() for entity in (UNITS, SYNC_RUNS)]
    hospital.add(EDIT_EVENTS, edit(6, "Ja"), edit(1, "Nein", seq=0))
    with create_service() as restarted_service:
        assert [
            hospital.mart.table(entity).version() for entity in (UNITS, SYNC_RUNS)
        ] == versions
        restarted_service.settle()
    assert read_worklists() == {
        1: "included",
        2: "pending",
        3: "excluded",
        6: "included",
    }
    sizes = dict(rows_of(hospital.mart.read(PUBLISHED_SIZES)))
    assert sizes == {"pending": 1, "included": 2, "excluded": 1}
    assert not hospital.mart.spark.streams.active


def test_service_recovers_from_source_outage(hospital, monkeypatch, caplog):
    sync = Sync(hospital.source, hospital.mart, [PATIENTS])
    edits = hospital.source.stream(EDIT_EVENTS)
    with ScreeningService(sync, edits, sync_every=timedelta(seconds=1)):
        with monkeypatch.context() as patch:
            patch.setattr(
                ParquetWarehouse, "read", lambda source, _: source.spark.table("absent")
            )
            wait_until(lambda: "will be tried again" in caplog.text)
            hospital.add(FACT_SIGNAL, diagnosis(6))
        wait_until(lambda: hospital.mart.read(PATIENTS).count() == 4)
