"""Tests that scan and shuffle costs scale with a job's input rather than with the stored data."""

import re

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.hospital import edit, score
from tests.support import (
    LARGE_TABLE_SETTINGS,
    plan_of,
    rows_of,
    settings,
    get_shuffle_row_counts,
    written_frames,
)
from wardsift.cli.main import main
from wardsift.model.entities import GCS_SCORE, PATIENTS, REGISTER
from wardsift.model.source import EDIT_EVENTS, FACT_SIGNAL
from wardsift.plans.quality.feed import summarise_daily_lateness
from wardsift.plans.review.latest_values import latest_measurements
from wardsift.plans.review.register import apply_edits
from wardsift.plans.review.screening import screen_without_mart
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse
from wardsift.streaming.latest import LatestReadings
from wardsift.streaming.review import start_worklists_stream
from wardsift.streaming.running import read_once


@pytest.fixture
def sample_source(spark, sample_tables):
    return ParquetWarehouse(spark, str(sample_tables / "sf0.01"))


def test_latest_values_shuffle_about_one_row_per_series(sample_source):
    signals_df = sample_source.read(FACT_SIGNAL)
    with written_frames() as dfs:
        n_series = latest_measurements(signals_df).count()
    assert max(get_shuffle_row_counts(dfs[0])) < 1.5 * n_series < signals_df.count() / 5


def test_new_signal_shuffles_only_affected_series(spark, sample_source):
    signals_df = sample_source.read(FACT_SIGNAL)
    latest_readings = LatestReadings(Mart.trial(spark))
    (max_seq,) = latest_readings.relevant(signals_df).agg(F.max("src_seq")).first()
    for batch_filter in (
        F.col("src_seq") < max_seq // 2,
        F.col("src_seq").between(max_seq // 2, max_seq - 1),
    ):
        latest_readings.absorb(signals_df.filter(batch_filter))
    with written_frames() as dfs:
        latest_readings.absorb(signals_df.filter(F.col("src_seq") == max_seq))
    assert max(count for df in dfs for count in get_shuffle_row_counts(df)) < 5


def test_worklists_stream_reads_each_input_row_once(hospital):
    hospital.sync(PATIENTS)
    null_score = score(1, "2026-07-01 00:00", None)
    later_score = score(1, "2026-07-01 00:00:00.5", 3)
    hospital.add(FACT_SIGNAL, null_score, later_score)
    tables = FACT_SIGNAL, EDIT_EVENTS
    query = start_worklists_stream(
        *(hospital.source.stream(table, 1) for table in tables), hospital.mart
    )
    query.awaitTermination()
    n_source_rows = sum(hospital.source.read(table).count() for table in tables)
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) == n_source_rows
    )


def test_read_once_does_not_coalesce_partitions(spark):
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    with read_once(
        spark.range(100 * n_partitions, numPartitions=n_partitions)
    ) as batch_df:
        assert (
            rows_of(batch_df.groupBy(F.spark_partition_id()).count(), "count")
            == [(100,)] * n_partitions
        )


def test_single_edit_shuffles_only_affected_patient_decision(
    spark, sample_source, hospital
):
    mart = Mart.trial(spark, sample_source.folder)
    (patient_id,) = (
        mart.read(REGISTER).join(mart.read(PATIENTS), "patient_id").first()[:1]
    )
    hospital.add(EDIT_EVENTS, edit(patient_id, "undecidable", seq=900))
    with written_frames() as dfs:
        report = apply_edits(
            mart, hospital.source.read(EDIT_EVENTS).filter("seq = 900")
        )
    assert report.merge.updated == 1
    assert max(count for df in dfs for count in get_shuffle_row_counts(df)) <= 2


def test_incremental_sync_prunes_partitions_outside_batch(hospital):
    hospital.sync(GCS_SCORE)
    hospital.add(FACT_SIGNAL, score(1, "2026-06-05 08:00", 12))
    with written_frames() as dfs:
        hospital.sync(GCS_SCORE)
    (partition_filter,) = re.findall(
        "PartitionFilters: .*stored_day.*", "".join(map(plan_of, dfs))
    )
    assert re.findall(
        r"\[(\d+),(\d+)\]", partition_filter
    ), "two days, of which one is the overlap"


def test_large_cohort_screening_pushes_filters_into_all_signal_scans(
    spark, hospital, monkeypatch
):
    dfs, df_class = [], type(spark.range(0))

    def spy_take(df, num, original_take=df_class.take):
        dfs.append(df)
        return original_take(df, num)

    monkeypatch.setattr(df_class, "take", spy_take)
    with settings(spark, LARGE_TABLE_SETTINGS), written_frames() as written_dfs:
        dfs.append(
            screen_without_mart(hospital.source, hospital.source.read(EDIT_EVENTS))
        )
    scans = re.findall(
        r"fact_signal.parquet\]\n(.*)", "".join(map(plan_of, dfs + written_dfs))
    )
    assert scans and all(
        re.match("PushedFilters: .*parameter_id", scan) for scan in scans
    )


def test_lateness_summary_scans_signals_once(spark, hospital):
    with settings(spark, LARGE_TABLE_SETTINGS), written_frames() as dfs:
        dfs.append(summarise_daily_lateness(hospital.source.read(FACT_SIGNAL)))
    assert "".join(map(plan_of, dfs)).count("fact_signal.parquet") == 1


def test_processes_backlog_in_multiple_micro_batches(hospital, tmp_path):
    hospital.add(FACT_SIGNAL, score(1, "2026-06-05 08:00", 12))
    path_args = ["--source", str(hospital.folder), "--mart", hospital.mart.root]
    main(["stream", "signals", *path_args, "--files-per-batch", "1"])
    assert len(list(tmp_path.glob("mart/_streams/*/commits/[0-9]"))) == 2
    assert hospital.mart.read(GCS_SCORE).count() == 5


def test_incremental_sync_lists_files_only_in_affected_partitions(
    hospital, monkeypatch
):
    listed_partitions = []
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths):
        listed_partitions.extend(
            path.rpartition("/")[2] for path in paths if f"/{GCS_SCORE.name}/" in path
        )
        return original_parquet(reader, *paths)

    hospital.sync(GCS_SCORE)
    hospital.add(FACT_SIGNAL, score(1, "2026-06-05 08:00", 12))
    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    (report,) = hospital.sync(GCS_SCORE).entities
    assert listed_partitions == ["stored_day=2026-06-03"]
    assert (report.merge.inserted, report.merge.before.count()) == (1, 4)
