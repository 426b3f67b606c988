"""Tests for atomic table writes, shared scratch storage and scratch cleanup."""

import random
import threading
from contextlib import suppress
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp, rows_of
from wardsift.errors import SOURCE_EXCEPTIONS, ConcurrentWriteError
from wardsift.model.declarations import BIGINT, TEXT, Entity, columns
from wardsift.model.entities import GCS_SCORE
from wardsift.runtime import folders
from wardsift.runtime.concurrency import parallel_map, run_concurrently
from wardsift.runtime.local import create_local_dataframe
from wardsift.runtime.scratch import materialize, scratch_path, scratch_scope
from wardsift.sources import mart as mart_module
from wardsift.sources.mart import Mart
from wardsift.sources.table import Table

SCHEMA = columns(key=BIGINT, text=TEXT)
NOTES = Entity("notes", SCHEMA, key=("key",), id_column="key")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, frame):
    seed = materialize(frame((1, "seed"), (None, "seed")), "seed")
    return Table(spark, str(tmp_path / "table"), NOTES, seed)


def test_unwritten_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), NOTES)
    assert (table.exists(), table.read().schema, table.read().collect()) == (
        False,
        SCHEMA,
        [],
    )


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    failing_column = (
        F.when(F.col("id") == 99, F.raise_error("stopped")).cast("string").alias("text")
    )
    with pytest.raises(SOURCE_EXCEPTIONS):
        table.replace(
            spark.range(0, 100, 1, 4).select(F.col("id").alias("key"), failing_column)
        )
    assert rows_of(table.read()) == [(None, "seed"), (1, "seed")]
    table.append(frame((2, "later")))
    assert rows_of(table.read()) == [(None, "seed"), (1, "seed"), (2, "later")]


def test_reads_have_snapshot_isolation(table, frame):
    table.replace(frame((1, "old")))
    snapshot_df = table.read()
    table.replace(table.read().withColumn("text", F.lit("new")))
    assert (rows_of(snapshot_df), rows_of(table.read())) == ([(1, "old")], [(1, "new")])


def test_superseded_paths_lists_only_obsolete_commits_and_data(table, frame):
    table.append(frame((2, "old")))
    (old_folder,) = map(Path, table.live_folders())
    table.compact()
    table.append(frame((3, "new")))
    (old_folder.parent / "notes.txt").write_text("not the table's")
    markers = [
        str(old_folder.parent / "_commits" / f"{version:012d}") for version in (1, 2)
    ]
    assert table.superseded_paths() == [*markers, str(old_folder)]


def test_rejects_write_based_on_stale_version(table, frame):
    version = table.version()
    table.append(frame((2, "first writer")), version)
    with pytest.raises(ConcurrentWriteError):
        table.append(frame((2, "second writer")), version)
    assert rows_of(table.read().filter("key = 2")) == [(2, "first writer")]


def test_only_one_concurrent_writer_commits_per_version(
    spark, table, frame, monkeypatch
):
    barrier = threading.Barrier(4)
    create_marker = folders.create_marker

    def create_marker_after_barrier(*args):
        barrier.wait(timeout=120)
        create_marker(*args)

    def try_append(key):
        with suppress(ConcurrentWriteError):
            return table.append(frame((key, "raced")), based_on=0) and key

    monkeypatch.setattr(folders, "create_marker", create_marker_after_barrier)
    (committed_key,) = filter(None, parallel_map(spark, try_append, range(10, 14)))
    assert rows_of(table.read().filter("text = 'raced'"), "key") == [(committed_key,)]


def test_series_prunes_day_partitions_and_gets_max_id_without_scan(spark, tmp_path):
    scores_table = Mart(spark, str(tmp_path)).table(GCS_SCORE)
    times = [
        parse_timestamp("2026-05-01 23:59:59"),
        parse_timestamp("2026-05-20 00:00"),
        parse_timestamp("2026-06-10 00:00"),
        None,
    ]
    rows = [(score_id, 1, time, 3.0) for score_id, time in enumerate(times, start=7)]
    scores_table.append(create_local_dataframe(spark, rows, GCS_SCORE.schema))
    scores_table.upsert(
        create_local_dataframe(spark, [(7, 1, times[0], 4.0)], GCS_SCORE.schema)
    )
    assert rows_of(scores_table.read(days=[None]), "score_id") == [(10,)]
    assert (
        rows_of(scores_table.read(days=[]))
        == rows_of(scores_table.read(days=[date.min]))
        == []
    )

    for file in tmp_path.glob("gcs_score/*/stored_day=2026-05-20/*.parquet"):
        file.write_bytes(b"corrupted on purpose, so that opening it would fail")
    pruned_df = scores_table.read(days=[times[0].date(), times[2].date()])
    assert rows_of(pruned_df, "score_id", "gcs_value") == [(7, 4.0), (9, 3.0)]
    assert scores_table.greatest_id() == 10


def test_seeded_table_requires_seed_until_compacted(spark, table, frame):
    table.append(frame((2, "added")))
    unseeded_table = Table(spark, table.folder, NOTES)
    with pytest.raises(FileNotFoundError, match="export"):
        unseeded_table.read()
    table.compact()
    assert unseeded_table.read().count() == 3


def test_legacy_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / f"000000000001-0-rows-{'0' * 32}").touch()
    with pytest.raises(RuntimeError, match="export"):
        Table(spark, str(tmp_path), NOTES).read()


def test_empty_write_does_not_create_version(table, frame):
    assert (table.append(frame()), table.upsert(frame()), table.version()) == (0, 0, 0)


@pytest.mark.parametrize("start_with_replace", [False, True])
def test_compaction_of_small_writes_preserves_rows(
    spark, table, frame, monkeypatch, start_with_replace
):
    monkeypatch.setattr(mart_module, "MOST_FOLDERS", 3)
    monkeypatch.setattr(Mart, "table", lambda _mart, _entity: table)
    rng = random.Random(1)
    expected = {1: "seed", None: "seed"}
    if start_with_replace:
        expected = {key: "large" for key in range(-2000, 2)}
        table.replace(frame(*expected.items()))
    for step in range(2, 12):
        if rng.random() < 0.5:
            expected[step] = "added"
            table.append(frame((step, "added")))
        else:
            changes = {key: f"step {step}" for key in (None, rng.randrange(step))}
            expected |= changes
            table.upsert(frame(*changes.items()))
        Mart(spark, table.folder).compact_crowded(NOTES)
        assert len(table.live_folders()) <= 3
    assert table.greatest_id() == max(filter(None, expected))
    assert rows_of(table.read()) == rows_of(frame(*expected.items()))

    table.compact()
    assert dict(table.spark.read.parquet(*table.live_folders()).collect()) == expected


def test_publish_cleans_up_only_versions_written_by_same_job(
    spark, tmp_path, frame, monkeypatch
):
    monkeypatch.setattr(mart_module, "READING_SECONDS", 0)
    Mart(spark, str(tmp_path)).publish(NOTES, frame((0, "an earlier run's")))
    mart = Mart(spark, str(tmp_path))
    for key in (1, 2, 3):
        mart.publish(NOTES, frame((key, "own")))
    assert rows_of(spark.read.parquet(str(tmp_path / "notes")), "key") == [(0,), (3,)]
    assert rows_of(mart.read(NOTES), "key") == [(3,)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_file(table):
        return Path(urlparse(table.rows.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        jobs = [lambda: get_first_file(materialize(spark.range(3), "inside"))] * 2
        scoped_files = run_concurrently(spark, *jobs)
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_scratch_path_requires_shared_directory_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(fake_spark, "anything")
