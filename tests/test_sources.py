"""Tests for reading from the warehouse and the mart."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.hospital import NOW, score
from tests.support import append_table_file, parse_timestamp, plan_of, rows_of
from wardsift.cli.main import main
from wardsift.errors import (
    SOURCE_EXCEPTIONS,
    TimezoneOffsetLostError,
    MissingColumnsError,
)
from wardsift.model.declarations import BIGINT, DATE, TEXT, TIMESTAMP_NTZ, columns
from wardsift.model.entities import GCS_SCORE, MART_TABLES, PATIENTS, SERIES_ENTITIES
from wardsift.model.source import DIM_PATIENT, FACT_SIGNAL
from wardsift.plans.cohort.selection import Cohort, select_cohort
from wardsift.plans.quality.integrity import signal_problems
from wardsift.plans.sync.extract import filter_incremental_rows, read_incremental_rows
from wardsift.plans.sync.run import Sync
from wardsift.plans.sync.series import split_signals
from wardsift.runtime.local import create_local_dataframe
from wardsift.sources.database import DatabaseWarehouse
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse, enforce_schema


@pytest.fixture
def set_jvm_zone(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    yield lambda name: timezone_class.setDefault(timezone_class.getTimeZone(name))
    timezone_class.setDefault(original_timezone)


@pytest.fixture
def database(spark, set_jvm_zone):
    """Return an in-memory Derby database in the Spark JVM, with no server or log file."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    set_jvm_zone("UTC")
    url = f"jdbc:derby:memory:test{uuid4().hex};create=true"
    return DatabaseWarehouse(spark, {"url": url}, connections=3)


def load(database, table_name, df):
    uppercase_df = df.toDF(*map(str.upper, df.columns))
    uppercase_df.coalesce(1).write.format("jdbc").options(
        **database.options, dbtable=table_name
    ).save()


def test_jdbc_round_trip_preserves_values(spark, database):
    rows = [
        (-(2**40), None, None, None),
        (0, "", date(1900, 1, 1), parse_timestamp("2026-03-29 02:30:00.000001")),
        (
            1,
            " Zé 𠀋 " * 9000,
            date(2000, 2, 29),
            parse_timestamp("2026-10-25 02:30:00.999999"),
        ),
    ]
    schema = columns(seq=BIGINT, name=TEXT, born=DATE, seen=TIMESTAMP_NTZ)
    load(database, "people", create_local_dataframe(spark, rows, schema))
    result_df = database.query(
        "SELECT seq, name, born, seen FROM people", split_by="seq"
    )
    assert rows_of(result_df) == rows
    assert result_df.rdd.getNumPartitions() == 3
    assert (
        database.query("SELECT seq FROM people WHERE seq > 5", split_by="seq").collect()
        == []
    )


def test_jdbc_partitions_are_balanced_for_skewed_keys(spark, database):
    keys = [None, -(2**62), *range(10**9, 10**9 + 896), 2**40, 2**62]
    load(
        database,
        "uneven",
        create_local_dataframe(spark, zip(keys), columns(seq=BIGINT)),
    )
    result_df = database.query("SELECT seq FROM uneven", split_by="seq")
    assert rows_of(result_df) == list(zip(keys))
    partition_sizes = rows_of(
        result_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert [size for (size,) in partition_sizes] == pytest.approx([300] * 3, abs=2)


def test_timestamp_read_rejects_non_utc_jvm_timezone(spark, database, set_jvm_zone):
    load(
        database,
        "visits",
        create_local_dataframe(
            spark, [(1, NOW)], columns(seq=BIGINT, seen=TIMESTAMP_NTZ)
        ),
    )
    set_jvm_zone("Europe/Zurich")
    with pytest.raises(RuntimeError, match="user.timezone=UTC"):
        database.query("SELECT seq, seen FROM visits", split_by="seq")


def test_failed_query_or_connection_raises(spark, database):
    with pytest.raises(SOURCE_EXCEPTIONS):
        database.query("SELECT seq FROM absent", split_by="seq")
    with pytest.raises(SOURCE_EXCEPTIONS):
        DatabaseWarehouse(spark, {"url": "jdbc:derby:memory:absent"}).read(FACT_SIGNAL)


def test_sync_reads_from_jdbc_and_pushes_down_cutoff(hospital, database):
    for table in (DIM_PATIENT, FACT_SIGNAL):
        load(database, table.name, hospital.source.read(table))
    (report,) = Sync(database, hospital.mart, [GCS_SCORE]).run(NOW).entities
    assert (report.counts, report.cursor) == (
        (5, 0, 4, 0),
        parse_timestamp("2026-06-03 11:00:00.7"),
    )

    incremental_df = filter_incremental_rows(
        database.read(FACT_SIGNAL), [GCS_SCORE], hospital.mart.cursors([GCS_SCORE])
    )
    assert "GreaterThan(TIME_STAMP,2026-06-03T10:50)" in plan_of(incremental_df)


def test_incremental_jdbc_read_pushes_down_filters_and_balances_partitions(
    hospital, database, monkeypatch
):
    recent_times = [f"2026-07-01 00:00:{second:02d}" for second in range(30)]
    hospital.add(FACT_SIGNAL, *(score(1, "2026-01-01 00:00", 3) for _ in range(300)))
    hospital.add(
        FACT_SIGNAL,
        *(score(patient_id, time, 9) for patient_id in (6, 1) for time in recent_times),
    )
    for table in (DIM_PATIENT, FACT_SIGNAL):
        load(database, table.name, hospital.source.read(table))
    cohort = select_cohort(database)
    statements = []
    original_fetch = DatabaseWarehouse._fetch
    assert rows_of(cohort.members.rows) == [(1,), (2,), (3,)]

    def spy_fetch(source, statement, *ranges):
        statements.append(statement)
        return original_fetch(source, statement, *ranges)

    monkeypatch.setattr(DatabaseWarehouse, "_fetch", spy_fetch)
    monkeypatch.setattr(Cohort, "restrict", lambda _cohort, df: df)
    incremental_df = read_incremental_rows(
        database,
        [GCS_SCORE],
        cohort,
        {GCS_SCORE.name: parse_timestamp("2026-06-30 00:10")},
    )
    assert rows_of(
        incremental_df.groupBy("patient_id", F.spark_partition_id()).count()
    ) == [(1, partition_id, 10) for partition_id in range(3)]
    assert all(
        "2026-06-30 00:00:00" in sql and "patient_id IN" in sql for sql in statements
    )


def test_cli_accepts_custom_sql_per_table(hospital, database):
    options = ["--source", database.options["url"], "--mart", hospital.mart.root]
    for table in (DIM_PATIENT, FACT_SIGNAL):
        df, column_names = hospital.source.read(table), table.schema.names
        load(
            database,
            f"own_{table.name}",
            df.toDF(*(f"x{name}" for name in column_names)),
        )
        select_list = ", ".join(f"x{name} AS {name}" for name in column_names)
        options += [
            "--statement",
            table.name,
            f"SELECT {select_list} FROM own_{table.name}",
        ]
    assert main(["sync", *options, "--from-export", str(hospital.folder)]) == 0
    assert hospital.mart.read(GCS_SCORE).count() == 4


@pytest.mark.parametrize(
    ("column", "kind"),
    [
        ("location_from_time", "timestamp"),
        ("location_from_time", "timestamp_ntz"),
        ("addmission_date", "timestamp"),
    ],
)
def test_rejects_timestamp_with_lost_timezone_offset(hospital, column, kind):
    df = hospital.source.read(DIM_PATIENT).withColumn(column, F.lit(NOW).cast(kind))
    with pytest.raises(TimezoneOffsetLostError, match=column):
        enforce_schema(df, DIM_PATIENT)


def test_export_size_estimate_accounts_for_compression(spark, tmp_path):
    append_table_file(
        tmp_path, "mart_patients", PATIENTS.schema, [{"patient_id": 1}] * 100_000
    )
    assert (
        Mart.of_export(spark, str(tmp_path)).table(PATIENTS).read_sized().size_bytes
        >= 800_000
    )


def test_cutoffs_are_pushed_down_to_parquet_scan(hospital):
    cursors = {
        series.name: parse_timestamp("2026-06-03 11:00:00.7")
        for series in SERIES_ENTITIES
    }
    plan = plan_of(
        filter_incremental_rows(
            hospital.source.read(FACT_SIGNAL), SERIES_ENTITIES, cursors
        )
    )
    assert "GreaterThan(time_stamp,2026-06-03T10:50)" in plan
    assert "EqualTo(parameter_id,13736)" in plan


def test_rejects_source_with_missing_columns(spark, tmp_path):
    append_table_file(
        tmp_path, "fact_signal", columns(src_seq=BIGINT, patient_id=BIGINT), []
    )
    with pytest.raises(MissingColumnsError, match="time_stamp"):
        signal_problems(ParquetWarehouse(spark, str(tmp_path)))


def test_each_series_has_only_its_own_columns(hospital):
    tables = split_signals(hospital.source.read(FACT_SIGNAL)).tables()
    assert [df.count() for df in tables.values()] == [4, 1, 6]
    assert {name: df.columns[3:] for name, df in tables.items()} == {
        "general_consent": ["text_id"],
        "unit_consent": ["text_id"],
        "gcs_score": ["gcs_value"],
    }


def test_unwritten_tables_are_empty_and_can_be_queried_by_name(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))
    assert rows_of(mart.row_counts(), "row_count") == [(0,)] * len(MART_TABLES)
    assert mart.sql("SELECT * FROM gcs_score").schema == GCS_SCORE.schema


def test_export_is_read_only_and_must_exist(spark, tmp_path):
    table = Mart.of_export(spark, str(tmp_path)).table(PATIENTS)
    with pytest.raises(PermissionError):
        table.replace(table.read())
    with pytest.raises(FileNotFoundError):
        Mart.of_export(spark, str(tmp_path / "mistyped"))
