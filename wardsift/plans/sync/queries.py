"""Setup, extract and sync queries over a directory containing the source and an exported mart."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.model import codes
from wardsift.model.declarations import (
    BIGINT,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    Entity,
    Selection,
    columns,
)
from wardsift.model.entities import (
    ADMISSIONS,
    CONSENT_ENTITIES,
    GCS_SCORE,
    GENERAL_CONSENT,
    LOOKUP_TABLES,
    PATIENTS,
    REGISTER,
    SERIES_ENTITIES,
    SYNC_STATE,
    SYNCED_ENTITIES,
)
from wardsift.model.source import FACT_SIGNAL
from wardsift.plans.cohort.selection import select_cohort
from wardsift.plans.sync import purge, repair, series
from wardsift.plans.sync.extract import extract, fetch_batches
from wardsift.plans.sync.quarantine import OrphanRowsError
from wardsift.plans.sync.run import Sync
from wardsift.plans.sync.setup import set_up_mart
from wardsift.plans.sync.store import EntityReport
from wardsift.runtime.local import create_local_dataframe
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)

# Run timestamps are fixed so that query results are reproducible.
RUN_AT = datetime(2027, 1, 1)
MONTHLY_RUNS = (*(datetime(2026, month, 1) for month in range(6, 13)), RUN_AT)

# This series needs only an entity declaration to be synced, with no custom code.
CRANIAL_PRESSURE = Entity(
    "cranial_pressure",
    columns(
        patient_id=BIGINT, time_stamp=TIMESTAMP_NTZ, pressure=DOUBLE, device_note=TEXT
    ),
    key=("patient_id", "time_stamp"),
    source=Selection(FACT_SIGNAL, f"parameter_id = {codes.CRANIAL_PRESSURE_PARAMETER}"),
    renames={"signal_value": "pressure"},
    cursor_column="time_stamp",
    on_conflict="update",
)


def master_data_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the four lookup tables and return each code with its load outcome."""
    return set_up_mart(
        ParquetWarehouse(spark, data_dir), Mart.trial(spark, data_dir)
    ).codes()


def admissions_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every version of the cohort's stays, conformed to the admissions schema."""
    source = ParquetWarehouse(spark, data_dir)
    return extract(source, ADMISSIONS, select_cohort(source))


def signal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all patients' signals into typed score and consent series."""
    return series.split_signals(
        ParquetWarehouse(spark, data_dir).read(FACT_SIGNAL)
    ).stacked


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's signals that the next sync would fetch."""
    source = ParquetWarehouse(spark, data_dir)
    cursors = Mart.of_export(spark, data_dir).cursors(SERIES_ENTITIES)
    return series.read_incremental_signals(
        source, select_cohort(source), cursors
    ).select(
        "src_seq",
        "series_name",
        "patient_id",
        "time_stamp",
        "text_id",
        "signal_value",
        "cutoff",
    )


def sync_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load into a mart with only lookup tables and return counts and cursors."""
    return _sync_counts(
        data_dir, Mart.trial(spark, data_dir, inherited=LOOKUP_TABLES)
    ).drop("inserted")


def sync_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next incremental sync and return its counts and cursors."""
    return _sync_counts(data_dir, Mart.trial(spark, data_dir))


def sync_full_reread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync that ignores cursors to backfill late-arriving rows, and return its counts."""
    source = ParquetWarehouse(spark, data_dir)
    mart = Mart.trial(spark, data_dir)
    return Sync(source, mart, on_orphan="quarantine", reread=True).run(RUN_AT).counts()


def sync_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each patient's series after rerunning a sync that stopped before saving cursors."""
    source = ParquetWarehouse(spark, data_dir)
    mart = Mart.trial(spark, data_dir)
    before_df = series.summarise_stored_series(mart).drop("newest_time")

    (batch,) = fetch_batches(
        source, [GENERAL_CONSENT], select_cohort(source), mart.cursors(SERIES_ENTITIES)
    )
    Sync(source, mart, SERIES_ENTITIES, on_orphan="quarantine").store(batch)

    reopened_mart = Mart(spark, mart.root, data_dir)
    Sync(source, reopened_mart, SERIES_ENTITIES, on_orphan="quarantine").run(RUN_AT)

    before_df = before_df.withColumnRenamed("stored_rows", "rows_before")
    added_count = (F.col("stored_rows") - F.zeroifnull("rows_before")).alias(
        "added_rows"
    )
    after_df = series.summarise_stored_series(reopened_mart).join(
        before_df, ["series_name", "patient_id"], "left"
    )
    return after_df.select(
        "series_name", "patient_id", "stored_rows", added_count, "newest_time"
    )


def sync_strict_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load that fails on any orphan row and return each entity's outcome."""
    mart = Mart.trial(spark, data_dir, inherited=LOOKUP_TABLES)
    try:
        report = Sync(ParquetWarehouse(spark, data_dir), mart, on_orphan="fail").run(
            RUN_AT
        )
        steps = [("committed", 0)] * len(report.entities)
    except OrphanRowsError as error:
        log.warning("the strict sync stopped: %s", error)
        committed_count = SYNCED_ENTITIES.index(error.entity)
        steps = [("committed", 0)] * committed_count + [("failed", error.orphan_rows)]
        steps += [("skipped", None)] * (len(SYNCED_ENTITIES) - len(steps))
    rows = [
        (SYNCED_ENTITIES[index].name, index + 1, *step)
        for index, step in enumerate(steps)
    ]
    schema = columns(entity=TEXT, step_no=INT, outcome=TEXT, orphan_rows=BIGINT)
    return _with_stored_count(create_local_dataframe(spark, rows, schema), mart)


def sync_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores into an empty mart month by month and return each run's counts and cursor."""
    sync = Sync(ParquetWarehouse(spark, data_dir), Mart.trial(spark), [GCS_SCORE])
    rows, cursor = [], None
    for run in sync.catch_up(MONTHLY_RUNS):
        fetched = inserted = 0
        for report in run.entities:
            fetched = report.fetched
            inserted = report.merge.inserted
            cursor = report.cursor
        rows.append((run.run_at, run.cohort.size, fetched, inserted, cursor))
    schema = columns(
        run_at=TIMESTAMP_NTZ,
        cohort_size=BIGINT,
        fetched=BIGINT,
        inserted=BIGINT,
        last_synced_at=TIMESTAMP_NTZ,
    )
    return create_local_dataframe(spark, rows, schema)


def declared_entity_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cranial pressure table after its initial load."""
    mart = Mart.trial(spark)
    Sync(ParquetWarehouse(spark, data_dir), mart, [CRANIAL_PRESSURE]).run(RUN_AT)
    return mart.read(CRANIAL_PRESSURE)


def orphan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort rows with codes missing from the mart, and whether setup would add them."""
    source = ParquetWarehouse(spark, data_dir)
    mart = Mart.trial(spark, data_dir, inherited=LOOKUP_TABLES)
    repair.quarantine_rows_with_unknown_codes(source, mart, select_cohort(source))
    return repair.report_unknown_codes(source, mart)


def admissions_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate admissions to one row per stay, with the number of duplicates removed."""
    return _admission_key_first(
        repair.deduplicate_table(Mart.trial(spark, data_dir), ADMISSIONS)
    )


def _load_entities(
    data_dir: str, mart: Mart, entities: Sequence[Entity], on_orphan: str
) -> list[EntityReport]:
    source = ParquetWarehouse(mart.spark, data_dir)
    return Sync(source, mart, entities, on_orphan=on_orphan).load(
        select_cohort(source), RUN_AT
    )


def _sync_counts(data_dir: str, mart: Mart) -> DataFrame:
    report = Sync(
        ParquetWarehouse(mart.spark, data_dir), mart, on_orphan="quarantine"
    ).run(RUN_AT)
    return _with_stored_count(report.counts(), mart).select(
        "entity", "fetched", "quarantined", "inserted", "stored", "last_synced_at"
    )


def _with_stored_count(report_df: DataFrame, mart: Mart) -> DataFrame:
    row_counts = (
        mart.row_counts(SYNCED_ENTITIES)
        .select("table_name", "row_count")
        .toDF("entity", "stored")
    )
    return report_df.join(row_counts, "entity")


def _admission_key_first(admissions: DataFrame) -> DataFrame:
    key_columns = ADMISSIONS.id_column, *ADMISSIONS.key
    return admissions.select(*key_columns, *admissions.drop(*key_columns).columns)


def mart_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge former cohort members and return removed and retained counts per exported table."""
    cohort = select_cohort(ParquetWarehouse(spark, data_dir))
    mart = Mart.trial(spark, data_dir)

    def read_tables() -> dict[str, DataFrame]:
        entities = PATIENTS, ADMISSIONS, GCS_SCORE, REGISTER
        return {entity.name: mart.read(entity) for entity in entities} | {
            "consent": mart.consents()
        }

    tables_before = read_tables()
    purge.purge_former_members(mart, cohort)
    counts = [
        purge.purge_counts(tables_before[name], after_df, cohort).select(
            F.lit(f"mart_{name}").alias("table_name"), "*"
        )
        for name, after_df in read_tables().items()
    ]
    return reduce(DataFrame.union, counts)
