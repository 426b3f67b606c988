"""Entry points that run the streaming jobs against a folder of Parquet tables.

Each query streams all available data from the folder into a temporary mart and returns the job's
output.
"""

from pyspark.sql import DataFrame, SparkSession

from wardsift.model.entities import GCS_SCORE, SERIES_ENTITIES
from wardsift.model.source import DIM_PATIENT, EDIT_EVENTS, FACT_SIGNAL
from wardsift.plans.cohort.selection import select_cohort
from wardsift.plans.review.worklists import PUBLISHED_LISTS
from wardsift.plans.sync.queries import RUN_AT
from wardsift.plans.sync.run import Sync
from wardsift.plans.sync.series import union_series
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse
from wardsift.streaming import ingest, latest, review, tracking
from wardsift.streaming.service import ScreeningService


def stream_signal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return the cohort's scores and consents, without dropping late data."""
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark)
    cohort = select_cohort(source)
    ingest.ingest_signals(
        source.stream(FACT_SIGNAL), mart, lambda: cohort
    ).awaitTermination()
    stored_df = union_series(
        {series.name: mart.read(series) for series in SERIES_ENTITIES}
    )
    return stored_df.select(
        "series_name", "patient_id", "time_stamp", "text_id", "gcs_value"
    )


def stream_ingest_late_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return the cohort's scores, using a ten-minute watermark for late data."""
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark)
    signals_df = source.stream(FACT_SIGNAL)
    cohort = select_cohort(source)
    ingest.ingest_signals_with_watermark(
        signals_df, mart, lambda: cohort
    ).awaitTermination()
    return mart.read(GCS_SCORE).drop(GCS_SCORE.id_column)


def stream_admissions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each admission."""
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark)
    tracking.start_admissions_stream(
        source.stream(DIM_PATIENT), mart
    ).awaitTermination()
    return mart.read(tracking.LIVE_ADMISSIONS)


def stream_cohort_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort member with the times the source showed them meeting each criterion."""
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark)
    tracking.start_cohort_stream(source.stream, mart).awaitTermination()
    return mart.read(tracking.cohort_entries())


def stream_sync_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, lateness and freshness metrics per series and sync period."""
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark)
    tracking.start_feed_metrics_stream(
        source.stream(FACT_SIGNAL), mart
    ).awaitTermination()
    return mart.read(tracking.FEED_PERIODS)


def stream_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's latest score and consents."""
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark)
    latest.track_latest_values(source.stream(FACT_SIGNAL), mart).awaitTermination()
    return latest.LatestReadings(mart).per_patient()


def stream_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranked worklists after processing all scores and edits."""
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark, folder)
    signals_df = source.stream(FACT_SIGNAL)
    edits_df = source.stream(EDIT_EVENTS)
    review.start_worklists_stream(signals_df, edits_df, mart).awaitTermination()
    return mart.read(review.LIVE_WORKLISTS)


def stream_register_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return patient counts per worklist before and after streaming the edits into the register."""
    source = ParquetWarehouse(spark, folder)
    mart = Mart.trial(spark, folder)
    before_df = review.register_counts(Mart.of_export(spark, folder))
    review.start_register_stream(source.stream(EDIT_EVENTS), mart).awaitTermination()
    after_df = mart.read(review.REGISTER_COUNTS)
    return before_df.withColumnRenamed("patients", "patients_before").join(
        after_df, "worklist"
    )


def screening_service_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published worklists after running, stopping and restarting the service."""
    source = ParquetWarehouse(spark, folder)
    root = Mart.trial(spark).root
    for _run in range(2):
        mart = Mart(spark, root, folder)
        sync = Sync(source, mart, on_orphan="quarantine")
        with ScreeningService(
            sync, source.stream(EDIT_EVENTS), clock=lambda: RUN_AT
        ) as service:
            service.settle()
    return mart.read(PUBLISHED_LISTS)
