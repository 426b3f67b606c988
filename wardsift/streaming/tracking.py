"""Stateful streaming aggregations for admissions, cohort entries and feed metrics.

Spark's state store holds one fixed-size row per key, and each micro-batch upserts only the keys
it updated. There is no watermark, because arbitrarily late data can still affect the result. The
aggregates do not depend on arrival order.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardsift.model import codes
from wardsift.model.declarations import (
    BIGINT,
    TEXT,
    TIMESTAMP_NTZ,
    Criterion,
    Entity,
    SourceTable,
    columns,
)
from wardsift.model.entities import ADMISSIONS
from wardsift.model.source import SCREENING_CRITERIA
from wardsift.operators.dedupe import last_per_key
from wardsift.plans.cohort.selection import Cohort, compute_entry_times, select_cohort
from wardsift.plans.sync.extract import conform_to_entity
from wardsift.plans.sync.series import select_series_signals
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import Warehouse
from wardsift.streaming.running import (
    to_interval_string,
    get_checkpoint_path,
    start_stream,
)

LIVE_ADMISSIONS = Entity(
    "live_admissions",
    columns(
        patient_id=BIGINT,
        admission_date=TIMESTAMP_NTZ,
        social_security=TEXT,
        logical_unit_id=BIGINT,
        bed_id=BIGINT,
        or_status=BIGINT,
        last_seq=BIGINT,
        versions=BIGINT,
    ),
    key=ADMISSIONS.key,
)

FEED_PERIODS = Entity(
    "feed_periods",
    columns(
        series_name=TEXT,
        period_start=TIMESTAMP_NTZ,
        signals=BIGINT,
        undated_signals=BIGINT,
        late_signals=BIGINT,
        newest_time=TIMESTAMP_NTZ,
    ),
    key=("series_name", "period_start"),
)


def cohort_entries(criteria: Sequence[Criterion] = SCREENING_CRITERIA) -> Entity:
    """Define the cohort table, with the time each criterion was met and the latest as `entered_at`."""
    met_at_columns = {
        f"{criterion.name}_met_at": TIMESTAMP_NTZ for criterion in criteria
    }
    schema = columns(patient_id=BIGINT, **met_at_columns, entered_at=TIMESTAMP_NTZ)
    return Entity("cohort_entries", schema, key=("patient_id",))


def current_cohort(source: Warehouse, mart: Mart) -> Cohort:
    """Return the cohort written by `start_cohort_stream`, or scan the source if its table is missing."""
    entries_table = mart.table(cohort_entries())
    if entries_table.exists():
        return Cohort.of(entries_table.read().select("patient_id"), SCREENING_CRITERIA)
    return select_cohort(source)


def start_admissions_stream(
    stay_versions: DataFrame, mart: Mart, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the latest version of each patient stay into `LIVE_ADMISSIONS`."""
    versions_df = conform_to_entity(ADMISSIONS, stay_versions).withColumnRenamed(
        "src_seq", "last_seq"
    )
    latest_df = last_per_key(
        versions_df, ADMISSIONS.key, "last_seq", F.count("*").alias("versions")
    )
    return _start_upsert_stream(latest_df, mart, LIVE_ADMISSIONS, every)


def start_cohort_stream(
    read_stream: Callable[[SourceTable], DataFrame],
    mart: Mart,
    criteria: Sequence[Criterion] = SCREENING_CRITERIA,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each patient into `cohort_entries` once their streamed records meet all criteria."""
    return _start_upsert_stream(
        compute_entry_times(read_stream, criteria),
        mart,
        cohort_entries(criteria),
        every,
    )


def start_feed_metrics_stream(
    signals: DataFrame, mart: Mart, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert volume, lateness and freshness metrics per series and sync period into `FEED_PERIODS`."""
    sync_window = F.window("loaded_at", to_interval_string(codes.SYNC_PERIOD))
    is_late = F.col("loaded_at") - F.col("time_stamp") > F.lit(codes.SYNC_OVERLAP)
    metrics_df = (
        select_series_signals(signals.dropna(subset="loaded_at"))
        .groupBy("series_name", sync_window)
        .agg(
            F.count("*").alias("signals"),
            F.count_if(F.col("time_stamp").isNull()).alias("undated_signals"),
            F.count_if(is_late).alias("late_signals"),
            F.max("time_stamp").alias("newest_time"),
        )
        .withColumn("period_start", F.col("window.start"))
    )
    return _start_upsert_stream(metrics_df, mart, FEED_PERIODS, every)


def _start_upsert_stream(
    aggregated_df: DataFrame, mart: Mart, entity: Entity, every: timedelta | None
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame) -> None:
        mart.table(entity).upsert(batch_df)
        mart.compact_crowded(entity)

    updates_df = aggregated_df.select(entity.schema.names)
    return start_stream(
        updates_df, get_checkpoint_path(mart, entity.name), upsert_batch, every
    )
