"""Append the cohort's signals to the stored series as they arrive.

Signals are deduplicated against the stored series, so no streaming state accumulates. Each
micro-batch reads only the stored days it affects and calls `current_cohort` to refresh the cohort.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardsift.functions.times import time_literal
from wardsift.model import codes
from wardsift.model.declarations import TIMESTAMP_NTZ, Entity, columns
from wardsift.model.entities import GCS_SCORE, SERIES_ENTITIES
from wardsift.plans.cohort.selection import Cohort
from wardsift.plans.sync.extract import filter_incremental_rows, stage
from wardsift.plans.sync.store import store_batch
from wardsift.runtime.concurrency import parallel_map
from wardsift.runtime.local import create_local_dataframe
from wardsift.sources.mart import Mart
from wardsift.streaming.running import get_checkpoint_path, start_stream


def ingest_signals(
    signals_df: DataFrame,
    mart: Mart,
    current_cohort: Callable[[], Cohort],
    series: Sequence[Entity] = SERIES_ENTITIES,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Store the first timestamped signal per cohort member and second, with no lateness limit."""

    def process_batch(batch_df: DataFrame) -> None:
        staged_batches = stage(current_cohort().restrict(batch_df), series)
        parallel_map(mart.spark, partial(store_batch, mart), staged_batches)

    timestamped_df = _filter_timestamped_rows(signals_df, series)
    return start_stream(
        timestamped_df, get_checkpoint_path(mart, "signal_ingest"), process_batch, every
    )


def ingest_signals_with_watermark(
    signals_df: DataFrame,
    mart: Mart,
    current_cohort: Callable[[], Cohort],
    series: Entity = GCS_SCORE,
    allowed_lateness: timedelta = codes.SYNC_OVERLAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Store the first timestamped signal per cohort member and second, within `allowed_lateness`.

    The maximum event time of earlier batches acts like the periodic sync's cursor and limits each
    batch to the most recent stored days. It is persisted in a table because only cohort members'
    rows may advance it, and Spark's built-in watermark would need the cohort fixed at query start.
    """
    job_name = f"timely_{series.name}"
    watermark_entity = Entity(f"{job_name}_newest", columns(newest=TIMESTAMP_NTZ))

    def process_batch(batch_df: DataFrame) -> None:
        (max_event_time,) = mart.read(watermark_entity).first() or [None]
        if max_event_time:
            batch_df = batch_df.filter(
                F.col("time_stamp") > time_literal(max_event_time - allowed_lateness)
            )
        (staged,) = stage(current_cohort().restrict(batch_df), [series])
        store_batch(mart, staged)
        if staged.newest and staged.newest > (max_event_time or datetime.min):
            mart.publish(
                watermark_entity,
                create_local_dataframe(
                    mart.spark, [(staged.newest,)], watermark_entity.schema
                ),
            )

    return start_stream(
        _filter_timestamped_rows(signals_df, [series]),
        get_checkpoint_path(mart, job_name),
        process_batch,
        every,
    )


def _filter_timestamped_rows(
    signals_df: DataFrame, series: Sequence[Entity]
) -> DataFrame:
    return filter_incremental_rows(signals_df, series, cursors={}).dropna(
        subset="time_stamp"
    )
