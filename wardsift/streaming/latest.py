"""Incrementally update each patient's latest readings as signals arrive.

Signals must arrive in arrival-number order, but may be out of order by event time. Deduplication
keeps the first signal per second even if its value is null, so a plain running maximum would be
wrong when a score follows a null one in the same second. Seconds with a null score are therefore
tracked in a separate table; otherwise only one row per patient and parameter is stored.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardsift.functions.latest import newest_known
from wardsift.functions.times import from_ordinal_second
from wardsift.model import codes
from wardsift.model.declarations import BIGINT, DOUBLE, Entity, columns
from wardsift.operators.joins import join_many_to_one
from wardsift.plans.sync.series import (
    SERIES_KEY,
    select_timestamped_signals,
    select_latest_candidates,
)
from wardsift.runtime.scratch import SizedFrame, materialize
from wardsift.sources.mart import Mart
from wardsift.sources.table import Table
from wardsift.streaming.running import get_checkpoint_path, start_stream

_BLANK_READINGS_SCHEMA = columns(patient_id=BIGINT, parameter_id=BIGINT, second=BIGINT)
_LATEST_READINGS_SCHEMA = columns(
    patient_id=BIGINT,
    parameter_id=BIGINT,
    second=BIGINT,
    text_id=BIGINT,
    value_second=BIGINT,
    value=DOUBLE,
)


@dataclass(frozen=True)
class LatestReadings:
    """Stores the latest readings for the given parameters; `name` namespaces each job's tables."""

    mart: Mart
    name: str = "latest_values"
    parameters: Collection[int] = tuple(codes.SERIES_PARAMETERS.values())

    def absorb(self, signals_df: DataFrame) -> DataFrame:
        """Merge a batch of signals, upserting only the series that have newer readings.

        Returns the `patient_id` of every potentially affected patient, possibly with duplicates.
        """
        latest_table = self._latest()
        blanks_table = self.mart.table(
            Entity(f"{self.name}_blanks", _BLANK_READINGS_SCHEMA)
        )
        timestamped_df = select_timestamped_signals(signals_df, self.parameters)
        if blanks_table.exists():
            series_keys = materialize(
                timestamped_df.select(SERIES_KEY).distinct(), "series"
            )
            blank_keys = materialize(
                blanks_table.read(among=series_keys).distinct(), "taken"
            )
            timestamped_df = join_many_to_one(
                timestamped_df, blank_keys, _BLANK_READINGS_SCHEMA.names, "left_anti"
            )
        summaries = materialize(
            _summarise_readings(select_latest_candidates(timestamped_df)), "readings"
        )
        stored_df = latest_table.read(
            among=summaries.reduced(lambda df: df.select(SERIES_KEY).distinct())
        )

        # Record null scores last: once recorded, they are skipped if the batch is replayed.
        latest_table.upsert(
            _compute_series_updates(
                stored_df, summaries.rows.select(_LATEST_READINGS_SCHEMA.names)
            )
        )
        blanks_table.append(summaries.rows.dropna(subset="blank_second"))
        self.mart.compact_crowded(latest_table.entity, blanks_table.entity)
        return summaries.rows.select("patient_id")

    def per_patient(self, among: SizedFrame | None = None) -> DataFrame:
        """Return each patient's latest non-null score, latest score time and latest consent codes.

        `among` optionally restricts the result to the given patient ids.
        """

        def pivot_value(parameter_id: int, column: str) -> Column:
            return F.max(F.when(F.col("parameter_id") == parameter_id, F.col(column)))

        latest_df = self._latest().read(among=among)
        return latest_df.groupBy("patient_id").agg(
            pivot_value(codes.GCS_PARAMETER, "value").alias("gcs_latest"),
            from_ordinal_second(pivot_value(codes.GCS_PARAMETER, "second")).alias(
                "gcs_latest_date"
            ),
            pivot_value(codes.GENERAL_CONSENT_PARAMETER, "text_id").alias(
                "general_code"
            ),
            pivot_value(codes.UNIT_CONSENT_PARAMETER, "text_id").alias("unit_code"),
        )

    def relevant(self, signals_df: DataFrame) -> DataFrame:
        """Filter a source stream to timestamped signals for the tracked parameters."""
        is_relevant = (
            F.col("parameter_id").isin(*self.parameters)
            & F.col("time_stamp").isNotNull()
        )
        return signals_df.filter(is_relevant).drop("loaded_at")

    def _latest(self) -> Table:
        return self.mart.table(
            Entity(self.name, _LATEST_READINGS_SCHEMA, key=tuple(SERIES_KEY))
        )


def track_latest_values(
    signals_df: DataFrame, mart: Mart, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that updates `LatestReadings(mart)` with all patients' scores and consents."""
    latest = LatestReadings(mart)
    checkpoint_path = get_checkpoint_path(mart, latest.name)
    return start_stream(
        latest.relevant(signals_df), checkpoint_path, latest.absorb, every
    )


def _summarise_readings(readings_df: DataFrame) -> DataFrame:
    """Aggregate to the latest reading per series, keeping each null score as a separate row."""
    is_null_score = (F.col("parameter_id") == codes.GCS_PARAMETER) & F.col(
        "value"
    ).isNull()
    blank_second = F.when(is_null_score, F.col("second")).alias("blank_second")
    return readings_df.groupBy(*SERIES_KEY, blank_second).agg(
        F.max("second").alias("second"),
        F.max_by("text_id", "second").alias("text_id"),
        F.max(F.when(F.col("value").isNotNull(), F.col("second"))).alias(
            "value_second"
        ),
        newest_known("value", "second").alias("value"),
    )


def _compute_series_updates(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return updated rows for the series that received a strictly newer reading or value."""
    union_df = stored_df.withColumn("seniority", F.lit(1)).union(
        incoming_df.withColumn("seniority", F.lit(0))
    )

    # Doubling the seconds frees the lowest bit as a tie-breaker that prefers the stored row.
    reading_order, value_order = (
        F.col(time_column) * 2 + F.col("seniority")
        for time_column in ("second", "value_second")
    )
    merged_df = union_df.groupBy(*SERIES_KEY).agg(
        F.max("second").alias("second"),
        F.max_by("text_id", reading_order).alias("text_id"),
        F.max("value_second").alias("value_second"),
        F.max_by("value", value_order).alias("value"),
        F.least(F.max(reading_order) % 2, F.max(value_order) % 2).alias("seniority"),
    )
    return merged_df.filter(F.col("seniority") == 0)
