"""Analyse each patient's GCS time series, ignoring null and out-of-range readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.clinical import is_valid_gcs
from wardsift.functions.times import SECONDS_PER_DAY, from_ordinal_second
from wardsift.model import codes
from wardsift.operators.sequences import (
    MergeableAggregate,
    with_preceding_aggregates,
    previous,
    runs,
)
from wardsift.plans.sync.series import readings


def extract_source_scores(signals: DataFrame) -> DataFrame:
    """Return `patient_id`, `second` and `gcs_value` for the valid scores in the source signals."""
    valid_readings = readings(signals, [codes.GCS_PARAMETER]).filter(
        is_valid_gcs(F.col("value"))
    )
    return valid_readings.select(
        "patient_id", "second", F.col("value").alias("gcs_value")
    )


def filter_valid_scores(mart_scores: DataFrame) -> DataFrame:
    """Filter the mart's scores to rows with a non-null timestamp and a valid GCS value."""
    return mart_scores.filter(
        F.col("time_stamp").isNotNull() & is_valid_gcs(F.col("gcs_value"))
    )


def summarise_patient_scores(mart_scores: DataFrame) -> DataFrame:
    """Compute `score_aggregates` for each patient with valid scores in the mart."""
    return (
        filter_valid_scores(mart_scores)
        .groupBy("patient_id")
        .agg(*score_aggregates("time_stamp"))
    )


def score_aggregates(time_col: str) -> list[Column]:
    """Return aggregates for the score count and the first, last, lowest, highest and mean score."""
    return [
        F.count("*").alias("scores"),
        F.min_by("gcs_value", time_col).alias("gcs_first"),
        F.max_by("gcs_value", time_col).alias("gcs_last"),
        F.min("gcs_value").alias("gcs_lowest"),
        F.max("gcs_value").alias("gcs_highest"),
        F.avg("gcs_value").alias("gcs_mean"),
    ]


def summarise_daily_scores(scores: DataFrame) -> DataFrame:
    """Summarise scores per patient and day, including the longest gap preceding a score.

    Expects the output of `extract_source_scores`. Gaps within a day use a window partitioned by
    patient and day. Only the daily aggregates are then windowed over a patient's full history,
    to find gaps that span midnight.
    """
    day_window = Window.partitionBy("patient_id", "day_no").orderBy("second")
    daily_stats = (
        scores.withColumn("day_no", F.floor(F.col("second") / SECONDS_PER_DAY))
        .withColumn("gap", F.col("second") - F.lag("second").over(day_window))
        .groupBy("patient_id", "day_no")
        .agg(
            *score_aggregates("second"),
            F.max("gap").alias("gap"),
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day_no")
    overnight_gap = F.col("first_second") - F.lag("last_second").over(patient_window)
    return daily_stats.select(
        "patient_id",
        from_ordinal_second(F.col("first_second")).cast("date").alias("score_day"),
        "scores",
        "gcs_lowest",
        "gcs_highest",
        "gcs_mean",
        "gcs_last",
        F.greatest("gap", overnight_gap).alias("longest_gap_s"),
    )


def deteriorations(
    scores: DataFrame, min_drop: float = 2, max_gap: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return scores at least `min_drop` below the patient's previous score, within `max_gap` of it.

    Expects the output of `extract_source_scores`.
    """
    lag_aggregates = previous("previous", "second", "gcs_value")
    points_lost = F.col("previous_gcs_value") - F.col("gcs_value")
    gap_seconds = F.col("second") - F.col("previous_second")
    return (
        with_preceding_aggregates(scores, ["patient_id"], "second", lag_aggregates)
        .filter((points_lost >= min_drop) & (gap_seconds <= max_gap.total_seconds()))
        .select(
            "patient_id",
            from_ordinal_second(F.col("second")).alias("time_stamp"),
            "gcs_value",
            from_ordinal_second(F.col("previous_second")).alias("previous_time"),
            F.col("previous_gcs_value").alias("previous_value"),
            points_lost.alias("points_lost"),
        )
    )


def severe_episodes(scores: DataFrame) -> DataFrame:
    """Return each run of consecutive severe scores in the output of `extract_source_scores`.

    Only a non-severe score ends an episode; a gap in the readings does not.
    """
    flagged_scores = scores.withColumn("severe", F.col("gcs_value") <= codes.GCS_SEVERE)
    aggregates = {"gcs_lowest": MergeableAggregate(F.min, F.col("gcs_value"))}
    episodes = runs(
        flagged_scores, ["patient_id"], "second", "severe", aggregates
    ).filter("severe")
    return episodes.select(
        "patient_id",
        from_ordinal_second(F.col("first_position")).alias("started_at"),
        from_ordinal_second(F.col("last_position")).alias("last_severe_at"),
        from_ordinal_second(F.col("next_position")).alias("recovered_at"),
        F.col("run_length").alias("scores"),
        "gcs_lowest",
    )
