"""Profile the signal feed's arrival lag and coverage, to show which parameters are worth syncing."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import series_name
from wardsift.functions.display import format_iso_month
from wardsift.functions.times import (
    ceil_ordinal_second,
    to_ordinal_second,
    seconds_between,
)
from wardsift.model import codes
from wardsift.operators.joins import join_many_to_one
from wardsift.operators.quantiles import with_exact_quantiles
from wardsift.operators.sequences import MergeableAggregate, with_preceding_aggregates
from wardsift.operators.sketches import partial_groups
from wardsift.plans.sync.series import select_series_signals
from wardsift.runtime.scratch import materialize

# A KLL sketch of this size has a rank error of at most 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a 0.8% standard error.
_HLL_PRECISION_BITS = 14


def summarise_daily_lateness(
    signals: DataFrame, overlap: timedelta = codes.SYNC_OVERLAP
) -> DataFrame:
    """Summarise arrival lag per series and load day, counting rows whose lag exceeds `overlap`."""
    load_day = F.col("loaded_at").cast("date").alias("load_day")
    projected = _with_lag(select_series_signals(signals)).select(
        "series_name", load_day, "lag"
    )
    lags = materialize(projected, "lags").rows
    aggregates = [
        F.count("*").alias("signals"),
        F.count_if(F.col("lag") > overlap.total_seconds()).alias("late_signals"),
        F.count_if(F.col("lag") < 0).alias("early_signals"),
        F.max("lag").alias("max_lag_s"),
    ]
    group_key = ["series_name", "load_day"]
    daily_stats = with_exact_quantiles(
        lags, group_key, "lag", {"median_lag_s": 0.5}, aggregates
    )
    return daily_stats.select(
        *group_key,
        "signals",
        "late_signals",
        "early_signals",
        "median_lag_s",
        "max_lag_s",
    )


def estimate_lag_quantiles(signals: DataFrame) -> DataFrame:
    """Estimate each parameter's median, 95th and 99th percentile lag with fixed-size KLL sketches."""
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    partial_sketches = partial_groups(
        _with_lag(signals.dropna(subset="parameter_id")), "parameter_id"
    ).agg(
        F.count("*").alias("n"),
        F.kll_sketch_agg_double("lag", _QUANTILE_SKETCH_SIZE).alias("lags"),
    )
    merged_sketch = F.kll_merge_agg_double("lags", _QUANTILE_SKETCH_SIZE)
    estimates = [
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return partial_sketches.groupBy("parameter_id").agg(
        F.sum("n").alias("signals"), *estimates
    )


def count_losses_by_overlap(
    signals: DataFrame,
    overlap_minutes: Sequence[int] = (0, 10, 30, 60, 240, 1440),
    poll_interval: timedelta = codes.SYNC_PERIOD,
) -> DataFrame:
    """Count the rows and patients that a sync running every `poll_interval` would miss per overlap.

    A row is missed if it is already behind the cutoff at the first poll after it is loaded. All
    overlaps are evaluated in one pass, using each row's lag behind its poll's cursor.
    """
    poll = F.ceil(
        ceil_ordinal_second(F.col("loaded_at")) / poll_interval.total_seconds()
    )
    timestamped = select_series_signals(
        signals.dropna(subset=["time_stamp", "loaded_at"])
    )
    with_poll = timestamped.select(
        "src_seq", "parameter_id", "patient_id", "time_stamp", poll.alias("poll")
    )
    polls = with_poll.groupBy("parameter_id", "poll").agg(
        F.max("time_stamp").alias("newest")
    )
    running_max = {
        "cursor": MergeableAggregate(F.max, to_ordinal_second(F.col("newest")))
    }
    cursors = with_preceding_aggregates(
        polls, ["parameter_id"], "poll", running_max
    ).drop("newest")

    seconds_behind_cursor = F.col("cursor") - ceil_ordinal_second(F.col("time_stamp"))
    loss_columns = {
        minutes: f"lost_{index}" for index, minutes in enumerate(overlap_minutes)
    }
    per_patient = (
        join_many_to_one(
            with_poll, materialize(cursors, "cursors"), ["parameter_id", "poll"], "left"
        )
        .withColumn("behind", seconds_behind_cursor)
        .groupBy("parameter_id", "patient_id")
        .agg(
            F.count("*").alias("signals"),
            *(
                F.count_if(F.col("behind") >= 60 * minutes).alias(name)
                for minutes, name in loss_columns.items()
            ),
        )
    )
    per_overlap = [
        F.struct(
            F.lit(minutes).alias("overlap_minutes"),
            F.sum("signals").alias("signals"),
            F.sum(name).alias("lost_signals"),
            F.count_if(F.col(name) > 0).alias("patients_affected"),
        )
        for minutes, name in loss_columns.items()
    ]
    per_series = per_patient.groupBy("parameter_id").agg(
        F.array(*per_overlap).alias("overlaps")
    )
    name = series_name(F.col("parameter_id")).alias("series_name")
    return per_series.select(name, F.inline("overlaps"))


def parameter_coverage(signals: DataFrame) -> DataFrame:
    """Return each parameter's row count and approximate patient count, by month and for `all`.

    HyperLogLog sketches are built once per month and merged to get the overall estimate.
    """
    month = F.trunc(F.col("time_stamp").cast("date"), "month").alias("month")
    timestamped = signals.dropna(subset=["parameter_id", "time_stamp"])
    monthly_sketches = partial_groups(timestamped, "parameter_id", month).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("patient_id", _HLL_PRECISION_BITS).alias("seen"),
    )
    patient_estimate = F.hll_sketch_estimate(F.hll_union_agg("seen"))
    report_months = F.array(format_iso_month(F.col("month")), F.lit("all"))
    return (
        monthly_sketches.withColumn("report_month", F.explode(report_months))
        .groupBy("parameter_id", "report_month")
        .agg(F.sum("n").alias("signals"), patient_estimate.alias("patients_estimate"))
    )


def _with_lag(signals: DataFrame) -> DataFrame:
    timestamped = signals.dropna(subset=["time_stamp", "loaded_at"])
    return timestamped.withColumn(
        "lag", seconds_between(F.col("time_stamp"), F.col("loaded_at"))
    )
