"""Views of the signal table as the typed series that the mart stores."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import series_name
from wardsift.functions.times import to_ordinal_second, time_literal, whole_second
from wardsift.model import codes
from wardsift.model.entities import GCS_SCORE, SERIES_ENTITIES
from wardsift.operators.dedupe import first_per_key
from wardsift.operators.joins import join_many_to_one
from wardsift.plans.cohort.selection import Cohort
from wardsift.plans.sync.extract import compute_cutoff, read_incremental_rows
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import Warehouse

SERIES_KEY = ["patient_id", "parameter_id"]


@dataclass(frozen=True)
class SplitSignals:
    """Typed series rows labelled by `series_name`; value columns that do not apply are null."""

    stacked: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return one DataFrame per series, keyed by name, with only that series' columns."""
        return {
            series.name: self.stacked.filter(
                F.col("series_name") == series.name
            ).select("src_seq", *series.fetched_schema.names)
            for series in SERIES_ENTITIES
        }


def select_series_signals(signals_df: DataFrame) -> DataFrame:
    """Filter the raw signals to the series that the mart stores and add `series_name`."""
    parameter_id = F.col("parameter_id")
    series_df = signals_df.filter(parameter_id.isin(*codes.SERIES_PARAMETERS.values()))
    return series_df.withColumn("series_name", series_name(parameter_id))


def split_signals(signals_df: DataFrame) -> SplitSignals:
    """Split all patients' signals into the mart's series, with timestamps in whole seconds."""
    is_gcs_score = F.col("parameter_id") == codes.GCS_PARAMETER
    series_df = select_series_signals(signals_df).select(
        "src_seq",
        "series_name",
        "patient_id",
        whole_second(F.col("time_stamp")).alias("time_stamp"),
        F.when(~is_gcs_score, F.col("text_id")).alias("text_id"),
        F.when(is_gcs_score, F.col("signal_value").cast("double")).alias("gcs_value"),
    )
    return SplitSignals(series_df)


def union_series(series_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the series DataFrames, adding `series_name` and filling missing columns with null."""
    labelled_dfs = [
        df.withColumn("series_name", F.lit(name)) for name, df in series_dfs.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def summarise_stored_series(mart: Mart) -> DataFrame:
    """Return the `stored_rows` count and `newest_time` for each series and patient."""
    scores_df = union_series({GCS_SCORE.name: mart.read(GCS_SCORE)})
    series_df = mart.consents().unionByName(scores_df, allowMissingColumns=True)
    return series_df.groupBy("series_name", "patient_id").agg(
        F.count("*").alias("stored_rows"), F.max("time_stamp").alias("newest_time")
    )


def read_incremental_signals(
    source: Warehouse, cohort: Cohort, cursors: Mapping[str, datetime]
) -> DataFrame:
    """Return the source rows that the next sync would fetch, each with its series' `cutoff`."""
    incremental_df = read_incremental_rows(source, SERIES_ENTITIES, cohort, cursors)
    cutoff_exprs = [
        F.when(
            F.col("series_name") == name,
            time_literal(compute_cutoff(cursors.get(name))),
        )
        for name in codes.SERIES_PARAMETERS
    ]
    return select_series_signals(incremental_df).withColumn(
        "cutoff", F.coalesce(*cutoff_exprs)
    )


def select_timestamped_signals(
    signals_df: DataFrame, parameter_ids: Collection[int]
) -> DataFrame:
    """Select the signals for `parameter_ids` that have a non-null timestamp.

    Returns `patient_id`, `parameter_id`, the ordinal `second`, `src_seq`, `text_id` and `value`.
    """
    condition = (
        F.col("parameter_id").isin(*parameter_ids) & F.col("time_stamp").isNotNull()
    )
    return signals_df.filter(condition).select(
        *SERIES_KEY,
        to_ordinal_second(F.col("time_stamp")).alias("second"),
        "src_seq",
        "text_id",
        F.col("signal_value").cast("double").alias("value"),
    )


def readings(signals_df: DataFrame, parameter_ids: Collection[int]) -> DataFrame:
    """Deduplicate timestamped signals like the mart: keep each series' first arrival per second."""
    return first_per_key(
        select_timestamped_signals(signals_df, parameter_ids),
        [*SERIES_KEY, "second"],
        "src_seq",
    )


def select_latest_candidates(timestamped_df: DataFrame) -> DataFrame:
    """Return the candidates for each series' latest reading, plus the null measurements.

    Expects the output of `select_timestamped_signals`.

    Few signals share a second, so grouping by second would shuffle nearly every row. Instead,
    map-side aggregation selects each series' latest value along with the few null rows. A series is
    re-read and deduplicated per second only if a null arrived first in that value's second.
    """
    is_null_value = (
        F.col("parameter_id").isin(*codes.NUMERIC_PARAMETERS) & F.col("value").isNull()
    )
    flagged_df = timestamped_df.withColumn(
        "blank_second", F.when(is_null_value, F.col("second"))
    )
    sort_key = F.struct(-F.col("second"), "src_seq")
    latest_df = first_per_key(flagged_df, [*SERIES_KEY, "blank_second"], sort_key)

    dedup_key = [*SERIES_KEY, "second"]
    is_masked = (F.min_by(is_null_value, "src_seq") & F.bool_or(~is_null_value)).alias(
        "is_masked"
    )
    deduplicated_df = first_per_key(
        latest_df.drop("blank_second"), dedup_key, "src_seq", is_masked
    )
    candidates = materialize(deduplicated_df, "newest", masked=F.count_if("is_masked"))
    candidates_df = candidates.rows.drop("is_masked")
    if not candidates.observed["masked"]:
        return candidates_df
    masked_keys = materialize(
        candidates.rows.filter("is_masked").select(SERIES_KEY), "masked"
    )
    masked_series_df = join_many_to_one(
        timestamped_df, masked_keys, SERIES_KEY, "left_semi"
    )
    recomputed_df = first_per_key(masked_series_df, dedup_key, "src_seq")
    return join_many_to_one(
        candidates_df, masked_keys, SERIES_KEY, "left_anti"
    ).unionByName(recomputed_df)
