"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.operators.joins import join_null_safe, join_many_to_one
from wardsift.runtime.scratch import MaterializedFrame, materialize

# Maximum number of values from one group that a single task may hold.
VALUES_PER_TASK = 200_000
_HISTOGRAM_BINS = 4096


def with_exact_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    max_values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per key with `extra_aggs` and a named quantile for each probability.

    `value_col` must contain finite doubles or nulls. Quantile q of n values is interpolated at the
    zero-based position q(n-1), and is null for a group with no non-null values.

    Spark's `percentile` holds an entire group in one task, so it is used only after a count
    confirms that every group is small. Otherwise the values at the target positions are found by
    iterative histogram refinement, which takes a few more scans but shuffles only counts.
    """
    stats_aggs = (
        F.count(value_col).alias("n"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    summary_df = df.groupBy(*key).agg(
        F.struct(*stats_aggs).alias("_extent"), *extra_aggs
    )
    groups = materialize(summary_df, "groups", largest=F.max("_extent.n"))
    if (groups.observed["largest"] or 0) <= max_values_per_task:
        percentiles = F.percentile(value_col, list(probabilities.values()))
        quantiles = [
            percentiles[index].alias(name) for index, name in enumerate(probabilities)
        ]
        return df.groupBy(*key).agg(*extra_aggs, *quantiles)

    searches = _materialize_searches(
        _initialise_searches(groups.rows, key, probabilities)
    )
    while searches.observed["open"]:
        searches = _materialize_searches(_narrow_searches(df, key, value_col, searches))
    quantiles = searches.rows.groupBy(*key, "n").agg(
        *(
            _interpolate(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
    return join_null_safe(groups.rows.drop("_extent"), quantiles.drop("n"), key, "left")


def _initialise_searches(
    groups_df: DataFrame, key: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Build the initial search state for each group and target position.

    The target value lies in the interval [`low`, `high`]. Of the group's `n` values, `inside`
    counts those within the interval and `below` counts those less than `low`.
    """
    exact_positions = [
        _exact_position(probability) for probability in probabilities.values()
    ]
    target_positions = F.array_distinct(
        F.array(*map(F.floor, exact_positions), *map(F.ceil, exact_positions))
    )
    return (
        groups_df.select(*key, "_extent.*")
        .filter(F.col("n") > 0)
        .withColumn("position", F.explode(target_positions))
        .withColumns({"below": F.lit(0).cast("long"), "inside": F.col("n")})
    )


def _narrow_searches(
    df: DataFrame, key: Sequence[str], value_col: str, searches: MaterializedFrame
) -> DataFrame:
    """Narrow each open search's interval to the histogram bin containing its target position."""
    is_open = F.col("low") < F.col("high")
    search_state = F.struct("n", "position", "low", "high", "below", "inside")
    # The collected list is bounded: a group has at most two searches per quantile.
    open_by_group = searches.reduced(
        lambda searches_df: searches_df.filter(is_open)
        .groupBy(*key)
        .agg(F.collect_list(search_state).alias("_searches"))
    )
    candidates_df = (
        join_many_to_one(df, open_by_group, key, "inner", nulls_match=True)
        .select(*key, F.col(value_col).alias("_value"), F.inline("_searches"))
        .filter(F.col("_value").between(F.col("low"), F.col("high")))
    )
    equal_width_bin = F.width_bucket("_value", "low", "high", F.lit(_HISTOGRAM_BINS))
    bin_id = F.when(F.col("inside") <= _HISTOGRAM_BINS, F.col("_value")).otherwise(
        equal_width_bin
    )
    bins_df = candidates_df.groupBy(
        *key, "n", "position", "below", bin_id.alias("_bin")
    ).agg(
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        F.count("*").alias("inside"),
    )
    cumulative_count = F.sum("inside").over(
        Window.partitionBy(*key, "position").orderBy("_bin")
    )
    contains_position = (F.col("position") - F.col("below")).between(
        0, F.col("inside") - 1
    )
    narrowed_df = bins_df.withColumn(
        "below", F.col("below") + cumulative_count - F.col("inside")
    )
    return (
        narrowed_df.filter(contains_position)
        .drop("_bin")
        .unionByName(searches.rows.filter(~is_open))
    )


def _materialize_searches(searches_df: DataFrame) -> MaterializedFrame:
    return materialize(
        searches_df, "searches", open=F.count_if(F.col("low") < F.col("high"))
    )


def _exact_position(probability: float) -> Column:
    return (F.col("n") - 1) * probability


def _interpolate(probability: float) -> Column:
    exact_position = _exact_position(probability)
    lower, upper = (
        F.max(F.when(F.col("position") == round_fn(exact_position), F.col("low")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (exact_position - F.floor(exact_position)) * (upper - lower)
