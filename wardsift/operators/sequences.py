"""Skew-tolerant window operations over each key's ordered rows.

A window partitioned by patient sends a catch-all patient's entire history to one task. These
operators instead split each key's rows into blocks of consecutive positions, process the blocks
in parallel, and combine them using one or two summary rows per block.

`position` is an integer column with roughly one row per key and value, so a block's width bounds
its row count. When positions are ordinal seconds, the date range bounds the number of blocks.
Arbitrarily sparse positions need `blocks_by`: a dense rank in the same order, which is used to
assign blocks instead.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.operators.dedupe import last_per_key

# A block spans 262,144 positions, or about three days at one position per second.
BLOCK_BITS = 18


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` that can be reapplied to merge partial results, such as a sum."""

    aggregate: Callable[[str], Column]
    value: Column


def previous(
    prefix: str, position: str, *columns: str
) -> dict[str, MergeableAggregate]:
    """Build aggregates for the previous row's position and `columns`, named `<prefix>_<column>`."""
    return _newest(
        prefix, position, {name: F.col(name) for name in (position, *columns)}
    )


def first_in_run(column: str) -> MergeableAggregate:
    """Build an aggregate for `runs` that takes `column` from a run's first row, even if null."""
    return MergeableAggregate(partial(F.min_by, ord="first_position"), F.col(column))


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    position: str,
    aggs: Mapping[str, MergeableAggregate],
    ties: Sequence[str] = (),
    blocks_by: str | None = None,
) -> DataFrame:
    """Add a column for each aggregate over the key's preceding rows; null for the first row.

    `ties` lists tie-breaker columns for rows at the same position. A carry-in row holding the
    aggregates of all earlier blocks is prepended to each block.
    """
    block_key = [*key, "_block"]
    agg_inputs = {name: agg.value for name, agg in aggs.items()}
    blocked_df = df.withColumns(
        {"_block": _block_id(blocks_by or position), **agg_inputs}
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], *order_by: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: agg.aggregate(name).over(frame) for name, agg in aggs.items()}

    block_aggs = [agg.aggregate(name).alias(name) for name, agg in aggs.items()]
    carry_in_df = (
        blocked_df.groupBy(*block_key)
        .agg(*block_aggs)
        .withColumns(aggregate_preceding(key, "_block"))
    )
    return (
        blocked_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(aggregate_preceding(block_key, position, *ties))
        .filter(F.col(position).isNotNull())
        .drop("_block")
    )


def as_of_join(
    df: DataFrame, key: Sequence[str], position: str, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each history's latest record at or before the row's position, as `<history>_<column>`.

    A history has the key, the position and value columns. Ties on position go to the record with
    the highest first value column. Rows with a null position are left unmatched.
    """
    has_position = F.col(position).isNotNull()
    combined_df = df.filter(has_position).withColumn("_is_row", F.lit(True))
    aggs = {}
    for prefix, history_df in histories.items():
        value_cols = history_df.drop(*key, position).columns
        renames = {name: f"{prefix}_{name}" for name in (position, *value_cols)}
        deduped_df = last_per_key(
            history_df.filter(has_position), [*key, position], F.struct(*value_cols)
        )
        deduped_df = deduped_df.withColumns(
            {new: F.col(old) for old, new in renames.items()}
        )
        combined_df = combined_df.unionByName(
            deduped_df.drop(*value_cols), allowMissingColumns=True
        )
        aggs |= _newest(
            prefix, position, {old: F.col(new) for old, new in renames.items()}
        )

    matched_df = with_preceding_aggregates(
        combined_df, key, position, aggs, ties=["_is_row"]
    )
    matched_df = matched_df.filter("_is_row").drop("_is_row")
    return matched_df.unionByName(df.filter(~has_position), allowMissingColumns=True)


def runs(
    df: DataFrame,
    key: Sequence[str],
    position: str,
    state: str,
    aggs: Mapping[str, MergeableAggregate] | None = None,
    blocks_by: str | None = None,
) -> DataFrame:
    """Return one row per run of consecutive rows with the same `state` (gaps and islands).

    States are compared with null-safe equality. Besides the key, state and aggregates, each run has
    `first_position`, `last_position`, `run_length` (its row count) and `next_position` (the start
    of the next run, if any).
    """
    aggs = {"run_length": MergeableAggregate(F.sum, F.lit(1)), **(aggs or {})}
    single_row_runs_df = df.select(
        *key,
        state,
        _block_id(blocks_by or position).alias("_block"),
        F.col(position).alias("first_position"),
        F.col(position).alias("last_position"),
        F.lit(None).cast("long").alias("next_position"),
        *(agg.value.alias(name) for name, agg in aggs.items()),
    )
    block_runs_df = _merge_adjacent_runs(
        single_row_runs_df, [*key, "_block"], state, aggs
    )

    # Only a block's first and last runs can cross its boundaries, so only those are regrouped.
    is_interior = (F.col("_run") > 1) & F.col("next_position").isNotNull()
    regrouped_df = block_runs_df.withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return _merge_adjacent_runs(regrouped_df, [*key, "_block"], state, aggs).drop(
        "_block", "_run"
    )


def _block_id(position: str) -> Column:
    return F.shiftright(position, BLOCK_BITS)


def _newest(
    prefix: str, position: str, values: Mapping[str, Column]
) -> dict[str, MergeableAggregate]:
    """Build aggregates that take all `values` from the row with the highest `values[position]`."""
    max_by_position = partial(F.max_by, ord=f"{prefix}_{position}")
    return {
        f"{prefix}_{name}": MergeableAggregate(max_by_position, value)
        for name, value in values.items()
    }


def _merge_adjacent_runs(
    partial_runs_df: DataFrame,
    partition_cols: Sequence[str],
    state: str,
    aggs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Merge each partial run into its predecessor if that is open-ended and has the same state."""
    window = Window.partitionBy(*partition_cols).orderBy("first_position", state)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_is_open = F.lag(F.col("next_position").isNull(), default=False).over(
        window
    )
    continues_run = previous_is_open & F.lag(state).over(window).eqNullSafe(
        F.col(state)
    )
    next_position = F.coalesce("next_position", F.lead("first_position").over(window))
    return (
        partial_runs_df.withColumns(
            {"_starts": ~continues_run, "next_position": next_position}
        )
        .withColumn("_run", F.count_if("_starts").over(cumulative_window))
        .groupBy(*partition_cols, "_run", state)
        .agg(
            F.min("first_position").alias("first_position"),
            F.max("last_position").alias("last_position"),
            F.max_by("next_position", "last_position").alias("next_position"),
            *(agg.aggregate(name).alias(name) for name, agg in aggs.items()),
        )
    )
