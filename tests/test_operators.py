"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_TABLE_SETTINGS,
    parse_timestamp,
    plan_of,
    rows_of,
    settings,
)
from wardsift.model.declarations import BIGINT, DOUBLE, TEXT, TIMESTAMP_NTZ, columns
from wardsift.operators.components import connected_components
from wardsift.operators.conform import conform_to_schema
from wardsift.operators.joins import join_many_to_one
from wardsift.operators.merge import with_surrogate_ids
from wardsift.operators.quantiles import with_exact_quantiles
from wardsift.operators.ranking import rank_rows
from wardsift.operators.sequences import (
    BLOCK_BITS,
    MergeableAggregate,
    as_of_join,
    with_preceding_aggregates,
    previous,
    runs,
)
from wardsift.runtime.local import create_local_dataframe
from wardsift.runtime.scratch import materialize
from wardsift.runtime.session import setting

SEQUENCE_SCHEMA = columns(key=BIGINT, position=BIGINT, state=BIGINT)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


def make_sequence_rows(seed: int) -> list[tuple]:
    """Generate sorted rows where key 0 is dense in every block and other keys are sparse."""
    rng, rows = random.Random(seed), []
    positions = range(-20 << BLOCK_BITS, 20 << BLOCK_BITS, 4096)
    for key, count in enumerate([400, 40, 40, 1]):
        state = None
        for position in sorted(rng.sample(positions, count)):
            state = rng.choice([None, 1, 2]) if rng.random() < 0.3 else state
            rows.append((key, position, state))
    return rows


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    left = [(number, [7, None, number][number % 3]) for number in range(300)]
    lookup = {7: "hot", None: "null", 5: "rare", 1000: "unused"}
    right_df = create_local_dataframe(
        spark, lookup.items(), columns(key=BIGINT, text=TEXT)
    )
    left_df = create_local_dataframe(spark, left, columns(number=BIGINT, key=BIGINT))

    matches = {
        number: lookup.get(key)
        for number, key in left
        if key is not None or nulls_match
    }
    expected = {
        "inner": [(number, text) for number, text in matches.items() if text],
        "left": [(number, matches.get(number)) for number, _ in left],
        "left_semi": [(number,) for number, _ in left if matches.get(number)],
        "left_anti": [(number,) for number, _ in left if not matches.get(number)],
    }
    joined_df = join_many_to_one(
        left_df, materialize(right_df, "side"), ["key"], how, nulls_match=nulls_match
    )
    assert rows_of(joined_df.drop("key")) == expected[how]


def test_salting_distributes_exact_duplicates_and_skips_rare_keys(spark):
    is_hot_key = F.col("id") % 2 == 0
    key = F.when(is_hot_key, -1).otherwise(F.expr("id div 4")).alias("key")
    left_df = spark.range(0, 100_000, numPartitions=40).select(key)
    lookup = materialize(
        left_df.distinct().withColumn("text", F.lit("partner")), "side"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "16"):
        joined_df = join_many_to_one(left_df, lookup, ["key"], "inner")
        assert max_partition_fraction(joined_df) < 0.15
        assert "INSET" not in plan_of(joined_df)


def test_large_lookup_is_not_broadcast_and_hot_key_is_distributed(spark):
    left_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    lookup = materialize(spark.range(30_000).toDF("key"), "side")
    joined_df = join_many_to_one(left_df, lookup, ["key"], "inner")
    assert "Broadcast" not in plan_of(joined_df)
    assert max_partition_fraction(joined_df) < 0.3


def test_ranks_are_consecutive_across_partitions_and_skewed_groups(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaabc"), rng.randrange(5), number) for number in range(2000)
    ]
    df = create_local_dataframe(
        spark, rows, columns(name=TEXT, score=BIGINT, number=BIGINT)
    )
    ranked = rank_rows(df, ["score", "number"], per_list="name")

    groups = groupby(sorted(rows), key=lambda row: row[0])
    expected = [
        (*row, rank) for _, group in groups for rank, row in enumerate(group, start=1)
    ]
    assert rows_of(ranked.rows) == expected
    assert ranked.sizes == Counter(name for name, _, _ in rows)
    assert len(ranked.rows.inputFiles()) > 1


def test_rank_rows_handles_empty_input(spark):
    ranked = rank_rows(spark.range(0), ["id"])
    assert (ranked.rows.collect(), ranked.total) == ([], 0)


def test_preceding_aggregates_include_rows_from_earlier_blocks(spark):
    rows = make_sequence_rows(1)
    aggregates = {
        "earlier": MergeableAggregate(F.sum, F.lit(1)),
        **previous("before", "position", "state"),
    }
    result_df = with_preceding_aggregates(
        create_local_dataframe(spark, rows, SEQUENCE_SCHEMA),
        ["key"],
        "position",
        aggregates,
    )

    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        previous_values = (None, None)
        for index, (_, position, state) in enumerate(group):
            expected.append((key, position, index or None, *previous_values))
            previous_values = (position, state)
    actual = rows_of(
        result_df, "key", "position", "earlier", "before_position", "before_state"
    )
    assert actual == expected


def test_preceding_aggregates_distribute_single_key_across_partitions(spark):
    df = spark.range(20_000).select(
        F.lit(0).alias("key"), (F.col("id") * 4096).alias("position")
    )
    result_df = with_preceding_aggregates(
        df, ["key"], "position", previous("before", "position")
    )
    assert max_partition_fraction(result_df.dropna(subset="before_position")) < 0.35


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_span_block_boundaries(spark, seed):
    rows = make_sequence_rows(seed)
    aggregates = {"total": MergeableAggregate(F.sum, F.col("position"))}
    result_df = runs(
        create_local_dataframe(spark, rows, SEQUENCE_SCHEMA),
        ["key"],
        "position",
        "state",
        aggregates,
    )

    groups = groupby(rows, key=lambda row: (row[0], row[2]))
    all_runs = [
        (key, state, [row[1] for row in group]) for (key, state), group in groups
    ]
    expected = [
        (
            key,
            run[0],
            run[-1],
            next_run[0] if next_key == key else None,
            state,
            len(run),
            sum(run),
        )
        for (key, state, run), (next_key, _, next_run) in zip(
            all_runs, [*all_runs[1:], (None, None, None)]
        )
    ]
    run_cols = [
        "first_position",
        "last_position",
        "next_position",
        "state",
        "run_length",
        "total",
    ]
    assert rows_of(result_df, "key", *run_cols) == expected


def test_rank_based_and_position_based_blocks_give_same_results(spark, monkeypatch):
    sparse_rows = [
        (key, position << 35, state) for key, position, state in make_sequence_rows(3)
    ]
    df = rank_rows(
        create_local_dataframe(spark, sparse_rows, SEQUENCE_SCHEMA), ["key", "position"]
    ).rows
    aggregates = previous("before", "position", "state")

    def compute_results(**kwargs):
        lagged_df = with_preceding_aggregates(
            df, ["key"], "position", aggregates, **kwargs
        )
        return rows_of(lagged_df), rows_of(
            runs(df, ["key"], "position", "state", **kwargs)
        )

    monkeypatch.setattr("wardsift.operators.sequences.BLOCK_BITS", 4)
    assert compute_results(blocks_by="list_rank") == compute_results()


def test_as_of_join_uses_latest_record_even_if_value_is_null(spark):
    history = make_sequence_rows(1)[::3]
    left_rows = [row[:2] for row in make_sequence_rows(2) + history] + [
        (0, None),
        (99, 0),
    ]
    left_df = create_local_dataframe(
        spark, left_rows, columns(key=BIGINT, position=BIGINT)
    )
    joined_df = as_of_join(
        left_df,
        ["key"],
        "position",
        {"then": create_local_dataframe(spark, history, SEQUENCE_SCHEMA)},
    )

    def get_latest_as_of(key, position):
        preceding = [
            row
            for row in history
            if position is not None and row[:2] <= (key, position)
        ]
        return (
            preceding[-1][1:] if preceding and preceding[-1][0] == key else (None, None)
        )

    actual = rows_of(joined_df, "key", "position", "then_position", "then_state")
    assert Counter(actual) == Counter(
        (*row, *get_latest_as_of(*row)) for row in left_rows
    )


@pytest.mark.parametrize("values_per_task", [10, 1_000_000])
def test_quantiles_are_exact(spark, values_per_task):
    rng = np.random.default_rng(1)
    groups = {
        "heavy tail": rng.lognormal(0, 6, 20_000).tolist(),
        "two clumps": [-1.0] * 3000 + [1e9] * 3000,
        "one value": [2.5],
        None: [1.0, 2.0, 4.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_dataframe(
        spark, [*rows, ("blank", None)], columns(name=TEXT, value=DOUBLE)
    )
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9}
    result_df = with_exact_quantiles(
        df,
        ["name"],
        "value",
        probabilities,
        [F.count("*").alias("size")],
        values_per_task,
    )
    actual = {name: stats for name, *stats in result_df.collect()}
    assert actual.pop("blank") == [1, None, None, None]
    for name, values in groups.items():
        quantiles = np.quantile(values, list(probabilities.values()))
        assert actual[name] == pytest.approx([len(values), *quantiles], rel=1e-12)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(5000, node) for node in range(1000, 1500)]
    edges = chain + star + [(-2, -1), (-1, -2), (9000, 9000)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, columns(one=BIGINT, other=BIGINT))
    )

    groups = [[-2, -1], range(201), [*range(1000, 1500), 5000]]
    expected = [(node, group[0], len(group)) for group in groups for node in group]
    assert rows_of(components_df, "node", "component", "component_size") == expected


@pytest.mark.parametrize("arrivals", [[-5, 0, 900], [-(2**63), 0, 2**63 - 1]])
def test_surrogate_ids_follow_arrival_order_without_overflow(spark, arrivals):
    df = create_local_dataframe(spark, zip(arrivals), columns(arrival=BIGINT))
    result_df = with_surrogate_ids(df, "id", 41, "arrival")
    ids = [new_id for _, new_id in rows_of(result_df)]
    assert ids == [42, 43, 44]


def test_conform_to_schema_adds_drops_and_normalizes_columns(spark):
    row = (float("nan"), "2026-10-25 02:30:00.9 +02:00", "dropped")
    df = create_local_dataframe(
        spark, [row], columns(value=DOUBLE, time=TEXT, extra=TEXT)
    )
    conformed_df = conform_to_schema(
        df, columns(time=TIMESTAMP_NTZ, absent=BIGINT, value=DOUBLE)
    )
    assert rows_of(conformed_df) == [
        (parse_timestamp("2026-10-25 02:30:00"), None, None)
    ]
