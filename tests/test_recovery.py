"""Tests that salting, ranking and observed counts stay correct when Spark retries tasks."""

from pyspark.sql import functions as F

from tests.support import LARGE_TABLE_SETTINGS, losing_shuffle_output, rows_of, settings
from wardsift.operators.joins import join_many_to_one
from wardsift.operators.ranking import rank_rows
from wardsift.runtime.scratch import materialize


def test_lost_shuffle_output_does_not_drop_or_duplicate_rows(spark):
    df = spark.range(9000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    with settings(spark, LARGE_TABLE_SETTINGS), losing_shuffle_output(spark):
        keys = materialize(df.select("key").distinct(), "keys")
        ranked = rank_rows(join_many_to_one(df, keys, ["key"], "inner"), ["id"])
    assert (keys.count, ranked.total) == (6001, 9000)
    assert rows_of(ranked.rows, "id", "list_rank") == [(i, i + 1) for i in range(9000)]
