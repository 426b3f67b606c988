"""Deduplicate by key using aggregation, so duplicates are combined map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str | Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, preserving nulls, plus `extra_aggs`.

    Rows that share a key must differ in `order_by` unless they are exact duplicates.
    """
    return _deduplicate_by_key(rows, key, order_by, F.min_by, extra_aggs)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str | Column, *extra_aggs: Column
) -> DataFrame:
    """Like `first_per_key`, but return the row with the highest `order_by`."""
    return _deduplicate_by_key(rows, key, order_by, F.max_by, extra_aggs)


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: str | Column,
    agg_fn: Callable[..., Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # Aggregating per column lets Spark prune unused columns and hash-aggregate fixed-width ones.
    value_aggs = [
        agg_fn(name, order_by).alias(name) for name in rows.columns if name not in key
    ]
    if not value_aggs and not extra_aggs:
        return rows.distinct()
    return rows.groupBy(*key).agg(*value_aggs, *extra_aggs)
