"""Assign global row numbers without shuffling all rows to a single partition."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.runtime.scratch import materialize


@dataclass(frozen=True)
class RankedLists:
    """Rows with their `list_rank`, and the row count of each non-empty list."""

    rows: DataFrame
    sizes: Mapping[str, int]

    @property
    def total(self) -> int:
        """Total row count across all lists."""
        return sum(self.sizes.values())


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], per_list: str | None = None
) -> RankedLists:
    """Add `list_rank`, a consecutive 1-based row number by `order_by`, which must have no ties.

    `per_list` names a non-null, low-cardinality string column whose groups are ranked separately.

    A range sort produces evenly sized partitions regardless of skew between lists, and rows are
    numbered within each partition. That result is materialized because range boundaries are
    sampled and would change on recomputation. Row counts per partition and list then give the
    offsets that convert local row numbers to ranks.
    """
    list_cols = [per_list] if per_list else []
    index_cols = {
        "_slice": F.spark_partition_id(),
        "_local": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        df.orderBy(*list_cols, *order_by).withColumns(index_cols), "ranked"
    ).rows

    list_name = F.col(per_list) if per_list else F.lit("")
    partition_stats = (
        indexed_df.groupBy("_slice", list_name)
        .agg(F.min("_local"), F.count("*"))
        .collect()
    )

    partition_offsets = {}
    list_offsets = {}
    sizes = Counter()
    for partition_id, name, min_local_id, size in sorted(
        partition_stats, key=lambda row: row[2]
    ):
        partition_offsets.setdefault(partition_id, sizes.total() - min_local_id)
        list_offsets.setdefault(name, sizes.total())
        sizes[name] += size

    offsets = [
        partition_offsets.get(i, 0)
        for i in range(max(partition_offsets, default=0) + 1)
    ]
    rank = F.col("_local") + F.get(F.lit(offsets), "_slice") + 1
    if offset_cases := [
        F.when(list_name == name, offset)
        for name, offset in list_offsets.items()
        if offset
    ]:
        rank -= F.coalesce(*offset_cases, F.lit(0))
    return RankedLists(
        indexed_df.withColumn("list_rank", rank).drop(*index_cols), dict(sizes)
    )
