"""Compute the changes needed to upsert a batch into a keyed table. Key matching is null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.operators.joins import join_many_to_one
from wardsift.operators.ranking import rank_rows
from wardsift.runtime.scratch import SizedFrame


def deduplicate_batch(
    batch_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    arrival_col: str,
    dedupe_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Deduplicate the batch by key and add `is_stored`, marking keys already in the target table.

    `dedupe_fn` is `first_per_key` or `last_per_key`. Existing keys go through the same aggregation
    with a null `arrival_col`, so they are never selected. This takes one shuffle instead of the
    three needed to deduplicate and then join, and duplicates on both sides are combined map-side.
    """
    combined_df = batch_df.unionByName(target_df.select(*key), allowMissingColumns=True)
    is_stored = F.bool_or(F.col(arrival_col).isNull()).alias("is_stored")
    return dedupe_fn(combined_df, key, arrival_col, is_stored).filter(
        F.col(arrival_col).isNotNull()
    )


def compute_updates(
    target_df: DataFrame,
    deduped_batch: SizedFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the target rows whose `value_cols` differ from the batch, with the new values applied.

    Nulls overwrite like any other value. All other columns, such as the ID, are preserved.
    """
    incoming = deduped_batch.reduced(
        lambda df: df.select(*key, F.struct(*value_cols).alias("_new"))
    )
    matched_df = join_many_to_one(target_df, incoming, key, "inner", nulls_match=True)
    changed_df = matched_df.filter(F.col("_new") != F.struct(*value_cols))
    return changed_df.withColumns(
        {name: F.col("_new")[name] for name in value_cols}
    ).drop("_new")


def with_surrogate_ids(
    df: DataFrame, id_col: str, last_id: int, arrival_col: str
) -> DataFrame:
    """Assign consecutive IDs after `last_id`, ordered by `arrival_col`, which must be unique."""
    ranked_df = rank_rows(df, [arrival_col]).rows
    return ranked_df.withColumn(id_col, F.col("list_rank") + last_id).drop("list_rank")
