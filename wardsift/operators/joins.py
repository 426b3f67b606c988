"""Many-to-one joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.runtime.scratch import MaterializedFrame, SizedFrame, materialize
from wardsift.runtime.session import shuffle_partitions

# Maximum size of a broadcast join side, in Parquet bytes.
BROADCAST_THRESHOLD_KEY = "spark.wardsift.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024

# A key is hot if its row count exceeds the average rows per task divided by this factor.
_PARTS_PER_TASK = 8

# Salts hash to arbitrary tasks, so it takes many small salt buckets to balance the load.
_SALTS_PER_PART = 8


def join_many_to_one(
    rows: DataFrame,
    other: SizedFrame,
    key: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join against `other`, which has at most one row per key.

    `other` is broadcast if its measured size is within the threshold. Otherwise both sides are
    shuffled, after one pass over the join key to detect hot keys. Hot keys are salted in proportion
    to their row count, and only their matches in `other` are replicated once per salt. Hot keys
    cannot be detected up front on a stream, so join each micro-batch instead. The result is still
    correct if a key has several matches, but they are not distributed: each salt receives them all.
    """
    join_fn = join_null_safe if nulls_match else DataFrame.join
    if fits_broadcast(other):
        return join_fn(rows, F.broadcast(other.rows), list(key), how)

    num_salts = _compute_salt_count(rows, key)
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable across retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
    replicated_df = other.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_fn(
        rows.withColumn("_salt", salt), replicated_df, [*key, "_salt"], how
    ).drop("_salt")


def fits_broadcast(frame: SizedFrame) -> bool:
    """Return whether the frame's measured size is within the broadcast threshold."""
    threshold = frame.rows.sparkSession.conf.get(
        BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
    )
    return frame.size_bytes <= int(threshold)


def join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the key columns from `rows`."""
    key_aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_exists_flag(
    rows: DataFrame, keys: SizedFrame, flag_col: str, *, nulls_match: bool = False
) -> DataFrame:
    """Add a boolean `flag_col` marking rows with a match in `keys`, whose rows must be distinct."""
    flagged_keys = keys.reduced(lambda df: df.withColumn(flag_col, F.lit(True)))
    joined_df = join_many_to_one(
        rows, flagged_keys, keys.rows.columns, "left", nulls_match=nulls_match
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def find_unmatched_keys(
    rows: DataFrame, parent_df: DataFrame, key: str
) -> MaterializedFrame:
    """Return the distinct values of `key` in `rows` that have no match in `parent_df`.

    The result is usually small even for a large parent table, so orphan rows can be found with a
    broadcast join, whereas joining to the parent table would shuffle every row.
    """
    unmatched_df = (
        rows.select(key)
        .distinct()
        .join(parent_df.select(key).distinct(), key, "left_anti")
    )
    return materialize(unmatched_df, "unmatched")


def with_code_text(
    rows: DataFrame, code_col: str, lookup: SizedFrame, text_col: str
) -> DataFrame:
    """Add the lookup text for `code_col` as `text_col`. Null and unknown codes yield null."""
    renames = {"lookup_code": code_col, "code_text": text_col}
    renamed_lookup = lookup.reduced(lambda df: df.withColumnsRenamed(renames))
    return join_many_to_one(rows, renamed_lookup, [code_col], "left")


def _compute_salt_count(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return the salt count for each row's key: a power of two for hot keys, otherwise 1.

    At most `num_parts` keys can be hot, which bounds the data collected to the driver.
    """
    num_parts = _PARTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*key)
    counts_df = rows.select(key_hash.alias("key")).rollup("key").count()
    top_counts = dict(
        counts_df.filter(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .take(num_parts + 1)
    )
    rows_per_part = math.ceil(top_counts.pop(None, 1) / num_parts)

    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in top_counts.items():
        if count > rows_per_part:
            num_salts = min(count, _SALTS_PER_PART * count / rows_per_part)
            hashes_by_salt_count[2 ** math.ceil(math.log2(num_salts))].append(
                hash_value
            )
    hot_key_cases = [
        F.when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*hot_key_cases, F.lit(1))
