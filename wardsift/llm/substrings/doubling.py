"""Sort suffixes by prefix doubling, following Manber and Myers, "Suffix arrays" (1993).

A position's initial rank is its next few bytes. Each iteration pairs it with the rank at a
growing offset, sorts the pairs in Spark, and ranks the distinct ones. The new ranks order prefixes
of twice the length. A position with a unique rank cannot match anything and is discarded, as in
Dementiev et al., "Better external memory suffix array construction" (2008). Iteration stops when
the prefixes reach the threshold length or no positions remain.

The sort key is (pair, document), so range partitions stay balanced even if one pair accounts for
a third of all positions. Ranks of pairs that span a partition boundary are reconciled afterwards.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.batches import to_binary_array
from wardsift.runtime.scratch import materialize

_POSITION_COLUMNS = ("doc_id", "start", "offset")
_RANKED_SCHEMA = (
    "doc_id long, start int, offset int, rank binary, first_doc_id long, seam binary"
)

# A rank is the partition id followed by this many bits for the row index within the partition.
_ROW_INDEX_BITS = 40


def rank_windows(pieces: DataFrame, window: int, first_bytes: int) -> DataFrame:
    """Return `doc_id`, `position`, `rank` and `first_doc_id` for windows that occur more than once.

    Each row of `pieces` holds the bytes `piece` from byte `start` of `doc_id`. Ranks follow the
    windows' byte order and equal windows have equal ranks, so sorting by rank gives the suffix
    array of the repeats. `first_doc_id` is the smallest id with that rank. The result may include
    a few unique windows. Each row also has the `start` of its piece.
    """
    lengths = prefix_lengths(window, first_bytes)
    ranked = _rerank_pairs(_build_initial_pairs(pieces, lengths))
    for length, next_length in pairwise(lengths[1:]):
        pairs = materialize(_pair_ranks(ranked, next_length - length), "rank-pairs")
        if not pairs.count:
            ranked = ranked.filter(F.lit(False))
            break
        ranked = _rerank_pairs(pairs.rows)
    position = (F.col("start") + F.col("offset")).alias("position")
    return ranked.select("doc_id", position, "rank", "first_doc_id", "start")


def prefix_lengths(window: int, first_bytes: int) -> list[int]:
    """Return lengths from at most `first_bytes` up to `window`, at most doubling at each step."""
    lengths = [(window + 1) // 2, window]
    while lengths[0] > first_bytes:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _build_initial_pairs(pieces: DataFrame, lengths: list[int]) -> DataFrame:
    """Build pairs of raw prefixes at the offsets that contribute to some window's rank."""
    shifts = {0}
    for length, next_length in pairwise(lengths[1:]):
        shifts |= {shift + next_length - length for shift in shifts}
    n_windows = F.length("piece") - lengths[-1] + 1
    # Cap each shift's offset range at the next shift so that the ranges do not overlap.
    ends = [*map(F.lit, sorted(shifts)[1:]), F.length("piece")]
    offsets = (
        F.sequence(F.lit(shift), F.least(n_windows + shift, end) - 1)
        for shift, end in zip(sorted(shifts), ends)
    )
    exploded = pieces.withColumn("offset", F.explode(F.concat(*offsets)))
    halves = (
        F.substring("piece", F.col("offset") + shift + 1, lengths[0])
        for shift in (0, lengths[1] - lengths[0])
    )
    return exploded.select(*_POSITION_COLUMNS, F.concat(*halves).alias("pair"))


def _pair_ranks(ranked: DataFrame, shift: int) -> DataFrame:
    """Pair each rank with the rank `shift` bytes ahead.

    Rows with no such rank are dropped, because their longer prefix is unique.
    """
    lookahead = (
        Window.partitionBy("doc_id", "start")
        .orderBy("offset")
        .rangeBetween(shift, shift)
    )
    pair = F.concat("rank", F.first("rank").over(lookahead))
    return ranked.select(*_POSITION_COLUMNS, pair.alias("pair")).dropna(subset="pair")


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    ranked = pairs.orderBy("pair", "doc_id").mapInArrow(
        _rank_partition_pairs, _RANKED_SCHEMA
    )
    materialized = materialize(ranked, "ranks").rows

    # Each partition emits only two boundary (`seam`) rows, which bounds the broadcast size.
    min_rank = F.min(F.struct("rank", "first_doc_id")).over(Window.partitionBy("seam"))
    boundary_ranks = (
        materialized.filter(F.col("seam").isNotNull())
        .select("rank", min_rank.alias("mended"))
        .distinct()
    )
    joined = materialized.filter(F.col("seam").isNull()).join(
        F.broadcast(boundary_ranks), "rank", "left"
    )
    reconciled = (
        F.coalesce(f"mended.{name}", name).alias(name)
        for name in ("rank", "first_doc_id")
    )
    return joined.select(*_POSITION_COLUMNS, *reconciled)


def _rank_partition_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rank a partition's sorted pairs. Also emit its first and last row with the pair as `seam`."""
    base_rank = TaskContext.get().partitionId() << _ROW_INDEX_BITS
    last_row = None
    for batch in batches:
        pairs = batch["pair"]
        is_group_start = np.append(True, pc.not_equal(pairs[1:], pairs[:-1]))
        group_starts = np.flatnonzero(is_group_start)
        group_ids = is_group_start.cumsum() - 1
        ranks = (base_rank + group_starts).astype(">u8")
        first_doc_ids = batch["doc_id"].to_numpy()[group_starts]
        if last_row is not None and last_row["seam"][0] == pairs[0]:
            ranks[0] = int.from_bytes(last_row["rank"][0].as_py())
            first_doc_ids[0] = last_row["first_doc_id"][0].as_py()

        ranked = batch.select(_POSITION_COLUMNS)
        ranked = ranked.append_column(
            "rank", to_binary_array(ranks[group_ids], np.arange(len(group_ids) + 1))
        )
        ranked = ranked.append_column(
            "first_doc_id", pa.array(first_doc_ids[group_ids])
        )
        if last_row is None:
            yield ranked[:1].append_column("seam", pairs[:1])
        last_row = ranked[-1:].append_column("seam", pairs[-1:])
        base_rank += len(group_ids)

        may_repeat = ~is_group_start | np.append(~is_group_start[1:], True)
        may_repeat[0] = True
        candidates = ranked.filter(may_repeat)
        yield candidates.append_column("seam", pa.nulls(len(candidates), pairs.type))
    if last_row is not None:
        yield last_row
