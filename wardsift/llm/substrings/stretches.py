"""Filter out windows that cannot occur in another document because no other has their anchor.

Anchor hash collisions cause only false positives: extra text is kept, but no match is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardsift.llm.batches import (
    copy_byte_ranges,
    flatten_binary_array,
    coalesce_batches,
)
from wardsift.llm.substrings.anchors import (
    compute_anchor_runs,
    is_shared_anchor,
    find_representatives,
    short_anchor_length,
)
from wardsift.llm.substrings.spans import (
    BUCKET_BYTES,
    RANGES_SCHEMA,
    TextsWithRanges,
    argsort_by_bucket,
    pack_ranges,
    pack_records,
    group_by_bucket,
    unpack_records,
    apply_with_ranges,
)
from wardsift.runtime.scratch import materialize

# The full anchor selects the bucket; within it, the high 32 bits distinguish nearly all anchors.
_SHUFFLED_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<i4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("n_windows", "u1"),
        ("shared", "?"),
    ]
)


def find_shared_segments(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return `doc_id`, `start` and `piece` for segments whose anchors occur in another document."""

    def find_shared_ranges(bucket: pa.Table) -> pa.Table:
        runs = unpack_records(bucket["runs"], _SHUFFLED_RUN_DTYPE)
        representatives = find_representatives(runs["anchor"].copy())
        runs = runs.compress(
            is_shared_anchor(representatives, runs["doc_id"].copy(), runs["shared"])
        )
        stops = runs["start"] + runs["n_windows"] + (window - 1)
        return pack_ranges(runs["doc_id"], runs["start"], stops, buckets)

    bucketed = texts.mapInArrow(
        partial(_partition_runs, window, buckets), "bucket int, runs binary"
    )
    shared = materialize(
        group_by_bucket(bucketed).applyInArrow(find_shared_ranges, RANGES_SCHEMA),
        "shared",
    )
    return apply_with_ranges(
        texts,
        shared.rows,
        buckets,
        _extract_segments,
        "doc_id long, start int, piece binary",
    )


def _partition_runs(
    window: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, BUCKET_BYTES):
        runs, run_buckets = _assign_run_buckets(batch, window, buckets)
        order, bucket_ids, bucket_offsets = argsort_by_bucket(run_buckets)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "runs": pack_records(runs.take(order), bucket_offsets),
            }
        )


def _assign_run_buckets(
    batch: pa.RecordBatch, window: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's runs and their bucket ids, flagging anchors shared within the batch."""
    runs = compute_anchor_runs(
        *flatten_binary_array(batch["text"]), window, short_anchor_length(window)
    )
    anchors = runs["anchor"].copy()
    doc_ids = batch["doc_id"].to_numpy()[runs["text"]]
    representatives = find_representatives(anchors)
    is_shared = is_shared_anchor(representatives, doc_ids, np.False_)

    # One run is enough to flag an anchor as shared in its bucket. Bucket the rest by `doc_id`.
    is_redundant = is_shared & (representatives != np.arange(len(runs)))
    fields = [anchors >> 32, doc_ids, runs["start"], runs["n_windows"], is_shared]
    return (
        np.rec.fromarrays(fields, _SHUFFLED_RUN_DTYPE),
        np.where(is_redundant, doc_ids, anchors) % buckets,
    )


def _extract_segments(texts: TextsWithRanges) -> pa.Table:
    doc_ids, data, offsets, rows, starts, stops = texts
    pieces = copy_byte_ranges(data, offsets[rows] + starts, offsets[rows] + stops)
    return pa.table(
        {"doc_id": doc_ids[rows], "start": starts.astype(np.int32), "piece": pieces}
    )
