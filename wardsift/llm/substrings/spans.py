"""Pack document byte ranges for shuffling, and cogroup them with their texts.

There is a range for every few dozen bytes of text, and a Spark row costs far more than a 16-byte
range. Ranges are therefore shuffled as packed arrays, one row per task and document bucket.
"""

import math
from collections.abc import Callable
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wardsift.llm.batches import to_binary_array, flatten_binary_array
from wardsift.runtime.session import shuffle_partitions

RANGES_SCHEMA = "bucket int, ranges binary"

# Approximate amount of text, or data derived from it, that a task holds at once. Each batch sends
# a row to every bucket, so the row count grows quadratically as this size shrinks.
BUCKET_BYTES = 16 * 1024 * 1024

_RANGE_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("stop", "<i4")])


class TextsWithRanges(NamedTuple):
    """Texts in `flatten_binary_array` form, with the row, start and stop of each merged range."""

    doc_ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def choose_bucket_count(spark: SparkSession, total_bytes: int) -> int:
    """Choose a bucket count for the corpus size. It is prime to avoid skew from patterned ids."""
    min_buckets = max(shuffle_partitions(spark), total_bytes // BUCKET_BYTES)
    return next(
        n
        for n in count(min_buckets)
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )


def argsort_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort rows by bucket, the distinct bucket ids, and their offsets."""
    order = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))).argsort(
        kind="stable"
    )
    bucket_starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    return (
        order,
        bucket_ids[order[bucket_starts]].astype(np.int32),
        np.append(bucket_starts, len(order)),
    )


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by `bucket`. Buckets are assigned round-robin, as hashing so few keys causes skew."""
    n_partitions = shuffle_partitions(df.sparkSession)
    return df.repartitionById(n_partitions, F.col("bucket")).groupBy("bucket")


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of records into one binary value, transposed into byte planes.

    All first bytes are stored together, then all second bytes, and so on. This groups low-entropy
    bytes, which improves shuffle compression.
    """
    width = records.itemsize
    planes = np.empty(records.nbytes, np.uint8)
    record_bytes = records.view(np.uint8, np.ndarray).reshape(-1, width)
    for start, stop in pairwise(offsets.tolist()):
        planes[start * width : stop * width].reshape(width, -1)[:] = record_bytes[
            start:stop
        ].T
    return to_binary_array(planes, offsets * width)


def unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack all records from a column produced by `pack_records`."""
    planes, offsets = flatten_binary_array(column.combine_chunks())
    width = dtype.itemsize
    data = np.empty_like(planes)
    for start, stop in pairwise(offsets.tolist()):
        data[start:stop].reshape(-1, width)[:] = planes[start:stop].reshape(width, -1).T
    return data.view(dtype)


def pack_ranges(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, buckets: int
) -> pa.Table:
    """Pack ranges into `RANGES_SCHEMA` rows, merging any range that extends the previous one."""
    is_boundary = np.ones(len(doc_ids) + 1, bool)
    extends_previous = (
        (starts[:-1] <= starts[1:])
        & (starts[1:] <= stops[:-1])
        & (stops[:-1] <= stops[1:])
    )
    is_boundary[1:-1] = ~extends_previous | (doc_ids[1:] != doc_ids[:-1])
    first_rows = np.flatnonzero(is_boundary[:-1])
    last_rows = np.flatnonzero(is_boundary[1:])

    ranges = np.rec.fromarrays(
        [doc_ids[first_rows], starts[first_rows], stops[last_rows]], _RANGE_DTYPE
    )
    order, bucket_ids, bucket_offsets = argsort_by_bucket(ranges["doc_id"] % buckets)
    return pa.table(
        {
            "bucket": bucket_ids,
            "ranges": pack_records(ranges.take(order), bucket_offsets),
        }
    )


def apply_with_ranges(
    texts: DataFrame,
    ranges: DataFrame,
    buckets: int,
    func: Callable[[TextsWithRanges], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each bucket of texts and their merged ranges. Texts must have unique ids."""

    def process_bucket(bucket_texts: pa.Table, bucket_ranges: pa.Table) -> pa.Table:
        sorted_texts = bucket_texts.sort_by("doc_id")
        range_records = unpack_records(bucket_ranges["ranges"], _RANGE_DTYPE)
        doc_ids = sorted_texts["doc_id"].to_numpy()
        data, offsets = flatten_binary_array(sorted_texts["text"].combine_chunks())

        # Leave a one-byte gap between texts so that ranges of adjacent texts are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        shifts = padded_offsets[doc_ids.searchsorted(range_records["doc_id"])]
        starts = np.sort(shifts + range_records["start"])
        stops = np.sort(shifts + range_records["stop"])
        has_gap = starts[1:] > stops[:-1]
        starts = np.append(starts[:1], starts[1:][has_gap])
        stops = np.append(stops[:-1][has_gap], stops[-1:])
        rows = padded_offsets.searchsorted(starts, "right") - 1
        relative_ranges = starts - padded_offsets[rows], stops - padded_offsets[rows]
        return func(TextsWithRanges(doc_ids, data, offsets, rows, *relative_ranges))

    grouped_texts = group_by_bucket(
        texts.withColumn("bucket", F.pmod("doc_id", buckets).cast("int"))
    )
    return grouped_texts.cogroup(group_by_bucket(ranges)).applyInArrow(
        process_bucket, schema
    )
