"""Deduplicate byte-identical pieces so that only one copy of each is sorted.

Text is split where the anchor changes, so copies of a passage produce the same pieces. A later
copy's windows would get the same ranks as the first copy's, so they are marked as duplicates
without sorting. A piece whose anchor no other piece shares also skips the sort, as all its ranks
would be unique. A piece repeated within one document is kept once, with a list of its `starts`.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.llm.batches import (
    to_binary_array,
    copy_byte_ranges,
    flatten_binary_array,
    coalesce_batches,
)
from wardsift.llm.substrings.anchors import (
    compute_anchor_runs,
    is_shared_anchor,
    find_representatives,
    long_anchor_length,
    short_anchor_length,
)
from wardsift.llm.substrings.spans import (
    BUCKET_BYTES,
    RANGES_SCHEMA,
    choose_bucket_count,
    argsort_by_bucket,
    pack_ranges,
    pack_records,
    group_by_bucket,
    unpack_records,
)

# `is_open` is set if other pieces with the same anchor may be in another bucket.
_PIECE_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("anchor", "<i4"),
        ("is_open", "?"),
        ("length", "<i4"),
        ("n_starts", "<i4"),
    ]
)
_START_DTYPE = np.dtype("<i4")

# An anchor is salted if its piece count in a batch exceeds both this and the per-bucket average.
_MIN_SHUFFLED = 4

# Approximate ratio of total piece size to source text size, since pieces overlap.
_OVERLAP = 5


def deduplicate_pieces(segments: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return `RANGES_SCHEMA` rows for duplicates and (`doc_id`, `starts`, `piece`) rows to sort."""

    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        known_duplicates = bucket.select(["bucket", "ranges"]).drop_null()
        coarse_duplicates, distinct = _separate_duplicates(_unpack_bucket(bucket))
        fine_duplicates, distinct = _separate_duplicates(
            _split_at_long_anchors(_filter_shared_pieces(distinct), window)
        )
        ranges = [
            _pieces_to_ranges(duplicates, buckets)
            for duplicates in (coarse_duplicates, fine_duplicates)
        ]
        candidates = pa.table(
            _filter_shared_pieces(distinct).select(["doc_id", "starts", "piece"])
        )
        return pa.concat_tables(
            [known_duplicates, *ranges, candidates], promote_options="permissive"
        )

    total_bytes = segments.agg(F.sum(F.length("piece"))).first()[0] or 0
    anchor_buckets = choose_bucket_count(segments.sparkSession, _OVERLAP * total_bytes)
    partition_batches = partial(_partition_pieces, window, buckets, anchor_buckets)
    with_starts = segments.select("doc_id", F.array("start").alias("starts"), "piece")
    bucketed = with_starts.mapInArrow(
        partition_batches,
        f"{RANGES_SCHEMA}, labels binary, starts binary, pieces binary",
    )
    schema = f"{RANGES_SCHEMA}, doc_id long, starts array<int>, piece binary"
    return group_by_bucket(bucketed).applyInArrow(deduplicate_bucket, schema)


def _partition_pieces(
    window: int, buckets: int, anchor_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each batch's distinct pieces by bucket, and only the byte ranges of its duplicates."""
    for batch in coalesce_batches(batches, BUCKET_BYTES // _OVERLAP, "piece"):
        runs = compute_anchor_runs(
            *flatten_binary_array(batch["piece"]), window, short_anchor_length(window)
        )
        duplicates, distinct = _separate_duplicates(_split_by_runs(runs, batch, window))
        tables = [
            _pieces_to_ranges(duplicates, buckets),
            _pack_pieces_by_bucket(distinct, anchor_buckets),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _pack_pieces_by_bucket(pieces: pa.RecordBatch, buckets: int) -> pa.Table:
    """Pack pieces into buckets by anchor, salting all but one piece of each frequent anchor."""
    doc_ids = pieces["doc_id"].to_numpy()
    anchors = pieces["anchor"].to_numpy()
    representatives = find_representatives(anchors)
    is_frequent = np.bincount(representatives)[representatives] > max(
        _MIN_SHUFFLED, len(pieces) // buckets
    )
    salts = (doc_ids[0] | 1) * (
        is_frequent & (representatives != np.arange(len(pieces)))
    )
    order, bucket_ids, bucket_offsets = argsort_by_bucket((anchors ^ salts) % buckets)

    data, piece_offsets = flatten_binary_array(pieces["piece"].take(order))
    starts = pieces["starts"].take(order)
    list_offsets = starts.offsets.to_numpy()
    sizes = np.diff(piece_offsets), np.diff(list_offsets)
    header_fields = [doc_ids[order], anchors[order] >> 32, is_frequent[order], *sizes]
    return pa.table(
        {
            "bucket": bucket_ids,
            "labels": pack_records(
                np.rec.fromarrays(header_fields, _PIECE_HEADER_DTYPE), bucket_offsets
            ),
            "starts": pack_records(
                starts.values.to_numpy(), list_offsets[bucket_offsets]
            ),
            "pieces": to_binary_array(data, piece_offsets[bucket_offsets]),
        }
    )


def _unpack_bucket(bucket: pa.Table) -> pa.RecordBatch:
    """Unpack a bucket's pieces, propagating `is_open` to all pieces with the same anchor."""
    headers = unpack_records(bucket["labels"], _PIECE_HEADER_DTYPE)
    columns = {name: headers[name].copy() for name in ("doc_id", "anchor")}
    columns["is_open"] = np.isin(
        columns["anchor"], columns["anchor"][headers["is_open"]]
    )
    list_offsets = np.append(0, headers["n_starts"].cumsum()).astype(np.int32)
    columns["starts"] = pa.ListArray.from_arrays(
        list_offsets, unpack_records(bucket["starts"], _START_DTYPE)
    )
    data, _ = flatten_binary_array(bucket["pieces"].combine_chunks())
    columns["piece"] = to_binary_array(data, np.append(0, headers["length"].cumsum()))
    return pa.record_batch(columns)


def _split_at_long_anchors(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split pieces at their long anchors and keep the parts whose anchor may still be shared."""
    runs = compute_anchor_runs(
        *flatten_binary_array(pieces["piece"]), window, long_anchor_length(window)
    )
    doc_ids, is_open = (
        np.asarray(pieces[name])[runs["text"]] for name in ("doc_id", "is_open")
    )
    is_shared = is_shared_anchor(
        find_representatives(runs["anchor"].copy()), doc_ids, is_open
    )
    return _split_by_runs(runs.compress(is_shared), pieces, window)


def _split_by_runs(
    runs: np.ndarray, pieces: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Return one sub-piece per run of windows, with its `anchor` and its parent's other columns."""
    data, offsets = flatten_binary_array(pieces["piece"])
    rows = runs["text"].copy()
    byte_starts = offsets[rows] + runs["start"]
    parent_starts = pieces["starts"].take(rows)
    starts = parent_starts.values.to_numpy() + np.repeat(
        runs["start"], np.diff(parent_starts.offsets)
    )
    return (
        pieces.drop_columns(["starts", "piece"])
        .take(rows)
        .append_column(
            "starts", pa.ListArray.from_arrays(parent_starts.offsets, starts)
        )
        .append_column(
            "piece",
            copy_byte_ranges(
                data, byte_starts, byte_starts + runs["n_windows"] + (window - 1)
            ),
        )
        .append_column("anchor", pa.array(runs["anchor"].copy()))
    )


def _separate_duplicates(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the pieces seen in earlier documents, and the rest deduplicated with merged starts."""
    group_ids = pieces["piece"].dictionary_encode().indices.to_numpy()
    is_duplicate = _has_earlier_document(group_ids, pieces)
    rows = np.flatnonzero(~is_duplicate)
    rows = rows[group_ids[rows].argsort(kind="stable")]
    group_starts = np.flatnonzero(np.diff(group_ids[rows], prepend=-1))

    starts = pieces["starts"].take(rows)
    list_offsets = starts.offsets.take(np.append(group_starts, len(rows)))
    distinct = pieces.drop_columns("starts").take(rows[group_starts])
    merged_starts = pa.ListArray.from_arrays(list_offsets, starts.values)
    return pieces.filter(is_duplicate), distinct.append_column("starts", merged_starts)


def _filter_shared_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the pieces whose anchor may occur in another document."""
    representatives = find_representatives(pieces["anchor"].to_numpy())
    is_shared = is_shared_anchor(
        representatives, pieces["doc_id"].to_numpy(), np.asarray(pieces["is_open"])
    )
    return pieces.filter(is_shared).drop_columns("anchor")


def _has_earlier_document(group_ids: np.ndarray, pieces: pa.RecordBatch) -> np.ndarray:
    """Return whether each piece's group contains a piece with a smaller `doc_id`."""
    doc_ids = pieces["doc_id"].to_numpy()
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _pieces_to_ranges(pieces: pa.RecordBatch, buckets: int) -> pa.Table:
    rows = pieces["starts"].value_parent_indices().to_numpy()
    starts = pieces["starts"].flatten().to_numpy()
    stops = starts + pc.binary_length(pieces["piece"]).to_numpy()[rows]
    return pack_ranges(pieces["doc_id"].to_numpy()[rows], starts, stops, buckets)
